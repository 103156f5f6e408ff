"""Ready-to-run jobs over the banking tables.

Each job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a lazy DataFrame.  Where a job's result can be
stated in SQL, the statement lives in ``plans/sql/{job}.sql`` and the test
suite compares both.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """The SQL statement that states what job ``name`` returns."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    """Names of all jobs that have a SQL statement."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
