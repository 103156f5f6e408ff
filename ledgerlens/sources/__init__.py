"""Readers and writers: parquet tables by name, delimited text, typed empty tables."""

from ledgerlens.sources.tables import (
    csv_scan,
    empty_typed_table,
    read_table,
    table_from_rows,
    write_table,
)

__all__ = ["csv_scan", "empty_typed_table", "read_table", "table_from_rows", "write_table"]
