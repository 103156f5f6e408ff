"""Schema-driven column operators: selection, renaming, casting, recoding and reshaping.

They inspect ``df.schema`` on the driver (names and types only, never data)
and emit one projection, so Catalyst prunes columns into the scan and the
whole projection stays in one code-generated stage.  Generated references are
backtick-quoted, so names with dots, spaces, ``#``, ``<`` or ``-`` work.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegralType, NumericType, StringType, TimestampType


def q(name: str) -> Column:
    return F.col(f"`{name}`")


# ---------------------------------------------------------------- selection


def select_by_pattern(df: DataFrame, keep: Sequence[str] = (), prefixes: Sequence[str] = (),
                      contains: Sequence[str] = (), regex: str | None = None) -> DataFrame:
    """Keep ``keep`` plus columns matching any prefix, substring or regex, in table order."""
    cols = list(keep)
    for c in df.columns:
        if c in cols:
            continue
        if any(c.startswith(p) for p in prefixes) or any(s in c for s in contains) or (
            regex is not None and re.search(regex, c)
        ):
            cols.append(c)
    return df.select(*[q(c) for c in cols])


def select_period_features(df: DataFrame, period_col: str, period, keys: Sequence[str],
                           all_of: Sequence[str], any_of: Sequence[str] = ()) -> DataFrame:
    """Rows of one period; the keys plus columns whose name holds every ``all_of`` token and any ``any_of`` token."""
    cols = [c for c in df.columns if c not in keys and all(t in c for t in all_of)
            and (not any_of or any(t in c for t in any_of))]
    return df.where(q(period_col) == F.lit(period)).select(*[q(c) for c in [*keys, *cols]])


def drop_columns(df: DataFrame, names: Sequence[str] = (), contains: Sequence[str] = ()) -> DataFrame:
    """Drop columns by exact name or by substring."""
    gone = {c for c in df.columns if c in names or any(s in c for s in contains)}
    return df.select(*[q(c) for c in df.columns if c not in gone])


def split_by_type(df: DataFrame, exclude: Sequence[str] = ()) -> tuple[list[str], list[str]]:
    """(categorical, numeric) column names: strings versus numeric types."""
    cat = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]
    num = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]
    return cat, num


def select_by_type(df: DataFrame, kind: str = "numeric", keep: Sequence[str] = ()) -> DataFrame:
    """Keep ``keep`` plus the numeric (or the string) columns."""
    cat, num = split_by_type(df, keep)
    return df.select(*[q(c) for c in [*keep, *(num if kind == "numeric" else cat)]])


def common_columns(a: DataFrame, b: DataFrame) -> list[str]:
    """Names both tables share, in the order of the first."""
    other = set(b.columns)
    return [c for c in a.columns if c in other]


def select_common_columns(a: DataFrame, b: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables projected onto their shared names, ready for a union by name."""
    cols = common_columns(a, b)
    return a.select(*[q(c) for c in cols]), b.select(*[q(c) for c in cols])


def select_listed(df: DataFrame, names: DataFrame, name_col: str = "feature_name",
                  keep: Sequence[str] = ()) -> DataFrame:
    """Project ``df`` onto the column names held in another table (only the names are collected)."""
    listed = [r[0] for r in names.select(name_col).distinct().collect()]
    return df.select(*[q(c) for c in [*keep, *[c for c in df.columns if c in listed and c not in keep]]])


# ---------------------------------------------------------------- renaming


def rename_case(df: DataFrame, case: str = "upper") -> DataFrame:
    """Upper- or lower-case every column name."""
    f = str.upper if case == "upper" else str.lower
    return df.toDF(*[f(c) for c in df.columns])


def rename_affix(df: DataFrame, prefix: str = "", suffix: str = "", remove: str | None = None,
                 exclude: Sequence[str] = ()) -> DataFrame:
    """Add a prefix or suffix, or remove a token wherever it occurs; a name collision raises."""
    mapping = {}
    for c in df.columns:
        if c in exclude:
            continue
        new = c.replace(remove, "") if remove else c
        mapping[c] = f"{prefix}{new}{suffix}"
    final = [mapping.get(c, c) for c in df.columns]
    if len(set(final)) != len(final):
        raise ValueError(f"renaming would create duplicate names: {final}")
    return df.withColumnsRenamed(mapping)


def rename_ordinal(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefix non-key names with their 1-based position (keys count in the numbering)."""
    return df.select(*[q(c) if c in keys else q(c).alias(f"{i}_{c}") for i, c in enumerate(df.columns, start=1)])


# ---------------------------------------------------------------- projection and casting


def project_expressions(df: DataFrame, exprs: Sequence[str]) -> DataFrame:
    """Project SQL expressions with aliases, e.g. ``"label - 1 AS target"``."""
    return df.selectExpr(*exprs)


def cast_numeric(df: DataFrame, to: str = "double", integers: bool = False) -> DataFrame:
    """Cast decimals (and optionally integers) to ``to``."""
    def pick(f):
        if isinstance(f.dataType, DecimalType) or (integers and isinstance(f.dataType, IntegralType)):
            return q(f.name).cast(to).alias(f.name)
        return q(f.name)

    return df.select(*[pick(f) for f in df.schema.fields])


def scale_to_decimal(df: DataFrame, cols: Sequence[str], divisor: float = 100.0, dtype: str = "decimal(16,2)") -> DataFrame:
    """Divide columns by ``divisor`` and cast to decimal; overflow gives NULL, not an error."""
    return df.select(*[
        F.try_divide(q(c), F.lit(divisor)).try_cast(dtype).alias(c) if c in cols else q(c) for c in df.columns
    ])


def fill_missing(df: DataFrame, value=None, rule: Callable[[str], float] | None = None) -> DataFrame:
    """Fill NULLs with a constant, or per column with ``rule(name)``."""
    if rule is None:
        return df.na.fill(value)
    _, num = split_by_type(df)
    return df.na.fill({c: rule(c) for c in num})


def normalize_missing(df: DataFrame, cols: Sequence[str] | None = None, drop: bool = False) -> DataFrame:
    """Turn NaN into NULL in floating columns; optionally drop rows with any missing value among ``cols``."""
    targets = cols if cols is not None else [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    out = df.select(*[
        F.when(F.isnan(q(c)), F.lit(None)).otherwise(q(c)).alias(c) if c in targets else q(c) for c in df.columns
    ])
    return out.na.drop(subset=list(targets)) if drop else out


# ---------------------------------------------------------------- predicates and recoding


def in_or_missing(col: Column, values: Iterable) -> Column:
    """True if the value is in the list, NULL or NaN."""
    c = col
    return c.isin(list(values)) | c.isNull() | F.isnan(c.cast("double"))


def map_lookup(col: Column, mapping: Mapping) -> Column:
    """Dictionary lookup; unmatched keys give NULL."""
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    return F.try_element_at(F.create_map(*pairs), col)


def replace_values(df: DataFrame, mapping: Mapping, subset: Sequence[str] | None = None) -> DataFrame:
    """Dictionary recode; unmatched values are kept."""
    return df.replace(dict(mapping), subset=list(subset) if subset else None)


def flag_columns(df: DataFrame, cols: Sequence[str], value, prefix: str = "flag_",
                 yes="S", no="N") -> DataFrame:
    """A two-valued flag per column: ``yes`` where it equals ``value``, else ``no`` (NULL counts as no)."""
    return df.select("*", *[F.when(q(c) == F.lit(value), F.lit(yes)).otherwise(F.lit(no)).alias(f"{prefix}{c}")
                           for c in cols])


def indicator(cols: Sequence[str], values: Iterable | None = None, regex: str | None = None) -> Column:
    """0/1 from list membership of one column, or from a regex over the concatenated columns; NULL propagates."""
    if regex is not None:
        return F.concat(*[q(c) for c in cols]).rlike(regex).cast("int")
    return q(cols[0]).isin(list(values)).cast("int")


def conditional_measures(df: DataFrame, measure: str, conditions: Mapping[str, Column]) -> DataFrame:
    """Per row, copy ``measure`` into one column per condition, 0 elsewhere."""
    return df.withColumns({name: F.when(cond, q(measure)).otherwise(F.lit(0)) for name, cond in conditions.items()})


def threshold_label(col: Column, cutoff, above: str = "ok", below: str = "ko") -> Column:
    """``above`` when the value is at least ``cutoff``, ``below`` otherwise; NULL stays NULL."""
    return F.when(col.isNull(), F.lit(None).cast("string")).when(col >= F.lit(cutoff), F.lit(above)).otherwise(F.lit(below))


def lowercase_values(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Lower-case the values of many columns (all string columns by default)."""
    cat, _ = split_by_type(df)
    targets = set(cols if cols is not None else cat)
    return df.select(*[F.lower(q(c)).alias(c) if c in targets else q(c) for c in df.columns])


def columns_to_array(cols: Sequence[str], fill=None, sort: bool = False) -> Column:
    """Pack columns into one array, optionally NULL-filled and sorted."""
    items = [F.coalesce(q(c), F.lit(fill)) if fill is not None else q(c) for c in cols]
    arr = F.array(*items)
    return F.sort_array(arr) if sort else arr


# ---------------------------------------------------------------- tables


def table_shape(df: DataFrame) -> DataFrame:
    """One row: number of rows and number of columns."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(df.columns)))


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """Sort by (column, ascending) pairs."""
    return df.orderBy(*[q(c).asc_nulls_first() if asc else q(c).desc_nulls_last() for c, asc in keys])


def union_many(frames: Sequence[DataFrame], by_name: bool = False) -> DataFrame:
    """UNION ALL of many tables, positional or by name."""
    return reduce(lambda a, b: a.unionByName(b) if by_name else a.union(b), frames)


def join_full_multi(frames: Sequence[DataFrame], key: str, coalesce_cols: Sequence[str] = ()) -> DataFrame:
    """Full outer join of several per-entity tables on one key, coalescing shared columns.

    All inputs are keyed the same way, so the joins reuse one hash partitioning.
    """
    out = frames[0]
    for i, f in enumerate(frames[1:], start=1):
        renamed = f.select(*[q(c) if c == key or c not in coalesce_cols else q(c).alias(f"{c}__{i}") for c in f.columns])
        out = out.join(renamed, key, "full")
        for c in coalesce_cols:
            if f"{c}__{i}" in out.columns:
                out = out.withColumn(c, F.coalesce(q(c), q(f"{c}__{i}"))).drop(f"{c}__{i}")
    return out


def date_spine_daily(df: DataFrame, key: str, start: Column, end: Column, inclusive: bool = True,
                     out_col: str = "day") -> DataFrame:
    """One row per key and day from ``start`` to ``end`` (end inclusive or exclusive)."""
    last = end if inclusive else F.date_sub(end, 1)
    days = F.when(last >= start, F.sequence(start, last, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>")
    )
    return df.select(key, F.explode(days).alias(out_col))


def is_temporal(dtype) -> bool:
    return isinstance(dtype, (DateType, TimestampType))
