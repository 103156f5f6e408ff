"""Aggregation operators driven by specifications over column names.

All of them build one ``groupBy().agg(...)`` so Spark plans a partial
aggregate before the shuffle; a hot key (the clearing holder) is combined
map-side and never reaches one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum,
    "count": F.count,
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "var": F.var_samp,
    "std": F.stddev_samp,
}


def q(name: str) -> Column:
    """A column reference that survives dots, spaces and other odd characters."""
    return F.col(f"`{name}`")


def agg_columns_by_functions(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str], funcs: Sequence[str]
) -> DataFrame:
    """Every function on every column, named ``{col}_{fn}``, in one aggregation."""
    exprs = [AGGREGATES[f](q(c)).alias(f"{c}_{f}") for c in cols for f in funcs]
    return df.groupBy(*[q(k) for k in keys]).agg(*exprs)


def agg_by_prefix(
    df: DataFrame, keys: Sequence[str], rules: Sequence[tuple[Callable[[str], bool], str]]
) -> DataFrame:
    """Choose each column's aggregate from its name; the first matching rule wins.

    ``rules`` holds (name predicate, function name) pairs; columns matching no
    rule are not output.  Output names equal input names; columns come out
    grouped by rule, in table order within a rule.
    """
    exprs = []
    done: set[str] = set()
    for pred, fn in rules:
        for c in df.columns:
            if c in keys or c in done or not pred(c):
                continue
            exprs.append(AGGREGATES[fn](q(c)).alias(c))
            done.add(c)
    return df.groupBy(*[q(k) for k in keys]).agg(*exprs)


def agg_by_spec(
    df: DataFrame, keys: Sequence[str], spec: Mapping[str, Sequence[str]], prefix: str
) -> DataFrame:
    """Column -> functions specification, named ``{prefix}_{col}_{FN}`` (upper-case function)."""
    exprs = [AGGREGATES[f.lower()](q(c)).alias(f"{prefix}_{c}_{f.upper()}") for c, fs in spec.items() for f in fs]
    return df.groupBy(*[q(k) for k in keys]).agg(*exprs)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def numeric_means(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Table-wide mean of every numeric column not excluded, as ``avg_{col}`` doubles."""
    return df.agg(*[F.avg(q(c)).cast("double").alias(f"avg_{c}") for c in numeric_columns(df, exclude)])


def variance_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sample variance of each column (NaN as missing) and a zero-variance flag, one row per column."""
    wide = df.agg(*[F.var_samp(_nan_null(q(c))).alias(f"v{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"v{i}").alias("variance")) for i, c in enumerate(cols)])
    long = wide.select(F.inline(pairs))
    return long.select("column_name", "variance", F.coalesce(F.col("variance") == 0, F.lit(False)).alias("zero_variance"))


def single_value_columns(df: DataFrame) -> DataFrame:
    """Names of columns whose non-NULL values (NaN counts as a value) hold exactly one distinct value.

    ``min = max`` answers "one distinct value" in one pass with algebraic
    aggregates; NaN sorts above every number in Spark, so it is compared too.
    """
    exprs = []
    for i, f in enumerate(df.schema.fields):
        c = q(f.name)
        exprs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"), F.count(c).alias(f"n{i}")]
    wide = df.agg(*exprs)
    flags = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                ((F.col(f"n{i}") > 0) & (F.col(f"lo{i}") == F.col(f"hi{i}"))).alias("single"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return wide.select(F.inline(flags)).where("single").select("column_name")


def _nan_null(c: Column) -> Column:
    d = c.cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def value_statistics(df: DataFrame, features: Sequence[str], response: str) -> DataFrame:
    """Per feature and distinct value (NULL included): count, sum, sample std (0 for one row), min, max of the response.

    The table is built from one unpivot and one aggregation, so all features
    cost a single pass; it is the base of every binning operator.
    """
    long = unpivot(df.select(*[q(c) for c in features], q(response)), [response], features, "feature_name", "value")
    return long.groupBy("feature_name", "value").agg(
        F.count(F.lit(1)).cast("long").alias("count"),
        F.sum(response).cast("long").alias("sum_y"),
        F.coalesce(F.stddev_samp(response), F.lit(0.0)).alias("std_y"),
        F.min(response).cast("int").alias("min_y"),
        F.max(response).cast("int").alias("max_y"),
    )


def unpivot(
    df: DataFrame, ids: Sequence[str], cols: Sequence[str], name_col: str = "feature_name",
    value_col: str = "feature_value", dtype: str = "double",
) -> DataFrame:
    """Wide to long, one row per input row and column; NULL values are kept."""
    casted = df.select(*[q(i) for i in ids], *[q(c).cast(dtype).alias(c) for c in cols])
    return casted.unpivot([q(i) for i in ids], [q(c) for c in cols], name_col, value_col)


def category_cells(df: DataFrame, key: str, category_col: str, value_col: str, all_label: str = "all") -> DataFrame:
    """Each movement exploded into the (category, sign) cells it feeds: at most four.

    Rows with a NULL value feed no cell.  Signs: 'in' v > 0, 'out' v < 0, 'tot' v <> 0.
    """
    v = F.col(value_col)
    cells = F.filter(
        F.array(
            F.struct(F.col(category_col).alias("category"), F.lit("in").alias("sign"), (v > 0).alias("hit")),
            F.struct(F.col(category_col).alias("category"), F.lit("out").alias("sign"), (v < 0).alias("hit")),
            F.struct(F.col(category_col).alias("category"), F.lit("tot").alias("sign"), (v != 0).alias("hit")),
            F.struct(F.lit(all_label).alias("category"), F.lit("in").alias("sign"), (v > 0).alias("hit")),
            F.struct(F.lit(all_label).alias("category"), F.lit("out").alias("sign"), (v < 0).alias("hit")),
            F.struct(F.lit(all_label).alias("category"), F.lit("tot").alias("sign"), (v != 0).alias("hit")),
        ),
        lambda s: s["hit"],
    )
    rows = df.where(v.isNotNull()).select(key, F.col(value_col).alias("_amount"), F.explode(cells).alias("_c"))
    return rows.select(key, F.col("_c.category").alias("category"), F.col("_c.sign").alias("sign"), "_amount")


def cell_aggregates(cells: DataFrame, key: str) -> DataFrame:
    """Mergeable aggregate state of each (key, category, sign) cell (usable in streaming too)."""
    vd = F.col("_amount").cast("double")
    av = F.abs(vd)
    return cells.groupBy(key, "category", "sign").agg(
        F.count(vd).alias("_n"),
        F.sum("_amount").alias("_sum"),
        F.stddev_samp(av).alias("_s_samp"),
        F.stddev_pop(av).alias("_s_pop"),
        F.avg(av).alias("_m_abs"),
        F.max(vd).alias("_max"),
        F.min(vd).alias("_min"),
    )


def finish_cell_stats(stats: DataFrame, keys: DataFrame, key: str, categories: Sequence[str],
                      all_label: str = "all") -> DataFrame:
    """Rounded statistics on the full key x category x sign grid; empty cells get count 0."""
    labels = [*categories, all_label]
    cell = F.struct(
        "category", "sign",
        F.round(F.round(F.col("_sum"), 2).cast("double"), 4).alias("round_sum"),
        F.col("_n").cast("long").alias("count"),
        # exact decimal mean, rounded half-up at 4 places
        F.round(F.col("_sum") / F.col("_n").cast("decimal(20,0)"), 4).cast("double").alias("mean"),
        F.round(F.col("_s_samp"), 4).alias("abs_stddev"),
        F.round(F.col("_s_pop") * F.col("_m_abs") / (F.col("_m_abs") * F.col("_m_abs") + 0.1), 4).alias("abs_cv"),
        F.round(F.col("_max"), 4).alias("max"),
        F.round(F.col("_min"), 4).alias("min"),
    )
    found = stats.where(F.col(key).isNotNull() & F.col("category").isin(labels)).select(key, cell.alias("_cell"))
    # only cells with movements are shuffled; the empty ones are added to each key where it ends up
    every = keys.select(key).distinct().withColumn("_cell", F.lit(None))
    packed = found.unionByName(every).groupBy(key).agg(F.collect_list("_cell").alias("_cells"))
    grid = F.array(*[F.struct(F.lit(c).alias("category"), F.lit(s).alias("sign")) for c in labels for s in ("in", "out", "tot")])
    held = F.transform("_cells", lambda c: F.struct(c["category"].alias("category"), c["sign"].alias("sign")))
    no_value = [F.lit(None).cast("double").alias(c) for c in ("mean", "abs_stddev", "abs_cv", "max", "min")]
    empty = F.transform(F.array_except(grid, held), lambda c: F.struct(
        c["category"].alias("category"), c["sign"].alias("sign"), F.lit(None).cast("double").alias("round_sum"),
        F.lit(0).cast("long").alias("count"), *no_value,
    ))
    return packed.select(key, F.inline(F.concat("_cells", empty)))


def signed_category_stats(
    df: DataFrame,
    key: str,
    category_col: str,
    value_col: str,
    categories: Sequence[str],
    all_label: str = "all",
) -> DataFrame:
    """Per key, category (plus ``all``) and sign (in / out / tot): rounded sum, count, mean,
    absolute deviation, damped coefficient of variation, max and min.

    Each movement feeds at most four (category, sign) cells, so the rows are
    exploded into their cells and aggregated once (map-side combine); cells
    of the category x sign grid without rows are added to each key with count 0.
    """
    stats = cell_aggregates(category_cells(df, key, category_col, value_col, all_label), key)
    return finish_cell_stats(stats, df, key, categories, all_label)
