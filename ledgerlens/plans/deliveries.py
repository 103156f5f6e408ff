"""Checks of what was delivered: complete months before reporting, and figures restated by later deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.scalars import with_scalars
from ledgerlens.operators.snapshots import month_ends_between
from ledgerlens.plans.common import persist_table, table
from ledgerlens.plans.reporting import STOCK_KEY

#: Tables delivered every month: the column that dates a row, and the one that a complete row fills.
DELIVERED = {
    "balance_snapshots": ("snapshot_date", "balance"),
    "flow_snapshots": ("snapshot_date", "ytd_flow"),
    "holder_history": ("reference_date", "open_date"),
    "movements": ("booking_ts", "amount"),
}
COUNTS = ["row_count", "repeats", "null_values", "holders", "unknown_holders", "lost_holders"]


def fingerprinted(rows: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """What the check needs of each row: month, holder, whether the value is missing, and 128 bits of hash that tell rows apart."""
    # a hash passes over NULLs, so which columns are NULL is hashed as well
    columns = [c for name in rows.columns for c in (F.col(f"`{name}`"), F.col(f"`{name}`").isNull())]
    return rows.select(
        F.last_day(F.col(date_col)).alias("month_end"), "holder_id", F.col(value_col).isNull().alias("empty"),
        F.xxhash64(*columns).alias("h1"), F.xxhash64(F.lit("second"), *columns).alias("h2"),
    )


def monthly_counts(rows: DataFrame, holders: DataFrame) -> DataFrame:
    """Counts per table_name and month_end of fingerprinted rows; ``_gone`` are holders without a row in the month after.

    Equal rows are counted first, so that no holder's rows gather in one task.
    """
    distinct = rows.groupBy(*rows.columns).agg(F.count("*").alias("n"))
    per_holder = distinct.groupBy("table_name", "month_end", "holder_id").agg(
        F.sum("n").alias("row_count"), F.sum(F.col("n") - 1).alias("repeats"), F.sum(F.when(F.col("empty"), F.col("n")).otherwise(0)).alias("null_values")
    )
    following = F.lead("month_end").over(Window.partitionBy("table_name", "holder_id").orderBy("month_end"))  # a row for each month
    known = holders.select("holder_id", F.lit(True).alias("_known")).distinct()
    marked = per_holder.withColumn("_next", following).join(known, "holder_id", "left")
    somebody = F.col("holder_id").isNotNull()
    stays = F.col("_next").eqNullSafe(F.last_day(F.add_months("month_end", 1)))
    return marked.groupBy("table_name", "month_end").agg(
        *[F.sum(c).alias(c) for c in COUNTS[:3]],
        F.count("holder_id").alias("holders"),
        F.count_if(somebody & F.col("_known").isNull()).alias("unknown_holders"),
        F.count_if(somebody & ~stays).alias("_gone"),
    )


def delivery_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered table and calendar month: rows, repeats, missing values, holders, unknown and lost ones, and whether it is missing."""
    tables = {t: table(spark, base_dir, t) for t in DELIVERED}
    rows = reduce(DataFrame.unionByName, [fingerprinted(tables[t], *DELIVERED[t]).withColumn("table_name", F.lit(t)) for t in DELIVERED])
    counts = monthly_counts(rows.where(F.col("month_end").isNotNull()), table(spark, base_dir, "account_holders"))
    dates = reduce(DataFrame.union, [tables[t].agg(F.last_day(F.min(d)).alias("lo"), F.last_day(F.max(d)).alias("hi")) for t, (d, _) in DELIVERED.items()])
    names = F.explode(F.array(*map(F.lit, DELIVERED))).alias("table_name")
    span = dates.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).where(F.col("lo").isNotNull()).select("lo", "hi", names)
    expected = span.select("table_name", F.explode(month_ends_between(F.col("lo"), F.col("hi"))).alias("month_end"))
    by_month = Window.partitionBy("table_name").orderBy("month_end")  # a row for each month
    report = expected.join(counts, ["table_name", "month_end"], "left").withColumn("lost_holders", F.lag("_gone").over(by_month))
    filled = report.select("table_name", "month_end", *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS])
    return persist_table(spark, filled.withColumn("missing", F.col("row_count") == 0), "delivery_check")


def totals_as_known(stock: DataFrame) -> DataFrame:
    """Balance totals per snapshot date and product family as known at the end of every month with deliveries.

    Of each position (holder, date, product) the last delivery up to then counts.
    A delivery changes the totals by its difference to the one before, so totals
    at any month end are running sums, and no row is copied for later months.
    """
    position = [*STOCK_KEY, "prod_l2_code"]
    monthly = stock.groupBy(*position, F.last_day("loaded_at").alias("known_on")).agg(
        F.min("loaded_at").alias("first"), F.max(F.struct("loaded_at", "balance")).alias("r")
    )
    order = Window.partitionBy(*position).orderBy("known_on")  # the few months in which a position was delivered
    rows = monthly.select("*", F.lag("r").over(order).alias("p"), F.min("first").over(order).alias("_first"))
    known = lambda r: {
        "positions": F.col(r).isNotNull(), "corrected": F.col(f"{r}.loaded_at") > F.col("_first"), "filled": F.col(f"{r}.balance").isNotNull(),
    }
    changes = {c: F.coalesce(now.cast("long"), F.lit(0)) - F.coalesce(then.cast("long"), F.lit(0)) for (c, now), then in zip(known("r").items(), known("p").values(), strict=True)}
    changes["total"] = F.coalesce("r.balance", F.lit(0)) - F.coalesce("p.balance", F.lit(0))
    part = ["snapshot_date", "prod_l2_code"]
    summed = rows.select(*part, "known_on", *[c.alias(n) for n, c in changes.items()]).groupBy(*part, "known_on").agg(*[F.sum(n).alias(n) for n in changes])
    # from here on at most one row per snapshot date, family and month
    upto = Window.partitionBy(*part).orderBy("known_on")
    running = summed.select(*part, "known_on", F.lead("known_on").over(upto).alias("_next"), *[F.sum(n).over(upto).alias(n) for n in changes])
    months = stock.agg(F.collect_set(F.last_day("loaded_at")).alias("_months"))
    holds = F.filter("_months", lambda m: (m >= F.col("known_on")) & (F.col("_next").isNull() | (m < F.col("_next"))))
    total = F.when(F.col("filled") > 0, F.col("total")).cast("decimal(26,2)")
    filled = with_scalars(running, months).select("snapshot_date", F.explode(holds).alias("known_on"), "prod_l2_code", "positions", "corrected", total.alias("total"))
    return filled.withColumn("change", (F.col("total") - F.lag("total").over(upto)).cast("decimal(26,2)"))


def balance_as_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's balance totals as they were known at every later month end, and what changed since the one before."""
    return persist_table(spark, totals_as_known(table(spark, base_dir, "balance_snapshots")), "balance_as_known")
