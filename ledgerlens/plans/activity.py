"""Jobs that follow holders over time: training panels, daily balances, status periods and digital use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import periods as per
from ledgerlens.operators.scalars import with_scalars
from ledgerlens.operators.snapshots import latest_delivery
from ledgerlens.plans.common import dedupe_movements, panel, persist_table, table
from ledgerlens.plans.reporting import FUNDING_L2, STOCK_KEY

HORIZONS = (1, 3, 6, 12)
SIGHT_DEPOSIT = "100"
DIGITAL = ("online", "mobile")


def _partial_sums(mv: DataFrame, dates: DataFrame) -> DataFrame:
    """Movements added up per holder and part of a month that ends at the next of ``dates`` or at the month's end.

    No part reaches beyond a reference date, so a window up to that date takes whole parts.
    """
    cuts = with_scalars(mv.withColumn("day", F.to_date("booking_ts")), dates.agg(F.collect_set("reference_date").alias("_dates")))
    next_date = F.array_min(F.filter("_dates", lambda d: d >= F.col("day")))
    amount = F.col("amount")
    return cuts.withColumn("day", F.least(next_date, F.last_day("day"))).groupBy("holder_id", "day").agg(
        F.sum(F.when(amount > 0, amount)).alias("in_sum"),
        F.sum(F.when(amount < 0, amount)).alias("out_sum"),
        F.count("*").alias("cnt"),
        F.max((F.col("category") == "SALARY").cast("int")).alias("salary"),
        F.max(F.col("channel").isin(*DIGITAL).cast("int")).alias("digital"),
    )


def horizon_features(labels: DataFrame, mv: DataFrame, stock: DataFrame) -> DataFrame:
    """``labels`` (holder_id, reference_date, more) with movement and balance features of the months before each date.

    Movements are read once: the windows of all lengths are sums over the same
    monthly parts.  Nothing dated after the reference date is used.
    """
    keys = labels.select("holder_id", "reference_date").distinct()
    moved = _partial_sums(mv.where(F.col("amount").isNotNull()), keys.select("reference_date").distinct())
    funding = latest_delivery(
        stock.where(F.col("prod_l2_code").isin(FUNDING_L2)).select(*STOCK_KEY, "balance", "loaded_at"), STOCK_KEY
    ).groupBy("holder_id", F.col("snapshot_date").alias("day")).agg(F.sum("balance").cast("double").alias("funding"))
    parts = moved.unionByName(funding, allowMissingColumns=True)
    since = lambda months: F.add_months(F.trunc("reference_date", "month"), 1 - months)
    rows = keys.join(parts, "holder_id").where((F.col("day") <= F.col("reference_date")) & (F.col("day") >= since(max(HORIZONS))))
    within = lambda months, c: F.when(F.col("day") >= since(months), F.col(c))
    total = lambda months, c, kind: F.coalesce(F.sum(within(months, c)), F.lit(0)).cast(kind).alias(f"{c}_{months}m")
    kinds = {"in_sum": "decimal(26,2)", "out_sum": "decimal(26,2)", "cnt": "long"}
    features = rows.groupBy("holder_id", "reference_date").agg(
        *[total(h, c, kind) for h in HORIZONS for c, kind in kinds.items()],
        *[F.coalesce(F.max(within(3, c)), F.lit(0)).alias(f"{c}_flag_3m") for c in ("salary", "digital")],
        F.avg(within(3, "funding")).alias("funding_avg_3m"),
    )
    zero = [c for c in features.columns if c.endswith("m") and c != "funding_avg_3m"]
    return labels.join(features, ["holder_id", "reference_date"], "left").fillna(0, zero)


def horizon_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training panel from the raw tables: features over 1, 3, 6 and 12 months before each labelled quarter end."""
    labels = panel(spark, base_dir).select("holder_id", "reference_date", "target")
    mv = dedupe_movements(spark, base_dir, ["holder_id", "booking_ts", "amount", "category", "channel"])
    rows = horizon_features(labels, mv, table(spark, base_dir, "balance_snapshots"))
    return persist_table(spark, rows, "horizon_panel", ["reference_date"])


def daily_balance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average daily sight balance and overdrawn days per holder and month, reconciled with the closing stock."""
    stock = table(spark, base_dir, "balance_snapshots").where(F.col("prod_l3_code") == SIGHT_DEPOSIT)
    key = ["holder_id", "snapshot_date"]
    stock = latest_delivery(stock.select(*key, "balance", "loaded_at"), key)
    mv = dedupe_movements(spark, base_dir, ["holder_id", "booking_ts", "amount"])
    report = reconciled_balances(stock, mv.select("holder_id", F.to_date("booking_ts").alias("day"), F.col("amount").alias("change")))
    return persist_table(spark, report, "daily_balance_report", ["month_start"])


def reconciled_balances(stock: DataFrame, changes: DataFrame) -> DataFrame:
    """Month balances that start from each month-end balance in ``stock``, with what the next one leaves unexplained."""
    at_end = stock.where(F.col("balance").isNotNull() & (F.col("snapshot_date") == F.last_day("snapshot_date")))
    newest = stock.agg(F.trunc(F.max("snapshot_date"), "month").alias("_newest"))
    openings = at_end.select("holder_id", F.date_add("snapshot_date", 1).alias("month_start"), F.col("balance").alias("opening"))
    openings = with_scalars(openings, newest).where(F.col("month_start") <= F.col("_newest"))
    closings = at_end.select("holder_id", F.trunc("snapshot_date", "month").alias("month_start"), F.col("balance").alias("_stock"))
    rows = per.month_balances(openings, changes, "holder_id").join(closings, ["holder_id", "month_start"], "left")
    unexplained = (F.col("_stock") - F.col("closing")).cast("decimal(26,2)")
    return rows.withColumn("unexplained", unexplained).drop("_stock")


def activity_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status periods of every holder with the movements booked in each."""
    spans = per.status_periods(table(spark, base_dir, "holder_history"), "holder_id", "reference_date", "status_code")
    mv = dedupe_movements(spark, base_dir, ["holder_id", "booking_ts", "amount"])
    amount = F.col("amount")
    daily = mv.groupBy("holder_id", F.to_date("booking_ts").alias("day")).agg(
        F.count("*").alias("movements"), F.sum(F.when(amount > 0, amount)).alias("amount_in"), F.sum(F.when(amount < 0, amount)).alias("amount_out")
    )
    rows = per.summed_in_periods(spans, daily, "holder_id", "day", ["movements", "amount_in", "amount_out"])
    money = [F.col(c).cast("decimal(26,2)").alias(c) for c in ("amount_in", "amount_out")]
    return persist_table(spark, rows.select("holder_id", "valid_from", "valid_to", "status_code", "movements", *money), "activity_by_status")


def digital_users_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month end and region: holders active in the last 90 days, and users of online and mobile banking in the last 30 and 90."""
    mv = table(spark, base_dir, "movements").select("holder_id", F.to_date("booking_ts").alias("day"), "channel")
    uses = {"active": F.lit(True), **{c: F.col("channel") == c for c in DIGITAL}, "digital": F.col("channel").isin(*DIGITAL)}
    # 90 days before the end of March or April reach into the third month before
    last = per.last_use(mv, "holder_id", "day", uses, months=3)
    regions = table(spark, base_dir, "account_holders").select("holder_id", "branch_code").join(
        table(spark, base_dir, "branch_network").select("branch_code", "region_name"), "branch_code", "left"
    ).select("holder_id", "region_name")
    users = lambda use, days: F.count_if(F.col(use) > F.date_sub("month_end", days)).alias(f"{use}_{days}d")
    report = last.join(regions, "holder_id", "left").groupBy("month_end", "region_name").agg(
        users("active", 90), *[users(use, days) for days in (30, 90) for use in ("digital", *DIGITAL)]
    )
    return persist_table(spark, report.where(F.col("active_90d") > 0), "digital_users_report")
