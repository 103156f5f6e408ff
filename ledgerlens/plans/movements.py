"""Jobs over account movements: ingest, per-holder features, running balances and shares.

The clearing holder owns a large share of all movements, so per-holder
results use partial aggregates (combined map-side) or two-level prefix sums,
never a window that sorts one holder's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.aggregate import signed_category_stats
from ledgerlens.operators.windows import cumulative_share as add_cumulative_share
from ledgerlens.operators.windows import duplicate_count as add_duplicate_count
from ledgerlens.operators.windows import running_sum
from ledgerlens.plans.common import dedupe_movements, persist_table, table
from ledgerlens.session import table_folder
from ledgerlens.sources.tables import newest_version, write_version


def movement_categories(mv: DataFrame) -> list[str]:
    """The distinct movement categories: a small code list, collected once."""
    return sorted(r[0] for r in mv.select("category").distinct().collect() if r[0] is not None)


def movement_feature_table(mv: DataFrame, categories: list[str]) -> DataFrame:
    """Per holder, category (plus 'all') and sign: rounded sum, count, mean, abs deviation, damped CV, max, min."""
    return signed_category_stats(mv, "holder_id", "category", "amount", categories)


def movement_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-holder movement statistics by category and sign, written as a feature table."""
    mv = dedupe_movements(spark, base_dir, ["holder_id", "category", "amount"])
    feats = movement_feature_table(mv, movement_categories(mv))
    return persist_table(spark, feats, "movement_features")


def agg_conditional(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per holder: mean card spending counting other movements as zero, salary count and sum."""
    mv = dedupe_movements(spark, base_dir, ["holder_id", "category", "amount"])
    amount = F.col("amount").cast("double")
    pos = F.when(F.col("category") == "POS_PAYMENT", amount).otherwise(F.lit(0.0))
    salary = F.when(F.col("category") == "SALARY", amount)
    return mv.groupBy("holder_id").agg(
        F.avg(pos).alias("pos_avg"),
        F.count(salary).cast("long").alias("salary_count"),
        F.sum(salary).alias("salary_sum"),
    )


def paired_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per holder, average movement size per spending type as amount column over count column."""
    mv = dedupe_movements(spark, base_dir, ["holder_id", "category", "amount"])
    stems = [("pos", "POS_PAYMENT"), ("atm", "ATM_WITHDRAWAL"), ("trf", "TRANSFER_OUT")]
    amount = F.abs(F.col("amount").cast("double"))
    exprs = []
    for stem, cat in stems:
        hit = F.when(F.col("category") == cat, amount)
        exprs += [F.coalesce(F.sum(hit), F.lit(0.0)).alias(f"{stem}_A"), F.count(hit).cast("long").alias(f"{stem}_N")]
    wide = mv.groupBy("holder_id").agg(*exprs)
    return add_ratios(wide, [s for s, _ in stems])


def add_ratios(df: DataFrame, stems: list[str], num: str = "_A", den: str = "_N", out: str = "_AVG") -> DataFrame:
    """For each stem with both columns, ``{stem}_AVG = {stem}_A / {stem}_N`` (NULL when the count is 0)."""
    cols = []
    for c in df.columns:
        cols.append(F.col(c))
        for s in stems:
            if c == f"{s}{den}":
                cols.append(F.try_divide(F.col(f"{s}{num}"), F.col(c).cast("double")).alias(f"{s}{out}"))
    return df.select(*cols)


def running_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per holder, cumulative amount in booking order; tied timestamps share one value."""
    mv = dedupe_movements(spark, base_dir, ["holder_id", "booking_ts", "amount"])
    out = running_sum(mv, ["holder_id"], "booking_ts", "amount", "running_amount")
    return out.select(
        "movement_id", "holder_id", "booking_ts", "amount", F.col("running_amount").cast("decimal(24,2)")
    )


def cumulative_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per holder, total outgoing amount and the running share reached at each outgoing movement."""
    mv = dedupe_movements(spark, base_dir, ["holder_id", "booking_ts", "amount"]).where(F.col("amount") < 0)
    mv = mv.withColumn("_v", -F.col("amount"))
    out = add_cumulative_share(mv, ["holder_id"], "booking_ts", "_v")
    return out.select(
        "movement_id", "holder_id", "booking_ts",
        F.col("total").cast("double").alias("total_out"),
        F.col("cum").cast("double").alias("cum_out"),
        (F.col("cum").cast("double") / F.col("total").cast("double")).alias("cum_share"),
    )


def duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movement row with the number of rows sharing its movement id."""
    mv = table(spark, base_dir, "movements").select("movement_id", "holder_id", "loaded_at")
    return add_duplicate_count(mv, "movement_id", "copies")


def filter_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movements of a target population: card or direct-debit spending of 100 or more, or EUR rows without channel."""
    mv = table(spark, base_dir, "movements")
    spend = F.col("category").isin("POS_PAYMENT", "DIRECT_DEBIT") & (F.col("amount") <= -100)
    no_channel = F.col("channel").isNull() & (F.col("currency") == "EUR")
    # a NULL part is not true, so NULL OR x keeps exactly the rows where x holds;
    # written without coalesce the whole predicate reaches the parquet scan
    return mv.where(spend | no_channel)


def validate_movements(mv: DataFrame, holders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deduplicated movements into (valid, quarantined-with-reason)."""
    # each holder is looked up once, so only the few unknown ones meet the movements again
    unknown = mv.select("holder_id").distinct().join(holders, "holder_id", "left_anti")
    unknown = unknown.select(F.col("holder_id").alias("_unknown"))
    tagged = mv.join(unknown, mv["holder_id"] == unknown["_unknown"], "left")
    reason = (
        F.when(F.col("amount").isNull(), F.lit("missing_amount"))
        .when(F.col("_unknown").isNotNull() | F.col("holder_id").isNull(), F.lit("unknown_holder"))
    )
    tagged = tagged.withColumn("reason", reason).drop("_unknown")
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return valid, bad


def clean_movements(valid: DataFrame) -> DataFrame:
    return valid.withColumn("currency", F.upper(F.regexp_replace("currency", r"^\s+|\s+$", ""))).withColumn(
        "booking_month", F.trunc(F.col("booking_ts").cast("date"), "month")
    )


def movement_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean movement table partitioned by booking month; repeats dropped, invalid rows quarantined."""
    mv = dedupe_movements(spark, base_dir)
    valid, bad = validate_movements(mv, table(spark, base_dir, "account_holders"))
    return write_ingest(spark, clean_movements(valid), bad, table_folder(spark, "movement_ingest", base_dir))


def write_ingest(spark: SparkSession, valid: DataFrame, bad: DataFrame, root: str) -> DataFrame:
    """Write the clean table by booking month, and the quarantine, as new versions; return the clean table.

    A stop leaves the versions before it current, and a rerun replaces them, so each movement is there once.
    """
    clean = f"{root}/movements"
    newest = newest_version(spark, clean, valid.schema)
    number = newest[0] + 1 if newest else 0
    write_version(bad, f"{root}/quarantine", number)
    write_version(valid, clean, number, ["booking_month"])
    return newest_version(spark, clean, valid.schema)[1].select(*valid.columns)


def movement_features_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-holder movement statistics maintained by a restartable stream over the movement table.

    Progress and the feature table are kept: a later run reads only files that have arrived since.
    """
    import os

    from ledgerlens.streaming.movement_stream import movement_features_from_stream, run_movement_stream

    root = table_folder(spark, "movement_stream", base_dir)
    schema = spark.read.parquet(os.path.join(base_dir, "movements.parquet")).schema
    # a pattern that only this table matches: streams read a folder by its path, but a single file only by a pattern
    source = os.path.join(base_dir, "movements.parque[t]")
    run_movement_stream(spark, source, schema, os.path.join(root, "table"), os.path.join(root, "checkpoint"))
    return movement_features_from_stream(spark, os.path.join(root, "table"))


def movement_monthly_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per holder and booking month: movement statistics by category and sign, the monthly panel input.

    The (holder, month) pair is one grouping key, so the clearing holder's
    months are separate groups and every group is still combined map-side.
    """
    mv = dedupe_movements(spark, base_dir, ["holder_id", "booking_ts", "category", "amount"])
    mv = mv.withColumn("_k", F.struct("holder_id", F.trunc(F.col("booking_ts").cast("date"), "month").alias("booking_month")))
    feats = signed_category_stats(mv, "_k", "category", "amount", movement_categories(mv))
    out = feats.select("_k.holder_id", "_k.booking_month", *[c for c in feats.columns if c != "_k"])
    return persist_table(spark, out, "movement_monthly_features")
