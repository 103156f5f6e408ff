"""Snapshot reporting jobs over balances, flows, loans, the registry and the branch network."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.arrays import month_difference, pct_change
from ledgerlens.functions.strings import strip_ws
from ledgerlens.operators import snapshots as snap
from ledgerlens.operators.windows import code_category, surrogate_key as add_surrogate_key, top_row_per_key
from ledgerlens.plans.common import persist_table, table
from ledgerlens.session import table_folder
from ledgerlens.sources.tables import newest_version, write_version

STOCK_KEY = ["holder_id", "snapshot_date", "prod_l3_code"]
# product families (level-2 codes) of the catalogue
FUNDING_L2 = ["10", "20", "25"]
LENDING_L2 = ["30", "31", "36", "37", "38"]


def _stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "balance_snapshots")


def _latest_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock rows at the latest snapshot, keeping the last delivery of each row."""
    latest = snap.latest_snapshot(_stock(spark, base_dir), "snapshot_date")
    return snap.latest_delivery(latest, STOCK_KEY)


def latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """All balance rows at the table-wide latest snapshot date, as delivered."""
    return snap.latest_snapshot(_stock(spark, base_dir), "snapshot_date")


def snapshot_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """All balance rows at the latest snapshot date not after 2024-06-15."""
    return snap.snapshot_as_of(_stock(spark, base_dir), "snapshot_date", "2024-06-15")


def snapshot_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the delivered balance rows into the current snapshot table (last delivery wins)."""
    target = table_folder(spark, "balance_current", base_dir)
    return merge_snapshots(spark, target, _stock(spark, base_dir), STOCK_KEY)


def merge_snapshots(spark: SparkSession, target: str, deliveries: DataFrame, key: list[str]) -> DataFrame:
    """Upsert ``deliveries`` into the parquet table at ``target`` by ``key``.

    The merged table is written as a new version, so a stop at any point leaves
    the previous one current and a rerun produces the same table.  Merging is
    idempotent and independent of delivery order because the greatest
    ``loaded_at`` wins.
    """
    newest = newest_version(spark, target)
    merged = newest[1].unionByName(deliveries) if newest else deliveries
    write_version(snap.latest_delivery(merged, key), target, newest[0] + 1 if newest else 0)
    return newest_version(spark, target)[1].select(*deliveries.columns)


def hierarchy_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per holder at the latest snapshot: balance and prior-year balance per product node, plus funding total."""
    rows = _latest_stock(spark, base_dir)
    nodes = [
        ("node_10", F.col("prod_l2_code") == "10"),
        ("node_20", F.col("prod_l2_code") == "20"),
        ("node_25", F.col("prod_l2_code") == "25"),
        ("node_100", F.col("prod_l3_code") == "100"),
        ("node_102", F.col("prod_l3_code") == "102"),
        ("node_260", F.col("prod_l3_code") == "260"),
        ("node_270", F.col("prod_l3_code") == "270"),
        ("funding_total", F.col("prod_l2_code").isin(FUNDING_L2)),
    ]
    exprs = []
    for measure, suffix in (("balance", "cur"), ("balance_prev_year_end", "ly")):
        for name, cond in nodes:
            exprs.append(F.sum(F.when(cond, F.col(measure)).otherwise(F.lit(0))).alias(f"{name}_{suffix}"))
    return rows.groupBy("holder_id").agg(*exprs)


def _report_parts(stock: DataFrame, flows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Funding stock, lending stock and funding flows per holder and snapshot date."""
    l2 = F.col("prod_l2_code")

    def part(col: str, code: str):
        return F.sum(F.when(l2 == code, F.col(col)).otherwise(F.lit(0)))

    key = ["holder_id", "snapshot_date"]
    funding = stock.where(l2.isin(FUNDING_L2)).groupBy(*key).agg(
        F.sum("balance").alias("stock_funding"),
        part("balance", "10").alias("stock_deposits"),
        part("balance", "20").alias("stock_securities"),
        part("balance", "25").alias("stock_managed"),
        F.sum("balance_prev_year_end").alias("stock_funding_ly"),
        part("balance_prev_year_end", "10").alias("stock_deposits_ly"),
        part("balance_prev_year_end", "20").alias("stock_securities_ly"),
        part("balance_prev_year_end", "25").alias("stock_managed_ly"),
    )
    lending = stock.where(l2.isin(LENDING_L2)).groupBy(*key).agg(
        F.sum("balance").alias("stock_lending"),
        F.sum("balance_prev_year_end").alias("stock_lending_ly"),
    )
    flow = flows.where(l2.isin(FUNDING_L2)).groupBy(*key).agg(
        F.sum("ytd_flow").alias("flow_funding"),
        part("ytd_flow", "10").alias("flow_deposits"),
        part("ytd_flow", "20").alias("flow_securities"),
        part("ytd_flow", "25").alias("flow_managed"),
        F.sum(F.when((l2 == "25") & (F.col("booked_flag") == "S"), F.col("ytd_flow")).otherwise(F.lit(0))).alias(
            "flow_managed_booked"
        ),
    )
    return funding, lending, flow


def _joined_report(parts: tuple[DataFrame, DataFrame, DataFrame], key: list[str]) -> DataFrame:
    """One row per ``key`` found in any part; flows date the report where there are any."""
    # all three parts share their key: the full joins share one partitioning
    renamed = [p.withColumnRenamed("snapshot_date", f"_date{k}") for k, p in enumerate(parts)]
    out = renamed[0].join(renamed[1], key, "full").join(renamed[2], key, "full")
    report_date = F.coalesce("_date2", "_date0", "_date1").alias("report_date")
    return out.select(*key, *[c for c in out.columns if c not in key and not c.startswith("_date")], report_date)


def portfolio_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per holder: funding and lending stock and year-to-date funding flows at each input's latest date."""
    flows = snap.latest_snapshot(table(spark, base_dir, "flow_snapshots"), "snapshot_date")
    report = _joined_report(_report_parts(_latest_stock(spark, base_dir), flows), ["holder_id"])
    return persist_table(spark, report, "portfolio_report")


def portfolio_report_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The portfolio report for every month end: each takes the latest stock and flows up to it.

    Stock and flows are added up once per holder and date; month ends without
    own rows reuse the sums of the date before.
    """
    stock, flows = _stock(spark, base_dir), table(spark, base_dir, "flow_snapshots")
    funding, lending, flow = _report_parts(snap.latest_delivery(stock, STOCK_KEY), flows)
    dates = snap.latest_up_to(stock.select("snapshot_date"), flows.select("snapshot_date"), "snapshot_date")

    def at_month_ends(part: DataFrame, used: str) -> DataFrame:
        # a row for each month end
        mapping = F.broadcast(dates.select(F.col("snapshot_date").alias("month_end"), F.col(used).alias("_used")))
        return part.join(mapping, F.col("snapshot_date") == F.col("_used")).drop("_used")

    parts = at_month_ends(funding, "first_used"), at_month_ends(lending, "first_used"), at_month_ends(flow, "second_used")
    return persist_table(spark, _joined_report(parts, ["month_end", "holder_id"]), "portfolio_report_history", ["month_end"])


def product_volume_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volumes per product and customer segment: now, at last year's end, and as averages of this year and last to date."""
    from ledgerlens.operators.scalars import with_scalars

    stock = _stock(spark, base_dir)
    date, year = F.col("snapshot_date"), F.year("snapshot_date")
    newest = stock.agg(F.max("snapshot_date").alias("_l"))
    dates = with_scalars(stock.select("snapshot_date").distinct(), newest)
    last_year = year == F.year("_l") - 1
    to_date = last_year & (F.month("snapshot_date") <= F.month("_l"))
    calendar = dates.agg(
        F.max("_l").alias("_l"), F.max(F.when(last_year, date)).alias("_last_end"),
        F.count_if(year == F.year("_l")).alias("_n"), F.count_if(to_date).alias("_n_last"),
    )
    rows = with_scalars(snap.latest_delivery(stock.select(*STOCK_KEY, "balance", "loaded_at"), STOCK_KEY), calendar)
    rows = rows.where(year >= F.year("_l") - 1)
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("balance"))), F.lit(0))
    # added up per holder first, so that segments are looked up once per holder and product
    held = rows.groupBy("holder_id", "prod_l3_code").agg(
        F.max((date == F.col("_l")).cast("int")).alias("holders"), total(date == F.col("_l")).alias("volume"),
        total(date == F.col("_last_end")).alias("last_end"), total(year == F.year("_l")).alias("this"), total(to_date).alias("last"),
    )
    segments = table(spark, base_dir, "account_holders").select("holder_id", "segment")
    sums = held.join(segments, "holder_id", "left").groupBy("prod_l3_code", "segment").agg(
        *[F.sum(c).alias(c) for c in ("holders", "volume", "last_end", "this", "last")]
    )
    names = table(spark, base_dir, "product_catalog").select("prod_l3_code", "business_area", "family_name")
    out = with_scalars(sums.join(names, "prod_l3_code", "left"), calendar)
    mean = lambda c, n: F.try_divide(F.col(c).cast("double"), F.col(n))
    report = out.select(
        "prod_l3_code", "segment", "business_area", "family_name", "holders", F.col("volume").cast("decimal(26,2)").alias("volume"),
        F.when(F.col("_last_end").isNotNull(), F.col("last_end")).cast("decimal(26,2)").alias("volume_last_year_end"),
        mean("this", "_n").alias("volume_avg_ytd"), mean("last", "_n_last").alias("volume_avg_last_ytd"),
    )
    return persist_table(spark, report, "product_volume_report")


def loan_balance_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outstanding amount of each loan at the latest snapshot joined to its contract on holder and contract."""
    stock = _latest_stock(spark, base_dir).where(F.col("contract_id").isNotNull() & (F.col("balance") < 0))
    owed = stock.groupBy("holder_id", "contract_id").agg(
        (-F.sum("balance")).alias("outstanding"), F.max("snapshot_date").alias("snapshot_date")
    )
    loans = table(spark, base_dir, "loan_contracts")
    j = owed.join(loans, ["holder_id", "contract_id"])
    return j.select(
        "holder_id", "contract_id", "prod_l3_code", "principal", "annual_rate_pct", "maturity_date",
        "outstanding", "snapshot_date",
    )


def classify_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest balances classified as funding, lending or other, with the measure that applies."""
    rows = latest_snapshot(spark, base_dir)
    return classify_balances(rows)


def classify_balances(rows: DataFrame) -> DataFrame:
    category = code_category(F.col("prod_l2_code"), [("funding", FUNDING_L2), ("lending", LENDING_L2)], "other")
    measure = (
        F.when(category == "funding", F.col("balance"))
        .when(category == "lending", -F.col("balance"))
        .otherwise(F.lit(None).cast("decimal(16,2)"))
    )
    return rows.select("holder_id", "prod_l3_code", category.alias("category"), measure.alias("measure"))


def union_labelled_branches(spark: SparkSession, base_dir: str) -> DataFrame:
    """A total view and a lending-only view of the classified balances, stacked and labelled."""
    rows = classify_balances(latest_snapshot(spark, base_dir))
    total = rows.withColumn("view", F.lit("total"))
    lending = rows.where(F.col("category") == "lending").withColumn("view", F.lit("lending"))
    return total.unionByName(lending)


def distinct_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct product code pairs in the stock with their family name."""
    pairs = _stock(spark, base_dir).select("prod_l2_code", "prod_l3_code").distinct()
    names = table(spark, base_dir, "product_catalog").select(
        "prod_l3_code", F.col("family_name").alias("prod_l3_code_detailed")
    )
    return pairs.join(names, "prod_l3_code", "left").select("prod_l2_code", "prod_l3_code", "prod_l3_code_detailed")


def balance_series_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per holder, the month-by-month percentage change of the sight-deposit balance."""
    rows = _stock(spark, base_dir).where(F.col("prod_l3_code") == "100")
    rows = snap.latest_delivery(rows.select("holder_id", "snapshot_date", "balance", "loaded_at"),
                                ["holder_id", "snapshot_date"])
    # a holder has at most one row per month end: the list is bounded by the span
    series = rows.groupBy("holder_id").agg(
        F.sort_array(F.collect_list(F.struct("snapshot_date", F.col("balance").cast("double").alias("b")))).alias("s")
    )
    balances = F.transform("s", lambda x: x["b"])
    return series.select(
        "holder_id", F.size("s").cast("int").alias("n_months"), balances.alias("balances"),
        pct_change(balances).alias("changes"),
    )


def months_to_maturity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar months between a loan's start and maturity, ignoring the day."""
    loans = table(spark, base_dir, "loan_contracts")
    return loans.select("contract_id", month_difference(F.col("start_date"), F.col("maturity_date")).alias("months"))


def padded_key_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan contracts matched to the registry on the 14-digit zero-padded registry number."""
    loans = table(spark, base_dir, "loan_contracts").select(
        "contract_id", F.col("holder_id").alias("loan_holder_id"),
        F.lpad(strip_ws(F.col("holder_code")), 14, "0").alias("_key"),
    )
    reg = table(spark, base_dir, "account_holders").select(
        F.col("holder_id").alias("registry_holder_id"), "holder_code", "full_name", "segment"
    )
    j = loans.join(reg, loans["_key"] == reg["holder_code"])
    return j.select("contract_id", "loan_holder_id", "registry_holder_id", "holder_code", "full_name", "segment")


def holders_without_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry holders with no movement at all."""
    reg = table(spark, base_dir, "account_holders").select("holder_id", "status_code", "open_date", "close_date")
    active = table(spark, base_dir, "movements").select("holder_id").distinct()
    return reg.join(active, "holder_id", "left_anti")


def branch_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every holder with its branch, district, area and region (NULL when the branch is unknown)."""
    reg = table(spark, base_dir, "account_holders").select("holder_id", "branch_code")
    br = table(spark, base_dir, "branch_network").select(
        "branch_code", "branch_name", "district_code", "area_code", "region_name"
    )
    return reg.join(br, "branch_code", "left").select(
        "holder_id", "branch_code", "branch_name", "district_code", "area_code", "region_name"
    )


def kpi_by_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holder counts per region, area, district and segment: all, active and newly opened."""
    reg = table(spark, base_dir, "account_holders").select("branch_code", "segment", "status_code", "open_date")
    br = table(spark, base_dir, "branch_network").select("branch_code", "region_name", "area_code", "district_code")
    j = reg.join(br, "branch_code", "left")
    new = F.col("open_date").between(F.lit("2023-01-01").cast("date"), F.lit("2024-12-31").cast("date"))
    return j.groupBy("region_name", "area_code", "district_code", "segment").agg(
        F.count(F.lit(1)).cast("long").alias("holders"),
        F.count_if(F.col("status_code") == "1").cast("long").alias("active_holders"),
        F.count_if(new).cast("long").alias("new_holders"),
    )


def monthly_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per holder and month in which the holder is a customer within 2023-2024."""
    reg = table(spark, base_dir, "account_holders").where(F.col("open_date").isNotNull())
    start = F.greatest(F.col("open_date"), F.lit("2023-01-01").cast("date"))
    horizon = F.lit("2025-01-01").cast("date")
    end = F.when(F.col("close_date").isNull(), horizon).otherwise(F.least(F.trunc("close_date", "month"), horizon))
    return snap.month_spine(reg, "holder_id", start, end)


def history_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly registry history with missing month ends rebuilt from the next available one."""
    hist = table(spark, base_dir, "holder_history")
    full = snap.backfill_snapshots(
        hist, "holder_id", "reference_date", "status_code", "open_date", "last_deal_close_date"
    )
    return persist_table(spark, full, "holder_history_complete")


def latest_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last registry history row of each holder."""
    hist = table(spark, base_dir, "holder_history")
    return top_row_per_key(hist, ["holder_id"], ["reference_date"])


def surrogate_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive surrogate key 1..n over registry holders in holder id order."""
    reg = table(spark, base_dir, "account_holders").select("holder_id")
    return add_surrogate_key(reg, "holder_id", "sk")


def numeric_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of every numeric non-key column of the loan book, as avg_{column}."""
    from ledgerlens.operators.aggregate import numeric_columns

    loans = table(spark, base_dir, "loan_contracts")
    cols = numeric_columns(loans, ["contract_id", "holder_id"])
    return loans.agg(*[F.avg(F.col(c).cast("double")).alias(f"avg_{c}") for c in cols])


BANDS = [  # closed amount bands on abs(amount): (band id, low, high)
    (1, Decimal("0"), Decimal("9.99")),
    (2, Decimal("10"), Decimal("99.99")),
    (3, Decimal("100"), Decimal("999.99")),
    (4, Decimal("1000"), Decimal("9999.99")),
    (5, Decimal("10000"), Decimal("999999999999.99")),
]


def range_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movement with the closed amount band that contains its absolute amount."""
    from ledgerlens.operators.windows import interval_label

    mv = table(spark, base_dir, "movements").select("movement_id", "amount")
    band = interval_label(F.abs(F.col("amount")), BANDS).cast("int")
    return mv.select("movement_id", "amount", band.alias("band_id"))
