"""Snapshot history and movement checks on small invented tables."""

from datetime import date

from ledgerlens.operators.snapshots import backfill_snapshots
from ledgerlens.plans.movements import validate_movements


def test_missing_month_is_built_from_a_snapshot_within_a_month(spark):
    opened = date(2020, 1, 1)
    rows = [(1, date(2023, 1, 31), "1", opened, None), (2, date(2023, 3, 15), "1", opened, None), (3, date(2023, 3, 31), "1", opened, None)]
    history = spark.createDataFrame(rows, "id long, day date, status string, opened date, closed date")
    built = backfill_snapshots(history, "id", "day", "status", "opened", "closed")
    assert {(r["id"], r["day"]) for r in built.collect()} == {(r[0], r[1]) for r in rows} | {(2, date(2023, 2, 28))}


def test_movements_of_unknown_holders_are_set_apart(spark):
    moves = spark.createDataFrame([(1, 10, 5), (2, 10, None), (3, 99, 5), (4, None, 5)], "movement_id long, holder_id long, amount int")
    valid, bad = validate_movements(moves, spark.createDataFrame([(10,), (10,), (None,)], "holder_id long"))
    assert [r["movement_id"] for r in valid.collect()] == [1]
    assert {r["movement_id"]: r["reason"] for r in bad.collect()} == {2: "missing_amount", 3: "unknown_holder", 4: "unknown_holder"}
