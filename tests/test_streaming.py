"""The movement stream equals the batch features, with repeats across batches and a restart."""

import os
import tempfile
from decimal import Decimal

from ledgerlens.plans.movements import movement_feature_table, movement_features_stream
from ledgerlens.plans.reporting import merge_snapshots
from ledgerlens.streaming.movement_stream import movement_features_from_stream, run_movement_stream

SCHEMA = "movement_id bigint, holder_id bigint, category string, amount decimal(14,2)"


def _write(spark, rows, folder, name):
    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("movement_id", pa.int64()), ("holder_id", pa.int64()), ("category", pa.string()),
                        ("amount", pa.decimal128(14, 2))])
    cols = list(zip(*rows))
    pq.write_table(pa.table([list(c) for c in cols], schema=schema), os.path.join(folder, f"{name}.parquet"))


def test_stream_restart_counts_each_movement_once(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(root, "in")
    # invented movements; id 3 is delivered again in a later file, id 6 has no amount
    first = [(1, 10, "FEE", Decimal("-2.50")), (2, 10, "SALARY", Decimal("1500.00")), (3, 11, "FEE", Decimal("-1.00"))]
    second = [(3, 11, "FEE", Decimal("-1.00")), (4, 11, "POS_PAYMENT", Decimal("-20.00")), (6, 12, "FEE", None)]
    third = [(5, 10, "FEE", Decimal("-2.50")), (1, 10, "FEE", Decimal("-2.50"))]
    _write(spark, first, src, "a")
    _write(spark, second, src, "b")
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "ckpt")
    schema = spark.createDataFrame([], SCHEMA).schema
    run_movement_stream(spark, src, schema, table, ckpt, pattern="*.parquet", files_per_batch=1)
    # a later file arrives after a stop; the restart resumes from the checkpoint
    _write(spark, third, src, "c")
    run_movement_stream(spark, src, schema, table, ckpt, pattern="*.parquet", files_per_batch=1)
    streamed = movement_features_from_stream(spark, table)

    batch_rows = spark.createDataFrame(first + second + third, SCHEMA).dropDuplicates(["movement_id"])
    cats = sorted(r[0] for r in batch_rows.select("category").distinct().collect())
    batch = movement_feature_table(batch_rows, cats)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_stream_reads_a_table_of_several_files(spark, tmp_path):
    # invented movements, delivered as a folder of two files
    _write(spark, [(1, 10, "FEE", Decimal("-2.50"))], f"{tmp_path}/movements.parquet", "part-0")
    _write(spark, [(2, 11, "FEE", Decimal("-1.00"))], f"{tmp_path}/movements.parquet", "part-1")
    assert {r["holder_id"] for r in movement_features_stream(spark, str(tmp_path)).collect()} == {10, 11}


def test_merge_after_a_write_cut_short(spark, tmp_path):
    # invented balances: the second delivery corrects holder 1 and adds holder 3
    schema, target = "holder_id long, balance int, loaded_at int", f"{tmp_path}/table"
    first = spark.createDataFrame([(1, 10, 1), (2, 20, 1)], schema)
    second = spark.createDataFrame([(1, 11, 2), (3, 30, 2)], schema)
    merge_snapshots(spark, target, first, ["holder_id"])
    # what a stopped writer leaves: a newer version without its success file
    os.makedirs(f"{target}/version-000000000001-stopped/_temporary")
    expected = [(1, 11, 2), (2, 20, 1), (3, 30, 2)]
    assert sorted(map(tuple, merge_snapshots(spark, target, second, ["holder_id"]).collect())) == expected
    assert sorted(map(tuple, merge_snapshots(spark, target, second, ["holder_id"]).collect())) == expected
