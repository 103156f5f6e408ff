"""Jobs that keep a table from run to run: running them again, or with more input, counts each row once."""

import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerlens.plans.movements import movement_features_stream, movement_ingest
from ledgerlens.plans.reporting import snapshot_upsert
from ledgerlens.session import table_folder
from tests.compare import normalise


@pytest.mark.parametrize("job", [movement_ingest, movement_features_stream, snapshot_upsert])
def test_a_second_run_changes_nothing(spark, sf0001, job):
    first = normalise(map(tuple, job(spark, sf0001).collect()))
    assert first and normalise(map(tuple, job(spark, sf0001).collect())) == first


def test_the_stream_goes_on_with_files_that_arrive_later(spark, tmp_path):
    folder = f"{tmp_path}/movements.parquet"
    os.makedirs(folder)
    # made-up movements; the second file repeats the first one's
    rows = [(1, 10, "FEE", Decimal("-2.50")), (2, 10, "FEE", Decimal("-1.00"))]
    schema = pa.schema([("movement_id", pa.int64()), ("holder_id", pa.int64()), ("category", pa.string()), ("amount", pa.decimal128(14, 2))])
    total = lambda: {r["count"] for r in movement_features_stream(spark, str(tmp_path)).where("category = 'FEE' AND sign = 'out'").collect()}
    for n in (1, 2):
        pq.write_table(pa.table([list(c) for c in zip(*rows[:n], strict=True)], schema=schema), f"{folder}/part-{n}.parquet")
        assert total() == {n}


def test_an_ingest_that_stopped_is_replaced(spark, sf0001):
    before = movement_ingest(spark, sf0001).count()
    # what a stopped writer leaves: a newer version without its success file
    os.makedirs(f"{table_folder(spark, 'movement_ingest', sf0001)}/movements/version-000000000099-stopped/_temporary")
    again = movement_ingest(spark, sf0001)
    assert again.count() == again.select("movement_id").distinct().count() == before
