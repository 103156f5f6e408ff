"""Per-holder movement statistics kept up to date while movements arrive as a stream.

* repeats: ``dropDuplicates(["movement_id"])`` keeps every seen id in the
  state store, so a repeat arriving in a later batch is still dropped;
* late rows: there is no watermark, so no row is ever discarded for being
  late; the cell aggregates are algebraic and absorb rows in any order;
* restarts: progress and state live in the checkpoint folder; the sink is an
  idempotent per-batch upsert, so a replayed batch writes the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.aggregate import category_cells, cell_aggregates, finish_cell_stats
from ledgerlens.sources.tables import newest_version, write_version

CELL_KEY = ["holder_id", "category", "sign"]


def movement_cell_stream(movements: DataFrame) -> DataFrame:
    """Streaming cell aggregates, and the (holder, category) pairs seen, NULL amounts included."""
    rows = movements.dropDuplicates(["movement_id"])
    cells = category_cells(rows, "holder_id", "category", "amount")
    stats = cell_aggregates(cells, "holder_id")
    # every (holder, category) seen, NULL amounts included: the grid of the final table
    seen = rows.groupBy("holder_id", "category").agg(F.count(F.lit(1)).alias("_rows"))
    return stats, seen


def _upsert(target: str, name: str, key: list[str]):
    """A foreachBatch sink: merge the batch's updated rows into the table by key (the latest batch wins)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(target, name)
        newest = newest_version(batch.sparkSession, path)
        if newest and newest[0] >= batch_id:
            return  # this batch was merged before the stop
        updates = batch.withColumn("_batch", F.lit(batch_id))
        merged = newest[1].unionByName(updates) if newest else updates
        packed = F.struct(F.col("_batch"), *[F.col(c) for c in merged.columns if c not in key and c != "_batch"])
        latest = merged.groupBy(*key).agg(F.max(packed).alias("_r"))
        write_version(latest.select(*key, "_r.*"), path, batch_id)

    return write


def run_movement_stream(
    spark: SparkSession, source_dir: str, schema, target: str, checkpoint: str, pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> None:
    """Process every available movement file under ``source_dir`` (matching ``pattern``) and stop.

    ``source_dir`` may be a path pattern; a table that is one file needs one.

    Rerunning with the same checkpoint resumes from the saved progress.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)
    stats, seen = movement_cell_stream(stream)
    q1 = (stats.writeStream.outputMode("update").foreachBatch(_upsert(target, "cells", CELL_KEY))
          .option("checkpointLocation", os.path.join(checkpoint, "cells")).trigger(availableNow=True).start())
    q2 = (seen.writeStream.outputMode("update").foreachBatch(_upsert(target, "holders", ["holder_id", "category"]))
          .option("checkpointLocation", os.path.join(checkpoint, "holders")).trigger(availableNow=True).start())
    q1.awaitTermination()
    q2.awaitTermination()


def current_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    return newest_version(spark, os.path.join(target, name))[1].drop("_batch")


def movement_features_from_stream(spark: SparkSession, target: str) -> DataFrame:
    """The feature table from the streamed state: rounded statistics on the full cell grid."""
    cells = current_table(spark, target, "cells")
    holders = current_table(spark, target, "holders")
    cats = sorted(r[0] for r in holders.select("category").distinct().collect() if r[0] is not None)
    return finish_cell_stats(cells, holders, "holder_id", cats)
