"""Connected components of very large link tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def _to_smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of one task by links from each node to the smallest one that they connect it to."""
    parts = [part for part in batches if part.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    coded = pa.concat_arrays([*table["a"].chunks, *table["b"].chunks]).dictionary_encode()
    order = pa.compute.array_sort_indices(coded.dictionary)
    place = np.empty(len(order), np.int64)
    place[order.to_numpy()] = np.arange(len(order))
    x, y = place[coded.indices.to_numpy()].reshape(2, -1)
    low = np.arange(len(order))
    while (low[x] != low[y]).any():
        np.minimum.at(low, np.maximum(low[x], low[y]), np.minimum(low[x], low[y]))
        while (low[low] != low).any():
            low = low[low]
    nodes, linked = coded.dictionary.take(order), np.flatnonzero(low != np.arange(len(low)))
    yield pa.RecordBatch.from_arrays([nodes.take(pa.array(linked)), nodes.take(pa.array(low[linked]))], ["a", "b"])


def shortened(links: DataFrame, *together: str) -> DataFrame:
    """Links (a, b) that connect the same nodes as ``links``, no more of them, with shorter ways.

    Links with equal values in the columns ``together`` meet in one task, where
    each node is linked to the smallest one within reach; a is the larger node.
    """
    pairs = links.repartition(*together).select("a", "b")
    return pairs.mapInArrow(_to_smallest, pairs.schema)


def components(links: DataFrame, *together: str) -> DataFrame:
    """For each linked node its component's smallest node, from links (a, b) between nodes of one type.

    Alternates two steps until each node is linked to its smallest one alone:
    every link to a node that is itself linked to smaller ones goes on to the
    smallest of them, then the links of each larger node meet and are shortened.
    The number of rounds grows with the logarithm of the longest chain; it is
    lower when links close to each other have equal values in the columns
    ``together``.  Each round is a written table, so a lost executor costs one
    round at most.  Returns (node, component) without the smallest nodes
    themselves; no links, no rows.
    """
    pairs = materialize(shortened(links, *(together or ("a",))))
    while _goes_on(pairs):
        low = pairs.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("low"))
        pairs = materialize(shortened(pairs.join(low, "b", "left").select("a", F.coalesce("low", "b").alias("b")), "a"))
    return pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))


def _goes_on(pairs: DataFrame) -> bool:
    """Whether any node is linked to two smaller ones, or to a smaller and a larger one."""
    ends = pairs.select(F.col("a").alias("node"), F.col("b").alias("low"), F.lit(False).alias("above"))
    ends = ends.union(pairs.select("b", F.lit(None), F.lit(True)))
    low, most = F.min("low"), F.max("low")
    nodes = ends.groupBy("node").agg((low.isNotNull() & ((low != most) | F.max("above"))).alias("open"))
    return bool(nodes.agg(F.max("open")).first()[0])
