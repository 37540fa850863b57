"""Connected components of a graph whose edges are rows of two vertex ids.

Each round applies the "large star, small star" steps: every vertex's neighbours
are attached to the smallest id among them, first upwards, then downwards.  The
graph turns into stars around the smallest vertex of each component in about
log(n) rounds.  Minima are aggregates with map-side combining and the joins can
be split by adaptive execution, so a vertex with many edges is no hot spot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.staging import stage


def local_labels(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vertices of an edge list, and for each the smallest vertex it can reach."""
    nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = flat[: len(a)], flat[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[u], label[v])
        before = label.copy()
        np.minimum.at(label, label[u], low)
        np.minimum.at(label, label[v], low)
        while not np.array_equal(label, label[label]):
            label = label[label]
        if np.array_equal(before, label):
            return nodes, nodes[label]


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's edges, a bounded run at a time, by a star for each of their components."""
    for batch in batches:
        nodes, root = local_labels(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        keep = nodes != root
        yield pa.record_batch({"u": nodes[keep], "v": root[keep]})


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Attach the neighbours of every vertex to the smallest id among vertex and neighbours."""
    low = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = edges.join(low, "u")
    if larger_only:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            low.select("u", F.col("m").alias("v")))
    return moved.where("u != v").distinct()


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex of ``edges`` (two long columns), by smallest reachable id.

    Loops and repeated edges are allowed.  Vertices without an edge to another
    vertex do not appear; an empty edge table gives an empty result.
    """
    a, b = edges.columns[:2]
    pairs = edges.select(F.col(a).cast("long").alias("u"), F.col(b).cast("long").alias("v")).where("u != v")
    current = stage(spark, pairs.mapInArrow(_forest, "u long, v long").distinct(), "components")
    seen = None
    while True:
        mark = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return current.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                current.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        seen = mark
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both, larger_only=True)
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        current = stage(spark, _star(down, larger_only=False), "components")
