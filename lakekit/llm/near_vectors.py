"""Near-duplicate embeddings: one small-world graph per shard, and every vector queries every shard.

A query's beam is widened while all that it holds is similar enough to link, since more
may lie beyond.  In each shard a part of the queries is also compared with all of its
vectors.  If the graph found too few links of any of them, all beams are widened and the
queries run again; after the widest beam they are compared with all vectors of the
shard.  Links are confirmed by their cosine in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.components import components, local_labels
from lakekit.llm.small_world import SmallWorld
from lakekit.llm.staging import stage
from lakekit.session import read_table

THRESHOLD = 0.9
MIN_SHARDS = 12
SHARD_ROWS = 50_000
#: Vectors that query one shard in one task.
QUERY_ROWS = 20_000
BEAM = 24
#: Beyond this beam, comparing with the whole shard costs less than searching it.
WIDEST_BEAM = 8 * BEAM
#: One query of so many is audited against all vectors of the shard.
AUDIT_EVERY = 16
#: Share of its links to other vectors that each audited query must find.
MIN_RECALL = 0.98


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A table's vectors in double precision and as unit vectors in single precision."""
    column = table["vector"].combine_chunks()
    exact = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    exact /= np.abs(exact).max(1, keepdims=True)  # keeps the squares in range
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    return exact, exact.astype(np.float32)


def _build(table: pa.Table) -> pa.Table:
    """The graph of one shard; its nodes are numbered in the order of their ids."""
    graph = SmallWorld(_matrix(table.sort_by("id"))[1]).dumps()
    return pa.table({"dim": table["dim"].slice(0, 1), "shard": table["shard"].slice(0, 1),
                     "graph": pa.array([graph], pa.binary())})


def _searched(graph: SmallWorld, single: np.ndarray, size: int, low: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """``(query, node)`` for the pairs that the graph finds with a cosine of about ``low`` or more."""
    rows, nodes = [], []
    for at in range(0, len(single), 256):
        todo, width = np.arange(at, min(at + 256, len(single))), beam
        while len(todo):
            width = min(width, size)
            ids, sims = graph.search(single[todo], width)
            full = (sims.min(1) >= low) & (width < size)  # more may lie beyond
            row, col = np.nonzero((sims >= low) & ~full[:, None])
            rows.append(todo[row])
            nodes.append(ids[row, col])
            todo, width = todo[full], 4 * width
    return np.concatenate(rows), np.concatenate(nodes)


def _compared(exact: np.ndarray, queries: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """``(query, node)`` for all pairs with a cosine of at least ``threshold``, by comparing blocks of queries."""
    found = [np.nonzero(queries[at:at + 256] @ exact.T >= threshold) for at in range(0, len(queries), 256)]
    return np.concatenate([row + 256 * i for i, (row, _) in enumerate(found)]), np.concatenate([node for _, node in found])


def find_links(graph: SmallWorld, exact: np.ndarray, queries: np.ndarray, own: np.ndarray, threshold: float,
               beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """``(query, node)`` for the pairs found with a cosine of at least ``threshold``.

    ``own`` holds each query's own node, or -1 if it lies in another shard; a query does
    not link with itself.
    """
    def others(row: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        other = own[row] != node
        return row[other], node[other]

    single, low = queries.astype(np.float32), threshold - 1e-4
    audit = np.arange(0, len(queries), AUDIT_EVERY)
    row, node = _compared(exact, queries[audit], threshold)
    asked, _ = others(audit[row], node)
    truth = np.bincount(asked, minlength=len(queries))[audit]
    while True:
        row, node = _searched(graph, single, len(exact), low, beam)
        sure = np.concatenate([np.einsum("nd,nd->n", queries[row[i:i + 100_000]], exact[node[i:i + 100_000]]) >= threshold
                               for i in range(0, len(row), 100_000)] or [np.empty(0, bool)])
        row, node = others(row[sure], node[sure])
        if (np.bincount(row, minlength=len(queries))[audit] >= MIN_RECALL * truth).all():
            return row, node
        if beam >= min(WIDEST_BEAM, len(exact)):
            return others(*_compared(exact, queries, threshold))
        beam = 2 * beam


def _query(threshold: float):
    """One shard and some of the queries: link counts, and stars that connect what is linked."""
    def run(shard: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(shard) or not len(queries):
            return pa.table({"u": pa.array([], pa.int64()), "v": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        blob = next(x for x in shard["graph"].to_pylist() if x is not None)
        shard = shard.filter(shard["graph"].is_null()).sort_by("id")
        exact, single = _matrix(shard)
        ids, asks, copies = shard["id"].to_numpy(), queries["id"].to_numpy(), shard["copies"].to_numpy()
        near = np.minimum(np.searchsorted(ids, asks), len(ids) - 1)
        own = np.where(ids[near] == asks, near, -1)
        row, node = find_links(SmallWorld.loads(blob, single), exact, _matrix(queries)[0], own, threshold)
        links = np.bincount(row, weights=copies[node], minlength=len(asks)).astype(np.int64)
        linked = np.flatnonzero(links)
        vertices, roots = local_labels(asks[row], ids[node]) if len(row) else (np.empty(0, np.int64),) * 2
        return pa.table({"u": np.concatenate([asks[linked], vertices]), "v": np.concatenate([asks[linked], roots]),
                         "links": np.concatenate([links[linked], np.zeros(len(vertices), np.int64)])})
    return run


def near_vectors(spark: SparkSession, vectors: DataFrame, threshold: float = THRESHOLD, id_col: str = "vec_id",
                 vector_col: str = "embedding", min_shards: int = MIN_SHARDS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``: each vector's links and its group of near duplicates.

    Two vectors link if their cosine is at least ``threshold``.  ``component_id`` is the
    smallest id that links reach, and the vector with that id is kept.  Vectors that are
    null, empty or zero, or hold null or non-finite components, link with nothing, nor do
    vectors of different lengths.  Equal vectors are searched once.  Ids are expected to
    be unique.  Other columns are ignored; an empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(sound & F.exists("vector", lambda x: x != 0))
    distinct = stage(spark, usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    count = distinct.count()
    shards, turns = max(min_shards, -(-count // shard_rows)), max(1, -(-count // QUERY_ROWS))
    placed = distinct.select(F.size("vector").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"),
                             "id", "copies", "vector")
    graphs = stage(spark, placed.groupBy("dim", "shard").applyInArrow(_build, "dim int, shard int, graph binary"), "graphs")
    whole = placed.withColumn("graph", F.lit(None).cast("binary")).unionByName(graphs, allowMissingColumns=True)
    every_turn = whole.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
    asking = placed.drop("shard", "copies").withColumn("turn", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(turns)).cast("int"))
    every_shard = asking.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    key = ["dim", "shard", "turn"]
    found = stage(spark, every_turn.groupBy(key).cogroup(every_shard.groupBy(key)).applyInArrow(
        _query(threshold), "u long, v long, links long"), "vector-links")
    links = found.where("links > 0").groupBy(F.col("u").alias("id")).agg(F.sum("links").alias("links"))
    groups = components(spark, found.where("links = 0").select("u", "v"))
    summary = distinct.join(links, "id", "left").join(groups, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "vec_id")
    return rows.join(summary, "vector", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its links and its group of near duplicates."""
    return near_vectors(spark, read_table(spark, data_dir, "embeddings"))
