"""Weighted PageRank as a DataFrame power iteration.

With a uniform teleport vector, spreading the rank of nodes without out-edges
uniformly is the same as solving ``x = (1-d)/N + d * P'^T x`` with those nodes'
rows left empty, then normalising ``x`` to sum 1 (Langville and Meyer, "Deeper
inside PageRank", 2004).  This form needs no global value inside an
iteration, so several iterations are planned together and each iteration is
just one join of the edge list with the current values and one aggregate by
destination.  Values are joined by shuffle, never broadcast: their size grows
with the graph, and a broadcast per iteration would pass them all through the
driver.

Values are cut from their lineage with a reliable ``checkpoint()`` (under
``spark.checkpoint.dir``) after every block of iterations, so a lost executor
recomputes at most one block.  Only scalars reach the driver: the node count,
one largest relative change per block, and the final sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.session import checkpoint_root

def weighted_pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
                      damping: float = 0.85, tol: float = 1e-6, max_iter: int = 1000,
                      block: int = 5) -> DataFrame:
    """Stationary PageRank of a weighted directed graph.

    ``rank(v) = (1-d)/N + d * (sum over u->v of rank(u) * w(u,v) / out_weight(u)
    + sum over nodes u without out-edges of rank(u) / N)``; ranks sum to 1.
    Iterates until no node's value changes by more than ``tol`` (relative)
    over a block of iterations; with five iterations per block the remaining
    error of every node is then no larger than about that change.  Short
    blocks keep each planned query small.  Returns ``id, rank``; raises if
    ``max_iter`` iterations do not settle the ranks.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = (edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
              .groupBy(F.col(src).alias("src"), F.col(dst).alias("dst"))
              .agg(F.sum(weight).cast("double").alias("w")))
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    trans = (e.join(out_w, "src").select("src", "dst", (F.lit(damping) * F.col("w") / F.col("out_w")).alias("p"))
              .checkpoint())
    nodes = trans.select(F.col("src").alias("id")).union(trans.select(F.col("dst").alias("id"))).distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    base = F.lit((1.0 - damping) / n)

    zeros = nodes.select("id", F.lit(0.0).alias("c"))

    def step(x: DataFrame) -> DataFrame:
        # Contributions plus a zero row per node, summed in one aggregate, so
        # nodes without in-edges keep the base value without a second join.
        contrib = (trans.join(x.select(F.col("id").alias("src"), "x"), "src")
                        .select(F.col("dst").alias("id"), (F.col("p") * F.col("x")).alias("c")))
        return contrib.unionByName(zeros).groupBy("id").agg((base + F.sum("c")).alias("x"))

    x = nodes.select("id", base.alias("x")).checkpoint()
    done = 0
    while done < max_iter:
        nxt = x
        for _ in range(min(block, max_iter - done)):
            nxt = step(nxt)
        nxt = nxt.checkpoint()
        done += block
        stats = (nxt.join(x.select("id", F.col("x").alias("old")), "id")
                    .agg(F.max(F.abs(F.col("x") - F.col("old")) / F.col("x")).alias("delta"))
                    .first())
        x = nxt
        if stats["delta"] <= tol:
            break
    else:
        raise RuntimeError(f"PageRank did not settle to {tol} within {max_iter} iterations")
    total = x.agg(F.sum("x")).first()[0]
    return x.select("id", (F.col("x") / F.lit(total)).alias("rank"))
