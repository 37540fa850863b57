"""A Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

Rows are leaves.  The leaves of each source form a tree, and the sources' roots form one
above them.  Leaves are cut into superblocks of consecutive ones.  A first pass reduces each
superblock to its top node.  The tops, few in number, are reduced the same way, which yields
the nodes outside each superblock that its proofs need.  Superblocks and these outer nodes
are then cogrouped: each task rebuilds its superblock, joins the two parts of every proof,
and folds the received rows up to the root.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.llm.staging import stage

#: Children of a node.
FAN = 3
#: Levels inside a superblock, which so holds 19,683 leaves: about 30 MB in a task.
LEVELS = 9

_NODES = "source string, block long, size long, digest string"
_PATHS = "source string, block long, top string, path array<string>"
_PROOFS = "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _fold(digest: str, path: list[str]) -> str:
    """The digest that a path of runs leads to."""
    for before, after in zip(path[::2], path[1::2], strict=True):
        digest = _digest(before + digest + after)
    return digest


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each ``-`` if null, else its size in bytes, a colon and the value."""
    framed = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
              for v in values]
    return F.sha2(F.concat(*framed).cast("binary"), 256)


def ranked(spark: SparkSession, rows: DataFrame, *order: str) -> DataFrame:
    """Add each row's ``rank`` within its source, from 0, and the source's ``size``, without gathering a source.

    Rows are sorted over all tasks; prefix sums over each task's rows of a source turn places into ranks.
    """
    placed = stage(spark, rows.repartitionByRange("source", *order).sortWithinPartitions("source", *order)
                   .withColumn("place", F.monotonically_increasing_id()), "manifest-order")
    task = F.shiftright("place", 33)
    by_source = Window.partitionBy("source")
    earlier = by_source.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = (placed.groupBy("source", task.alias("task")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
            .select("source", "task", F.sum("n").over(by_source).alias("size"),
                    (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return (placed.withColumn("task", task).join(runs, ["source", "task"])
            .withColumn("rank", F.col("place") + F.col("shift")).drop("task", "place", "shift"))


class Superblocks:
    """Trees whose lowest ``levels`` levels are cut into superblocks, each of which one task can hold."""

    def __init__(self, levels: int = LEVELS):
        self.levels, self.leaves = levels, FAN ** levels

    def layers(self, nodes: pd.DataFrame) -> list[list[str]]:
        """A superblock's digests level by level: all its levels, or up to the root of a tree that is lower."""
        size, layers = int(nodes["size"].iloc[0]), [nodes["digest"].tolist()]
        while size > 1 and len(layers) <= self.levels:
            below, size = layers[-1], -(-size // FAN)
            layers.append([_digest("".join(below[i:i + FAN])) for i in range(0, len(below), FAN)])
        return layers

    def paths(self, nodes: pd.DataFrame) -> list[list[str]]:
        """For every leaf and level upwards: the digests before and after its node in the node's run."""
        paths: list[list[str]] = [[]]
        for layer in reversed(self.layers(nodes)[:-1]):
            paths = [["".join(layer[i - i % FAN:i]), "".join(layer[i + 1:i - i % FAN + FAN]), *paths[i // FAN]]
                     for i in range(len(layer))]
        return paths

    def _top(self, key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
        top = self.layers(nodes.sort_values("rank"))[-1][0]
        return pd.DataFrame({"source": [key[0]], "block": [key[1]], "size": [-(-nodes["size"].iloc[0] // self.leaves)], "digest": [top]})

    def _whole_tree(self, key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("rank")
        return pd.DataFrame({"source": key[0], "block": nodes["rank"], "top": self.layers(nodes)[-1][0], "path": self.paths(nodes)})

    def _join_paths(self, key: tuple, nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes, above = nodes.sort_values("rank"), list(outer["path"].iloc[0])
        return pd.DataFrame({"source": key[0], "block": nodes["rank"], "top": outer["top"].iloc[0],
                             "path": [p + above for p in self.paths(nodes)]})

    def _finish(self, key: tuple, leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        leaves, above = leaves.sort_values("rank"), list(outer["path"].iloc[0])
        root, rest, paths = outer["root"].iloc[0], "".join(above), self.paths(leaves)
        tops = [_fold(x, p) for x, p in zip(leaves["received"], paths, strict=True)]
        roots = {top: _fold(top, above) for top in set(tops)}
        folded = [roots[top] for top in tops]
        return pd.DataFrame({
            "doc_id": leaves["doc_id"], "leaf": leaves["digest"], "subroot": outer["subroot"].iloc[0], "root": root,
            "proof_sha256": [_digest("".join(p) + rest) for p in paths], "folded_root": folded, "verified": [f == root for f in folded]})

    def cut(self, nodes: DataFrame) -> GroupedData:
        return nodes.groupBy("source", F.expr(f"rank div {self.leaves}").alias("block"))

    def tops(self, spark: SparkSession, nodes: DataFrame) -> DataFrame:
        """Each superblock's top node, with the number of tops in its tree."""
        return stage(spark, self.cut(nodes).applyInPandas(lambda key, nodes: self._top(key, nodes), _NODES), "manifest-tops")

    def outer_nodes(self, spark: SparkSession, tops: DataFrame) -> DataFrame:
        """``(source, block, top, path)``: for each superblock its tree's root, and the nodes that lead there."""
        nodes = tops.withColumnRenamed("block", "rank")
        if (nodes.agg(F.max("size")).first()[0] or 0) <= self.leaves:
            return nodes.groupBy("source").applyInPandas(lambda key, nodes: self._whole_tree(key, nodes), _PATHS)
        above = self.outer_nodes(spark, self.tops(spark, nodes))
        pairs = self.cut(nodes).cogroup(above.groupBy("source", "block"))
        return pairs.applyInPandas(lambda key, nodes, outer: self._join_paths(key, nodes, outer), _PATHS)

    def proofs(self, leaves: DataFrame, outer: DataFrame) -> DataFrame:
        """Every leaf's proof, and the root that its received digest leads to."""
        pairs = self.cut(leaves).cogroup(outer.groupBy("source", "block"))
        return pairs.applyInPandas(lambda key, leaves, outer: self._finish(key, leaves, outer), _PROOFS)


def manifest(spark: SparkSession, docs: DataFrame, received_text: str = "text", levels: int = LEVELS) -> DataFrame:
    """Digest, proof and check of every row of ``docs`` (``doc_id, source, lang, n_chars, text``).

    Columns: ``doc_id, leaf, subroot`` (root of the row's source), ``root, proof_sha256``
    (digest of the nodes that lead from the leaf to the root), ``folded_root`` (the root
    that the text in column ``received_text`` leads to) and ``verified`` (whether it is the root).

    Leaves are ordered by ``doc_id``, null first; rows that repeat an id follow their digests.
    Sources are ordered by their bytes, null first.  Repeated rows are leaves of their own,
    extra columns are ignored, and an empty table gives an empty result.  ``levels`` sets how
    many levels a superblock has; it changes no result.
    """
    row = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # keeps null apart from the empty string, and first
    leaves = docs.select(F.col("doc_id").cast("long").alias("doc_id"), source.alias("source"),
                         leaf_digest(*row, F.col("text")).alias("digest"), leaf_digest(*row, F.col(received_text)).alias("received"))
    leaves, trees = ranked(spark, leaves, "doc_id", "digest", "received"), Superblocks(levels)
    within = stage(spark, trees.outer_nodes(spark, trees.tops(spark, leaves)), "manifest-paths")
    subroots = within.where("block = 0").select(F.lit("").alias("source"), F.col("source").alias("name"), F.col("top").alias("digest"))
    named = stage(spark, ranked(spark, subroots, "name"), "manifest-sources")
    across = trees.outer_nodes(spark, named.select("source", F.col("rank").alias("block"), "size", "digest"))
    roots = named.join(across.select(F.col("block").alias("rank"), F.col("top").alias("root"), F.col("path").alias("rest")), "rank")
    outer = within.join(roots.select(F.col("name").alias("source"), "root", "rest"), "source").select(
        "source", "block", F.col("top").alias("subroot"), "root", F.concat("path", "rest").alias("path"))
    proofs = trees.proofs(leaves.withColumn("doc_id", F.col("doc_id").cast("string")), outer)  # pandas would round long ids beside nulls
    return proofs.withColumn("doc_id", F.col("doc_id").cast("long"))
