"""The trie of conversation prefixes: which conversations begin with the same turns, and what sharing them saves.

Conversations are ordered by their turns and cut into shards at sampled conversations, the
splitters.  A node whose conversations lie in several shards stands on the path of a
splitter.  These nodes, the skeleton, are known to every task.  Each task reads its sorted
shard once and finishes all other nodes alone; for skeleton nodes it returns partial sums,
which are then reduced.  A turn is known by a hash of role and text, so texts are read only
once and never moved.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.staging import stage

#: Bytes of one turn in a path: 16 of a SHA-256 over role and text, 8 for the text's size.
TURN = 24
#: Turns that a shard should hold.
SHARD_TURNS = 250_000
#: Shards at most.  With the next limit this bounds the skeleton, however large the table is.
MAX_SHARDS = 4_096
#: Turns of a splitter that are used, so copies of one longer conversation all lie in one shard.
SPLITTER_TURNS = 128
#: Ids that a task joins before it passes them on, where a skeleton node's conversations end.
CHUNK_IDS = 4_096

NODE, PARTIAL, ENDS = 0, 1, 2
_ROWS = pa.schema([
    ("kind", pa.int8()), ("node", pa.int64()), ("parent", pa.int64()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("turn_bytes", pa.int64()), ("ends", pa.string())])
_ROWS_DDL = ("kind tinyint, node long, parent long, conv_id long, depth long, parent_conv_id long, n_convs long, "
             "n_children long, n_leaves long, saved_tokens long, turn_bytes long, ends string")
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_key(role: Column, text: Column) -> Column:
    """What tells turns apart, in hexadecimal: equal for equal roles and texts only; nulls count as empty."""
    role, text = (F.coalesce(c, F.lit("")).cast("binary") for c in (role, text))
    framed = F.concat(F.octet_length(role).cast("string").cast("binary"), F.lit(b":"), role, text)
    return F.concat(F.substring(F.sha2(framed, 256), 1, 32), F.lpad(F.hex(F.octet_length(text).cast("long")), 16, "0"))


def conversation_paths(turns: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path)``: the keys of each conversation's turns, in order, as one binary value."""
    keyed = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), turn_key(F.col("role"), F.col("text")).alias("key")).alias("at"))
    if others is not None:
        keyed = keyed.unionByName(others.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")),
                                  allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("at"))  # 60 bytes a turn
    return keyed.groupBy("conv_id").agg(F.unhex(F.array_join(F.transform(ordered, lambda t: t["key"]), "")).alias("path"))


class Skeleton:
    """The nodes on the splitters' paths, numbered so that each comes before those below it."""

    def __init__(self, paths: list[bytes]):
        self.parents, self.depths, self.below = [-1], [0], {}
        for path in sorted(set(paths)):
            at = 0
            for i in range(0, len(path), TURN):
                step = (at, path[i:i + TURN])
                if step not in self.below:
                    self.below[step] = len(self.parents)
                    self.parents.append(at)
                    self.depths.append(self.depths[at] + 1)
                at = self.below[step]


def _deal(splitters: list[tuple[bytes, int]]):
    """Map task: the shard of each conversation."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column(1).to_pylist(), batch.column(0).to_pylist(), strict=True)
            shards = pa.array([bisect_right(splitters, k) for k in keys], pa.int32())
            yield pa.record_batch([shards, *batch.columns], ["shard", "conv_id", "path"])
    return run


class _Node:
    """An open node of the shard that is being read."""

    __slots__ = ("children", "count", "ends", "first", "leaves", "number", "saved", "size", "skeleton")

    def __init__(self, skeleton: int | None, size: int):
        self.skeleton, self.size = skeleton, size
        self.first = self.ends = None
        self.count = self.children = self.leaves = self.saved = 0
        self.number = None if skeleton is None else -1 - skeleton


def _shared_turns(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle * TURN] == b[:middle * TURN]:
            low = middle
        else:
            high = middle - 1
    return low


class _Shard:
    """Reads a shard's conversations in order, with only the nodes of the current one in memory."""

    def __init__(self, shard: int, skeleton: Skeleton):
        self.below, self.numbers = skeleton.below, shard << 40
        self.open, self.path, self.rows = [_Node(0, 0)], b"", []

    def add(self, conv_id: int, path: bytes) -> None:
        shared = _shared_turns(self.path, path)
        self.close(shared)
        for i in range(shared * TURN, len(path), TURN):
            above = self.open[-1].skeleton
            known = None if above is None else self.below.get((above, path[i:i + TURN]))
            self.open.append(_Node(known, int.from_bytes(path[i + 16:i + TURN], "big")))
        self.path = path
        top = self.open[-1]
        top.count += 1
        top.first = conv_id if top.first is None else min(top.first, conv_id)
        if top.skeleton is None:
            if top.ends is None:
                top.ends = hashlib.sha256(b"%d" % conv_id)
            else:
                top.ends.update(b",%d" % conv_id)
        else:
            top.ends = top.ends or []
            top.ends.append(conv_id)
            if len(top.ends) == CHUNK_IDS:
                self.pass_on(top)

    def pass_on(self, node: _Node) -> None:
        if node.ends:
            self.rows.append((ENDS, node.number, None, node.ends[0], *[None] * 7, ",".join(map(str, node.ends))))
            node.ends = None

    def close(self, depth: int) -> None:
        """Finish the open nodes below ``depth``."""
        closed = self.open[depth + 1:]
        del self.open[depth + 1:]
        above = [self.open[-1], *closed] if self.open else [None, *closed]
        for node, parent in zip(reversed(closed), reversed(above[:-1]), strict=True):
            if node.skeleton is None:
                node.leaves = node.leaves or 1
                node.saved += (node.count - 1) * node.size
                parent.children += 1
                parent.leaves += node.leaves
                parent.saved += node.saved
            parent.count += node.count
            parent.first = node.first if parent.first is None else min(parent.first, node.first)
        for place, (node, parent) in enumerate(zip(closed, above[:-1], strict=True)):
            if node.skeleton is not None:
                self.partial(node)
                continue
            known = place > 0 and parent.skeleton is None  # otherwise more conversations may follow for the parent
            if not known and parent.number is None:
                self.numbers += 1
                parent.number = self.numbers
            self.rows.append((NODE, node.number, None if known else parent.number, node.first, depth + 1 + place,
                              parent.first if known else None, node.count, node.children, node.leaves, node.saved, None,
                              node.ends.hexdigest() if node.ends else None))

    def partial(self, node: _Node) -> None:
        self.pass_on(node)
        self.rows.append((PARTIAL, node.number, None, node.first, None, None, node.count, node.children, node.leaves,
                          node.saved, node.size, None))

    def finish(self) -> None:
        self.close(0)
        self.partial(self.open[0])


def _shard_nodes(skeleton: Skeleton):
    """Map task: finished nodes, and partial sums of skeleton nodes."""
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(_ROWS)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _ROWS, strict=True)], schema=_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, reader = None, None
        for batch in batches:
            for shard, conv_id, path in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if shard != current:
                    if reader:
                        reader.finish()
                        yield batch_of(reader.rows)
                    current, reader = shard, _Shard(shard, skeleton)
                reader.add(conv_id, path)
                if len(reader.rows) > 20_000:
                    yield batch_of(reader.rows)
                    reader.rows = []
        if reader:
            reader.finish()
            yield batch_of(reader.rows)
    return run


def _digest_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map task: chunks of ids arrive by node and in order; one digest for each node."""
    current, digest = None, None
    for batch in batches:
        nodes, digests = [], []
        for node, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if node == current:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                nodes.append(current)
                digests.append(digest.hexdigest())
            current, digest = node, hashlib.sha256(ids.encode())
        yield pa.record_batch([pa.array(nodes, pa.int64()), pa.array(digests, pa.string())], ["node", "ends"])
    if digest:
        yield pa.record_batch([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["node", "ends"])


def _reduce_skeleton(spark: SparkSession, skeleton: Skeleton, found: DataFrame) -> DataFrame:
    """Whole values of the skeleton nodes: sums over shards, then over the skeleton nodes below."""
    sums = found.where(F.col("kind") == PARTIAL).groupBy("node").agg(
        F.min("conv_id"), F.sum("n_convs"), F.sum("n_children"), F.sum("n_leaves"), F.sum("saved_tokens"), F.max("turn_bytes"))
    size = len(skeleton.parents)
    first, count, children, leaves, saved, turn = ([0] * size for _ in range(6))
    for number, *values in sums.collect():  # one row for each skeleton node
        at = -1 - number
        first[at], count[at], children[at], leaves[at], saved[at], turn[at] = values
    for at in range(size - 1, -1, -1):
        leaves[at] = leaves[at] or 1
        saved[at] += (count[at] - 1) * turn[at]
        if (above := skeleton.parents[at]) >= 0:
            children[above] += 1
            leaves[above] += leaves[at]
            saved[above] += saved[at]
    above = [None if p < 0 else first[p] for p in skeleton.parents]
    whole = zip([-1 - i for i in range(size)], first, skeleton.depths, above, count, children, leaves, saved, strict=True)
    return spark.createDataFrame(list(whole), "node long, conv_id long, depth long, parent_conv_id long, n_convs long, "
                                              "n_children long, n_leaves long, saved_tokens long")


def prefix_trie(spark: SparkSession, turns: DataFrame, others: DataFrame | None = None,
                shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    A node of depth d stands for d turns; its members are the conversations that begin with
    them, and the root (d = 0) holds all.  Columns: ``conv_id`` (smallest member), ``depth,
    parent_conv_id, n_convs, n_children``, ``n_leaves`` (childless nodes below it, itself
    included), ``saved_tokens`` (bytes of last turns that its subtree need not repeat) and
    ``ends_sha256`` (digest of the ids of the members that end here).

    Turns are ordered by number, null first, then by role and a hash of the turn.  A null
    role or text counts as empty, repeated rows are turns of their own, and rows without
    ``conv_id`` belong to no conversation.  ``others`` lists further ``conv_id`` values whose
    conversations may have no turns.  Extra columns are ignored; without conversations there
    is no node.
    """
    paths = stage(spark, conversation_paths(turns, others), "conversation-paths")
    n, n_turns = paths.agg(F.count(F.lit(1)), F.sum(F.octet_length("path")) / TURN).first()
    if not n:
        return spark.createDataFrame([], ", ".join(f"{c} {'string' if c == 'ends_sha256' else 'long'}" for c in RESULT))
    shards = min(MAX_SHARDS, max(spark.sparkContext.defaultParallelism, int(n_turns // shard_turns)))
    # The sample only says where shards are cut; every conversation is in one of them.
    sample = sorted((bytes(p), c) for p, c in paths.orderBy(F.xxhash64("conv_id"), "conv_id").limit(min(16 * shards, 10_000))
                    .select(F.substring("path", 1, SPLITTER_TURNS * TURN), "conv_id").collect())
    splitters = sorted({sample[i * len(sample) // shards] for i in range(1, shards)})
    skeleton = Skeleton([p for p, _ in splitters])
    dealt = paths.mapInArrow(_deal(splitters), "shard int, conv_id long, path binary")
    ordered = dealt.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "path", "conv_id")
    found = stage(spark, ordered.select("shard", "conv_id", "path").mapInArrow(_shard_nodes(skeleton), _ROWS_DDL), "trie-nodes")

    chunks = found.where(F.col("kind") == ENDS).repartition("node").sortWithinPartitions("node", "conv_id")
    ends = chunks.select("node", "ends").mapInArrow(_digest_chunks, "node long, ends string")
    shared = _reduce_skeleton(spark, skeleton, found).join(ends, "node", "left")
    nodes = found.where(F.col("kind") == NODE)
    parents = nodes.where("node is not null").select("node", "conv_id").union(shared.select("node", "conv_id"))
    asked = parents.select(F.col("node").alias("parent"), F.col("conv_id").alias("found_id"))
    branches = nodes.where("parent is not null").join(asked, "parent").withColumn("parent_conv_id", F.col("found_id"))
    columns = [*RESULT[:-1], F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256")]
    return nodes.where("parent is null").select(*columns).union(branches.select(*columns)).union(shared.select(*columns))
