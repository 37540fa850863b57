"""Similarity join of documents on the Jaccard index of their word shingles.

Every pair at or above the threshold is linked; nothing is estimated.

1. A fixed-size count sketch over all shingles gives one order for them, rare ones first.
2. Documents with equal sets become one.  Sets are cut into small parts by the shingles'
   hashes.  If two sets reach the threshold, so does at least one pair of their parts, and
   such parts share an element among the first few of each in that order.  Documents meet
   at these elements.  A bitmap of the part travels with each, so that only documents whose
   parts may be similar enough are joined into a cluster, however many share the element.
3. Clusters are compared in tiles of bounded size.  Inside a tile, documents are sorted
   by set size, which bounds the partners of each to a band.  Hashed bitmaps bound the
   overlap from above, and what remains is settled by intersecting the sorted sets.
   Documents that are already connected are not compared again.
4. A cluster too large for one tile is cut up.  After each part is compared within
   itself, only documents outside the cluster's largest group still need all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.llm.components import components, local_labels
from lakekit.llm.id_filter import rows_listed, rows_not_listed
from lakekit.llm.shingles import shingle_sets
from lakekit.llm.staging import stage
from lakekit.session import read_table

PERCENT = 75
#: Counters of the sketch; it takes 4 bytes of each, whatever the input's size.
SKETCH_SLOTS = 1 << 20
#: Counters travel in chunks, so that their sums are spread over tasks.
CHUNK = 1 << 14
#: Bits of a shingle by which documents meet; a chance meeting costs a comparison and changes no result.
KEY_BITS = 44
#: Documents that share a leading shingle are compared pair by pair up to this number; more are searched group by group.
SHORT_RUN = 64
#: Leading shingles meet in buckets of key ranges, one for about this many shingles of the whole input.
BUCKET_SHINGLES = 1 << 20
#: Leading shingles that a map task sorts and packs together.
PACK_ROWS = 250_000
#: Documents in one part of a cluster.
TILE_ROWS = 1_000
DESCRIBED = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("chunk", pa.int32()), ("counts", pa.binary())])


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(SKETCH_SLOTS - 1)).astype(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map task: size and digest of every document's set, and at the end the task's part of the count sketch."""
    counts = np.zeros(SKETCH_SLOTS, np.int64)
    for batch in batches:
        sizes, digests, run = [], [], []
        for s in shingle_sets(batch.column(1)):
            sizes.append(len(s))
            digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
            run.append(_slot(s))
            if len(run) == 2_000:
                counts += np.bincount(np.concatenate(run), minlength=SKETCH_SLOTS)
                run = []
        if run:
            counts += np.bincount(np.concatenate(run), minlength=SKETCH_SLOTS)
        yield _described(batch.num_rows, doc_id=batch.column(0), n_shingles=sizes, digest=digests)
    if counts.any():
        parts = counts.reshape(-1, CHUNK)
        yield _described(len(parts), chunk=np.arange(len(parts)), counts=[p.astype("<u4").tobytes() for p in parts])


def _described(n: int, **columns) -> pa.RecordBatch:
    return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in DESCRIBED], schema=DESCRIBED)


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            total[chunk] = total.get(chunk, 0) + np.frombuffer(counts, "<u4").astype(np.int64)
    yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array(
        [np.minimum(v, 2**32 - 1).astype("<u4").tobytes() for v in total.values()], pa.binary())], ["chunk", "counts"])


def shingle_counts(parts: DataFrame) -> np.ndarray:
    """How often the shingles of each sketch slot occur in all documents, from the tasks' ``(chunk, counts)``."""
    out = np.zeros(SKETCH_SLOTS, np.uint32)
    for r in parts.repartition("chunk").mapInArrow(_add, "chunk int, counts binary").collect():  # 4 MB for any input
        out[r["chunk"] * CHUNK:(r["chunk"] + 1) * CHUNK] = np.frombuffer(r["counts"], "<u4")
    return out


def frequency_steps(counts: np.ndarray | float) -> np.ndarray:
    """Counts on a logarithmic scale of 64 steps per doubling, which fits 12 bits."""
    return np.floor(64 * np.log2(1.0 + counts)).astype(np.uint64)


def _level(size: int) -> int:
    """Sets of this size are cut into ``4 ** level`` parts, of 8 to 32 shingles on average."""
    return min(max(0, (size // 8).bit_length() - 1) // 2, 10)


def leading_shingles(s: np.ndarray, order: np.ndarray, level: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rarest shingles of each part of a sorted set, with the size and the bitmap of their part.

    The first bits of a shingle name its part, so parts are runs of the set.
    """
    part = s >> np.uint64(64 - 2 * level) if level else np.zeros(len(s), np.uint64)
    heads = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    sizes = np.diff(np.append(heads, len(s)))
    bits = np.bitwise_or.reduceat(np.uint64(1) << ((s >> np.uint64(20)) & np.uint64(63)), heads)
    ranked = np.sort((part << np.uint64(44)) | (order[_slot(s)] << np.uint64(32)) | np.arange(len(s), dtype=np.uint64))
    of = np.repeat(np.arange(len(heads)), sizes)
    lead = np.arange(len(s)) - heads[of] <= (sizes - (percent * sizes + 99) // 100)[of]
    at, of = (ranked[lead] & np.uint64(0xFFFFFFFF)).astype(np.int64), of[lead]
    return (s[at] >> np.uint64(64 - KEY_BITS)) << np.uint64(4) | np.uint64(level), sizes[of], bits[of]


def pack_rows(rows: np.ndarray) -> bytes:
    """Columns of long integers, the first one ascending, in about half of their size or less.

    The first column is kept as differences.  Bytes of equal weight lie together, so that those that hardly vary vanish.
    """
    rows = np.ascontiguousarray(np.concatenate([np.diff(rows[:1], prepend=0), rows[1:]]))
    return pa.compress(rows.view(np.uint8).reshape(*rows.shape, 8).transpose(0, 2, 1).tobytes(), "zstd", asbytes=True)


def unpack_rows(data: bytes, columns: int, n: int) -> np.ndarray:
    """What ``pack_rows`` was given."""
    planes = np.frombuffer(pa.decompress(data, 8 * columns * n, "zstd", asbytes=True), np.uint8).reshape(columns, 8, n)
    rows = planes.transpose(0, 2, 1).copy().view(np.int64).reshape(columns, n)
    rows[0] = np.cumsum(rows[0])
    return rows


def _leads(steps, percent: int, buckets: int):
    """Map task: the leading shingles of every document, for each level at which it can meet a similar one.

    They travel packed, one row for each bucket, since there are a hundred or more for a document.
    """
    def packed(found: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate(found, axis=1)
        rows = rows[:, np.argsort(rows[0])]
        bucket = (rows[0] >> 4) * buckets >> KEY_BITS
        heads = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        ends = np.append(heads[1:], len(bucket))
        return pa.record_batch({
            "bucket": bucket[heads].astype(np.int32), "n": (ends - heads).astype(np.int32),
            "rows": pa.array([pack_rows(rows[:, i:j]) for i, j in zip(heads.tolist(), ends.tolist(), strict=True)], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, found, waiting = steps.value, [], 0
        for batch in batches:
            for doc_id, s in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1)), strict=True):
                for level in range(_level(-(-percent * len(s) // 100)), _level(len(s)) + 1) if len(s) else ():
                    key, part, bits = leading_shingles(s, order, level, percent)
                    found.append(np.stack([key.view(np.int64), np.full(len(key), len(s)), part, bits.view(np.int64), np.full(len(key), doc_id)]))
                    waiting += len(key)
                if waiting >= PACK_ROWS:
                    yield packed(found)
                    found, waiting = [], 0
        if found:
            yield packed(found)
    return run


class Meetings:
    """Documents that share a leading shingle, joined where the parts that hold it may reach the threshold."""

    def __init__(self, rows: list[np.ndarray], percent: int):
        self.key, self.size, self.part, self.bits, self.id = rows
        self.percent = percent

    def similar(self, i: np.ndarray | int, j: np.ndarray) -> np.ndarray:
        """Whether the parts in rows ``i`` and ``j`` may be similar enough; the bitmaps bound their overlap from above."""
        a, b = self.bits[i], self.bits[j]
        overlap = np.minimum(self.part[i] - np.bitwise_count(a & ~b).astype(np.int64), self.part[j] - np.bitwise_count(b & ~a).astype(np.int64))
        fits = 100 * np.minimum(self.size[i], self.size[j]) >= self.percent * np.maximum(self.size[i], self.size[j])
        return fits & ((100 + self.percent) * overlap >= self.percent * (self.part[i] + self.part[j]))

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Edges that connect all similar rows of each run of one shingle."""
        # A run also ends where the next set is too large for the one before it, since no link can cross.
        heads = np.flatnonzero(np.append(True, (self.key[1:] != self.key[:-1]) | (100 * self.size[:-1] < self.percent * self.size[1:])))
        lengths = np.diff(np.append(heads, len(self.key)))
        left, right = [heads[:0]], [heads[:0]]
        short = (lengths > 1) & (lengths <= SHORT_RUN)
        rest = np.repeat(lengths[short], lengths[short])
        place = np.arange(len(rest)) - np.repeat(np.cumsum(lengths[short]) - lengths[short], lengths[short])
        at, rest = np.repeat(heads[short], lengths[short]) + place, rest - place
        for step in range(1, SHORT_RUN):
            at, rest = at[rest > step], rest[rest > step]
            if not len(at):
                break
            met = at[self.similar(at, at + step)]
            left.append(met)
            right.append(met + step)
        for head, length in zip(heads[lengths > SHORT_RUN].tolist(), lengths[lengths > SHORT_RUN].tolist(), strict=True):
            for a, b in self._spanned(np.arange(head, head + length)):
                left.append(np.full(len(b), a))
                right.append(b)
        return self.id[np.concatenate(left)], self.id[np.concatenate(right)]

    def _spanned(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """A long run: whoever has been reached is compared only with those not reached yet."""
        reached: list[int] = []
        while len(rows):
            if not reached:
                reached, rows = [int(rows[0])], rows[1:]
            row = reached.pop()
            near = self.similar(row, rows)
            if near.any():
                yield row, rows[near]
                # Rows with the same part and size would find the same others.
                new = rows[near]
                _, first = np.unique(np.stack([self.bits[new], self.part[new], self.size[new]]), axis=1, return_index=True)
                reached.extend(new[first].tolist())
                rows = rows[~near]


def _meetings(percent: int):
    """Map task over packed leading shingles, bucket by bucket: edges between documents that may link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        u = v = np.empty(0, np.int64)
        packs = (p for batch in batches for p in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, bucket in groupby(packs, itemgetter(0)):
            rows = np.concatenate([unpack_rows(data, 5, n) for _, n, data in bucket], axis=1)
            a, b = Meetings(list(rows[:, np.lexsort((rows[1], rows[0]))]), percent).edges()
            nodes, root = local_labels(np.concatenate([u, a]), np.concatenate([v, b]))
            u, v = nodes[nodes != root], root[nodes != root]
        yield pa.record_batch({"u": u, "v": v})
    return run


def clusters(spark: SparkSession, docs: DataFrame, steps, buckets: int, percent: int = PERCENT) -> DataFrame:
    """``(id, component)``: documents (``doc_id, text``) joined where a part of their sets may be similar enough."""
    rows = docs.select("doc_id", "text").mapInArrow(_leads(steps, percent, buckets), "bucket int, n int, rows binary")
    met = rows.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(_meetings(percent), "u long, v long")
    return components(spark, met)


class Tile:
    """Sets of one tile with hashed bitmaps, linked by exact comparison."""

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray, percent: int):
        self.percent = percent
        self.order = np.argsort([len(s) for s in sets], kind="stable")
        self.sets = [sets[i] for i in self.order]
        self.sizes = np.array([len(s) for s in self.sets])
        self.labels = labels[self.order].copy()
        self.flat = np.concatenate(self.sets)
        self.edges = np.append(0, np.cumsum(self.sizes))
        bits = 1 << int(np.clip(2 * np.median(self.sizes), 256, 8192) - 1).bit_length()
        rows = np.repeat(np.arange(len(sets)), self.sizes)
        maps = np.zeros((len(sets), bits), bool)
        maps[rows, (self.flat >> np.uint64(7)).astype(np.int64) & (bits - 1)] = True
        self.maps = np.packbits(maps, axis=1).view(np.uint64)

    def partners(self, i: int, js: np.ndarray) -> np.ndarray:
        """Those of ``js`` whose sets reach the threshold with set ``i``."""
        need = -(-self.percent * (self.sizes[js] + self.sizes[i]) // (100 + self.percent))
        mine, theirs = self.maps[i], self.maps[js]
        apart_i = np.bitwise_count(mine & ~theirs).sum(1, dtype=np.int64)
        apart_j = np.bitwise_count(theirs & ~mine).sum(1, dtype=np.int64)
        may = np.minimum(self.sizes[i] - apart_i, self.sizes[js] - apart_j) >= need
        js, need = js[may], need[may]
        out = []
        for a in range(0, len(js), 500):
            part = js[a:a + 500]
            values = np.concatenate([self.sets[j] for j in part])
            at = np.minimum(np.searchsorted(self.sets[i], values), self.sizes[i] - 1)
            sizes = self.sizes[part]
            common = np.add.reduceat((self.sets[i][at] == values).astype(np.int64), np.cumsum(sizes) - sizes)
            out.append(part[common >= need[a:a + 500]])
        return np.concatenate(out) if out else js

    def link(self, asks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compare the rows marked in ``asks`` with all rows; ``(row, row)`` for links that join groups."""
        left, right = [], []
        asks = asks[self.order]
        for i in np.flatnonzero(asks):
            lo = np.searchsorted(self.sizes, -(-self.percent * self.sizes[i] // 100))
            hi = np.searchsorted(self.sizes, 100 * self.sizes[i] // self.percent, "right")
            js = np.arange(lo, hi)
            js = js[(self.labels[js] != self.labels[i]) & ((js > i) | ~asks[js])]
            for j in self.partners(i, js) if len(js) else ():
                if self.labels[i] != self.labels[j]:
                    self.labels[self.labels == self.labels[j]] = self.labels[i]
                    left.append(self.order[i])
                    right.append(self.order[j])
        return np.array(left, np.int64), np.array(right, np.int64)


def _compare(percent: int):
    """One tile: ``asks`` marks the rows to compare with all, ``label`` the groups they are in."""
    def run(table: pa.Table) -> pa.Table:
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        sets = [s for column in table["text"].chunks for s in shingle_sets(column)]
        left, right = Tile(sets, labels, percent).link(table["asks"].to_numpy(zero_copy_only=False))
        return pa.table({"u": ids[left], "v": ids[right]})
    return run


def _links_in_clusters(spark: SparkSession, docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links that connect the documents of each cluster as far as the threshold connects them."""
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / TILE_ROWS).cast("int")
    placed = members.join(sizes, "component").select("id", "component", parts.alias("parts"),
                                                     F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"))
    placed = stage(spark, placed, "cluster-parts")
    clustered = rows_listed(spark, docs, "doc_id", placed.select("id"))  # so that no other text is shuffled
    texts = stage(spark, clustered.join(placed, clustered["doc_id"] == placed["id"]).select(
        "id", "component", "parts", "part", "text"), "cluster-texts")
    schema = "u long, v long"
    inside = texts.select("component", "part", "id", F.col("id").alias("label"), F.lit(True).alias("asks"), "text")
    links = stage(spark, inside.groupBy("component", "part").applyInArrow(_compare(percent), schema), "links")
    large = texts.where("parts > 1")
    if large.isEmpty():
        return links
    # Parts meet through a few documents of the cluster's first part, which every part is compared with.
    scouts = large.where("part = 0").withColumn("n", F.row_number().over(
        Window.partitionBy("component").orderBy(F.xxhash64("id", F.lit(1))))).where("n <= 4").drop("n", "part")
    tour = (large.where("part > 0").select("component", "part", "id", F.lit(False).alias("asks"), "text")
            .union(scouts.select("component", F.explode(F.sequence(F.lit(1), F.col("parts") - 1)), "id", F.lit(True), "text")))
    labelled = _labelled(spark, tour, links)
    links = links.union(stage(spark, labelled.groupBy("component", "part").applyInArrow(_compare(percent), schema), "links"))
    # Whoever is not in the cluster's largest group yet is compared with every part.
    joined = components(spark, links).withColumnRenamed("component", "label")
    grouped = large.join(joined, "id", "left").withColumn("label", F.coalesce("label", "id"))
    top = (grouped.groupBy("component", "label").agg(F.count(F.lit(1)).alias("n"))
           .groupBy("component").agg(F.max(F.struct("n", "label"))["label"].alias("main")))
    split = stage(spark, grouped.join(top, "component").withColumn("asks", F.col("label") != F.col("main")), "split-clusters")
    outside = split.where("asks")
    rows = outside.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("asking"))
    asking = outside.join(rows, "component").withColumn("turn", F.pmod(F.xxhash64("id", F.lit(2)), F.col("asking")).cast("int"))
    tiles = (asking.select("component", "turn", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                           "id", "label", "asks", "text")
             .union(split.join(rows, "component").select(
                 "component", F.explode(F.sequence(F.lit(0), F.col("asking") - 1)), "part", "id", "label", F.lit(False), "text")))
    rest = tiles.groupBy("component", "turn", "part").applyInArrow(_compare(percent), schema)
    return links.union(stage(spark, rest, "links"))


def _labelled(spark: SparkSession, rows: DataFrame, links: DataFrame) -> DataFrame:
    """Add the group that the links so far put each document in."""
    groups = components(spark, links).withColumnRenamed("component", "label")
    return rows.join(groups, "id", "left").withColumn("label", F.coalesce("label", "id"))


def jaccard_groups(spark: SparkSession, docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: groups of documents connected by similar shingle sets.

    Two documents link when their sets' intersection is at least ``percent`` hundredths
    of the union.  ``component_id`` is the smallest id that links reach, the document's
    own included.  A null, empty or blank text has no shingles and links with nothing.
    Ids are expected to be unique and not negative.  Other columns are ignored; an empty
    table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    written = stage(spark, rows.mapInArrow(
        _describe, "doc_id long, n_shingles long, digest binary, chunk int, counts binary"), "shingle-sets")
    counts = shingle_counts(written.where("chunk is not null").select("chunk", "counts"))
    buckets = 1 + int(counts.sum(dtype=np.int64)) // BUCKET_SHINGLES
    steps = spark.sparkContext.broadcast(frequency_steps(counts))  # 8 MB for any input
    described = written.where("chunk is null").select("doc_id", "n_shingles", "digest")
    same = described.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    first = described.join(same, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id"))
    first = stage(spark, first, "equal-sets")
    copies = first.where("doc_id != first_id").select(F.col("doc_id").alias("id"))
    members = stage(spark, clusters(spark, rows_not_listed(spark, rows, "doc_id", copies), steps, buckets, percent), "clusters")
    groups = components(spark, _links_in_clusters(spark, rows, members, percent))
    return first.join(groups, first["first_id"] == groups["id"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shingle count and its group of near copies."""
    return jaccard_groups(spark, read_table(spark, data_dir, "documents"))
