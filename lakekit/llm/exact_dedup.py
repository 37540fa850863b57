"""Exact duplicate texts, found through an extendible-hash index on shared files.

The directory maps the leading bits of a text's hash to a bucket.  It starts with
one bucket; while a bucket is overfull it is split, and the directory doubles when
the bucket already uses all its bits.  Map tasks fold the copies they meet into one
entry per text.  The task that owns a bucket reads its entries in hash order, chains
texts whose hashes collide, tells them apart by their bytes, and writes one index row
per distinct text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.staging import stage
from lakekit.session import read_table

#: The directory never has more than 2 ** MAX_DEPTH slots; fuller buckets are still read in hash order.
MAX_DEPTH = 16
#: A map task passes on its folded entries whenever their texts reach this many bytes.
FOLD_BYTES = 48 << 20


def grow_directory(loads: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> tuple[int, list[int]]:
    """The directory ``(depth, bucket of each slot)`` for bytes per ``max_depth``-bit hash prefix."""
    level = {max_depth: dict(loads)}
    for depth in range(max_depth, 0, -1):
        up: dict[int, int] = {}
        for prefix, load in level[depth].items():
            up[prefix >> 1] = up.get(prefix >> 1, 0) + load
        level[depth - 1] = up
    buckets, waiting = [], [(0, 0)]
    while waiting:
        depth, prefix = waiting.pop()
        if level[depth].get(prefix, 0) > capacity and depth < max_depth:
            waiting += [(depth + 1, 2 * prefix + 1), (depth + 1, 2 * prefix)]
        else:
            buckets.append((depth, prefix))
    depth = max(d for d, _ in buckets)
    directory = [0] * (1 << depth)
    for number, (d, prefix) in enumerate(buckets):
        width = 1 << (depth - d)
        directory[prefix * width:(prefix + 1) * width] = [number] * width
    return depth, directory


def _larger(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else max(a, b)


def _fold_copies(depth: int, directory: list[int]):
    """Map task: one entry per distinct text met, with its bucket, count and largest id."""
    def entries(met: dict[tuple[int, bytes], list]) -> pa.RecordBatch:
        slots = [(key % (1 << 64)) >> (64 - depth) if depth else 0 for key, _ in met]
        return pa.record_batch([
            pa.array([directory[s] for s in slots], pa.int32()), pa.array([k for k, _ in met], pa.int64()),
            pa.array([t for _, t in met], pa.binary()), pa.array([v[0] for v in met.values()], pa.int64()),
            pa.array([v[1] for v in met.values()], pa.int64())], ["bucket", "key", "text", "copies", "last_id"])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: dict[tuple[int, bytes], list] = {}
        held = 0
        for batch in batches:
            for row_id, key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (entry := met.get((key, text))) is None:
                    met[key, text] = [1, row_id]
                    held += len(text) + 100
                else:
                    entry[0] += 1
                    entry[1] = _larger(entry[1], row_id)
                if held > FOLD_BYTES:
                    yield entries(met)
                    met, held = {}, 0
        if met:
            yield entries(met)
    return fold


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Owner task: entries arrive in hash order; a chain holds the texts of one hash."""
    chain: dict[bytes, list] = {}
    current = None
    done: list[tuple] = []

    def close() -> None:
        done.extend((hashlib.sha256(text).hexdigest(), n, last) for text, (n, last) in chain.items())
        chain.clear()

    def rows() -> pa.RecordBatch:
        out = pa.record_batch([pa.array([r[i] for r in done], t) for i, t in
                               enumerate((pa.string(), pa.int64(), pa.int64()))], ["digest", "copies", "last_id"])
        done.clear()
        return out

    for batch in batches:
        for key, text, copies, last in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != current:
                close()
                current = key
            if text in chain:  # equal in every byte
                chain[text] = [chain[text][0] + copies, _larger(chain[text][1], last)]
            else:
                chain[text] = [copies, last]
        yield rows()
    close()
    yield rows()


def duplicate_index(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    bucket_bytes: int = 8 << 20) -> DataFrame:
    """``(digest, copies, last_id)``: one row for each distinct text, from the bucketed index."""
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("key"), text.alias("text"))
    loads = (rows.select("key", F.octet_length("text").alias("bytes")).groupBy("key").agg(F.max("bytes").alias("bytes"))
             .groupBy(F.shiftrightunsigned("key", 64 - MAX_DEPTH).alias("prefix")).agg(F.sum(F.col("bytes") + 64)))
    depth, directory = grow_directory({r[0]: r[1] for r in loads.collect()}, bucket_bytes)  # 65,536 rows at most
    entries = rows.mapInArrow(_fold_copies(depth, directory),
                              "bucket int, key long, text binary, copies long, last_id long")
    owned = entries.repartition("bucket").sortWithinPartitions("bucket", "key").select("key", "text", "copies", "last_id")
    return stage(spark, owned.mapInArrow(_index_rows, "digest string, copies long, last_id long"), "exact-index")


def exact_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_bytes: int = 8 << 20) -> DataFrame:
    """Mark all but one of the documents with identical text.

    One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.  The
    row with the largest id stays.  A null text counts as empty, a null id as smaller
    than any other.  Rows that repeat an id and its text share their fate.  Other
    columns are ignored; an empty table gives an empty result.
    """
    index = duplicate_index(spark, docs, id_col, text_col, bucket_bytes).where("copies > 1")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.sha2(text.cast("binary"), 256).alias("digest"))
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("last_id"))
    return rows.join(index, "digest", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id of the equal text that stays."""
    return exact_duplicates(spark, read_table(spark, data_dir, "documents"))
