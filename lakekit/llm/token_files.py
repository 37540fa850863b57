"""Token ids as Parquet files that can be read selectively.

Documents are put in id order, tokenised and written one row each.  Ids are a
dictionary-encoded list column, counts and offsets are delta-encoded, row groups and
pages are small and carry indexes.  A reader can therefore fetch the metadata alone,
or only the pages that hold some documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.llm.token_pieces import encoder, end_each, give_back_memory, text_runs, tokenizer_path
from lakekit.session import read_table, scratch_dir

END_ID = 1
SCHEMA = "doc_id long, shard int, start_in_shard long, n_tokens int, ids array<int>"
#: Writer settings: version 2 pages hold delta encodings, and dictionaries only serve the ids.
LAYOUT = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start_in_shard": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}


def _encode_rows(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            for i, n in text_runs(batch.column(1)):
                rows = batch.slice(i, n)
                ids = end_each(encoder(path).encode_column(rows.column(1)), end_id)
                ends = np.frombuffer(ids.buffers()[1], np.int32) // 4
                sizes = np.diff(ends)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(ids.buffers()[2], "<i4")))
                yield pa.record_batch([rows.column(0), pa.array(np.full(n, shard, np.int32)),
                                       pa.array(at + ends[:-1].astype(np.int64)), pa.array(sizes), lists],
                                      ["doc_id", "shard", "start_in_shard", "n_tokens", "ids"])
                at += int(ends[-1])
        give_back_memory()
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write every document's ids, followed by ``end_id``, to Parquet files in id order.

    A null text counts as empty.  A null id comes first; repeated rows are written each
    time.  Other columns are ignored; an empty table gives an empty folder of files.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_encode_rows(tokenizer, end_id), SCHEMA).write.options(**LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)``: the files' rows with their offset in the whole store."""
    rows = spark.read.schema(SCHEMA).parquet(path)
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("total"))  # one row per file, so it can be broadcast
    before = F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("shard", F.coalesce(before, F.lit(0)).alias("base"))
    return rows.join(F.broadcast(offsets), "shard").select("doc_id", (F.col("base") + F.col("start_in_shard")).alias("start"),
                                              F.col("n_tokens").cast("long").alias("n_tokens"), "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(3)
        values = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4")
        edges = lists.offsets.to_numpy()
        crc = [zlib.crc32(values[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        yield pa.record_batch([*batch.columns[:3], pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as word-level BPE ids, read the files back and summarise each document."""
    path = f"{scratch_dir(spark, 'token-files')}/ids"
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"))
    return read_token_files(spark, path).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
