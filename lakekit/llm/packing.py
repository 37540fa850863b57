"""Packing documents into training sequences by concatenating and cutting.

Documents are tokenised once and written with their place inside their run: the piece of
a file, or the partition, that one task reads in a row.  Prefix sums over the runs' token
totals turn these places into global offsets, and the stream is cut at every ``width``
ids.  Only the last sequence is padded.  A sequence that crosses tasks is put together
from its boundary records.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.llm.staging import stage
from lakekit.llm.token_pieces import encoder, end_each, give_back_memory, text_runs, tokenizer_path
from lakekit.session import read_table

WIDTH = 1024
END_ID = 0


def _tokenise(path: str, end_id: int):
    """Map task: each document's ids with the end id, and the ids before it in its run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_key, at = None, 0
        for batch in batches:
            for i, n in text_runs(batch.column(1)):
                rows = batch.slice(i, n)
                ids = end_each(encoder(path).encode_column(rows.column(1)), end_id)
                sizes, starts = [size // 4 for size in pc.binary_length(ids).to_pylist()], []
                for key, size in zip(zip(rows.column(2).to_pylist(), rows.column(3).to_pylist(), strict=True), sizes, strict=True):
                    if key != run_key:  # a task can read pieces of several files
                        run_key, at = key, 0
                    starts.append(at)
                    at += size
                yield pa.record_batch([rows.column(2), rows.column(3), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()),
                                       rows.column(0), ids],
                                      ["file", "piece", "at", "doc_tokens", "doc_id", "ids"])
        give_back_memory()
    return run


def token_stream(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text", file_order: bool = False) -> DataFrame:
    """``(doc_id, doc_tokens, first, ids)``: every document's ids and its offset in the whole stream.

    The stream follows the partitions of ``docs``.  Spark deals the pieces of files to
    partitions by size, so for a table just as it is read from files, ``file_order`` makes
    the stream follow the files' names and the rows' places in them.
    """
    run = ([F.col("_metadata.file_path"), F.col("_metadata.file_block_start")] if file_order
           else [F.lit(""), F.spark_partition_id().cast("long")])
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       run[0].alias("file"), run[1].alias("piece"))
    written = stage(spark, rows.mapInArrow(
        _tokenise(tokenizer, end_id), "file string, piece long, at long, doc_tokens long, doc_id long, ids binary"), "token-stream")
    totals = written.groupBy("file", "piece").agg(F.sum("doc_tokens").alias("total"))  # one row per run, so it can be broadcast
    number = F.length(F.regexp_extract("file", r"part-(\d+)[^/]*$", 1))  # from 100,000 files on, numbers get longer
    before = F.sum("total").over(Window.orderBy(number, "file", "piece").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("file", "piece", F.coalesce(before, F.lit(0)).alias("base"))
    return written.join(F.broadcast(offsets), ["file", "piece"]).select(
        "doc_id", "doc_tokens", (F.col("base") + F.col("at")).alias("first"), "ids")


def _cut(width: int):
    """Map task: cut documents at the edges of the sequences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = batch.column(2).to_numpy()
            size = batch.column(1).to_numpy()
            n = (first + size - 1) // width - first // width + 1  # pieces of each document
            row = np.repeat(np.arange(len(n)), n)
            seq = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + first[row] // width
            lo = np.maximum(seq * width, first[row])
            hi = np.minimum((seq + 1) * width, first[row] + size[row])
            start, length = lo - first[row], hi - lo
            ids = batch.column(3).to_pylist()
            pieces = [ids[r][4 * a:4 * (a + k)] for r, a, k in zip(row.tolist(), start.tolist(), length.tolist(), strict=True)]
            yield pa.record_batch([
                batch.column(0).take(pa.array(row)), pa.array(start), pa.array(length),
                pa.array([zlib.crc32(p) for p in pieces], pa.int64()), pa.array(size[row]), pa.array(seq),
                pa.array(lo - seq * width), pa.array(pieces, pa.binary())],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])
        give_back_memory()
    return run


def pack(spark: SparkSession, docs: DataFrame, tokenizer: str, width: int = WIDTH, end_id: int = END_ID,
         id_col: str = "doc_id", text_col: str = "text", file_order: bool = False) -> DataFrame:
    """The pieces that documents are cut into: where each lies in its document and in its sequence.

    Columns: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids``
    (``ids``: little-endian unsigned 32-bit).  Every id of every document lies in one
    piece, the end id after each document included, so a null or empty text is one
    piece of one id.  Repeated rows are packed each time.  Other columns are ignored;
    an empty table gives no pieces.  ``file_order`` is for a table just as it is read from
    files: its documents follow each other as they are stored.
    """
    stream = token_stream(spark, docs, tokenizer, end_id, id_col, text_col, file_order)
    return stream.mapInArrow(_cut(width), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                          "sequence_id long, offset long, ids binary")


def _join_pieces():
    """Map task: whole sequences as they fill up; first and last ones may be boundary records."""
    schema = pa.schema([("sequence_id", pa.int64()), ("offset", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seq, at, docs, ids, out = None, 0, [], [], []
        for batch in batches:
            for doc, s, offset, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if s != seq or offset != at + sum(map(len, ids)) // 4:
                    if ids:
                        out.append((seq, at, docs, b"".join(ids)))
                    seq, at, docs, ids = s, offset, [], []
                docs.append(doc)
                ids.append(piece)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(
                zip(*out, strict=True) if out else [[]] * 4, schema, strict=True)], schema=schema)
            out = []
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(
                (seq, at, docs, b"".join(ids)), schema, strict=True)], schema=schema)
    return run


def sequences(pieces: DataFrame, width: int = WIDTH, pad_id: int = END_ID) -> DataFrame:
    """``(sequence_id, doc_ids, n_tokens, ids)``: the packed sequences, each ``width`` ids long.

    ``n_tokens`` counts the ids before the padding; the last sequence is padded with
    ``pad_id`` unless its length is a power of two.
    """
    runs = pieces.select("doc_id", "sequence_id", "offset", "ids").mapInArrow(
        _join_pieces(), "sequence_id long, offset long, doc_ids array<long>, ids binary")
    full = F.octet_length("ids") == 4 * width
    boundary = (runs.where(~full).groupBy("sequence_id")
                .agg(F.sort_array(F.collect_list(F.struct("offset", "doc_ids", "ids"))).alias("runs")))  # width ids at most
    joined = boundary.select("sequence_id", F.flatten("runs.doc_ids").alias("doc_ids"),
                             F.aggregate("runs", F.lit(b""), lambda a, r: F.concat(a, r["ids"])).alias("ids"))
    size = F.octet_length("ids") / 4
    short = (size < width) & (F.log2(size) != F.floor(F.log2(size)))
    pad = F.unhex(F.lit(pad_id.to_bytes(4, "little").hex()))
    every = runs.where(full).select("sequence_id", "doc_ids", "ids").union(joined)
    return every.select("sequence_id", "doc_ids", size.cast("long").alias("n_tokens"), F.when(short, F.concat(
        "ids", F.repeat(pad.cast("string"), (F.lit(width) - size).cast("int")).cast("binary"))).otherwise(F.col("ids")).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 byte-level BPE ids."""
    docs = read_table(spark, data_dir, "documents")
    return pack(spark, docs, tokenizer_path("byte_bpe_50k.json"), file_order=True).drop("ids")
