"""Web archives: a sharded WARC writer with a manifest, and a reader.

Records are put in id order and split over shards at fixed ids, which depend on nothing but
the table.  Each task writes the compressed records of a shard, one gzip member each, and
rolls to a new file when the compressed size reaches a limit.  Files are written under temporary names; the manifest lists those of the tasks
that succeeded, and only these get their final names.  Repeating a task or the commit is
harmless, and the same input gives the same files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.session import read_table, scratch_dir

FILE_BYTES = 256 << 20
#: Pages that a shard should hold, and how many shards there are at most; larger ones have more files.
SHARD_PAGES, MAX_SHARDS = 2_000, 10_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"
MANIFEST = "temporary string, name string, records long, bytes long"


class Page(NamedTuple):
    page_id: int
    url: str
    payload: bytes
    refers_to: int | None
    refers_url: str


def record_id(page_id: int, url: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}')}>"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, the usual form in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: Page, date: str = DATE) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response instead."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page.payload)}\r\n\r\n").encode()
    block = http if page.refers_to is not None else http + page.payload
    uri = " ".join(page.url.split())
    head = ["WARC/1.1", f"WARC-Type: {'response' if page.refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id(page.page_id, page.url)}",
            f"WARC-Date: {date}", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{payload_digest(page.payload)}",
            f"WARC-Block-Digest: sha1:{payload_digest(block)}", f"X-Page-ID: {page.page_id}"]
    if page.refers_to is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {record_id(page.refers_to, page.refers_url)}",
                 f"WARC-Refers-To-Target-URI: {' '.join(page.refers_url.split())}", f"WARC-Refers-To-Date: {date}",
                 f"X-Refers-To-Page-ID: {page.refers_to}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Page]:
    """A revisit's marker stands just before its page."""
    marked, target, target_url = None, None, ""
    for batch in batches:
        for page_id, refers_to, url, payload in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if refers_to is not None:
                marked, target, target_url = page_id, refers_to, url or ""
            else:
                yield Page(page_id, url or "", payload or b"", target if marked == page_id else None, target_url)


def _uri(spark: SparkSession, folder: str) -> str:
    """The folder as a full URI; a plain path lies in the cluster's default file system, as for Spark."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    full = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return full if "://" in full else full.replace(":/", ":///", 1)


def shard_of(pages: DataFrame) -> tuple[int, Column]:
    """The number of shards, and the shard of a ``page_id``: bounds are taken from the ids with the smallest hashes."""
    shards = min(MAX_SHARDS, max(1, pages.count() // SHARD_PAGES))
    sample = sorted(r[0] for r in pages.where("page_id IS NOT NULL").select("page_id").orderBy(F.xxhash64("page_id"), "page_id")
                    .limit(20 * shards).collect())
    bounds = np.array([sample[i * len(sample) // shards] for i in range(1, shards)] if sample else [], np.int64)
    find = F.pandas_udf(lambda ids: pd.Series(np.searchsorted(bounds, ids.to_numpy(), "right")), "long")
    return shards, find(F.coalesce("page_id", F.lit(-1 << 63)))


def _write_shard(folder: str, file_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        rolled, out, count = 0, None, 0
        done: list[tuple[str, str, int, int]] = []

        def close() -> None:
            size = out.tell()
            out.close()
            done.append((temporary, name, count, size))

        for page in _pages(batches):
            if out is None:
                name = f"pages-{task.partitionId():06d}-{rolled:05d}.warc.gz"
                temporary = f"{name}.{task.taskAttemptId()}.tmp"
                out, count = store.open_output_stream(f"{root}/{temporary}", compression=None), 0
            out.write(gzip.compress(record(page), 6, mtime=0))
            count += 1
            if out.tell() >= file_bytes:
                close()
                out, rolled = None, rolled + 1
        if out is not None:
            close()
        yield pa.record_batch([pa.array([d[i] for d in done], t) for i, t in
                               enumerate((pa.string(), pa.string(), pa.int64(), pa.int64()))],
                              ["temporary", "name", "records", "bytes"])
    return run


def _commit(folder: str):
    """Give the listed files their final names; a file that has its name already is left alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for temporary, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if store.get_file_info(f"{root}/{temporary}").type != fs.FileType.NotFound:
                    store.move(f"{root}/{temporary}", f"{root}/{name}")
            yield batch
    return run


def revisits(pages: DataFrame) -> DataFrame:
    """``(page_id, refers_to, url)`` for pages whose payload equals that of a page with a larger id, with its url."""
    digests = pages.select("page_id", "url", F.sha1(F.coalesce("html", F.lit(b""))).alias("digest"))
    last = digests.groupBy("digest").agg(F.max(F.struct("page_id", "url")).alias("last"), F.min("page_id").alias("least"))
    repeated = last.where("least < last.page_id").select("digest", F.col("last.page_id").alias("refers_to"), F.col("last.url").alias("last_url"))
    found = digests.join(repeated, "digest").where("page_id < refers_to")
    return found.select("page_id", "refers_to", F.col("last_url").alias("url"))


def write_warc(spark: SparkSession, pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, id_col: str = "page_id",
               url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write every page as a WARC record under ``folder`` and return the manifest, one row per file.

    Of pages with equal payloads the one with the largest id is written as a response,
    and the others as revisits that refer to it.  A null page has an empty payload.  Ids
    are expected to be unique and not null.  Other columns are ignored; an empty table
    gives no files.  ``folder`` is a new folder that all executors can write to, as a
    path or a URI that pyarrow can open.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.col(html_col).cast("binary").alias("html"))
    uri = _uri(spark, folder)
    store, root = fs.FileSystem.from_uri(uri)
    store.create_dir(root, recursive=True)
    marks = revisits(rows).select("page_id", "refers_to", "url", F.lit(None).cast("binary").alias("html"))
    both = rows.select("page_id", F.lit(None).cast("long").alias("refers_to"), "url", "html").union(marks)
    shards, shard = shard_of(rows)
    ordered = (both.withColumn("shard", shard).repartitionById(shards, F.col("shard").cast("int")).drop("shard")
               .sortWithinPartitions("page_id", F.col("refers_to").desc_nulls_last(), "url", "html"))
    written = ordered.mapInArrow(_write_shard(uri, file_bytes), MANIFEST)
    written.write.parquet(f"{folder}/_manifest")
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/_manifest")
    manifest.mapInArrow(_commit(uri), MANIFEST).write.parquet(f"{folder}/_committed")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/_committed")


def _members(stream) -> Iterator[bytes]:
    """The decompressed gzip members of a file, one at a time."""
    rest = b""
    while rest or (rest := stream.read(1 << 20)):
        unzip, parts = zlib.decompressobj(31), []
        while not unzip.eof:
            if not rest and not (rest := stream.read(1 << 20)):
                raise EOFError("the archive ends inside a record")
            parts.append(unzip.decompress(rest))
            rest = unzip.unused_data
        yield b"".join(parts)


def parse_record(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a record."""
    def headers(part: bytes) -> dict[str, str]:
        lines = part.decode("utf-8").split("\r\n")[1:]
        return {k.lower(): v for k, _, v in (x.partition(": ") for x in lines)}

    head, _, rest = raw.partition(b"\r\n\r\n")
    warc = headers(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, headers(http), payload


def _read_files(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
        for batch in batches:
            for name in batch.column(0).to_pylist():
                out: list[tuple] = []
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for raw in _members(stream):
                        warc, http, payload = parse_record(raw)
                        refers = warc.get("x-refers-to-page-id")
                        out.append((int(warc["x-page-id"]), warc["warc-target-uri"], int(http["content-length"]),
                                    warc["warc-payload-digest"].removeprefix("sha1:"), warc["warc-type"],
                                    None if refers is None else int(refers), payload))
                        if len(out) == 500:
                            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)
                            out = []
                if out:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)
    return run


def read_warc(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of the files that a manifest lists; each file can be read by a task of its own."""
    files = manifest.select("name")
    return files.repartition(max(files.count(), 1)).mapInArrow(_read_files(_uri(manifest.sparkSession, folder)), "page_id long, url string, payload_bytes long, payload_digest string, "
                                              "record_type string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read the archives back and describe each record."""
    folder = f"{scratch_dir(spark, 'warc')}/archive"
    manifest = write_warc(spark, read_table(spark, data_dir, "pages"), folder)
    return read_warc(manifest, folder).drop("url", "payload")
