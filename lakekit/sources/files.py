"""Readers for delimited text, object-store URIs, tables and file listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: A null marker that no file holds: then an empty field reads as NULL and quoted empty text as "".
NO_TEXT = "\u0001"


def csv_scan(spark: SparkSession, path: str, header: bool = True, sep: str = ",", schema: str | None = None,
             **options: str) -> DataFrame:
    """Delimited text with names from the header and inferred types (or a
    declared schema).  Values are kept as written: no trimming, only empty
    fields read as NULL, and quoted empty text stays empty text."""
    r = (spark.read.option("header", header).option("sep", sep)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("nullValue", NO_TEXT))
    r = r.schema(schema) if schema else r.option("inferSchema", True)
    return r.options(**options).csv(path)


def csv_scan_escaped(spark: SparkSession, path: str, escape: str = '"', **options: str) -> DataFrame:
    """Like :func:`csv_scan` for files whose quoted fields double their quotes,
    so embedded JSON (commas and quotes included) stays in one field."""
    return csv_scan(spark, path, escape=escape, **options)


def uri_scan(spark: SparkSession, uri: str, fmt: str = "csv", storage_options: dict[str, str] | None = None,
             **format_options: str) -> DataFrame:
    """Read a caller-named format from a URI (``file:``, ``s3a:``, ``abfss:``...).

    Storage credentials go in ``storage_options`` and are passed to this read
    only, as data-source options; they are never set on the session or
    written into outputs.
    """
    r = spark.read.format(fmt)
    if storage_options:
        r = r.options(**storage_options)
    return r.options(**format_options).load(uri)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """A whole table or view."""
    return spark.read.table(name)


def file_inventory(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """Data files under ``root``: ``path`` (relative to ``root``),
    ``size_bytes`` and ``modified_at``.

    The listing is a distributed ``binaryFile`` scan that never reads file
    contents.  Empty files are dropped, as are files whose names start with
    '_' or '.', which the file source already skips.
    """
    base = root.rstrip("/")
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", recursive).load(base)
               .select("path", "length", "modificationTime"))
    prefix = F.regexp_extract(F.col("path"), r"^(.*?" + _regex_escape(base.split(":", 1)[-1].lstrip("/")) + r"/)", 1)
    rel = F.substring(F.col("path"), F.length(prefix) + 1, 1 << 30)
    return (listing.where(F.col("length") > 0)
                   .select(rel.alias("path"), F.col("length").alias("size_bytes"),
                           F.date_trunc("second", F.col("modificationTime")).alias("modified_at")))


def _regex_escape(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?{}[]\|()" else c for c in text)
