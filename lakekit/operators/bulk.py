"""Bulk loads of delimited files into one table, with schema merging.

Files with different headers are loaded by header name, not by position:
each file's header is read on the executors, files are grouped by header,
each group is scanned once with its own header, and the groups are unioned
by name.  Column types follow one rule everywhere: the narrowest of bigint,
double, boolean and string that parses every non-empty value.

Repeat loads skip files already loaded, which a log beside the table names, and
new columns are added to the table (earlier rows read NULL).  A file with a value that the
table's type cannot hold is refused before anything is written; the others are loaded.
A Parquet append is not transactional: use one writer per table.
"""

from __future__ import annotations

import csv
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql import functions as F

SOURCE_FILE = "source_file"
LOG = "path string, reason string, load long"

# Type candidates, narrowest first, and what a wider type may absorb.
TYPE_ORDER = ["bigint", "double", "boolean", "string"]
WIDENS_TO = {
    "bigint": {"bigint"},
    "double": {"bigint", "double"},
    "boolean": {"boolean"},
    "string": {"bigint", "double", "boolean", "string"},
}


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def parses_as(c: Column, dtype: str) -> Column:
    """True when the text parses as ``dtype`` (booleans are true/false in any case)."""
    if dtype == "boolean":
        return F.lower(c).isin("true", "false")
    if dtype == "double":
        return c.try_cast("double").isNotNull() & c.rlike("^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")
    if dtype == "bigint":
        return c.rlike("^[+-]?[0-9]+$") & c.try_cast("bigint").isNotNull()
    return F.lit(True)


def file_headers(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """The column names of each file, from its first line; the rest of the file is not read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def header(path: str) -> list[str]:
        at = jvm.org.apache.hadoop.fs.Path(path)
        stream, codec = at.getFileSystem(conf).open(at), codecs.getCodec(at)
        try:
            text = codec.createInputStream(stream) if codec else stream
            line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine()
        finally:
            stream.close()
        return next(csv.reader([(line or "").removeprefix("\ufeff")], quotechar='"', doublequote=True), [])

    with ThreadPoolExecutor(32) as pool:
        return dict(zip(paths, pool.map(header, paths), strict=True))


def plain_path(file_path: Column) -> Column:
    """The plain path of a URL-encoded ``_metadata.file_path`` (a literal '+'
    stays '+')."""
    return F.try_url_decode(F.regexp_replace(file_path, "[+]", "%2B"))


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """Non-empty files under ``source`` without reading them: ``file_path`` (the
    URL-encoded form Spark reports as ``_metadata.file_path``) and ``path`` (the
    plain path, for reading)."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
            .where(F.col("length") > 0)
            .select(F.col("_metadata.file_path").alias("file_path"), "path"))


def read_by_header(spark: SparkSession, headers: dict[str, list[str]], csv_options: dict[str, str] | None = None) -> DataFrame:
    """All rows of the listed files as text columns aligned by header name, plus
    ``source_file``; empty fields are NULL.  One scan per distinct header."""
    opts = {"header": "true", "escape": '"', "inferSchema": "false", "mode": "PERMISSIVE"}
    opts.update(csv_options or {})
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, names in headers.items():
        groups.setdefault(tuple(names), []).append(path)
    out = spark.createDataFrame([], f"{SOURCE_FILE} string")
    for names, files in groups.items():
        if names:  # a file whose first line is blank has no columns
            df = spark.read.options(**opts).schema(StructType([StructField(n, StringType(), True) for n in names])).csv(files)
            part = df.select(*[F.when(_nonempty(F.col(f"`{c}`")), F.col(f"`{c}`")).alias(c) for c in names],
                             plain_path(F.col("_metadata.file_path")).alias(SOURCE_FILE))
            out = part.unionByName(out, allowMissingColumns=True) if len(out.columns) == 1 else out.unionByName(part, allowMissingColumns=True)
    return out


def infer_text_types(rows: DataFrame, columns: list[str]) -> dict[str, str]:
    """Narrowest type per text column that parses all its non-empty values (one aggregate)."""
    if not columns:
        return {}
    aggs = []
    for c in columns:
        col = F.col(f"`{c}`")
        for t in TYPE_ORDER[:-1]:
            aggs.append(F.count_if(_nonempty(col) & ~parses_as(col, t)).alias(f"{c}\u0000{t}"))
    stats = rows.agg(*aggs).first().asDict()
    out = {}
    for c in columns:
        out[c] = next((t for t in TYPE_ORDER[:-1] if stats[f"{c}\u0000{t}"] == 0), "string")
    return out


def merge_type(a: str | None, b: str) -> str:
    """The narrowest type that holds both."""
    if a is None or a == b:
        return b
    for t in TYPE_ORDER:
        if {a, b} <= WIDENS_TO[t]:
            return t
    return "string"


def cast_text(c: Column, dtype: str) -> Column:
    if dtype == "boolean":
        return F.when(F.lower(c) == "true", True).when(F.lower(c) == "false", False)
    return c.try_cast(dtype) if dtype != "string" else c


def _hadoop_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _log(spark: SparkSession, location: str, step: str) -> DataFrame:
    """Paths and reasons that earlier loads logged under ``step``."""
    folder = f"{location.rstrip('/')}_loads/{step}"
    if not _hadoop_exists(spark, folder):
        return spark.createDataFrame([], LOG)
    return spark.read.schema(LOG).parquet(folder)


def _loaded_files(spark: SparkSession, table: str, location: str) -> DataFrame:
    """``path`` of every file in the table.  The table itself is only asked about files of a load that was cut off."""
    if not _hadoop_exists(spark, f"{location.rstrip('/')}_loads/begun"):
        return spark.table(table).select(F.col(SOURCE_FILE).alias("path")).distinct()
    done = _log(spark, location, "done").select("path")
    unsure = [r["path"] for r in _log(spark, location, "begun").select("path").join(done, "path", "left_anti").collect()]
    if not unsure:
        return done
    return done.union(spark.table(table).where(F.col(SOURCE_FILE).isin(unsure)).select(SOURCE_FILE).distinct())


def refused_files(spark: SparkSession, location: str) -> DataFrame:
    """``path, reason``: the files that the latest load of the table at ``location`` refused."""
    latest = _log(spark, location, "refused")
    return latest.where(F.col("load") == latest.agg(F.max("load")).first()[0]).where("path IS NOT NULL").select("path", "reason")


def _misfits(rows: DataFrame, types: dict[str, str]) -> DataFrame:
    """``path, reason`` of the files that hold values which do not fit the given types."""
    bad = [F.when(F.count_if(_nonempty(F.col(f"`{c}`")) & ~parses_as(F.col(f"`{c}`"), t)) > 0, F.lit(f"column {c!r} holds values that are no {t}"))
           for c, t in types.items() if t != "string"]
    reasons = rows.groupBy(F.col(SOURCE_FILE).alias("path")).agg(F.concat_ws("; ", *bad).alias("reason"))
    return reasons.where("reason != ''")


def bulk_load(spark: SparkSession, table: str, source: str, location: str,
              csv_options: dict[str, str] | None = None, column_types: dict[str, str] | None = None,
              other_type: str | None = None, strict: bool = False) -> DataFrame:
    """Load the delimited files under ``source`` that the table does not hold yet.

    The first load creates the table at ``location``.  ``column_types`` declares
    the type of named columns and ``other_type`` that of all others; without it they
    get the narrowest type that holds their values.  A column without values keeps its
    type, or is text if it is new.  A file with values that a declared or existing column
    type cannot hold is refused, and tried again by the next load; :func:`refused_files`
    tells why.  With ``strict``, one such file stops the load before anything is written.
    Returns the table.
    """
    if _hadoop_exists(spark, location.rstrip("/") + "/_spark_metadata"):
        raise ValueError(f"{table} is written by a stream; batch appends would be invisible to its readers")
    exists = spark.catalog.tableExists(table)
    listing = list_files(spark, source).select("path")
    if exists:
        listing = listing.join(_loaded_files(spark, table, location), "path", "left_anti")
    paths = [r["path"] for r in listing.collect()]  # new files only
    if not paths:
        return spark.table(table) if exists else spark.createDataFrame([], f"{SOURCE_FILE} string")

    current = {f.name: f.dataType.simpleString() for f in spark.table(table).schema.fields} if exists else {}
    rows = read_by_header(spark, file_headers(spark, paths), csv_options).cache()
    try:
        fixed = {c: t for c in rows.columns if c != SOURCE_FILE
                 and (t := current.get(c) or (column_types or {}).get(c, other_type)) is not None}
        refused = {r["path"]: r["reason"] for r in _misfits(rows, fixed).collect()}
        if refused and strict:
            path, reason = min(refused.items())
            raise TypeError(f"{path}: {reason}; nothing written")
        log, load = f"{location.rstrip('/')}_loads", time.time_ns()
        _write_log(spark, f"{log}/refused", load, refused or {None: None})
        fitting = rows.where(~F.col(SOURCE_FILE).isin(list(refused))) if refused else rows
        files = {path: None for path in paths if path not in refused}
        if files:
            _write_log(spark, f"{log}/begun", load, files)
            _append(spark, table, fitting, fixed, current, location)
            _write_log(spark, f"{log}/done", load, files)
    finally:
        rows.unpersist()
    return spark.table(table) if spark.catalog.tableExists(table) else spark.createDataFrame([], f"{SOURCE_FILE} string")


def _write_log(spark: SparkSession, folder: str, load: int, files: dict) -> None:
    spark.createDataFrame([(path, reason, load) for path, reason in files.items()], LOG).coalesce(1).write.mode("append").parquet(folder)


def _append(spark: SparkSession, table: str, rows: DataFrame, fixed: dict[str, str], current: dict[str, str], location: str) -> None:
    """Write rows of text columns into the table with its types, which new columns get from their values."""
    filled = rows.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in rows.columns]).first().asDict()
    names = [c for c in rows.columns if c != SOURCE_FILE]
    types = infer_text_types(rows, [c for c in names if c not in fixed]) | fixed
    types = {c: types[c] if filled[c] or c in fixed else "string" for c in names}
    typed = rows.select(*[cast_text(F.col(f"`{c}`"), types[c]).alias(c) for c in names], SOURCE_FILE)
    if not current:
        typed.write.format("parquet").option("path", location).saveAsTable(table)
        return
    if added := [c for c in names if c not in current]:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'`{c}` {types[c].upper()}' for c in added)})")
    typed.select(*[F.col(f"`{c}`") if c in typed.columns else F.lit(None).cast(current.get(c, "string")).alias(c)
                   for c in spark.table(table).columns]).write.format("parquet").mode("append").saveAsTable(table)
    spark.catalog.refreshTable(table)


def merged_schema(spark: SparkSession, source: str, csv_options: dict[str, str] | None = None) -> DataFrame:
    """Every header column name across the delimited files under ``source``
    with the one type that holds all its values and the number of files whose
    header has it (header-only files included)."""
    headers = file_headers(spark, [r["path"] for r in list_files(spark, source).collect()])
    rows = read_by_header(spark, headers, csv_options)
    types = infer_text_types(rows, [c for c in rows.columns if c != SOURCE_FILE])
    files = Counter(name for names in headers.values() for name in dict.fromkeys(names))
    return spark.createDataFrame([(c, types[c], files[c]) for c in types], "column_name string, data_type string, file_count long")
