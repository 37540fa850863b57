"""Catalog CSV drop files: validation before loading, merged schema, bulk load.

``feed_file_validation`` works on the raw lines of the drop files
(``feed_file, arrived_at, line_no, line``); the merged schema and the bulk
load work on the files themselves (see :mod:`lakekit.operators.bulk`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.operators.bulk import bulk_load, merged_schema
from lakekit.session import checkpoint_root, read_table, use_utc

DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def validate_feed_files(lines: DataFrame, price_column: str = "ListPrice") -> DataFrame:
    """Per file: header, non-empty data lines, data lines whose price field
    (found by header name, CSV quoting honoured) is non-empty and not a
    decimal number, and the smallest other file with exactly the same lines.

    Identical files are found by a per-file fingerprint (line count and two
    independent 64-bit hash sums over ``(line_no, line)``), so no pair of
    files is ever compared directly.  The per-file summary (header and
    fingerprint) is computed in one aggregate and checkpointed for its reuses.
    """
    checkpoint_root(lines.sparkSession)
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.col("line"), F.col("line_no"), F.lit("fingerprint")).cast("decimal(38,0)")
    per_file = (lines.groupBy("feed_file")
                     .agg(F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
                          F.count(F.lit(1)).alias("n"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2"))
                     .checkpoint())
    headers = per_file.select("feed_file", "header")
    width = headers.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    data = (lines.where((F.col("line_no") > 1) & (F.col("line") != F.lit("")))
                 .join(headers, "feed_file", "left"))
    pos = F.array_position(F.split("header", ","), F.lit(price_column))
    fields = F.from_csv(F.col("line"), schema, {"escape": '"', "mode": "PERMISSIVE"})
    price = F.when(pos > 0, F.element_at(F.array(*[fields.getField(f"c{i}") for i in range(width)]), pos.cast("int")))
    bad = (price.isNotNull() & (price != F.lit("")) & ~price.rlike(DECIMAL_NUMBER))
    counts = (data.groupBy("feed_file")
                  .agg(F.count(F.lit(1)).alias("data_rows"), F.count_if(bad).alias("bad_price_rows")))

    fp = ["n", "h1", "h2"]
    first = per_file.groupBy(*fp).agg(F.min("feed_file").alias("m1"))
    second = (per_file.join(first, fp).where(F.col("feed_file") != F.col("m1"))
                      .groupBy(*fp).agg(F.min("feed_file").alias("m2")))
    dup = (per_file.join(first, fp).join(second, fp, "left")
                   .select("feed_file", "header", F.when(F.col("feed_file") == F.col("m1"), F.col("m2"))
                                                   .otherwise(F.col("m1")).alias("duplicate_of")))
    return (dup.join(counts, "feed_file", "left")
               .select("feed_file", "header",
                       F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
                       F.coalesce("bad_price_rows", F.lit(0)).cast("bigint").alias("bad_price_rows"),
                       "duplicate_of"))


def feed_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each catalog drop file: header, data rows, bad prices, copies."""
    use_utc(spark)
    return validate_feed_files(read_table(spark, data_dir, "feed_lines"))


def feed_schema(spark: SparkSession, source: str) -> DataFrame:
    """Merged schema of all drop files under ``source``."""
    return merged_schema(spark, source)


# Columns of the catalog table that are not text; prices stay text as written,
# because some drops carry prices that are not numbers.
CATALOG_TYPES = {"ProductID": "bigint", "Discontinued": "boolean"}


def load_catalog_drops(spark: SparkSession, source: str, table: str, location: str) -> DataFrame:
    """Load new drop files under ``source`` into ``table`` (created on first use)."""
    return bulk_load(spark, table, source, location, column_types=CATALOG_TYPES, other_type="string")
