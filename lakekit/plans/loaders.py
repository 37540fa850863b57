"""Loads and exports: CSV exports into Parquet tables, the product catalog ETL,
remote reads, catalog-qualified reads and a persisted bug-history table."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.operators.bulk import _hadoop_exists
from lakekit.operators.tables import (
    DEFAULT_DATABASE, ensure_database, export_format, export_parquet, quote, register_table, reload_table,
    show_create_table, table_location,
)
from lakekit.plans import bugs as bug_plans
from lakekit.plans.catalog import top_by_average
from lakekit.session import use_utc
from lakekit.sources.files import NO_TEXT, csv_scan, uri_scan


@dataclass(frozen=True)
class CsvTableSpec:
    """One CSV export to load: target table name, file path and read options."""
    name: str
    path: str
    options: dict[str, str] = field(default_factory=dict)


# Read options per tracker and telemetry export.  The exports double quotes
# inside quoted fields, so every file is read with the quote as its escape:
# the telemetry payloads (JSON with commas and quotes) and free-text summaries
# then stay in one field.
SOURCE_TABLE_OPTIONS = {
    "bugs": {"escape": '"'},
    "bugtracking": {"escape": '"'},
    "progress_status_lookup": {"escape": '"'},
    "single_player_pond": {"escape": '"'},
}


def load_tables(spark: SparkSession, specs: list[CsvTableSpec], database: str = DEFAULT_DATABASE) -> DataFrame:
    """Load each CSV (header names, inferred types) into a Parquet table of the
    same name, replacing an earlier load and any folder it left; returns
    ``table_name, row_count`` counted from the written tables."""
    ensure_database(spark, database)
    counts = []
    for spec in specs:
        df = csv_scan(spark, spec.path, **spec.options)
        name = spec.name.lower()
        table = reload_table(df, f"{quote(database)}.{quote(name)}", table_location(spark, name, database))
        counts.append(table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"),
                                                                             "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def catalog_etl(spark: SparkSession, source_uri: str, summary_table: str, parquet_out: str, second_out: str,
                second_format: str = "orc", storage_options: dict[str, str] | None = None,
                renames: dict[str, str] | None = None, k: int = 3, summary_location: str | None = None) -> DataFrame:
    """Read the product CSV, rename columns, save the top-k names by mean list
    price as ``summary_table`` and export every renamed row twice: Parquet to
    ``parquet_out`` and ``second_format`` to ``second_out``.

    All outputs are checked first; if any exists the job fails before writing.
    Returns the summary table.
    """
    for path in (parquet_out, second_out, summary_location):
        if path is None:
            continue
        if _hadoop_exists(spark, path):
            raise FileExistsError(f"output {path} already exists; nothing written")
    if spark.catalog.tableExists(summary_table):
        raise FileExistsError(f"table {summary_table} already exists; nothing written")
    products = uri_scan(spark, source_uri, "csv", storage_options, header="true", inferSchema="true",
                        escape='"', nullValue=NO_TEXT)
    for old, new in (renames or {"Category": "BikeCategory"}).items():
        products = products.withColumnRenamed(old, new)
    summary = top_by_average(products, "ProductName", "ListPrice", k)
    writer = summary.write.format("parquet").mode("errorifexists")
    if summary_location:
        writer = writer.option("path", summary_location)
    writer.saveAsTable(summary_table)
    export_parquet(products, parquet_out)
    export_format(products, second_out, second_format)
    return spark.table(summary_table)


def read_remote_products(spark: SparkSession, uri: str, storage_options: dict[str, str] | None = None) -> DataFrame:
    """Products CSV from a storage address, typed without an inference pass:
    columns are read as text by header name and cast (empty fields NULL)."""
    raw = uri_scan(spark, uri, "csv", storage_options, header="true", inferSchema="false", escape='"')
    return raw.select(F.col("ProductID").try_cast("bigint").alias("ProductID"), "ProductName", "Category",
                      F.col("ListPrice").try_cast("double").alias("ListPrice"))


def qualified_table_read(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE,
                         table: str = "bugs") -> DataFrame:
    """Register the bugs table, under a name of its own, in a database of the current catalog (its
    files are used in place) and read it back as ``catalog.database.table``
    with every part quoted."""
    use_utc(spark)
    ensure_database(spark, database)
    name = f"{table}_in_place"
    register_table(spark, f"{quote(database)}.{quote(name)}", f"{data_dir.rstrip('/')}/{table}.parquet")
    catalog = spark.catalog.currentCatalog()
    return spark.table(quote(catalog, database.upper(), name.upper()))


def bug_history_table_refresh(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE,
                              table: str = "bug_status_history") -> DataFrame:
    """Persist the joined bug status history as a table, fully replaced (table
    and folder) on every run; returns the persisted table."""
    ensure_database(spark, database)
    history = bug_plans.bug_status_history(spark, data_dir)
    return reload_table(history, f"{quote(database)}.{quote(table)}", table_location(spark, table, database))


def summary_ddl(spark: SparkSession, table: str) -> DataFrame:
    """The statement that recreates a saved table."""
    return show_create_table(spark, table)
