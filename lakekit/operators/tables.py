"""Table and file sinks, views and catalog operations.

Persistent tables are Parquet.  Jobs that own a table give it an explicit
location, so the table outlives the session catalog and can be re-registered later
(``register_table``).  ``spark.lakekit.tables.dir`` names the folder for them; without
it they lie under the shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakekit.session import checkpoint_root

DEFAULT_DATABASE = "lakekit"


def tables_root(spark: SparkSession) -> str:
    """The shared folder that holds databases and job-owned tables."""
    return (spark.conf.get("spark.lakekit.tables.dir", None) or f"{checkpoint_root(spark)}/lakekit").rstrip("/")


def quote(*parts: str) -> str:
    """A dotted name with every part back-quoted (names may hold blanks)."""
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE, location: str | None = None) -> str:
    """Create the database if needed (placed under ``tables_root``)."""
    loc = location or f"{tables_root(spark)}/warehouse/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)} LOCATION '{loc}'")
    return database


def table_location(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> str:
    """The folder a job-owned table lives in."""
    return f"{tables_root(spark)}/tables/{database}/{name}"


def save_table(df: DataFrame, name: str, location: str | None = None) -> None:
    """Persist a new Parquet table; an existing table is an error."""
    w = df.write.format("parquet").mode("errorifexists")
    if location:
        w = w.option("path", location)
    w.saveAsTable(name)


def save_query_result(spark: SparkSession, sql: str, name: str, location: str | None = None) -> DataFrame:
    """Persist the result of a SQL query as a new Parquet table; returns it."""
    save_table(spark.sql(sql), name, location)
    return spark.table(name)


def reload_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Replace a Parquet table with ``df``, which may read the table itself.

    The rows go to a new folder under ``location``, and only then does the table switch
    to it, so a failed write leaves the old table as it was.  Folders of earlier
    versions stay until their owner removes them.  Returns the persisted table.
    """
    spark = df.sparkSession
    version = f"{location.rstrip('/')}/version-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(version)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=version, source="parquet", schema=df.schema)
    return spark.table(name)


def register_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Register existing files as a table (no copy), replacing any old entry."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{location}'")
    return spark.table(name)


def export_parquet(df: DataFrame, uri: str) -> None:
    """Write Parquet files for downstream tools; an existing output is an error."""
    df.write.mode("errorifexists").parquet(uri)


def export_format(df: DataFrame, uri: str, fmt: str, **options: str) -> None:
    """Write through any installed data source; an existing output is an error."""
    df.write.format(fmt).options(**options).mode("errorifexists").save(uri)


def view_from_frame(df: DataFrame, name: str) -> DataFrame:
    """Register or replace a session view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def view_from_sql(spark: SparkSession, sql: str, name: str) -> DataFrame:
    """Define or replace a session view from a query."""
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {quote(name)} AS {sql}")
    return spark.table(quote(name))


def drop_table(spark: SparkSession, name: str, if_exists: bool = True) -> None:
    """Drop a table, tolerantly by default."""
    spark.sql(f"DROP TABLE {'IF EXISTS ' if if_exists else ''}{name}")


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Column names and types (nested types in full) as ``col_name, data_type, comment``."""
    return spark.sql(f"DESCRIBE TABLE {name}")


def show_create_table(spark: SparkSession, name: str) -> DataFrame:
    """The DDL that recreates a table, as one ``createtab_stmt`` row."""
    return spark.sql(f"SHOW CREATE TABLE {name}")


def use_catalog(spark: SparkSession, catalog: str) -> None:
    """Make ``catalog`` the session's current catalog."""
    spark.catalog.setCurrentCatalog(catalog)


def qualified_scan(spark: SparkSession, catalog: str, database: str, table: str) -> DataFrame:
    """Read ``catalog.database.table`` with every part quoted."""
    return spark.table(quote(catalog, database, table))
