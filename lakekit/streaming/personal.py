"""Ingestion into personal tables: every user gets a table and progress of their own.

Names are derived from the user, so several people can try out the same landed files
without touching each other's work.  Clearing drops the table and starts new progress
together; one without the other would lose or repeat records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakekit.functions.text import user_scoped_name
from lakekit.operators.tables import DEFAULT_DATABASE, drop_table, ensure_database, quote
from lakekit.sources.files import table_scan
from lakekit.streaming.ingest import full_refresh, ingest_increment, new_generation

SUFFIX = "etl_quickstart"


@dataclass(frozen=True)
class PersonalIngest:
    """A user's table ``<user>_etl_quickstart`` and the progress folder of the same name.

    Characters of the user name outside a-z, A-Z and 0-9 become underscores.  The catalog
    ignores case in table names, so users who differ only in that share a table.
    """

    spark: SparkSession
    table_name: str
    state_dir: str
    database: str = DEFAULT_DATABASE

    @classmethod
    def of(cls, spark: SparkSession, state_root: str, user: str | None = None, database: str = DEFAULT_DATABASE) -> PersonalIngest:
        """The ingestion of ``user``, by default the session's; its progress lies under ``state_root``."""
        ensure_database(spark, database)
        name = user_scoped_name(spark, SUFFIX, user)
        return cls(spark, name, f"{state_root.rstrip('/')}/{name}", database)

    @property
    def table(self) -> str:
        return quote(self.database, self.table_name)

    def run(self, source: str) -> DataFrame | None:
        """Ingest the files under ``source`` that this user has not ingested yet."""
        return ingest_increment(self.spark, source, self.table, self.state_dir)

    def clear(self, missing_ok: bool = True) -> None:
        """Drop the user's table and start new progress; without ``missing_ok``, a missing table is an error."""
        drop_table(self.spark, self.table, if_exists=missing_ok)
        new_generation(self.spark, self.state_dir)

    def restart(self, source: str) -> DataFrame | None:
        """Clear, then ingest every file under ``source`` again."""
        return full_refresh(self.spark, source, self.table, self.state_dir)

    def rows(self) -> DataFrame:
        """The user's table, read by its name."""
        return table_scan(self.spark, self.table)
