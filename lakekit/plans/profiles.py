"""One profile per player, from match telemetry and client events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.operators.tables import ensure_database, reload_table, table_location
from lakekit.plans.landing import distinct_events, event_time
from lakekit.plans.telemetry import completion_by_player, play_by_player
from lakekit.session import read_table, use_utc


def spending_by_player(events: DataFrame) -> DataFrame:
    """Per player: purchases, revenue, crashes and the time of the latest client event."""
    bought = F.col("kind") == "purchase"
    return (events.where(F.col("player_id").isNotNull()).groupBy("player_id")
            .agg(F.count_if(bought).alias("purchases"), F.sum(F.when(bought, F.col("value"))).alias("revenue"),
                 F.count_if(F.col("kind") == "crash").alias("crashes"), F.max(event_time(F.col("ts_ms"))).alias("last_seen")))


def player_profiles(pond: DataFrame, lines: DataFrame) -> DataFrame:
    """Every player of either source with the figures of both; figures without rows are 0, ``last_seen`` is null.

    Each source is reduced to one row per player before they meet, so a player with
    very many events costs the join no more than any other.
    """
    spending = spending_by_player(distinct_events(lines, ["ts_ms", "kind", "player_id", "value"]))
    joined = (play_by_player(pond).join(completion_by_player(pond).drop("completion_pct"), "player_id", "left")
              .join(spending, "player_id", "full"))
    counts = ["matches", "passes", "completed", "scores", "purchases", "revenue", "crashes"]
    return joined.na.fill(0, counts).select("player_id", *counts, "last_seen")


def player_profile(spark: SparkSession, data_dir: str, database: str = "lakekit", table: str = "player_profiles") -> DataFrame:
    """Rebuild the profiles and save them as a table in place of the earlier ones."""
    use_utc(spark)
    ensure_database(spark, database)
    profiles = player_profiles(read_table(spark, data_dir, "single_player_pond"), read_table(spark, data_dir, "landing_events"))
    return reload_table(profiles, f"{database}.{table}", table_location(spark, table, database))
