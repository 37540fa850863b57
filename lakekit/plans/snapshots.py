"""The bug tracker's state at the end of every month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.functions.times import parse_tracker_time
from lakekit.operators.tables import ensure_database, reload_table, table_location
from lakekit.plans.bugs import BUG_KEY, status_code
from lakekit.session import read_table, use_utc


def month_end_statuses(bugs: DataFrame, tracking: DataFrame, lookup: DataFrame) -> DataFrame:
    """``month, projectid, status_name, bugs``: how many bugs stood in which status when each month ended.

    A bug is never repeated for every month.  It adds one row where it enters a status and
    one where it leaves it, and running sums over the few (project, status) pairs
    give the counts of all months, quiet ones included.
    """
    created = (bugs.select(*BUG_KEY, parse_tracker_time("createdtime_local").alias("created")).where("created IS NOT NULL")
               .groupBy(*BUG_KEY).agg(F.to_date(F.date_trunc("month", F.min("created"))).alias("since")))
    changes = (tracking.select(*BUG_KEY, parse_tracker_time("dateassigned").alias("at"), status_code(F.col("progress_status_id")).alias("code"))
               .where("at IS NOT NULL AND code IS NOT NULL")
               .groupBy(*BUG_KEY, F.to_date(F.date_trunc("month", "at")).alias("month")).agg(F.max(F.struct("at", "code")).alias("latest")))
    changes = changes.join(created, BUG_KEY).select(*BUG_KEY, F.greatest("month", "since").alias("month"), "latest")
    none = F.lit(None).cast(changes.schema["latest"].dataType)
    states = (changes.union(created.select(*BUG_KEY, "since", none)).groupBy(*BUG_KEY, "month").agg(F.max("latest").alias("latest")))
    until = F.lead("month").over(Window.partitionBy(*BUG_KEY).orderBy("month"))  # one row per bug and month with a change
    states = states.select("projectid", F.col("latest.code").alias("code"), "month", until.alias("until"))
    steps = states.select("projectid", "code", F.inline(F.array(
        F.struct("month", F.lit(1).alias("n")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("n")))))
    steps = steps.groupBy("projectid", "code", "month").agg(F.sum("n").alias("n"))

    names = lookup.select("projectid", F.col("progressstatusid").alias("code"), F.col("progressstatusname").alias("status_name"))
    named = steps.join(names, ["projectid", "code"], "left").groupBy("projectid", "status_name", "month").agg(F.sum("n").alias("n"))
    named = named.where("month IS NOT NULL").withColumn("last", F.max("month").over(Window.partitionBy()))  # months, not bugs
    status = Window.partitionBy("projectid", "status_name").orderBy("month")
    spans = named.select("projectid", "status_name", "month", "last", F.sum("n").over(status).alias("bugs"),
                         F.lead("month").over(status).alias("until")).where("bugs > 0")
    end = F.coalesce(F.add_months("until", -1), F.col("last"))
    months = F.explode(F.sequence("month", end, F.expr("INTERVAL 1 MONTH")))
    return spans.select(months.alias("month"), "projectid", "status_name", "bugs")


def tracker_month_end_snapshot(spark: SparkSession, data_dir: str, database: str = "lakekit",
                               table: str = "tracker_month_ends") -> DataFrame:
    """Rebuild the month-end snapshot and save it as a table in place of the earlier one."""
    use_utc(spark)
    ensure_database(spark, database)
    tables = [read_table(spark, data_dir, name) for name in ("bugs", "bugtracking", "progress_status_lookup")]
    return reload_table(month_end_statuses(*tables), f"{database}.{table}", table_location(spark, table, database))
