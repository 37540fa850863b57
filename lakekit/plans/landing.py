"""Analytics over JSON lines landed by game clients.

Input rows are raw lines: ``landing_file``, ``arrived_at`` (file modification
time), ``line_no`` and ``record``.  A line is *well-formed* when it is one
complete JSON object.  Clients re-deliver records, so most reports first keep
each ``event_uuid`` once, taking the fields of its first delivery in
``(arrived_at, landing_file, line_no)`` order (:func:`distinct_events`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.functions.json import is_blank, is_json_object, json_fields
from lakekit.functions.times import utc_day_of_millis
from lakekit.operators.tables import ensure_database, reload_table, table_location
from lakekit.session import checkpoint_root, read_table, use_utc

# Fields read from a client record; event_uuid stays a variant so that only
# JSON strings count as ids.
RECORD_DDL = (
    "event_uuid VARIANT, ts DOUBLE, device STRING, kind STRING, player_id BIGINT, build STRING, "
    "value DOUBLE, trace STRING, net STRUCT<type: STRING, rtt_ms: DOUBLE>, region_code STRING"
)
DELIVERY_ORDER = ["arrived_at", "landing_file", "line_no"]
MS_PER_HOUR = 3_600_000.0


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "landing_events")


def parse_records(lines: DataFrame, record: str = "record") -> DataFrame:
    """Well-formed lines with their fields parsed: ``event_uuid`` (text ids
    only), ``ts_ms`` (numeric epoch ms), ``device``, ``kind``, ``player_id``,
    ``build``, ``value``, ``trace``, ``net_type``, ``rtt_ms``, ``region_code``;
    the line's own columns are kept."""
    r = F.from_json(F.col(record), RECORD_DDL)
    uuid = r.getField("event_uuid")
    return (lines.where(is_json_object(F.col(record)))
                 .select(*lines.columns, r.alias("_r"))
                 .select(*lines.columns,
                         F.when(F.schema_of_variant(uuid) == F.lit("STRING"), uuid.cast("string")).alias("event_uuid"),
                         F.col("_r.ts").alias("ts_ms"), F.col("_r.device").alias("device"),
                         F.col("_r.kind").alias("kind"), F.col("_r.player_id").alias("player_id"),
                         F.col("_r.build").alias("build"), F.col("_r.value").alias("value"),
                         F.col("_r.trace").alias("trace"), F.col("_r.net.type").alias("net_type"),
                         F.col("_r.net.rtt_ms").alias("rtt_ms"), F.col("_r.region_code").alias("region_code")))


def event_time(ts_ms: Column) -> Column:
    """Epoch milliseconds to a UTC timestamp."""
    return F.timestamp_millis(ts_ms.cast("bigint"))


EVENT_FIELDS = ["ts_ms", "device", "kind", "player_id", "build", "value", "trace", "net_type", "rtt_ms",
                "region_code", "landing_file"]


def distinct_events(lines: DataFrame, fields: list[str] = EVENT_FIELDS) -> DataFrame:
    """One row per text ``event_uuid``: the ``fields`` of its first delivery and the
    number of well-formed lines carrying it (``deliveries``).

    ``min_by`` over a struct is an ordinary aggregate with map-side combining,
    so re-deliveries collapse before the shuffle and no uuid needs a sort.
    """
    parsed = parse_records(lines).where(F.col("event_uuid").isNotNull())
    first = F.min_by(F.struct(*fields), F.struct(*DELIVERY_ORDER))
    return (parsed.groupBy("event_uuid")
                  .agg(first.alias("f"), F.count(F.lit(1)).alias("deliveries"))
                  .select("event_uuid", *[F.col(f"f.{c}").alias(c) for c in fields], "deliveries"))


def dedup_report(events: DataFrame) -> DataFrame:
    """The deduplicated event table's public columns."""
    return events.select("event_uuid", event_time(F.col("ts_ms")).alias("ts"), "device", "kind", "player_id",
                         F.col("landing_file").alias("first_file"), "deliveries")


# ------------------------------------------------------------- quality


def quarantine_reason(record: Column) -> Column:
    """'empty' for blank lines, 'malformed' for lines that are not one complete
    JSON object, NULL for good lines."""
    return F.when(is_blank(record), F.lit("empty")).when(~is_json_object(record), F.lit("malformed"))


def split_landing(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bad lines with reason, good lines unchanged)."""
    classified = lines.select(*lines.columns, quarantine_reason(F.col("record")).alias("reason"))
    bad = classified.where(F.col("reason").isNotNull()).select("landing_file", "line_no", "reason", "record")
    good = classified.where(F.col("reason").isNull()).drop("reason")
    return bad, good


def landing_quarantine(spark: SparkSession, data_dir: str, database: str = "lakekit") -> DataFrame:
    """Write bad landed lines to a quarantine table and good ones to a clean
    table; returns the quarantine table."""
    ensure_database(spark, database)
    bad, good = split_landing(_landing(spark, data_dir))
    reload_table(good, f"{database}.landing_clean", table_location(spark, "landing_clean", database))
    return reload_table(bad, f"{database}.landing_quarantine", table_location(spark, "landing_quarantine", database))


def record_schema(lines: DataFrame) -> DataFrame:
    """Per top-level field of well-formed records: inferred type (Spark DDL,
    struct fields sorted, the wider type where records disagree), records
    holding it, and the earliest arrival of a file holding it."""
    good = lines.where(is_json_object(F.col("record")))
    return json_fields(good, "record", record_count=F.count(F.lit(1)), first_seen=F.min("arrived_at"))


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema of all landed records, fields of later files included."""
    return record_schema(_landing(spark, data_dir))


def late_records(lines: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per file: records with a numeric ts, those more than ``late_after_hours``
    older than the file's arrival, and the largest lag in hours."""
    parsed = parse_records(lines).where(F.col("ts_ms").isNotNull())
    lag = (F.unix_millis("arrived_at") - F.col("ts_ms")) / F.lit(MS_PER_HOUR)
    return (parsed.select("landing_file", lag.alias("lag"))
                  .groupBy("landing_file")
                  .agg(F.count(F.lit(1)).alias("records"),
                       F.count_if(F.col("lag") > F.lit(late_after_hours)).alias("late_records"),
                       F.max("lag").alias("max_lag_hours")))


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late records per landed file."""
    return late_records(_landing(spark, data_dir))


# ------------------------------------------------------------- business reports


def purchase_revenue(events: DataFrame) -> DataFrame:
    """Per UTC day: purchases, revenue and distinct paying players."""
    p = events.where(F.col("kind") == F.lit("purchase"))
    return (p.groupBy(utc_day_of_millis(F.col("ts_ms")).alias("day"))
             .agg(F.count(F.lit(1)).alias("purchases"), F.sum("value").alias("revenue"),
                  F.count_distinct("player_id").alias("payers")))


def daily_purchase_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily purchases, revenue and payers."""
    return purchase_revenue(distinct_events(_landing(spark, data_dir)))


def crash_rate(events: DataFrame) -> DataFrame:
    """Per build: app opens, crashes and crashes per thousand opens."""
    k = F.col("kind")
    return (events.groupBy("build")
                  .agg(F.count_if(k == F.lit("app_open")).alias("opens"), F.count_if(k == F.lit("crash")).alias("crashes"))
                  .withColumn("crashes_per_1000", F.try_divide(F.col("crashes") * 1000.0, F.col("opens"))))


def crash_rate_by_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per thousand app opens per build."""
    return crash_rate(distinct_events(_landing(spark, data_dir)))


def latency_by_region(events: DataFrame) -> DataFrame:
    """Per (region, network type): records with a numeric round trip, mean and maximum."""
    return (events.where(F.col("rtt_ms").isNotNull())
                  .groupBy("region_code", "net_type")
                  .agg(F.count(F.lit(1)).alias("records"), F.avg("rtt_ms").alias("avg_rtt_ms"),
                       F.max("rtt_ms").cast("bigint").alias("max_rtt_ms")))


def network_latency_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average network round trip per region and network type."""
    return latency_by_region(distinct_events(_landing(spark, data_dir)))


def active_devices(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per UTC day (HyperLogLog++, error ``rsd``)."""
    parsed = parse_records(lines).where(F.col("device").isNotNull() & F.col("ts_ms").isNotNull())
    return (parsed.groupBy(utc_day_of_millis(F.col("ts_ms")).alias("day"))
                  .agg(F.approx_count_distinct("device", rsd).alias("approx_devices")))


def daily_active_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate active devices per day."""
    return active_devices(_landing(spark, data_dir))


def kind_totals(lines: DataFrame) -> DataFrame:
    """Per kind: well-formed lines (re-deliveries included) and files holding one."""
    parsed = parse_records(lines)
    return (parsed.groupBy("kind", "landing_file").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy("kind").agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("files")))


def hourly_kind_counts(events: DataFrame) -> DataFrame:
    """Distinct events per (hour of event time, kind)."""
    start = F.date_trunc("hour", event_time(F.col("ts_ms")))
    return (events.where(F.col("ts_ms").isNotNull())
                  .groupBy(start.alias("window_start"), "kind")
                  .agg(F.count(F.lit(1)).alias("events"))
                  .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                          "kind", "events"))


# ------------------------------------------------------------- sessions


def sessionize(events: DataFrame, key: str = "device", ts: str = "ts", gap_minutes: int = 30,
               chunk_minutes: int = 60) -> DataFrame:
    """Sessions per key: runs of events whose gap to the previous event is at
    most ``gap_minutes``.  Returns ``key, session_start, session_end, events``.

    Exact and skew-safe.  Events are windowed per (key, time chunk) rather than
    per key, so a key holding a large share of all events is spread over many
    tasks.  Only small per-chunk summaries (one row per key and active chunk)
    are windowed per key, to carry the previous chunk's last event time and the
    latest session start across chunk boundaries.  The narrow (key, time)
    projection and the flagged events are each checkpointed once, so the
    input is computed once, not once per use.
    """
    checkpoint_root(events.sparkSession)
    chunk = F.floor(F.unix_micros(F.col(ts)) / F.lit(chunk_minutes * 60_000_000)).alias("_chunk")
    e = events.select(F.col(key).alias("_k"), F.col(ts).alias("_ts"), chunk).checkpoint()
    gap_us = gap_minutes * 60_000_000

    per_chunk = e.groupBy("_k", "_chunk").agg(F.max("_ts").alias("_hi"))
    wk = Window.partitionBy("_k").orderBy("_chunk")
    prev_hi = per_chunk.select("_k", "_chunk", F.lag("_hi").over(wk).alias("_prev_hi"))

    wc = Window.partitionBy("_k", "_chunk").orderBy("_ts")
    prev_ts = F.coalesce(F.lag("_ts").over(wc), F.col("_prev_hi"))
    new_session = prev_ts.isNull() | ((F.unix_micros("_ts") - F.unix_micros(prev_ts)) > gap_us)
    running_start = F.max(F.when(F.col("_new"), F.col("_ts"))).over(
        wc.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    flagged = (e.join(prev_hi, ["_k", "_chunk"])
                .withColumn("_new", new_session)
                .select("_k", "_chunk", "_ts", "_new", running_start.alias("_run"))
                .checkpoint())

    # Latest session start in each chunk, carried forward to later chunks.
    carry = (flagged.groupBy("_k", "_chunk").agg(F.max("_run").alias("_last_start"))
             .select("_k", "_chunk", F.max("_last_start").over(
                 wk.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")))
    labelled = (flagged.join(carry, ["_k", "_chunk"])
                .select("_k", "_ts", F.coalesce(F.col("_run"), F.col("_carry")).alias("_start")))
    return (labelled.groupBy("_k", "_start")
                    .agg(F.min("_ts").alias("session_start"), F.max("_ts").alias("session_end"),
                         F.count(F.lit(1)).alias("events"))
                    .select(F.col("_k").alias(key), "session_start", "session_end", "events"))


def device_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of activity per device (gaps over thirty minutes split them)."""
    ev = distinct_events(_landing(spark, data_dir))
    ev = ev.where(F.col("device").isNotNull() & F.col("ts_ms").isNotNull())
    return sessionize(ev.select("device", event_time(F.col("ts_ms")).alias("ts")), gap_minutes=gap_minutes)


# ------------------------------------------------------------- retention


def retention(events: DataFrame) -> DataFrame:
    """Per week of first events and week after it: the share of those devices that were active.

    ``events`` holds ``device`` and ``ts`` (timestamp).  Weeks begin on Monday.  Every week
    up to the last one with an event has a row, quiet ones too.  After the first
    aggregation a device has one row per week, whatever the number of its events.
    """
    weeks = events.groupBy("device", F.to_date(F.date_trunc("week", "ts")).alias("week")).agg(F.lit(1))
    first = F.min("week").over(Window.partitionBy("device"))
    active = (weeks.select("week", first.alias("cohort_week")).groupBy("cohort_week", "week")
              .agg(F.count(F.lit(1)).alias("active_devices")))
    number = F.expr("int(datediff(week, cohort_week) div 7)")
    active = active.select("cohort_week", number.alias("week_number"), "active_devices", F.max("week").over(Window.partitionBy()).alias("last"))
    cohorts = active.where("week_number = 0").select("cohort_week", F.col("active_devices").alias("cohort_size"), F.explode(
        F.expr("sequence(0, int(datediff(last, cohort_week) div 7))")).alias("week_number"))
    found = cohorts.join(active.drop("last"), ["cohort_week", "week_number"], "left").na.fill(0, ["active_devices"])
    share = F.round(100 * F.col("active_devices") / F.col("cohort_size"), 2)
    return found.select("cohort_week", "week_number", "cohort_size", "active_devices", share.alias("retention_pct"))


def weekly_device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many devices come back in each week after their first one."""
    events = distinct_events(_landing(spark, data_dir), ["ts_ms", "device"]).where("device IS NOT NULL AND ts_ms IS NOT NULL")
    return retention(events.select("device", event_time(F.col("ts_ms")).alias("ts")))
