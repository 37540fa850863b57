"""Match-telemetry analytics over ``single_player_pond``.

Each row is one match event: ``player_id``, ``event_name``, ``event_step`` and a
JSON payload ``event_params``.  Two views of the passes are used:

* ``typed_passes`` keeps rows named exactly ``pass`` and parses the payload with
  the declared 15-field schema (:data:`PASS_PAYLOAD_DDL`), every row kept;
* ``clean_passes`` matches the name without case or surrounding blanks and keeps
  identical repeated rows once, then parses the same way.

Parsing is permissive: a missing or mistyped field is NULL, malformed text a
struct of NULLs, empty text a NULL struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.functions.json import (
    PASS_PAYLOAD_DDL, is_blank, is_json_object, json_fields, json_schema_of_sample, text_field,
)
from lakekit.functions.text import clean_kind
from lakekit.operators.tables import describe_table, reload_table, table_location, view_from_frame, view_from_sql
from lakekit.session import read_table, use_utc

POND_COLUMNS = ["player_id", "event_name", "event_step", "event_params"]
COMPLETE = "COMPLETE"


def _pond(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "single_player_pond")


def parse_pass_payload(col: Column) -> Column:
    """The payload parsed with the declared pass schema."""
    return F.from_json(col, PASS_PAYLOAD_DDL)


def typed_passes(pond: DataFrame) -> DataFrame:
    """Rows named exactly 'pass' with the payload parsed to a typed struct."""
    return (pond.where(F.col("event_name") == F.lit("pass"))
                .select("player_id", "event_name", "event_step",
                        parse_pass_payload(F.col("event_params")).alias("event_params")))


def typed_pass_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed pass-event view: pass rows with a parsed payload."""
    return typed_passes(_pond(spark, data_dir))


def clean_passes(pond: DataFrame) -> DataFrame:
    """Distinct pass rows (name without case or blanks) with the payload parsed
    as column ``p`` and the last result tag as ``outcome``."""
    p = parse_pass_payload(F.col("event_params"))
    rows = pond.where(clean_kind(F.col("event_name")) == F.lit("pass")).dropDuplicates(POND_COLUMNS)
    parsed = rows.select(*POND_COLUMNS, p.alias("p"))
    return parsed.withColumn("outcome", F.try_element_at(F.col("p.pass_result_details"), F.lit(-1)))


def _has_outcome_list() -> Column:
    return F.coalesce(F.size(F.col("p.pass_result_details")), F.lit(0)) > 0


def _completed() -> Column:
    return F.coalesce(F.col("outcome") == F.lit(COMPLETE), F.lit(False))


# ------------------------------------------------------------- ratios


def conversion_ratio(events: DataFrame, success: str = "score", attempt: str = "shot", smoothing: int = 1) -> DataFrame:
    """``round(100 * successes / (attempts + smoothing), 2)`` over all rows, in one scan.

    Names match exactly.  With ``smoothing=0`` and no attempts the ratio is NULL.
    """
    name = F.col("event_name")
    agg = events.agg(F.count_if(name == F.lit(success)).alias("s"), F.count_if(name == F.lit(attempt)).alias("a"))
    return agg.select(F.round(F.try_divide(F.col("s") * 100, F.col("a") + F.lit(smoothing)), 2).alias("stsr"))


def shot_to_score_ratio(spark: SparkSession, data_dir: str, smoothing: int = 1) -> DataFrame:
    """Percentage of scores per shot, with one added to the shots."""
    return conversion_ratio(_pond(spark, data_dir), smoothing=smoothing)


def conversion_ratio_by(events: DataFrame, by: str = "player_id", success: str = "score", attempt: str = "shot",
                        smoothing: int = 1) -> DataFrame:
    """Per group with at least one attempt or success: counts and the ratio."""
    name = F.col("event_name")
    agg = (events.where(name.isin(success, attempt)).groupBy(by)
                 .agg(F.count_if(name == F.lit(attempt)).alias("shots"),
                      F.count_if(name == F.lit(success)).alias("scores")))
    return agg.withColumn("stsr", F.round(F.try_divide(F.col("scores") * 100, F.col("shots") + F.lit(smoothing)), 2))


def shot_to_score_ratio_by_player(spark: SparkSession, data_dir: str, smoothing: int = 1) -> DataFrame:
    """Shot-to-score percentage per player."""
    return conversion_ratio_by(_pond(spark, data_dir), smoothing=smoothing)


# ------------------------------------------------------------- frequencies


def payload_frequency(passes: DataFrame, field: str = "type", alias: str = "shot_type") -> DataFrame:
    """Occurrences per payload field value, most frequent first (ties by value,
    NULL last)."""
    return (passes.groupBy(F.col(f"event_params.{field}").alias(alias))
                  .agg(F.count(F.lit(1)).alias("occurrences"))
                  .select("occurrences", alias)
                  .orderBy(F.col("occurrences").desc(), F.col(alias).asc_nulls_last()))


def pass_type_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass events per payload type, most frequent first."""
    return payload_frequency(typed_pass_events(spark, data_dir))


def stacked_distribution(passes: DataFrame, category: str = "type", hue: str = "touch_part",
                         wide: bool = False) -> DataFrame:
    """Counts per (type, touch part), the numbers behind a stacked histogram;
    rows missing either value are dropped.  ``wide=True`` pivots touch parts
    into columns (one row per type), as a chart library expects."""
    c, h = F.col(f"event_params.{category}"), F.col(f"event_params.{hue}")
    long = (passes.where(c.isNotNull() & h.isNotNull())
                  .groupBy(c.alias("shot_type"), h.alias(hue))
                  .agg(F.count(F.lit(1)).alias("occurrences")))
    if not wide:
        return long
    return long.groupBy("shot_type").pivot(hue).agg(F.sum("occurrences")).na.fill(0)


def pass_type_by_touch_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass counts per payload type and touch part."""
    return stacked_distribution(typed_pass_events(spark, data_dir))


def pass_type_touch_part_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass counts per payload type with one column per touch part (zeros where
    a pair never occurs): the stacked histogram's table as a chart takes it."""
    return stacked_distribution(typed_pass_events(spark, data_dir), wide=True).orderBy("shot_type")


def inspect_event(pond: DataFrame, step: int, name: str = "pass") -> DataFrame:
    """The parsed payload of one event at a given step (first by player)."""
    return (pond.where((F.col("event_step") == F.lit(step)) & (F.col("event_name") == F.lit(name)))
                .orderBy("player_id")
                .select(parse_pass_payload(F.col("event_params")).alias("parsed"), "event_params")
                .limit(1))


def describe_parsed_passes(spark: SparkSession, data_dir: str, view: str = "single_player_pond_parsed") -> DataFrame:
    """Column names and types of the typed pass-event view."""
    view_from_frame(_pond(spark, data_dir), f"{view}_source")
    view_from_sql(spark, f"SELECT player_id, event_name, event_step, from_json(event_params, '{PASS_PAYLOAD_DDL}') AS event_params "
                         f"FROM {view}_source WHERE event_name = 'pass'", view)
    return describe_table(spark, view)


def sample_payload_schema(spark: SparkSession, data_dir: str, name: str = "pass") -> DataFrame:
    """One event's payload (``event_params``) and the schema that Spark infers from it, as a start for declaring one.

    The event is the first by step and player with a well-formed payload; without any there is no row.
    """
    params = F.col("event_params")
    rows = _pond(spark, data_dir).where((F.col("event_name") == name) & is_json_object(params))
    sample = rows.agg(F.min_by(params, F.struct("event_step", "player_id", "event_params"))).first()[0]
    found = [] if sample is None else [(sample, json_schema_of_sample(spark, sample))]
    return spark.createDataFrame(found, "event_params string, payload_schema string")


def payload_schema(pond: DataFrame, name: str = "pass") -> DataFrame:
    """Per top-level payload key of well-formed payloads of one event name: the
    inferred type over every payload (Spark DDL) and how many payloads hold it."""
    docs = pond.where((F.col("event_name") == F.lit(name)) & is_json_object(F.col("event_params")))
    return json_fields(docs, "event_params", present_count=F.count(F.lit(1)))


def payload_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass payload schema inferred from every payload."""
    return payload_schema(_pond(spark, data_dir))


# ------------------------------------------------------------- validation


def payload_reason(pond: DataFrame) -> Column:
    """Why a row is unusable ('no_name', 'no_payload', 'malformed', 'no_match'),
    first reason that applies; NULL for a good row."""
    params = F.col("event_params")
    return (F.when(is_blank(F.col("event_name")), F.lit("no_name"))
             .when(is_blank(params), F.lit("no_payload"))
             .when(~is_json_object(params), F.lit("malformed"))
             .when(text_field(params, "mid").isNull(), F.lit("no_match")))


def split_quarantine(pond: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bad rows with reason, good rows unchanged); together they are the input."""
    classified = pond.select(*pond.columns, payload_reason(pond).alias("reason"))
    bad = classified.where(F.col("reason").isNotNull())
    good = classified.where(F.col("reason").isNull()).drop("reason")
    return bad, good


def payload_quarantine(spark: SparkSession, data_dir: str, database: str = "lakekit") -> DataFrame:
    """Write bad telemetry rows to a quarantine table and the rest to a clean
    table; returns the quarantine table."""
    from lakekit.operators.tables import ensure_database
    ensure_database(spark, database)
    bad, good = split_quarantine(_pond(spark, data_dir))
    reload_table(good, f"{database}.pond_clean", table_location(spark, "pond_clean", database))
    return reload_table(bad, f"{database}.pond_quarantine", table_location(spark, "pond_quarantine", database))


def dedup_events(pond: DataFrame) -> DataFrame:
    """One row per distinct row (NULLs equal), with the number of copies."""
    return pond.groupBy(*POND_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def event_dedup(spark: SparkSession, data_dir: str, database: str = "lakekit") -> DataFrame:
    """Deduplicated telemetry, written as a table and returned."""
    from lakekit.operators.tables import ensure_database
    ensure_database(spark, database)
    deduped = dedup_events(_pond(spark, data_dir))
    return reload_table(deduped, f"{database}.pond_dedup", table_location(spark, "pond_dedup", database))


# ------------------------------------------------------------- per player


def player_events(pond: DataFrame) -> DataFrame:
    """Distinct rows counted per player and cleaned event name."""
    return (pond.dropDuplicates(POND_COLUMNS)
                .groupBy("player_id", clean_kind(F.col("event_name")).alias("event"))
                .agg(F.count(F.lit(1)).alias("events")))


def player_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per player and cleaned event kind."""
    return player_events(_pond(spark, data_dir))


def match_summary(pond: DataFrame) -> DataFrame:
    """Per player and match (payload text ``mid``): event counts by kind and the
    first and last integer game clock."""
    params = F.col("event_params")
    clock = F.from_json(params, "clock_time BIGINT").getField("clock_time")
    rows = (pond.dropDuplicates(POND_COLUMNS)
                .where(is_json_object(params))
                .select("player_id", text_field(params, "mid").alias("mid"),
                        clean_kind(F.col("event_name")).alias("e"), clock.alias("clock"))
                .where(F.col("mid").isNotNull()))
    e = F.col("e")
    return (rows.groupBy("player_id", "mid")
                .agg(F.count(F.lit(1)).alias("events"), F.count_if(e == "pass").alias("passes"),
                     F.count_if(e == "shot").alias("shots"), F.count_if(e == "score").alias("scores"),
                     F.min("clock").alias("first_clock"), F.max("clock").alias("last_clock")))


def player_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and match: passes, shots, scores and clock range."""
    return match_summary(_pond(spark, data_dir))


def play_by_player(pond: DataFrame) -> DataFrame:
    """Per player: distinct matches (payload text ``mid``) and scores."""
    params = F.col("event_params")
    mid = F.when(is_json_object(params), text_field(params, "mid"))
    return (pond.dropDuplicates(POND_COLUMNS).groupBy("player_id")
                .agg(F.count_distinct(mid).alias("matches"),
                     F.count_if(clean_kind(F.col("event_name")) == "score").alias("scores")))


def completion_by_player(pond: DataFrame) -> DataFrame:
    """Per player: passes with an outcome list, completed passes, percentage."""
    passes = clean_passes(pond).where(_has_outcome_list())
    return (passes.groupBy("player_id")
                  .agg(F.count(F.lit(1)).alias("passes"), F.count_if(_completed()).alias("completed"))
                  .withColumn("completion_pct", F.round(F.col("completed") * 100.0 / F.col("passes"), 2)))


def pass_completion_by_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass completion per player."""
    return completion_by_player(_pond(spark, data_dir))


# ------------------------------------------------------------- geometry


def _three_numbers(col: Column) -> Column:
    return F.coalesce(F.size(col) == 3, F.lit(False))


def distance_by_type(pond: DataFrame) -> DataFrame:
    """Per upper-cased pass type: passes with three-element start and target
    locations, and the mean and longest straight-line distance between them."""
    s, t = F.col("p.start_loc"), F.col("p.target_loc")
    dist = F.sqrt(F.aggregate(F.sequence(F.lit(0), F.lit(2)), F.lit(0.0),
                              lambda acc, i: acc + F.pow(t[i] - s[i], 2)))
    passes = clean_passes(pond).where(_three_numbers(s) & _three_numbers(t))
    return (passes.groupBy(F.upper(F.col("p.type")).alias("pass_type"))
                  .agg(F.count(F.lit(1)).alias("passes"), F.avg(dist).alias("avg_distance"),
                       F.max(dist).alias("max_distance")))


def pass_distance_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass distance statistics per pass type."""
    return distance_by_type(_pond(spark, data_dir))


def zone_heatmap(pond: DataFrame, cell: float = 10.0) -> DataFrame:
    """Passes and completions per square pitch cell of the start location
    (first and third coordinates, floored)."""
    s = F.col("p.start_loc")
    full = _three_numbers(s) & s[0].isNotNull() & s[1].isNotNull() & s[2].isNotNull()
    passes = clean_passes(pond).where(full)
    return (passes.groupBy(F.floor(s[0] / cell).cast("bigint").alias("cell_x"),
                           F.floor(s[2] / cell).cast("bigint").alias("cell_z"))
                  .agg(F.count(F.lit(1)).alias("passes"), F.count_if(_completed()).alias("completed")))


def pass_zone_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes and completions per 10 by 10 cell of the start location."""
    return zone_heatmap(_pond(spark, data_dir))


# ------------------------------------------------------------- tags and networks


def tag_frequency(pond: DataFrame) -> DataFrame:
    """Per pass detail tag: occurrences, passes carrying it, completed ones.

    Tags are counted per pass first, grouped on the whole distinct pass row, so
    no surrogate pass id is needed and the second aggregate reuses the first
    one's partitioning.
    """
    passes = clean_passes(pond)
    per_pass = (passes.select(*POND_COLUMNS, _completed().alias("done"),
                              F.explode(F.col("p.pass_details")).alias("tag"))
                      .where(F.col("tag").isNotNull())
                      .groupBy(*POND_COLUMNS, "tag").agg(F.count(F.lit(1)).alias("n"), F.max("done").alias("done")))
    return (per_pass.groupBy("tag")
                    .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("passes"),
                         F.count_if("done").alias("completed_passes")))


def pass_detail_tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each pass detail tag occurs and completes."""
    return tag_frequency(_pond(spark, data_dir))


def network_edges(pond: DataFrame) -> DataFrame:
    """Completed passes from passer to receiver character, as weighted edges."""
    passes = clean_passes(pond).where(_completed() & F.col("p.passer_char").isNotNull()
                                      & F.col("p.receiver_char").isNotNull())
    return (passes.groupBy(F.col("p.passer_char").alias("passer_char"), F.col("p.receiver_char").alias("receiver_char"))
                  .agg(F.count(F.lit(1)).alias("passes")))


def pass_network_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted directed graph of completed passes."""
    return network_edges(_pond(spark, data_dir))


# ------------------------------------------------------------- approximations


def distinct_players_per_event(pond: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct players per cleaned event kind (HyperLogLog++,
    relative standard deviation ``rsd``)."""
    return (pond.groupBy(clean_kind(F.col("event_name")).alias("event"))
                .agg(F.approx_count_distinct("player_id", rsd).alias("approx_players")))


def distinct_players_per_event_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct players per event kind."""
    return distinct_players_per_event(_pond(spark, data_dir))


def power_quartiles(pond: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per pass type: exact count and approximate quartiles of power_meter."""
    passes = clean_passes(pond).where(F.col("p.power_meter").isNotNull())
    q = F.percentile_approx(F.col("p.power_meter"), [0.25, 0.5, 0.75], accuracy)
    return (passes.groupBy(F.col("p.type").alias("pass_type"))
                  .agg(F.count(F.lit(1)).alias("passes"), q.alias("q"))
                  .select("pass_type", "passes", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                          F.col("q")[2].alias("q75")))


def power_meter_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of pass power per pass type."""
    return power_quartiles(_pond(spark, data_dir))


# ------------------------------------------------------------- payload shapes


def shape_of(payload: Column) -> Column:
    """A JSON object's schema as ``STRUCT<name: TYPE, ...>``, names sorted; null for all other text.

    Whole numbers are BIGINT, others DOUBLE; nulls, mixed lists and lists without values count as STRING.
    """
    shape = F.schema_of_variant(F.try_parse_json(payload))
    for kind, name in {r"DECIMAL\(\d+, ?\d+\)": "DOUBLE", "VOID|VARIANT": "STRING", "OBJECT": "STRUCT"}.items():
        shape = F.regexp_replace(shape, rf"(^|<|: )(?:{kind})(?=[<>,]|$)", f"$1{name}")
    return F.when(is_json_object(payload), shape)


def payload_shapes(events: DataFrame) -> DataFrame:
    """Per event name and payload shape: how many events have it, and one of their payloads."""
    return (events.groupBy("event_name", shape_of(F.col("event_params")).alias("payload_schema"))
                  .agg(F.count(F.lit(1)).alias("events"), F.min("event_params").alias("example_params")))


def event_payload_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payload shapes of each kind of telemetry event, with an example to look at."""
    return payload_shapes(_pond(spark, data_dir))


# ------------------------------------------------------------- pass chains

#: Steps of a match that are put in order together; a longer match is spread over several tasks.
CHAIN_STEPS = 1_000


def chain_outcomes(events: DataFrame, chunk_steps: int = CHAIN_STEPS) -> DataFrame:
    """Attempts on goal and scores by the number of completed passes directly before them.

    A match's events are ordered in chunks of steps.  Within a chunk only its first event
    that is no completed pass can continue a run from earlier chunks, so one row per
    chunk is enough to join the runs.
    """
    name, params = clean_kind(F.col("event_name")), F.col("event_params")
    rows = events.dropDuplicates(POND_COLUMNS).withColumn("mid", F.when(is_json_object(params), text_field(params, "mid")))
    outcome = F.try_element_at(parse_pass_payload(params)["pass_result_details"], F.lit(-1))
    chunk = F.floor(F.col("event_step") / chunk_steps).alias("chunk")
    rows = rows.where("mid IS NOT NULL").select(
        "player_id", "mid", chunk, "event_step", "event_params", "event_name",
        F.coalesce((name == "pass") & (outcome == COMPLETE), F.lit(False)).alias("completed"),
        F.when(name.isin("shot", "score"), name).alias("attempt"))
    in_order = Window.partitionBy("player_id", "mid", "chunk").orderBy("event_step", "event_params", "event_name")
    ends = F.when(~F.col("completed"), F.col("place"))
    placed = rows.withColumn("place", F.row_number().over(in_order)).withColumn(
        "run_start", F.max(ends).over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    placed = placed.select("player_id", "mid", "chunk", "place", "run_start", "completed", "attempt")
    inside = placed.where("attempt IS NOT NULL AND run_start IS NOT NULL").select(
        (F.col("place") - F.col("run_start") - 1).alias("chain_length"), "attempt")

    chunks = placed.groupBy("player_id", "mid", "chunk").agg(
        F.count(F.lit(1)).alias("size"), F.max(ends).alias("last_end"), F.min(ends).alias("first_end"),
        F.max(F.when(~F.col("completed") & F.col("run_start").isNull(), F.col("attempt"))).alias("attempt"))
    before = Window.partitionBy("player_id", "mid").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offset = chunks.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))
    open_run = F.col("offset") - F.coalesce(F.max(F.col("offset") + F.col("last_end")).over(before), F.lit(0))
    across = offset.withColumn("open_run", open_run).where("attempt IS NOT NULL").select(
        (F.col("open_run") + F.col("first_end") - 1).alias("chain_length"), "attempt")
    counts = inside.union(across).groupBy(F.col("chain_length").cast("long").alias("chain_length")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("attempt") == "score").alias("scores"))
    return counts.withColumn("score_pct", F.round(100 * F.col("scores") / F.col("attempts"), 2))


def pass_chain_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether longer runs of completed passes before an attempt on goal lead to more scores."""
    return chain_outcomes(_pond(spark, data_dir))
