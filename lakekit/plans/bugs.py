"""Issue analytics over a bug-tracker export.

Inputs are three tables: ``bugs`` (one row per bug, keyed by ``(projectid,
bugid)``; bug numbers restart per project), ``bugtracking`` (one row per status
change) and ``progress_status_lookup`` (status names per project).  Times are
tracker text (see :mod:`lakekit.functions.times`); status codes are text that
may be blank, ``NULL`` or padded.

Each public ``*(spark, data_dir)`` function is a job that reads the tables from
``data_dir`` and returns its result; the DataFrame-level functions beside them
hold the logic and take any tables of the same shape.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.functions.text import NULL_TOKEN
from lakekit.functions.times import days_between, hours_between, parse_tracker_time
from lakekit.session import checkpoint_root, read_table, use_utc

BUG_KEY = ["projectid", "bugid"]
PROBLEM_REPORT = "PR - Problem Report"
IN_PROGRESS = "In Progress"
CONFIRMED = "Confirmed"
REOPENED = "Reopened"
RESOLVED = "Resolved"
CLOSED_MARK = "Closed"


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, data_dir, n) for n in names]


def status_code(col: Column) -> Column:
    """The status text read as an integer code, ignoring surrounding blanks;
    NULL for NULL, empty, 'NULL' or any other non-integer text (never an error)."""
    t = F.trim(col)
    return F.when(t.rlike("^[+-]?[0-9]+$"), t.try_cast("bigint"))


# ---------------------------------------------------------------- joined view


def join_status_history(bugs: DataFrame, tracking: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every bug paired with each of its status changes and the change's name.

    Bugs without history appear once with NULL history columns.  The status
    name comes from the lookup row of the *bug's* project whose id equals the
    change's status text read as an integer.  The history's own key and area
    columns are not repeated.

    Written as an inner join plus the bugs that have no history (an anti-join
    against the distinct history keys), which equals the left outer join but
    lets adaptive execution split a bug with a very long history across tasks;
    the non-preserved side of an outer join cannot be split.
    """
    t = tracking.select(
        F.col("projectid").alias("_t_projectid"),
        F.col("bugid").alias("_t_bugid"),
        "progress_status_id",
        "dateassigned",
    )
    on = (bugs["projectid"] == t["_t_projectid"]) & (bugs["bugid"] == t["_t_bugid"])
    matched = bugs.join(t, on, "inner").select(*bugs.columns, "progress_status_id", "dateassigned")
    keys = tracking.select(F.col("projectid").alias("_t_projectid"), F.col("bugid").alias("_t_bugid")).distinct()
    unmatched = (bugs.join(keys, (bugs["projectid"] == keys["_t_projectid"]) & (bugs["bugid"] == keys["_t_bugid"]),
                           "left_anti")
                     .select(*bugs.columns,
                             F.lit(None).cast(t.schema["progress_status_id"].dataType).alias("progress_status_id"),
                             F.lit(None).cast(t.schema["dateassigned"].dataType).alias("dateassigned")))
    joined = matched.unionByName(unmatched)
    lk = lookup.select(
        F.col("projectid").alias("_l_projectid"),
        F.col("progressstatusid").alias("_l_statusid"),
        "progressstatusname",
    )
    joined = joined.join(
        lk,
        (joined["projectid"] == lk["_l_projectid"])
        & (status_code(joined["progress_status_id"]) == lk["_l_statusid"]),
        "left",
    )
    return joined.select(*bugs.columns, "progress_status_id", "dateassigned", "progressstatusname")


def bug_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bugs joined with their status history and status names."""
    bugs, tracking, lookup = _tables(spark, data_dir, "bugs", "bugtracking", "progress_status_lookup")
    return join_status_history(bugs, tracking, lookup)


def join_history_inner(bugs: DataFrame, tracking: DataFrame) -> DataFrame:
    """Bugs paired with their status changes, keeping only matched pairs."""
    t = tracking.select(
        F.col("projectid").alias("_t_projectid"), F.col("bugid").alias("_t_bugid"),
        "progress_status_id", "dateassigned",
    )
    b = bugs.select("projectid", "bugid", "severity", "createdtime_local")
    j = b.join(t, (b["projectid"] == t["_t_projectid"]) & (b["bugid"] == t["_t_bugid"]), "inner")
    return j.select("projectid", "bugid", "severity", "createdtime_local", "progress_status_id", "dateassigned")


def bugs_with_history_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join of bugs and their status changes."""
    bugs, tracking = _tables(spark, data_dir, "bugs", "bugtracking")
    return join_history_inner(bugs, tracking)


# ------------------------------------------------------------- simple counts


def missing_value_count(
    bugs: DataFrame, issuetype: str = PROBLEM_REPORT, token: str = NULL_TOKEN, include_sql_null: bool = False
) -> DataFrame:
    """Rows of one issue type whose priority is the missing-value text.

    A true NULL priority counts only with ``include_sql_null``; empty text never does.
    """
    missing = F.col("priority") == F.lit(token)
    if include_sql_null:
        missing = missing | F.col("priority").isNull()
    return (bugs.where((F.col("issuetype") == F.lit(issuetype)) & missing)
                .agg(F.count(F.lit(1)).alias("null_priority_count")))


def problem_reports_null_priority(spark: SparkSession, data_dir: str, include_sql_null: bool = False) -> DataFrame:
    """Problem reports whose priority is the text NULL."""
    (bugs,) = _tables(spark, data_dir, "bugs")
    return missing_value_count(bugs, include_sql_null=include_sql_null)


def incomplete_issue_count(history: DataFrame, keys: Sequence[str] = BUG_KEY) -> DataFrame:
    """Distinct bugs with a change lacking a status name (bugs without history
    included) or a priority given as the text NULL."""
    return (history.where(F.col("progressstatusname").isNull() | (F.col("priority") == F.lit(NULL_TOKEN)))
                   .agg(F.count_distinct(*[F.col(k) for k in keys]).alias("incomplete_bugs")))


def incomplete_bug_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (project, bug) pairs with a missing status name or 'NULL' priority."""
    return incomplete_issue_count(bug_status_history(spark, data_dir))


def top_team(bugs: DataFrame, severity: str = "C") -> DataFrame:
    """The test team with most bugs of one severity (exact match), and its count.

    Ties go to the smaller team name; a NULL team loses every tie.
    """
    return (bugs.where(F.col("severity") == F.lit(severity))
                .groupBy("testteam").agg(F.count(F.lit(1)).alias("bugs_found"))
                .orderBy(F.col("bugs_found").desc(), F.col("testteam").asc_nulls_last())
                .limit(1))


def top_team_by_severity(spark: SparkSession, data_dir: str, severity: str = "C") -> DataFrame:
    """Test team that logged the most bugs of the given severity."""
    (bugs,) = _tables(spark, data_dir, "bugs")
    return top_team(bugs, severity)


def issues_with_status(history: DataFrame, status: str = IN_PROGRESS, keys: Sequence[str] = ("bugid",)) -> DataFrame:
    """Distinct key values among history rows whose status name is exactly ``status``.

    The default key is the bug number alone, so one number used in several
    projects counts once; pass ``("projectid", "bugid")`` to count per project.
    """
    return (history.where(F.col("progressstatusname") == F.lit(status))
                   .agg(F.count_distinct(*[F.col(k) for k in keys]).alias("bugs_in_progress")))


def bugs_ever_in_progress(spark: SparkSession, data_dir: str, keys: Sequence[str] = ("bugid",)) -> DataFrame:
    """Distinct bug ids that were ever In Progress."""
    return issues_with_status(bug_status_history(spark, data_dir), IN_PROGRESS, keys)


# ------------------------------------------------------------- durations


def avg_days_to_assign_by(bugs: DataFrame, by: str = "severity") -> DataFrame:
    """Per group: mean whole calendar days from creation to assignment, rounded
    half away from zero to two places; unparseable times are ignored."""
    days = days_between(parse_tracker_time("assignedtime_local"), parse_tracker_time("createdtime_local"))
    return (bugs.select(by, days.alias("days"))
                .groupBy(by).agg(F.round(F.avg("days"), 2).alias("avg_open_days"))
                .orderBy(F.col(by).asc_nulls_first()))


def avg_days_to_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per severity, average days from creation to assignment."""
    (bugs,) = _tables(spark, data_dir, "bugs")
    return avg_days_to_assign_by(bugs)


def avg_lifecycle_days(history: DataFrame, by: str = "severity") -> DataFrame:
    """Per group: bugs confirmed or closed, and the unrounded mean days between
    each bug's first and last such change.

    Both statuses are pooled: the earliest and latest parsed times over
    'Confirmed' and any name containing 'Closed' (case-sensitive).  A bug with a
    single such change gives 0 days; one whose times never parse counts towards
    ``bug_count`` but not the mean.
    """
    name = F.col("progressstatusname")
    ts = parse_tracker_time("dateassigned")
    per_bug = (history.where((name == F.lit(CONFIRMED)) | name.contains(CLOSED_MARK))
                      .select("projectid", "bugid", by, ts.alias("ts"))
                      .groupBy("projectid", "bugid", by)
                      .agg(F.min("ts").alias("opened"), F.max("ts").alias("closed")))
    return (per_bug.groupBy(by)
                   .agg(F.count(F.lit(1)).alias("bug_count"),
                        F.avg(days_between(F.col("closed"), F.col("opened"))).alias("avg_open_days"))
                   .orderBy(F.col(by).asc_nulls_first()))


def avg_bug_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per severity, bugs confirmed or closed and their mean open days."""
    return avg_lifecycle_days(bug_status_history(spark, data_dir))


def cumulative_found(bugs: DataFrame) -> DataFrame:
    """Running total of bugs by creation date (NULL date first).

    Rows are counted per day before the window, so the window's single
    partition holds one row per day, not one per bug.
    """
    day = F.to_date(parse_tracker_time("createdtime_local"))
    per_day = bugs.select(day.alias("bug_created_date")).groupBy("bug_created_date").count()
    w = (Window.orderBy(F.col("bug_created_date").asc_nulls_first())
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (per_day.select("bug_created_date", F.sum("count").over(w).alias("running_total"))
                   .orderBy(F.col("bug_created_date").asc_nulls_first()))


def running_total_bugs_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of bugs found by creation date."""
    (bugs,) = _tables(spark, data_dir, "bugs")
    return cumulative_found(bugs)


def parse_times(bugs: DataFrame) -> DataFrame:
    """Distinct bug rows with parsed creation and assignment times and the whole
    days between them."""
    created = parse_tracker_time("createdtime_local")
    assigned = parse_tracker_time("assignedtime_local")
    return (bugs.dropDuplicates()
                .select("projectid", "bugid", "severity", created.alias("created_at"), assigned.alias("assigned_at"))
                .withColumn("days_to_assign", days_between(F.col("assigned_at"), F.col("created_at"))))


def parse_bug_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bug table with parsed times and days to assignment."""
    (bugs,) = _tables(spark, data_dir, "bugs")
    return parse_times(bugs)


# ------------------------------------------------------- status sequences


def valid_changes(tracking: DataFrame) -> DataFrame:
    """History rows with an integer status code and a parseable time, as
    ``projectid, bugid, code, ts`` plus the row's original columns."""
    return (tracking.select("*", status_code(F.col("progress_status_id")).alias("code"),
                            parse_tracker_time("dateassigned").alias("ts"))
                    .where(F.col("code").isNotNull() & F.col("ts").isNotNull()))


def current_status(tracking: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each tracked bug's latest status: latest time, then the larger code.

    A max over ``(ts, code)`` structs is a plain aggregate with map-side
    combining, so no per-bug sort is needed.
    """
    latest = (valid_changes(tracking)
              .groupBy("projectid", "bugid")
              .agg(F.max(F.struct("ts", "code")).alias("m"))
              .select("projectid", "bugid", F.col("m.code").alias("status_id"), F.col("m.ts").alias("status_time")))
    lk = lookup.select(F.col("projectid").alias("_l_projectid"), F.col("progressstatusid").alias("_l_statusid"),
                       F.col("progressstatusname").alias("status_name"))
    j = latest.join(lk, (latest["projectid"] == lk["_l_projectid"]) & (latest["status_id"] == lk["_l_statusid"]), "left")
    return j.select("projectid", "bugid", "status_id", "status_name", "status_time")


def bug_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest status of each tracked bug, with its name and time."""
    tracking, lookup = _tables(spark, data_dir, "bugtracking", "progress_status_lookup")
    return current_status(tracking, lookup)


def _ordered_changes(tracking: DataFrame, chunk_days: int = 1) -> DataFrame:
    """Distinct valid changes with the next change of the same bug attached,
    in (time, code) order.

    Skew-safe: changes are windowed per (bug, day) rather than per bug, and the
    last change of a day takes as its successor the first change of the bug's
    next active day, found by a per-bug window over one row per active day.
    """
    v = (valid_changes(tracking.dropDuplicates())
         .select("projectid", "bugid", "code", "ts",
                 F.floor(F.unix_micros("ts") / F.lit(chunk_days * 86_400_000_000)).alias("_chunk")))
    wc = Window.partitionBy("projectid", "bugid", "_chunk").orderBy("ts", "code")
    within = v.select("*", F.lead("code").over(wc).alias("_nc"), F.lead("ts").over(wc).alias("_nt"))
    wk = Window.partitionBy("projectid", "bugid").orderBy("_chunk")
    next_first = (v.groupBy("projectid", "bugid", "_chunk").agg(F.min(F.struct("ts", "code")).alias("_first"))
                   .select("projectid", "bugid", "_chunk", F.lead("_first").over(wk).alias("_next")))
    j = within.join(next_first, ["projectid", "bugid", "_chunk"])
    return j.select("projectid", "bugid", "code", "ts",
                    F.coalesce("_nc", F.col("_next.code")).alias("next_code"),
                    F.coalesce("_nt", F.col("_next.ts")).alias("next_ts"))


def status_transitions(tracking: DataFrame) -> DataFrame:
    """Counts of consecutive status-code pairs over all bugs."""
    return (_ordered_changes(tracking).where(F.col("next_code").isNotNull())
            .groupBy(F.col("code").alias("from_status"), F.col("next_code").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def bug_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often bugs move from one status code to the next."""
    (tracking,) = _tables(spark, data_dir, "bugtracking")
    return status_transitions(tracking)


def time_in_status(tracking: DataFrame, lookup: DataFrame) -> DataFrame:
    """Mean and maximum hours spent in each status name before the next change."""
    ch = _ordered_changes(tracking).where(F.col("next_ts").isNotNull())
    ch = ch.select("projectid", "code", hours_between(F.col("next_ts"), F.col("ts")).alias("hours"))
    lk = lookup.select(F.col("projectid").alias("_l_projectid"), F.col("progressstatusid").alias("_l_statusid"),
                       F.col("progressstatusname").alias("status_name"))
    j = ch.join(lk, (ch["projectid"] == lk["_l_projectid"]) & (ch["code"] == lk["_l_statusid"]), "left")
    return j.groupBy("status_name").agg(F.count(F.lit(1)).alias("changes"), F.avg("hours").alias("avg_hours"),
                                        F.max("hours").alias("max_hours"))


def bug_time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours bugs spend in each status before their next change."""
    tracking, lookup = _tables(spark, data_dir, "bugtracking", "progress_status_lookup")
    return time_in_status(tracking, lookup)


def _named_changes(tracking: DataFrame, lookup: DataFrame) -> DataFrame:
    lk = lookup.select(F.col("projectid").alias("_l_projectid"), F.col("progressstatusid").alias("_l_statusid"),
                       "progressstatusname")
    j = tracking.join(lk, (tracking["projectid"] == lk["_l_projectid"])
                      & (status_code(tracking["progress_status_id"]) == lk["_l_statusid"]), "left")
    return j.select(*tracking.columns, "progressstatusname")


def reopen_summary(tracking: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per project: bugs with history, bugs ever reopened, reopen percentage."""
    per_bug = (_named_changes(tracking, lookup)
               .groupBy("projectid", "bugid")
               .agg(F.max(F.coalesce(F.col("progressstatusname") == F.lit(REOPENED), F.lit(False))).alias("reopened")))
    return (per_bug.groupBy("projectid")
            .agg(F.count(F.lit(1)).alias("tracked_bugs"), F.count_if("reopened").alias("reopened_bugs"))
            .withColumn("reopen_pct", F.round(F.col("reopened_bugs") * 100.0 / F.col("tracked_bugs"), 2)))


def bug_reopen_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project reopen rate."""
    tracking, lookup = _tables(spark, data_dir, "bugtracking", "progress_status_lookup")
    return reopen_summary(tracking, lookup)


def unknown_codes(tracking: DataFrame, lookup: DataFrame) -> DataFrame:
    """Status codes used in the history that the project's lookup lacks."""
    t = F.trim(F.col("progress_status_id"))
    used = tracking.where(t.isNotNull() & (t != F.lit("")) & (t != F.lit(NULL_TOKEN)))
    named = _named_changes(used, lookup)
    return (named.where(F.col("progressstatusname").isNull())
            .groupBy("projectid", F.trim(F.col("progress_status_id")).alias("status_code"))
            .agg(F.count(F.lit(1)).alias("change_count"), F.count_distinct("bugid").alias("bug_count")))


def unknown_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status codes without a name in the project's lookup."""
    tracking, lookup = _tables(spark, data_dir, "bugtracking", "progress_status_lookup")
    return unknown_codes(tracking, lookup)


def integrity_report(bugs: DataFrame, tracking: DataFrame) -> DataFrame:
    """Per project: history rows and pairs without a bug, and bugs without history.

    Both sides are reduced to one row per key before the full outer join, so
    the join is key-to-key whatever the repetition in either table.
    """
    b = bugs.select(*BUG_KEY).distinct().withColumn("_in_bugs", F.lit(True))
    t = tracking.groupBy(*BUG_KEY).agg(F.count(F.lit(1)).alias("_rows"))
    j = b.join(t, BUG_KEY, "full")
    in_b = F.col("_in_bugs").isNotNull()
    in_t = F.col("_rows").isNotNull()
    return (j.groupBy("projectid")
            .agg(F.coalesce(F.sum(F.when(~in_b, F.col("_rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
                 F.count_if(in_t & ~in_b).alias("orphan_bugs"),
                 F.count_if(in_b & ~in_t).alias("bugs_without_history")))


def history_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan history rows and bugs without history, per project."""
    bugs, tracking = _tables(spark, data_dir, "bugs", "bugtracking")
    return integrity_report(bugs, tracking)


# ------------------------------------------------------------- roll-ups


def count_rollup(bugs: DataFrame) -> DataFrame:
    """Distinct bugs by area and severity with area subtotals and a grand total.

    Bugs are counted per (area, severity) first; the roll-up then expands only
    those counts, so its cost does not grow with the number of bugs.
    """
    per_pair = (bugs.dropDuplicates(BUG_KEY).groupBy("game_area", "severity")
                    .agg(F.count(F.lit(1)).alias("n")))
    gid = F.grouping_id("game_area", "severity")
    return (per_pair.rollup("game_area", "severity")
            .agg(gid.alias("_g"), F.sum("n").alias("bugs"))
            .select(F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "area").otherwise("total").alias("level"),
                    "game_area", "severity", F.col("bugs").cast("bigint").alias("bugs")))


def bug_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bug counts by area and severity with subtotals and a total."""
    (bugs,) = _tables(spark, data_dir, "bugs")
    return count_rollup(bugs)


def opened_and_closed(bugs: DataFrame, tracking: DataFrame, lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The day each bug was opened, with its severity, and the day of those that now stand closed."""
    opened = (bugs.select(*BUG_KEY, "severity", F.to_date(parse_tracker_time("createdtime_local")).alias("day"))
                  .where(F.col("day").isNotNull()).dropDuplicates(BUG_KEY))
    cur = current_status(tracking, lookup)
    is_closed = F.col("status_name").contains(CLOSED_MARK) | (F.col("status_name") == F.lit(RESOLVED))
    closed = (cur.where(is_closed).select(*BUG_KEY, F.to_date("status_time").alias("day"))
                 .join(opened.select(*BUG_KEY), BUG_KEY, "left_semi"))
    return opened, closed


def backlog_daily(bugs: DataFrame, tracking: DataFrame, lookup: DataFrame) -> DataFrame:
    """Daily opened, closed and open backlog, every day of the span included.

    Opened and closed bugs are counted per day first; the calendar spine and the
    running sums then work on one row per day.  That per-day table is
    checkpointed, so its bounds and the spine join do not recompute the joins.
    """
    checkpoint_root(bugs.sparkSession)
    opened, closed = opened_and_closed(bugs, tracking, lookup)
    events = (opened.select("day", F.lit(1).alias("o"), F.lit(0).alias("c"))
              .unionByName(closed.select("day", F.lit(0).alias("o"), F.lit(1).alias("c")))
              .groupBy("day").agg(F.sum("o").alias("opened"), F.sum("c").alias("closed"))
              .checkpoint())
    bounds = events.agg(F.min("day").alias("lo"), F.max("day").alias("hi"),
                        F.min(F.when(F.col("opened") > 0, F.col("day"))).alias("first_open"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"), "first_open")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = (spine.join(events, "day", "left")
             .select("day", "first_open",
                     F.coalesce("opened", F.lit(0)).cast("bigint").alias("opened"),
                     F.coalesce("closed", F.lit(0)).cast("bigint").alias("closed")))
    return (daily.select("day", "first_open", "opened", "closed",
                         (F.sum("opened").over(w) - F.sum("closed").over(w)).alias("open_backlog"))
            .where(F.col("day") >= F.col("first_open"))
            .select("day", "opened", "closed", "open_backlog")
            .orderBy("day"))


def open_bug_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bugs opened, closed and the open backlog."""
    bugs, tracking, lookup = _tables(spark, data_dir, "bugs", "bugtracking", "progress_status_lookup")
    return backlog_daily(bugs, tracking, lookup)


def survival_curve(bugs: DataFrame, tracking: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per severity and age: bugs that reached it, bugs closed at it, and the share still open after it.

    This is the Kaplan-Meier estimate: a bug that is still open counts up to its age on the
    last day of the data.  Bugs are counted per severity and day first, so
    the windows work on a few rows per day, whatever the number of bugs.
    """
    opened, closed = opened_and_closed(bugs, tracking, lookup)
    each = opened.join(closed.withColumnRenamed("day", "end"), BUG_KEY, "left")
    age = F.when(F.col("end").isNotNull(), F.greatest(F.datediff("end", "day"), F.lit(0)))
    days = (each.groupBy("severity", age.alias("age"), F.when(F.col("end").isNull(), F.col("day")).alias("open_since"))
            .agg(F.count(F.lit(1)).alias("n"), F.max(F.greatest("day", "end")).alias("latest")))
    last = F.max("latest").over(Window.partitionBy())
    has_end = F.col("open_since").isNull()
    ages = (days.select("severity", "n", F.when(has_end, F.col("age")).otherwise(F.datediff(last, "open_since")).alias("days_open"),
                        F.when(has_end, F.col("n")).otherwise(0).alias("ended"))
            .groupBy("severity", "days_open").agg(F.sum("n").alias("n"), F.sum("ended").alias("closed")))
    by_age = Window.partitionBy("severity").orderBy("days_open")
    older = by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = ages.select("severity", "days_open", F.sum("n").over(older).alias("at_risk"), "closed").where("closed > 0")
    share = F.product(1 - F.col("closed") / F.col("at_risk")).over(by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.withColumn("open_share", share)


def bug_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of bugs still open after so many days, per severity."""
    return survival_curve(*_tables(spark, data_dir, "bugs", "bugtracking", "progress_status_lookup"))


def weekly_found_by_team(bugs: DataFrame) -> DataFrame:
    """Bugs found per team per week (weeks start on Monday), with running totals."""
    created = F.to_date(parse_tracker_time("createdtime_local"))
    weekly = (bugs.select(*BUG_KEY, "testteam", created.alias("d"))
              .where(F.col("d").isNotNull()).dropDuplicates(BUG_KEY)
              .groupBy("testteam", F.to_date(F.date_trunc("week", F.col("d"))).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("bugs_found")))
    w = (Window.partitionBy("testteam").orderBy("week_start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return weekly.select("testteam", "week_start", "bugs_found", F.sum("bugs_found").over(w).alias("running_total"))


def weekly_bugs_found_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly bugs found per test team with running totals."""
    (bugs,) = _tables(spark, data_dir, "bugs")
    return weekly_found_by_team(bugs)


# Priority words and their levels, 1 (critical) to 4 (low).
PRIORITY_LEVELS = {"critical": 1, "high": 2, "medium": 3, "low": 4}


def priority_level(col: Column) -> Column:
    """'N - Name' gives N; otherwise the trimmed word compared without case."""
    t = F.trim(col)
    numbered = t.rlike("^[0-9]+ - ")
    word = F.lower(t)
    level = F.when(numbered, F.regexp_extract(t, "^([0-9]+) - ", 1).try_cast("int"))
    for name, n in PRIORITY_LEVELS.items():
        level = level.when(word == F.lit(name), F.lit(n))
    return level


def priority_cleanup(bugs: DataFrame) -> DataFrame:
    """One row per bug with its priority level and number of exported copies."""
    per_bug = bugs.groupBy(*BUG_KEY).agg(F.first("priority").alias("priority"), F.count(F.lit(1)).alias("copies"))
    return per_bug.select(*BUG_KEY, "priority", priority_level(F.col("priority")).alias("priority_level"), "copies")


def bug_priority_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bugs with a normalised priority level."""
    (bugs,) = _tables(spark, data_dir, "bugs")
    return priority_cleanup(bugs)


def assign_hours_quantiles(bugs: DataFrame, by: str = "testteam", accuracy: int = 10_000) -> DataFrame:
    """Per group: exact bug count and approximate median and 90th percentile of
    hours from creation to assignment (rank error at most 1/accuracy of n)."""
    created = parse_tracker_time("createdtime_local")
    assigned = parse_tracker_time("assignedtime_local")
    b = (bugs.select(*BUG_KEY, by, created.alias("c"), assigned.alias("a"))
         .where(F.col("c").isNotNull() & F.col("a").isNotNull() & (F.col("a") >= F.col("c")))
         .dropDuplicates(BUG_KEY)
         .select(by, hours_between(F.col("a"), F.col("c")).alias("hours")))
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return (b.groupBy(by).agg(F.count(F.lit(1)).alias("bugs"), q.alias("q"))
             .select(by, "bugs", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours")))


def assign_hours_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and p90 hours to assignment per test team."""
    (bugs,) = _tables(spark, data_dir, "bugs")
    return assign_hours_quantiles(bugs)
