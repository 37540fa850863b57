"""Small hand-computed cases for the operators; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lakekit.plans import bugs as B
from lakekit.plans import catalog as C
from lakekit.plans import landing as L
from lakekit.plans import telemetry as T

BUG_COLS = ("projectid bigint, bugid bigint, issuetype string, priority string, severity string, testteam string, "
            "game_area string, createdtime_local string, assignedtime_local string, summary string")
TRACK_COLS = "projectid bigint, bugid bigint, game_area string, progress_status_id string, dateassigned string"
LOOKUP_COLS = "projectid bigint, progressstatusid bigint, progressstatusname string"


def bug(p, b, sev="C", team="T", prio="2 - High", created="1:00 PM 1-1-2021", assigned="2:00 PM 1-1-2021",
        issue="PR - Problem Report"):
    return (p, b, issue, prio, sev, team, "Area", created, assigned, "s")


def test_top_by_average_breaks_ties_on_the_smaller_name_and_ranks_null_last(spark):
    df = spark.createDataFrame([("b", 10.0), ("a", 10.0), ("c", None), ("d", 1.0)], "ProductName string, ListPrice double")
    assert [r[0] for r in C.top_by_average(df, k=3).collect()] == ["a", "b", "d"]
    assert [r[0] for r in C.top_by_average(df, k=4).collect()][-1] == "c"


@pytest.mark.parametrize("scores, shots, smoothing, want", [(2, 5, 1, 33.33), (2, 5, 0, 40.0), (1, 0, 1, 100.0),
                                                             (1, 0, 0, None), (0, 3, 1, 0.0)])
def test_conversion_ratio(spark, scores, shots, smoothing, want):
    rows = [(1, "score")] * scores + [(1, "shot")] * shots + [(1, "SHOT"), (1, " shot"), (1, None)]
    df = spark.createDataFrame(rows, "player_id bigint, event_name string")
    assert T.conversion_ratio(df, smoothing=smoothing).first()["stsr"] == want


def test_typed_passes_parse_permissively(spark):
    rows = [(1, "pass", 1, '{"mid":"M","type":"LOB","clock_time":5}'), (1, "pass", 2, '{"mid":"M","clock_time":5}'),
            (1, "pass", 3, '{"mid":"M","type":'), (1, "pass", 4, ""), (1, "Pass", 5, '{"type":"X"}')]
    df = spark.createDataFrame(rows, "player_id bigint, event_name string, event_step bigint, event_params string")
    got = {r["event_step"]: r["event_params"] for r in T.typed_passes(df).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert got[1]["type"] == "LOB" and got[1]["clock_time"] == 5
    assert got[2]["type"] is None and got[2]["mid"] == "M"
    assert got[3] is not None and all(v is None for v in got[3])
    assert got[4] is None


def _history(spark, bug_rows, track_rows, lookup_rows):
    return B.join_status_history(spark.createDataFrame(bug_rows, BUG_COLS), spark.createDataFrame(track_rows, TRACK_COLS),
                                 spark.createDataFrame(lookup_rows, LOOKUP_COLS))


LOOKUP = [(1, 2, "Confirmed"), (1, 3, "In Progress"), (1, 5, "Closed"), (2, 3, "In Progress"), (2, 5, "Closed"),
          (1, 4, "closed?")]


def test_history_keeps_bugs_without_changes_and_tolerates_text_codes(spark):
    h = _history(spark, [bug(1, 1), bug(1, 2)],
                 [(1, 2, "A", "2", "1:00 PM 1-1-2021"), (1, 2, "A", " 3", "1:00 PM 1-2-2021"),
                  (1, 2, "A", "NULL", "1:00 PM 1-3-2021"), (9, 9, "A", "2", "1:00 PM 1-1-2021")], LOOKUP)
    rows = h.collect()
    assert len(rows) == 4
    assert h.columns[-3:] == ["progress_status_id", "dateassigned", "progressstatusname"]
    assert sorted((r["bugid"], r["progressstatusname"] or "") for r in rows) == [
        (1, ""), (2, ""), (2, "Confirmed"), (2, "In Progress")]


def test_missing_value_count(spark):
    df = spark.createDataFrame([bug(1, 1, prio="NULL"), bug(1, 2, prio=None), bug(1, 3, prio="High"),
                                bug(1, 4, prio=""), bug(1, 5, prio="NULL", issue="Task")], BUG_COLS)
    assert B.missing_value_count(df).first()[0] == 1
    assert B.missing_value_count(df, include_sql_null=True).first()[0] == 2


def test_incomplete_counts_projects_separately(spark):
    h = _history(spark, [bug(1, 7), bug(2, 7)],
                 [(1, 7, "A", "", "x"), (1, 7, "A", "", "x"), (2, 7, "A", None, "x"), (2, 7, "A", "9", "x")], LOOKUP)
    assert B.incomplete_issue_count(h).first()[0] == 2


def test_top_team_uses_the_severity_parameter(spark):
    df = spark.createDataFrame([bug(1, i, sev="B", team="X") for i in range(3)]
                               + [bug(1, 10 + i, sev="C", team="Y") for i in range(2)]
                               + [bug(1, 20, sev="C", team=None), bug(1, 21, sev="C", team=None),
                                  bug(1, 22, sev="c", team="Z")], BUG_COLS)
    assert tuple(B.top_team(df).first()) == ("Y", 2)
    assert tuple(B.top_team(df, "B").first()) == ("X", 3)


def test_in_progress_counts_bug_numbers_across_projects_by_default(spark):
    h = _history(spark, [bug(1, 7), bug(2, 7)],
                 [(1, 7, "A", "3", "x"), (1, 7, "A", "5", "x"), (2, 7, "A", "3", "x")], LOOKUP)
    assert B.issues_with_status(h).first()[0] == 1
    assert B.issues_with_status(h, keys=("projectid", "bugid")).first()[0] == 2


def test_days_to_assign_counts_calendar_days(spark):
    df = spark.createDataFrame([bug(1, 1, created="11:59 PM 1-1-2021", assigned="12:1 AM 1-2-2021"),
                                bug(1, 2, sev="D", created="NULL", assigned="1:00 PM 1-1-2021")], BUG_COLS)
    got = {r["severity"]: r["avg_open_days"] for r in B.avg_days_to_assign_by(df).collect()}
    assert got == {"C": 1.0, "D": None}


def test_lifecycle_pools_confirmed_and_closed(spark):
    bugs_rows = [bug(1, 1), bug(1, 2), bug(1, 3), bug(1, 4)]
    track = [(1, 1, "A", "2", "9:00 AM 1-1-2021"), (1, 1, "A", "5", "8:00 AM 1-5-2021"),
             (1, 2, "A", "2", "9:00 AM 1-1-2021"), (1, 3, "A", "3", "9:00 AM 1-1-2021"),
             (1, 1, "A", "4", "9:00 AM 1-9-2021")]
    got = B.avg_lifecycle_days(_history(spark, bugs_rows, track, LOOKUP)).first()
    assert (got["bug_count"], got["avg_open_days"]) == (2, 2.0)
    track.append((1, 4, "A", "2", "not a time"))
    got = B.avg_lifecycle_days(_history(spark, bugs_rows, track, LOOKUP)).first()
    assert (got["bug_count"], got["avg_open_days"]) == (3, 2.0)


def test_running_total_counts_null_dates_first(spark):
    df = spark.createDataFrame([bug(1, 1, created="junk"), bug(1, 2, created="1:00 AM 1-1-2021"),
                                bug(1, 3, created="11:00 PM 1-1-2021"), bug(1, 4, created="1:00 AM 1-3-2021")], BUG_COLS)
    got = [(r[0], r[1]) for r in B.cumulative_found(df).collect()]
    assert got == [(None, 1), (dt.date(2021, 1, 1), 3), (dt.date(2021, 1, 3), 4)]


@pytest.mark.parametrize("text, level", [("1 - Critical", 1), ("4 - Low", 4), (" high ", 2), ("MEDIUM", 3),
                                         ("NULL", None), ("", None), (None, None), ("urgent", None)])
def test_priority_level(spark, text, level):
    df = spark.createDataFrame([(text,)], "p string")
    assert df.select(B.priority_level(F.col("p"))).first()[0] == level


def _brute_sessions(events, gap):
    out = []
    by = {}
    for d, t in events:
        by.setdefault(d, []).append(t)
    for d, ts in by.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last > gap:
                out.append((d, start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        out.append((d, start, last, n))
    return sorted(out)


def test_sessions_match_brute_force_and_cross_chunk_edges(spark):
    rnd = random.Random(3)
    base = dt.datetime(2023, 1, 1)
    events = []
    for d in ["hot", "a", "b"]:
        t = base
        for _ in range(400 if d == "hot" else 40):
            t += dt.timedelta(minutes=rnd.choice([1, 20, 30, 31, 45, 200, 29]))
            events.append((d, t))
    events.append(("a", events[-1][1]))  # same instant twice
    df = spark.createDataFrame(events, "device string, ts timestamp")
    got = sorted(tuple(r) for r in L.sessionize(df).collect())
    assert got == _brute_sessions(events, dt.timedelta(minutes=30))


def test_identifier_helpers(spark):
    from lakekit.functions.text import sanitize_identifier, user_scoped_name
    df = spark.createDataFrame([("jane.doe@example.com",)], "u string")  # made-up address
    assert df.select(sanitize_identifier(F.col("u"))).first()[0] == "jane_doe_example_com"
    assert user_scoped_name(spark, "etl_quickstart", user="a-b") == "a_b_etl_quickstart"
    assert user_scoped_name(spark, "x").endswith("_x")


def test_schema_of_one_sample_sorts_fields(spark):
    from lakekit.functions.json import json_schema_of_sample
    ddl = json_schema_of_sample(spark, '{"type":"GROUND","clock_time":1,"start_loc":[1.5,2.0],"d":["A"]}')
    assert ddl == "STRUCT<clock_time: BIGINT, d: ARRAY<STRING>, start_loc: ARRAY<DOUBLE>, type: STRING>"


def test_inspect_event_and_wide_distribution(spark):
    rows = [(2, "pass", 7, '{"type":"LOB","touch_part":"HEAD"}'), (1, "pass", 7, '{"type":"GROUND","touch_part":"LFOOT"}'),
            (1, "pass", 8, '{"type":"GROUND","touch_part":"HEAD"}'), (1, "shot", 7, '{"mid":"x"}')]
    df = spark.createDataFrame(rows, "player_id bigint, event_name string, event_step bigint, event_params string")
    assert T.inspect_event(df, 7).first()["parsed"]["type"] == "GROUND"
    wide = {r["shot_type"]: r.asDict() for r in T.stacked_distribution(T.typed_passes(df), wide=True).collect()}
    assert wide["GROUND"]["HEAD"] == 1 and wide["GROUND"]["LFOOT"] == 1 and wide["LOB"]["LFOOT"] == 0


def test_save_query_result_and_catalog_reads(spark, tmp_dir):
    from lakekit.operators import tables
    tables.ensure_database(spark)
    name = f"lakekit.q_{random.randrange(10**9)}"
    out = tables.save_query_result(spark, "SELECT 1 AS a UNION ALL SELECT 2", name, f"{tmp_dir}/q")
    assert sorted(r[0] for r in out.collect()) == [1, 2]
    tables.use_catalog(spark, "spark_catalog")
    assert tables.qualified_scan(spark, "spark_catalog", "lakekit", name.split(".")[1]).count() == 2
    assert [r["col_name"] for r in tables.describe_table(spark, name).collect()][:1] == ["a"]
    with pytest.raises(Exception):
        tables.save_query_result(spark, "SELECT 3 AS a", name)


def test_transitions_cross_day_boundaries_like_a_single_window(spark):
    rnd = random.Random(5)
    rows, t = [], dt.datetime(2022, 3, 1, 8, 0)
    for i in range(300):  # one busy bug over many days, with same-time changes
        t += dt.timedelta(hours=rnd.choice([0, 1, 5, 20, 30]))
        rows.append((1, 1, "A", str(rnd.choice([2, 3, 5, 8])), t.strftime("%-I:%M %p %-m-%-d-%Y")))
    rows += [(1, 2, "A", "2", "1:00 PM 1-1-2022"), (1, 2, "A", "3", "1:00 PM 1-1-2022"), (1, 2, "A", "x", "1:00 PM 1-2-2022")]
    df = spark.createDataFrame(rows, TRACK_COLS)
    got = {(r[0], r[1]): r[2] for r in B.status_transitions(df).collect()}
    want: dict = {}
    seq = sorted({(dt.datetime.strptime(d, "%I:%M %p %m-%d-%Y"), int(c), p, b)
                  for p, b, _, c, d in rows if c.strip().isdigit()}, key=lambda x: (x[2], x[3], x[0], x[1]))
    for a, b in zip(seq, seq[1:]):
        if (a[2], a[3]) == (b[2], b[3]):
            want[(a[1], b[1])] = want.get((a[1], b[1]), 0) + 1
    assert got == want


def test_wide_distribution_matches_the_long_one(spark, sf001):
    wide = T.pass_type_touch_part_wide(spark, sf001)
    long = {(r["shot_type"], r["touch_part"]): r["occurrences"] for r in T.pass_type_by_touch_part(spark, sf001).collect()}
    parts = [c for c in wide.columns if c != "shot_type"]
    for r in wide.collect():
        for p in parts:
            assert r[p] == long.get((r["shot_type"], p), 0)
    assert sum(long.values()) == sum(r[p] for r in wide.collect() for p in parts)
