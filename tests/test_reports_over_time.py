"""Streams, snapshots, price histories and similar summaries on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import uuid

import pytest
from pyspark.errors import AnalysisException

from lakekit.plans import landing, prices, telemetry
from lakekit.streaming.personal import PersonalIngest

HOUR = 3_600_000


def land(folder: str, name: str, *records, mtime: float = 1_700_000_000) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
        fh.writelines((r if isinstance(r, str) else json.dumps(r)) + "\n" for r in records)
    os.utime(f"{folder}/{name}", (mtime, mtime))


def event(uid, device, ts, kind="app_open", **more):
    return {"event_uuid": uid, "device": device, "ts": ts, "kind": kind, **more}


def test_personal_tables_do_not_touch_each_other(spark, tmp_dir):
    tag = uuid.uuid4().hex[:6]
    ana, zoe = (PersonalIngest.of(spark, f"{tmp_dir}/state", f"{who}@{tag}") for who in ("Ana.L", "zoë"))
    assert ana.table_name == f"Ana_L_{tag}_etl_quickstart" and zoe.table_name == f"zo__{tag}_etl_quickstart"
    with pytest.raises(AnalysisException):
        ana.clear(missing_ok=False)
    ana.clear()
    land(f"{tmp_dir}/in", "a.json", {"v": 1}, {"v": 2})
    ana.run(f"{tmp_dir}/in")
    zoe.run(f"{tmp_dir}/in")
    land(f"{tmp_dir}/in", "b.json", {"v": 3})
    assert (ana.run(f"{tmp_dir}/in").count(), zoe.rows().count()) == (3, 2)
    ana.clear(missing_ok=False)
    assert not spark.catalog.tableExists(ana.table) and zoe.rows().count() == 2
    assert ana.run(f"{tmp_dir}/in").count() == 3 and zoe.run(f"{tmp_dir}/in").count() == 3
    assert sorted(r["v"] for r in ana.restart(f"{tmp_dir}/in").collect()) == [1, 2, 3]


def test_payload_shapes_do_not_depend_on_key_order(spark):
    payloads = ['{"b":1,"a":[1,2.5]}', '{"a":[0.5],"b":7}', '{"a":[],"b":null}', '{"a":["x",1],"b":"t"}', '{"B":{"x":true},"a":1e3}',
                None, "", '{"a":1', "[1]", '{"a":1}{}']
    df = spark.createDataFrame([("pass" if i else None, p) for i, p in enumerate(payloads)], "event_name string, event_params string")
    got = {(r["event_name"], r["payload_schema"]): r["events"] for r in telemetry.payload_shapes(df).collect()}
    assert got == {(None, "STRUCT<a: ARRAY<DOUBLE>, b: BIGINT>"): 1, ("pass", "STRUCT<a: ARRAY<DOUBLE>, b: BIGINT>"): 1,
                   ("pass", "STRUCT<a: ARRAY<STRING>, b: STRING>"): 2, ("pass", "STRUCT<B: STRUCT<x: BOOLEAN>, a: DOUBLE>"): 1, ("pass", None): 5}


@pytest.mark.parametrize("chunk_steps", [1_000, 1, 3])
def test_pass_chains_run_across_chunks(spark, chunk_steps):
    rng = random.Random(12)
    rows, want = [], {}
    for match in range(6):
        run = 0
        for step in range(1, 60):
            kind = rng.choices(["pass", "lost", "shot", " Score", "foul"], [8, 1, 1, 1, 0.3])[0]
            params = {"mid": f"m{match}", "pass_result_details": ["x", "COMPLETE" if kind == "pass" else "OUT"], "n": step}
            rows.append((match % 2, "PASS" if kind == "lost" else kind, step, json.dumps(params)))
            if kind in ("shot", " Score"):
                attempts, scores = want.get(run, (0, 0))
                want[run] = (attempts + 1, scores + (kind == " Score"))
            run = run + 1 if kind == "pass" else 0
    rows += rows[:9] + [(0, "shot", 3, None), (0, "shot", 3, '{"mid":5}')]
    df = spark.createDataFrame(rows, "player_id long, event_name string, event_step long, event_params string")
    got = {r["chain_length"]: (r["attempts"], r["scores"]) for r in telemetry.chain_outcomes(df, chunk_steps).collect()}
    assert got == want


def test_retention_has_quiet_weeks(spark):
    monday = dt.datetime(2023, 1, 2)
    seen = [("a", 0), ("a", 0), ("a", 15), ("b", 6), ("c", 13)]
    df = spark.createDataFrame([(d, monday + dt.timedelta(days=n)) for d, n in seen], "device string, ts timestamp")
    got = sorted(tuple(r)[1:] for r in landing.retention(df).collect() if r["cohort_week"] == monday.date())
    assert got == [(0, 2, 2, 100.0), (1, 2, 0, 0.0), (2, 2, 1, 50.0)]
    assert landing.retention(df.where("device = 'none'")).count() == 0


def _feed(name: str, day: int, *lines: str) -> list[tuple]:
    return [(name, dt.datetime(2023, 1, day), i + 1, line) for i, line in enumerate(lines)]


FEED = [
    *_feed("a", 1, "ProductID,ProductName,Category,ListPrice", '1,"Bell, ""big""",Parts, 5.0 ', "2,Pump,,n/a", "3,New,,7", "1,Bell,Parts,6", ""),
    *_feed("b", 2, "ListPrice,ProductID", "6.0,1", '"1,299.00",3', "8,3", "8,x"),
    *_feed("c", 3, "ListPrice,ProductID", "9,1"),
    *_feed("d", 4, "ListPrice,ProductID", "6.0,1", '"1,299.00",3', "8,3", "8,x"),  # b again
    *_feed("e", 5, "ProductID,Color", "1,red"), *_feed("f", 6, "ProductID,ListPrice"),
]
FEED_DDL = "feed_file string, arrived_at timestamp, line_no int, line string"


def test_prices_hold_until_the_next_change(spark):
    lines = prices.price_lines(spark.createDataFrame(FEED, FEED_DDL))
    got = sorted((r["ProductID"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["list_price"])
                 for r in prices.price_periods(lines.where("usable")).collect())
    assert got == [(1, 1, 3, 6.0), (1, 3, None, 9.0), (3, 1, 2, 7.0), (3, 2, None, 8.0)]
    bad = sorted((r["feed_file"], r["line_no"]) for r in lines.where("NOT usable").collect())
    assert bad == [("a", 3), ("b", 3), ("b", 5), ("e", 2)]


def test_merging_the_same_prices_again_changes_nothing(spark):
    products = spark.createDataFrame([(1, "bell", "old", 6.0, "S"), (2, "Pump", None, None, "M")],
                                     "ProductID long, ProductName string, Category string, ListPrice double, Size string")
    usable = prices.price_lines(spark.createDataFrame(FEED, FEED_DDL)).where("usable")
    merged = prices.merge_prices(products, usable)
    assert sorted(map(tuple, merged.collect())) == [
        (1, "bell", "old", 9.0, "S", "updated"), (2, "Pump", None, None, "M", "unchanged"), (3, None, None, 8.0, None, "added")]
    again = prices.merge_prices(merged.drop("change"), usable)
    assert {r["change"] for r in again.collect()} == {"unchanged"} and again.count() == 3
