"""Approximate reports against exact values computed in Python from the same tables."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd

from lakekit.plans import bugs, landing, telemetry


def _objects(texts):
    """Parsed JSON objects; None for any other text."""
    for text in texts:
        try:
            value = json.loads(text)
        except (TypeError, ValueError):
            value = None
        yield value if isinstance(value, dict) else None


def _near_rank(values, got, q):
    """``got`` is one of the values, with a rank within a hundredth of all (and one place) of the exact one."""
    values = np.sort(values)
    lo, hi = np.searchsorted(values, got, "left"), np.searchsorted(values, got, "right")
    slack = 0.01 * len(values) + 1
    return lo < hi and lo - slack <= q * len(values) <= hi + slack


def _close(got, exact):
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - len(exact[k])) <= 0.05 * len(exact[k]) for k in exact)


def test_players_per_event(spark, sf001):
    pond = pd.read_parquet(f"{sf001}/single_player_pond.parquet", columns=["player_id", "event_name"])
    exact = defaultdict(set)
    for player, name in zip(pond["player_id"], pond["event_name"], strict=True):
        exact[name.strip().lower() if isinstance(name, str) else None].add(player)
    _close({r["event"]: r["approx_players"] for r in telemetry.distinct_players_per_event_approx(spark, sf001).collect()}, exact)


def test_devices_per_day(spark, sf001):
    exact = defaultdict(set)
    for record in _objects(pd.read_parquet(f"{sf001}/landing_events.parquet", columns=["record"])["record"]):
        if record and record.get("device") is not None and isinstance(record.get("ts"), int):
            exact[(datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=record["ts"])).date()].add(record["device"])
    _close({r["day"]: r["approx_devices"] for r in landing.daily_active_devices_approx(spark, sf001).collect()}, exact)


def test_hours_to_assignment(spark, sf001):
    rows = pd.read_parquet(f"{sf001}/bugs.parquet").drop_duplicates(["projectid", "bugid"])
    created, assigned = (pd.to_datetime(rows[c], format="%I:%M %p %m-%d-%Y", errors="coerce")
                         for c in ("createdtime_local", "assignedtime_local"))
    hours = (assigned - created).dt.total_seconds() / 3600
    exact = {None if pd.isna(k) else k: v.to_numpy() for k, v in hours[hours >= 0].groupby(rows["testteam"], dropna=False)}
    got = bugs.assign_hours_quantiles_approx(spark, sf001).collect()
    assert {r["testteam"]: r["bugs"] for r in got} == {k: len(v) for k, v in exact.items()}
    assert all(_near_rank(exact[r["testteam"]], r[c], q) for r in got for c, q in (("p50_hours", 0.5), ("p90_hours", 0.9)))


def test_power_quartiles(spark, sf001):
    passes = telemetry.clean_passes(spark.read.parquet(f"{sf001}/single_player_pond.parquet"))
    rows = passes.selectExpr("p.type", "p.power_meter").where("power_meter is not null").toPandas()
    exact = {None if pd.isna(k) else k: v.to_numpy() for k, v in rows["power_meter"].groupby(rows["type"], dropna=False)}
    got = telemetry.power_meter_quantiles_approx(spark, sf001).collect()
    assert {r["pass_type"]: r["passes"] for r in got} == {k: len(v) for k, v in exact.items()}
    assert all(_near_rank(exact[r["pass_type"]], r[c], q) for r in got for c, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)))
