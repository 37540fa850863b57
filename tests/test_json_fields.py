"""Types and counts of JSON fields over made-up documents."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakekit.functions.json import json_fields
from lakekit.plans.landing import landing_schema_inference
from lakekit.plans.telemetry import payload_schema_inference


def test_types_hold_all_values(spark):
    docs = ['{"a": 1, "Key": "x", "key": 1, "n": null, "o": {"b": 1, "a": null}, "l": [1, 2.5], "m": 1, "e": []}',
            '{"a": 2.5, "Key": null, "o": {"c": true, "b": 2.5}, "m": "text", "d": 1, "d": 2, "l": null, "VOID": [["x"]]}']
    rows = json_fields(spark.createDataFrame([(d,) for d in docs], "doc string"), "doc", n=F.count(F.lit(1))).collect()
    assert {r["field_name"]: (r["data_type"], r["n"]) for r in rows} == {
        "a": ("double", 2), "Key": ("string", 2), "key": ("bigint", 1), "n": ("string", 1), "l": ("array<double>", 2),
        "o": ("struct<a:string,b:double,c:boolean>", 2), "e": ("array<string>", 1),
        "m": ("string", 2), "d": ("bigint", 1), "VOID": ("array<array<string>>", 1)}


def test_payload_fields(spark, sf001):
    got = {r["field_name"]: r["data_type"] for r in payload_schema_inference(spark, sf001).collect()}
    assert got["start_loc"] == "array<double>" and got["clock_time"] == "bigint" and got["pass_details"] == "array<string>"
    assert got["power_meter"] == "string"  # some payloads quote the number


def test_landed_fields(spark, sf001):
    got = {r["field_name"]: r for r in landing_schema_inference(spark, sf001).collect()}
    assert got["net"]["data_type"] == "struct<rtt_ms:bigint,type:string>"
    assert got["ts"]["data_type"] == "bigint" and got["net"]["first_seen"] > got["ts"]["first_seen"]
