"""Inputs that once stopped or misled a job.  All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakekit.functions.json import is_json_object
from lakekit.operators.graph import weighted_pagerank
from lakekit.plans.bugs import priority_level, status_code
from lakekit.sources.files import csv_scan_escaped


def test_long_codes_are_read_and_impossible_ones_are_null(spark):
    df = spark.createDataFrame([("9223372036854775807",), ("99999999999999999999",), (" 7",)], "v string")
    assert [r[0] for r in df.select(status_code(F.col("v"))).collect()] == [9223372036854775807, None, 7]
    df = spark.createDataFrame([("1234567890 - High",), ("99999999999 - High",)], "v string")
    assert [r[0] for r in df.select(priority_level(F.col("v"))).collect()] == [1234567890, None]


@pytest.mark.parametrize("text, good", [('{"a":1}', True), ('{"a":1}\t', True), ('{"a":1}{"b":2}', False),
                                        ('{"a":1} x}', False), ('[1]', False), (None, False), ("", False)])
def test_one_complete_json_object(spark, text, good):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(is_json_object(F.col("v"))).first()[0] is good


def test_csv_keeps_quotes_and_empty_text(spark, tmp_dir):
    rows = [('Patch "Pro"', ""), ("plain", None)]
    spark.createDataFrame(rows, "name string, colour string").coalesce(1).write.option("header", True).option("escape", '"').csv(f"{tmp_dir}/x")
    assert sorted(map(tuple, csv_scan_escaped(spark, f"{tmp_dir}/x").collect())) == sorted(rows)


def test_pagerank_says_when_it_has_not_settled(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0), (1, 3, 5.0)], "src long, dst long, weight double")
    with pytest.raises(RuntimeError):
        weighted_pagerank(edges, tol=1e-15, max_iter=1, block=1)
