"""Reloading tables: a failed write keeps the old rows, and a table may be made from itself."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakekit.operators import tables


def test_failed_reload_keeps_the_table(spark, tmp_dir):
    name = f"{tables.ensure_database(spark)}.reload_check"
    tables.reload_table(spark.range(3), name, tmp_dir)
    with pytest.raises(Exception, match="stop here"):
        tables.reload_table(spark.range(5).select(F.raise_error(F.lit("stop here")).cast("long").alias("id")), name, tmp_dir)
    assert spark.table(name).count() == 3
    doubled = tables.reload_table(spark.table(name).union(spark.table(name)), name, tmp_dir)
    assert sorted(r["id"] for r in doubled.collect()) == [0, 0, 1, 1, 2, 2]
    assert tables.reload_table(spark.range(0), name, tmp_dir).columns == ["id"]


def test_tables_folder_can_be_set(spark, tmp_dir):
    spark.conf.set("spark.lakekit.tables.dir", tmp_dir)
    try:
        assert tables.table_location(spark, "t", "d") == f"{tmp_dir}/tables/d/t"
    finally:
        spark.conf.unset("spark.lakekit.tables.dir")
