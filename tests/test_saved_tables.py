"""Tables and views that jobs save and read back, compared by value."""

from __future__ import annotations

from collections import Counter

from lakekit.operators import tables
from lakekit.plans import bugs, catalog, loaders, telemetry
from lakekit.session import read_table


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_preview_shows_rows_as_stored(spark, data_root):
    for which in ("sf0.01", "odd"):
        shown = catalog.table_preview(spark, str(data_root / which))
        stored = read_table(spark, str(data_root / which), "products")
        assert shown.columns == stored.columns and shown.count() == 3 and not _rows(shown) - _rows(stored)


def test_qualified_read_returns_the_whole_table(spark, data_root):
    data_dir = str(data_root / "odd")
    got, stored = loaders.qualified_table_read(spark, data_dir), read_table(spark, data_dir, "bugs")
    assert got.columns == stored.columns and _rows(got) == _rows(stored)


def test_refreshed_history_table_holds_the_latest_join(spark, data_root):
    loaders.bug_history_table_refresh(spark, str(data_root / "sf0.01"))
    got = loaders.bug_history_table_refresh(spark, str(data_root / "odd"))
    assert _rows(got) == _rows(bugs.bug_status_history(spark, str(data_root / "odd")))
    assert _rows(spark.table("lakekit.bug_status_history")) == _rows(got)


def test_view_from_sql_is_replaced(spark):
    spark.range(5).createOrReplaceTempView("five_numbers")
    assert tables.view_from_sql(spark, "SELECT id * 2 AS n FROM five_numbers WHERE id > 3", "odd name").collect()[0]["n"] == 8
    assert tables.view_from_sql(spark, "SELECT count(*) AS n FROM five_numbers", "odd name").collect()[0]["n"] == 5


def test_a_sampled_payload_comes_with_its_schema(spark, data_root):
    row = telemetry.sample_payload_schema(spark, str(data_root / "sf0.01")).collect()[0]
    parsed = spark.range(1).selectExpr(f"from_json('{row['event_params']}', '{row['payload_schema']}') AS p").first()["p"]
    assert parsed["mid"] and isinstance(parsed["start_loc"][0], float)
