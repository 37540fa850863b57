"""Ingestion scenarios on small made-up files in a new folder per test."""

from __future__ import annotations

import os
import time
import uuid

import pytest

from lakekit.operators import bulk, tables
from lakekit.sources.files import csv_scan, csv_scan_escaped, file_inventory


def write(path: str, text: str, mtime: float | None = None) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def name() -> str:
    return f"t_{uuid.uuid4().hex[:8]}"


def test_escaped_csv_keeps_json_intact(spark, tmp_dir):
    payload = '{"a":1,"b":"x, y","c":[1,2]}'
    write(f"{tmp_dir}/p.csv", 'id,event_params\n1,"' + payload.replace('"', '""') + '"\n')
    assert csv_scan_escaped(spark, f"{tmp_dir}/p.csv").first()["event_params"] == payload
    assert csv_scan(spark, f"{tmp_dir}/p.csv").first()["event_params"] != payload


def test_bulk_load_aligns_headers_adds_columns_and_skips_loaded_files(spark, tmp_dir):
    src, t = f"{tmp_dir}/drops", f"lakekit.{name()}"
    tables.ensure_database(spark)
    loc = f"{tmp_dir}/table"
    write(f"{src}/one file.csv", "a,b\n1,x\n2,y\n")
    out = bulk.bulk_load(spark, t, src, loc)
    assert out.count() == 2 and "c" not in out.columns
    write(f"{src}/two.csv", "b,a,c\nz,3,true\n")
    out = bulk.bulk_load(spark, t, src, loc)
    rows = sorted((r["a"], r["b"], r["c"]) for r in out.collect())
    assert rows == [(1, "x", None), (2, "y", None), (3, "z", True)]
    assert dict(out.dtypes)["a"] == "bigint" and dict(out.dtypes)["c"] == "boolean"
    assert bulk.bulk_load(spark, t, src, loc).count() == 3
    assert sorted({r[0].rsplit("/", 1)[1] for r in out.select("source_file").collect()}) == ["one file.csv", "two.csv"]


def test_bulk_load_refuses_text_in_a_number_column_before_writing(spark, tmp_dir):
    src, t = f"{tmp_dir}/drops", f"lakekit.{name()}"
    tables.ensure_database(spark)
    write(f"{src}/1.csv", "a,b\n1,x\n")
    bulk.bulk_load(spark, t, src, f"{tmp_dir}/table")
    write(f"{src}/2.csv", "a,b\nTBD,y\n")
    with pytest.raises(TypeError):
        bulk.bulk_load(spark, t, src, f"{tmp_dir}/table", strict=True)
    assert spark.table(t).count() == 1


def test_bulk_load_takes_the_files_that_fit_and_reports_the_others(spark, tmp_dir):
    src, t, loc = f"{tmp_dir}/drops", f"lakekit.{name()}", f"{tmp_dir}/table"
    tables.ensure_database(spark)
    types = {"price": "double"}
    write(f"{src}/1.csv", "id,price\n1,2.5\n2,\n")
    write(f"{src}/2.csv", 'price,id\n"1,299.00",3\n4,4\n')
    assert bulk.bulk_load(spark, t, src, loc, column_types=types).count() == 2
    refused = bulk.refused_files(spark, loc).collect()
    assert [(r["path"].rsplit("/", 1)[1], r["reason"]) for r in refused] == [("2.csv", "column 'price' holds values that are no double")]
    write(f"{src}/2.csv", "price,id\n1299.00,3\n4,4\n")  # mended
    write(f"{src}/3.csv", "price,id,colour\nTBD,x,red\n")
    write(f"{src}/blank.csv", "\n\n")
    out = bulk.bulk_load(spark, t, src, loc, column_types=types)
    assert sorted((r["id"], r["price"]) for r in out.collect()) == [(1, 2.5), (2, None), (3, 1299.0), (4, 4.0)]
    assert [r["reason"] for r in bulk.refused_files(spark, loc).collect()] == [
        "column 'price' holds values that are no double; column 'id' holds values that are no bigint"]


def test_a_load_that_was_cut_off_is_neither_repeated_nor_forgotten(spark, tmp_dir, monkeypatch):
    src, t, loc = f"{tmp_dir}/drops", f"lakekit.{name()}", f"{tmp_dir}/table"
    tables.ensure_database(spark)
    append, log = bulk._append, bulk._write_log
    write(f"{src}/1.csv", "a\n1\n")
    bulk.bulk_load(spark, t, src, loc)
    write(f"{src}/2.csv", "a\n2\n")
    monkeypatch.setattr(bulk, "_append", lambda *a: 1 / 0)  # before the rows are written
    with pytest.raises(ZeroDivisionError):
        bulk.bulk_load(spark, t, src, loc)
    monkeypatch.setattr(bulk, "_append", append)
    monkeypatch.setattr(bulk, "_write_log", lambda s, folder, *a: log(s, folder, *a) if folder[-4:] != "done" else 1 / 0)  # and after
    with pytest.raises(ZeroDivisionError):
        bulk.bulk_load(spark, t, src, loc)
    monkeypatch.setattr(bulk, "_write_log", log)
    assert sorted(r["a"] for r in bulk.bulk_load(spark, t, src, loc).collect()) == [1, 2]


def test_merged_schema_widens_to_string_when_groups_disagree(spark, tmp_dir):
    write(f"{tmp_dir}/d/1.csv", "a,b\n1,2\n")
    write(f"{tmp_dir}/d/2.csv", "b,a\nx,2.5\n")
    write(f"{tmp_dir}/d/3.csv", "a,c\n")
    got = {r["column_name"]: (r["data_type"], r["file_count"]) for r in bulk.merged_schema(spark, f"{tmp_dir}/d").collect()}
    assert got == {"a": ("double", 3), "b": ("string", 2), "c": ("bigint", 1)}


def test_bulk_load_refuses_a_stream_written_target(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/table/_spark_metadata")
    write(f"{tmp_dir}/drops/1.csv", "a\n1\n")
    with pytest.raises(ValueError):
        bulk.bulk_load(spark, f"lakekit.{name()}", f"{tmp_dir}/drops", f"{tmp_dir}/table")


def test_save_and_export_refuse_existing_outputs(spark, tmp_dir):
    tables.ensure_database(spark)
    t = f"lakekit.{name()}"
    df = spark.range(3)
    tables.save_table(df, t, f"{tmp_dir}/t")
    with pytest.raises(Exception):
        tables.save_table(spark.range(5), t, f"{tmp_dir}/t")
    assert spark.table(t).count() == 3
    tables.export_parquet(df, f"{tmp_dir}/out")
    with pytest.raises(Exception):
        tables.export_parquet(spark.range(5), f"{tmp_dir}/out")
    assert spark.read.parquet(f"{tmp_dir}/out").count() == 3


def test_reload_replaces_a_leftover_folder(spark, tmp_dir):
    tables.ensure_database(spark)
    t = f"lakekit.{name()}"
    spark.range(10).write.parquet(f"{tmp_dir}/t")
    assert tables.reload_table(spark.range(3), t, f"{tmp_dir}/t").count() == 3
    assert tables.reload_table(spark.range(4), t, f"{tmp_dir}/t").count() == 4


def test_file_inventory_skips_empty_and_hidden_files(spark, tmp_dir):
    write(f"{tmp_dir}/landing/a b.json", '{"x":1}\n', mtime=1_600_000_000)
    write(f"{tmp_dir}/landing/_skip.json", '{"x":1}\n')
    write(f"{tmp_dir}/landing/.hidden.json", '{"x":1}\n')
    write(f"{tmp_dir}/landing/empty.json", "")
    rows = [tuple(r) for r in file_inventory(spark, tmp_dir).collect()]
    assert [(p, s) for p, s, _ in rows] == [("landing/a b.json", 8)]
    assert rows[0][2].timestamp() == 1_600_000_000


def test_bulk_load_keeps_columns_without_values_open(spark, tmp_dir):
    tables.ensure_database(spark)
    src, t = f"{tmp_dir}/drops", f"lakekit.{name()}"
    write(f"{src}/1.csv", "a,note,flag\n1,,true\n")
    bulk.bulk_load(spark, t, src, f"{tmp_dir}/table")
    write(f"{src}/2.csv", "a,note,flag\n2,text,\n")
    out = bulk.bulk_load(spark, t, src, f"{tmp_dir}/table")
    assert sorted((r["a"], r["note"], r["flag"]) for r in out.collect()) == [(1, None, True), (2, "text", None)]
