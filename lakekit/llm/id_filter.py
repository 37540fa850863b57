"""Picking or dropping rows by id without moving the rows that are not concerned.

A join of wide rows with a long list of ids would shuffle every row.  Here the ids are
first marked in a bit table of fixed size, which every task can hold.  Rows whose bit is
unset are settled where they are read; only the others meet the ids in a join.  When the
ids outgrow the table more rows travel, and the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.staging import stage

#: Rows of the bit table; each holds 64 bits, so the table takes about 20 MB in memory at most.
TABLE_ROWS = 1 << 19


def _place(row_id: Column) -> tuple[Column, Column]:
    """Table row and bit mask of an id."""
    spread = F.xxhash64(row_id.cast("long"))
    bit = F.shiftrightunsigned(spread, 58).cast("int")
    return spread.bitwiseAND(F.lit(TABLE_ROWS - 1)), F.call_function("shiftleft", F.lit(1).cast("long"), bit)


def _split(spark: SparkSession, rows: DataFrame, id_col: str, ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows that may be listed, rows that are not, and the written list."""
    listed = stage(spark, ids.toDF("listed_id").where("listed_id is not null"), "listed-ids")
    at, mask = _place(listed["listed_id"])
    table = F.broadcast(listed.select(at.alias("at"), mask.alias("mask")).groupBy("at").agg(F.bit_or("mask").alias("bits")))
    at, mask = _place(rows[id_col])
    hit = (table["at"] == at) & (table["bits"].bitwiseAND(mask) != 0)
    return rows.join(table, hit, "left_semi"), rows.join(table, hit, "left_anti"), listed


def rows_listed(spark: SparkSession, rows: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """The rows whose id is in the one column of ``ids``."""
    maybe, _, listed = _split(spark, rows, id_col, ids)
    return maybe.join(listed, maybe[id_col] == listed["listed_id"], "left_semi")


def rows_not_listed(spark: SparkSession, rows: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """The rows whose id is not in the one column of ``ids``; rows without an id stay."""
    maybe, never, listed = _split(spark, rows, id_col, ids)
    return never.union(maybe.join(listed, maybe[id_col] == listed["listed_id"], "left_anti"))
