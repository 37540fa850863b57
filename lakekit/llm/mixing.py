"""Mixing sources to target weights with a proportionate-fair schedule.

Each source's documents form blocks of equal text volume.  A source of weight w (its
share of all weights) gets its j-th block in a window of block times: released at
floor((j - 1) / w), due at ceil(j / w).  Serving the released block with the earliest
deadline keeps every source less than one block away from its target at any time.
Windows come from the exact weights over the whole stream, so no rounding adds up.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.session import read_table, scratch_dir

BLOCK_CHARS = 200_000
#: Blocks grow with the corpus so that the schedule, which the driver computes, has about this many at most.
MAX_BLOCKS = 1_000_000
#: Documents are numbered in groups of about this many, so that no source is numbered by one task.
GROUP_ROWS = 5_000
#: Blocks of the schedule that the driver holds at a time.
SCHEDULE_ROWS = 200_000


def whole_weights(weights: Mapping[str, float]) -> dict[str, int]:
    """Whole numbers in exactly the proportions of the weights as they are written in decimals."""
    exact = {s: Fraction(str(w)) for s, w in weights.items()}
    if not exact or min(exact.values()) <= 0:
        raise ValueError("every source needs a weight above zero")
    unit = math.lcm(*(w.denominator for w in exact.values()))
    return {s: int(w * unit) for s, w in exact.items()}


def fair_schedule(weights: Mapping[str, float], blocks: Mapping[str, int]) -> Iterator[tuple[str, int, int, int, int]]:
    """``(source, block, release, deadline, slot)`` for each of the sources' ``blocks``, by slot.

    The slots of a source that has ended stay free, so the others keep their relative weights.
    """
    parts = whole_weights(weights)
    total = sum(parts.values())
    waiting = [(0, s, 0) for s in sorted(parts) if blocks[s]]  # (release, source, block)
    ready: list[tuple[int, str, int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * total // parts[source]), source, block, release))
        deadline, source, block, release = heapq.heappop(ready)
        yield source, block, release, deadline, slot
        slot += 1
        if block + 1 < blocks[source]:
            heapq.heappush(waiting, ((block + 1) * total // parts[source], source, block + 1))


def _written_schedule(spark: SparkSession, weights: Mapping[str, float], blocks: Mapping[str, int]) -> DataFrame:
    """The schedule as a table in the scratch folder: one row per block, not per document."""
    path = f"{scratch_dir(spark, 'mixing-schedule')}/table"
    rows = fair_schedule(weights, blocks)
    schema = pa.schema([("source", pa.string()), *[(c, pa.int64()) for c in ("block", "release", "deadline", "slot")]])
    while part := list(islice(rows, SCHEDULE_ROWS)):
        columns = [pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), schema, strict=True)]
        spark.createDataFrame(pa.Table.from_arrays(columns, schema=schema)).write.mode("append").parquet(path)
    return spark.read.schema("source string, block long, release long, deadline long, slot long").parquet(path)


def smoothed_weights(volumes: Mapping[str, int], power: float = 0.7) -> dict[str, float]:
    """Target weights that lift small sources: each source's volume to ``power``."""
    return {s: max(v, 1) ** power for s, v in volumes.items()}


def mix(spark: SparkSession, docs: DataFrame, weights: Mapping[str, float] | None = None,
        block_chars: int = BLOCK_CHARS, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source") -> DataFrame:
    """Place every document in a stream that follows the sources' target weights.

    One row per input row: ``doc_id, source, block, release, deadline, slot, place``.
    Reading by ``(slot, place)`` gives the mixed stream.  ``release``, ``deadline`` and
    ``slot`` count block times from the start of the stream.  While every source lasts,
    each stays less than one block (and the rest of a document that overruns its block)
    from its target; when a source ends, the others keep their relative weights.  No
    document is dropped or repeated.

    Blocks hold ``block_chars`` characters, or a millionth of the corpus if that is more.
    ``weights`` maps each source to its weight; sources it lacks are an error.  Without
    it, weights are the sources' volumes to the power 0.7.  A null source counts as "",
    a null text as empty; repeated rows are placed each time; an empty table gives an
    empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(source_col), F.lit("")).alias("source"),
                       F.coalesce(F.length(text_col), F.lit(0)).cast("long").alias("chars"))
    found = {r["source"]: r for r in rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("chars").alias("chars")).collect()}  # one row per source
    if not found:
        return rows.select("doc_id", "source", *[F.lit(0).cast("long").alias(c) for c in
                                                 ("block", "release", "deadline", "slot", "place")])
    weights = weights or smoothed_weights({s: r["chars"] for s, r in found.items()})
    if missing := sorted(found.keys() - weights.keys()):
        raise ValueError(f"sources without a weight: {missing[:5]}")
    block_chars = max(block_chars, -(-sum(r["chars"] for r in found.values()) // MAX_BLOCKS))
    schedule = _written_schedule(spark, {s: weights[s] for s in found},
                                 {s: r["chars"] // block_chars + 1 for s, r in found.items()})

    groups = max(1, max(r["rows"] for r in found.values()) // GROUP_ROWS)
    rank = F.xxhash64("doc_id", "chars")  # a source's documents follow in the order of their hashes
    grouped = rows.withColumn("rank", rank).withColumn(
        "group", F.floor((F.shiftrightunsigned("rank", 32)).cast("double") * groups / 2.0**32))
    sums = grouped.groupBy("source", "group").agg(F.sum("chars").alias("sum"))
    earlier = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("source", "group", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("source", "group").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("base") + F.coalesce(F.sum("chars").over(within), F.lit(0))
    placed = (grouped.join(bases, ["source", "group"]).withColumn("start", start)
              .withColumn("block", F.floor(F.col("start") / block_chars)))
    return placed.join(schedule, ["source", "block"]).select(
        "doc_id", "source", "block", "release", "deadline", "slot", (F.col("start") - F.col("block") * block_chars).alias("place"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a stream mixed to smoothed source weights."""
    return mix(spark, read_table(spark, data_dir, "documents"))
