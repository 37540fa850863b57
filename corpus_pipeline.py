"""From raw documents to packed training sequences.

Five stages: drop toxic documents, keep one of each set of identical texts, keep one of
each group of near copies, order the rest by the sources' target weights, and pack it
into token sequences.  Each stage works on everything that the one before kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.exact_dedup import exact_duplicates
from lakekit.llm.id_filter import rows_not_listed
from lakekit.llm.jaccard_join import jaccard_groups
from lakekit.llm.mixing import mix
from lakekit.llm.packing import pack
from lakekit.llm.staging import stage
from lakekit.llm.token_pieces import tokenizer_path
from lakekit.llm.toxicity import fit
from lakekit.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels table, does not reject."""
    model = fit(spark, docs, read_table(spark, data_dir, "labels"))
    return rows_not_listed(spark, docs, "doc_id", model.score(docs, "doc_id", "text").where("score >= 0.5").select("doc_id"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each set with identical text."""
    return rows_not_listed(spark, docs, "doc_id", exact_duplicates(spark, docs).where("not kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that is connected by similar word shingles."""
    return rows_not_listed(spark, docs, "doc_id", jaccard_groups(spark, docs).where("doc_id != component_id").select("doc_id"))


def order_by_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, in files that each hold a run of the stream mixed to the sources' weights."""
    placed = mix(spark, docs).groupBy(F.col("doc_id").alias("placed_id")).agg(F.min(F.struct("slot", "place")).alias("at"))
    joined = docs.join(placed, docs["doc_id"] == placed["placed_id"], "left")
    ordered = joined.repartitionByRange(placed["at"]).sortWithinPartitions(placed["at"], docs["doc_id"])
    return ordered.select(*[docs[c] for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of the packed sequences with their token ids; ``sequence_id`` and ``offset`` order them."""
    return pack(spark, docs, tokenizer_path("byte_bpe_50k.json"), file_order=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", order_by_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read back."""
    docs = read_table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(spark, step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
