"""Toxicity scores: gradient-boosted trees over a few dense features, calibrated by isotonic regression.

Features are the density of abusive words, how close they stand to a second-person
pronoun, and the rates of capitals, exclamation marks and disguised spellings.  The
abusive words themselves are learned from the labels, and so are stems, since insults are
inflected and compounded.  A word counts once for each pair of neighbours it is seen with,
so copies of one toxic text do not turn its harmless words into abuse.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.staging import stage
from lakekit.session import read_table

#: Labelled documents that the model learns from, at most.  They are chosen by a hash of their id.
MAX_LABELLED = 8_000
#: Words and stems in the lexicon, at most.
MAX_LEXICON = 2_000
#: Letters that a stem has.
STEM_LETTERS = range(3, 9)

_WORD = re.compile(r"[^\W\d_]+")
#: Letters with digits or signs between them, as in disguised words.
_DISGUISED = re.compile(r"[\w@$!*-]*[^\W\d_][\d@$!*._-]+[^\W\d_][\w@$!*-]*")
_UNDISGUISE = str.maketrans("013457@$!", "oieastasi", "*._-")
#: Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u tu te toi ton ta tes vous votre vos du dich dir dein deine "
                          "ihr euch ti tú usted ustedes tus vosotros".split())
FEATURES = ("abuse_per_word", "abuse_count", "abuse_kinds", "near_second_person", "capitals", "exclamations", "disguised")


class Lexicon:
    """Abusive words, and stems that make longer words abusive."""

    def __init__(self, words: frozenset[str] = frozenset(), stems: frozenset[str] = frozenset()):
        self.words, self.stems = words, stems
        self._heads = frozenset(s[:STEM_LETTERS[0]] for s in stems)

    def hits(self, words: list[str]) -> list[int]:
        """Places of the abusive words."""
        n, heads, stems = STEM_LETTERS[0], self._heads, self.stems
        found = [] if self.words.isdisjoint(words) else [i for i, w in enumerate(words) if w in self.words]
        stemmed = [i for i, w in enumerate(words) if w[:n] in heads and any(w[:k] in stems for k in STEM_LETTERS if k < len(w))]
        return sorted({*found, *stemmed}) if stemmed else found


def features(text: str, lexicon: Lexicon) -> list[float]:
    """The dense features of one text, in the order of ``FEATURES``."""
    lower = text.lower()
    words = _WORD.findall(lower)
    n = max(len(words), 1)
    hits = lexicon.hits(words)
    near = sum(1 for i in hits if not SECOND_PERSON.isdisjoint(words[max(0, i - 3):i + 4]))
    odd = [t for t in _DISGUISED.findall(lower) if t.translate(_UNDISGUISE) in lexicon.words]
    size = max(len(text), 1)
    capitals = sum(map(str.isupper, text)) / size if not text.islower() else 0.0
    return [len(hits) / n, math.log1p(len(hits)), float(len({words[i] for i in hits})), near / n, capitals,
            (text.count("!") + text.count("?")) / size, math.log1p(len(odd))]


def _with_features(lexicon: Lexicon):
    """Map task: the last column is the text, which its features replace."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t or "", lexicon) for t in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.record_batch([*batch.columns[:-1], pa.array(rows, pa.list_(pa.float64()))],
                                  [*batch.schema.names[:-1], "features"])
    return run


def _words_in_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = ["", *_WORD.findall((text or "").lower()), ""]
            seen = {(w, zlib.crc32(f"{a} {b}".encode())) for a, w, b in zip(words, words[1:], words[2:], strict=False)}
            stems = {(w[:k] + "-", c) for w, c in seen for k in STEM_LETTERS if k < len(w)}
            yield pa.record_batch([pa.array([w for w, _ in (*seen, *stems)], pa.string()),
                                   pa.array([c for _, c in (*seen, *stems)], pa.int64()),
                                   pa.array([toxic] * len(seen | stems), pa.int32())], ["word", "context", "toxic"])


def learn_lexicon(examples: DataFrame) -> Lexicon:
    """Words and stems that stand in toxic texts in several contexts, and seldom in others."""
    contexts = (examples.select("toxic", "text").mapInArrow(_words_in_context, "word string, context long, toxic int")
                .groupBy("word", "context").agg(F.min("toxic").alias("toxic")))
    counts = contexts.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n"))
    stem, share = F.col("word").endswith("-"), F.col("bad") / F.col("n")
    telling = F.when(stem, (F.col("bad") >= 12) & (share >= 0.65)).otherwise((F.col("bad") >= 5) & (share >= 0.9))
    found = [r["word"] for r in counts.where(telling).orderBy(F.desc("bad"), "word").limit(MAX_LEXICON).collect()]
    return Lexicon(frozenset(w for w in found if w[-1] != "-"), frozenset(w[:-1] for w in found if w[-1] == "-"))


class ToxicityModel:
    """A lexicon, a tree ensemble and its calibration."""

    def __init__(self, lexicon: Lexicon, trees=None, calibration=None):
        self.lexicon, self.trees, self.calibration = lexicon, trees, calibration

    def score(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """``(doc_id, score)`` for every row; a null text is scored as an empty one."""
        rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        kind = rows.schema["doc_id"].dataType.simpleString()
        dense = rows.mapInArrow(_with_features(self.lexicon), f"doc_id {kind}, features array<double>")
        if self.trees is None:
            return dense.select("doc_id", F.lit(0.0).alias("score"))
        raw = _raw_scores(self.trees, dense)
        return self.calibration.transform(raw).select("doc_id", _final_score().alias("score"))


def _raw_scores(trees, dense: DataFrame) -> DataFrame:
    scored = trees.transform(dense.withColumn("features", array_to_vector("features")))
    return scored.withColumn("raw", vector_to_array("probability")[1])


def _final_score() -> Column:
    """The calibrated probability; one part in a thousand of the raw score keeps the order within its steps."""
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), 0.999 * F.col("calibrated") + 0.001 * F.col("raw")))


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from ``labels`` (``id_col``, ``toxic`` 0 or 1), from at most ``max_labelled`` of them.

    Two thirds of the examples train the trees and one third calibrates them.  Null
    labels and labels without a document are ignored.  Without examples of both kinds,
    every text gets the score 0.
    """
    mixed = F.xxhash64(F.col(id_col).cast("string"))
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("label_id"), F.col("toxic").cast("int").alias("toxic"), mixed.alias("mixed"))
              .orderBy("mixed").limit(max_labelled))
    examples = docs.select(id_col, F.col(text_col).alias("text")).join(
        F.broadcast(chosen), F.col(id_col) == F.col("label_id"))  # max_labelled rows of 20 bytes
    examples = stage(spark, examples.select("toxic", (F.pmod("mixed", F.lit(3)) == 0).alias("calibrates"), "text"), "toxic-examples")
    kinds = {(r[0], r[1]) for r in examples.select("toxic", "calibrates").distinct().collect()}
    if len(kinds) < 4:
        return ToxicityModel(Lexicon())
    training, rest = examples.where("!calibrates"), examples.where("calibrates")
    lexicon = learn_lexicon(training)
    dense = "toxic int, features array<double>"
    seen = training.select("toxic", "text").mapInArrow(_with_features(lexicon), dense)
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(
        seen.withColumn("features", array_to_vector("features")).coalesce(4).cache())
    raw = _raw_scores(trees, rest.select("toxic", "text").mapInArrow(_with_features(lexicon), dense))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(
        raw.select("raw", F.col("toxic").cast("double").alias("label")))
    return ToxicityModel(lexicon, trees, calibration)


def score_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document; the fifth of the documents set aside by a hash of the id teaches nothing.

    Columns: ``doc_id, held_out, score, predicted``.  Only the text makes a score.
    Repeated rows are scored each time, extra columns are ignored, and an empty table
    gives an empty result.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = fit(spark, docs, labels.where(~held_out)).score(docs, "doc_id", "text")
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels table."""
    return score_documents(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
