"""The language of a text, from one filter that returns all languages containing an n-gram.

The filter is a Bloom filter whose places hold one bit for each language instead of one
bit.  The bits that all places of an n-gram have in common are the languages that contain it.
A text's n-grams are counted for each language; the hits that a language would get by chance
are taken off, and the language with most hits left is the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.session import read_table

#: Documents that a language is learned from, at most.  They are chosen by a hash of their id.
MAX_EXAMPLES = 2_000
#: Characters of an n-gram.  Everything between two words counts as one blank, and only the first and last may be it.
GRAM = 3
#: A language contains an n-gram that at least this share of its documents has ...
MIN_SHARE = 0.03
#: ... unless the share is less than this part of the largest one, as with quotations.
MIN_PART = 0.3
#: Places that the filter looks up for an n-gram.
PLACES = 2
#: Characters that are taken into memory at a time.
STRETCH = 1 << 20
UNDETERMINED = "und"

_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def grams(text: str) -> Iterator[np.ndarray]:
    """Hashes of the text's n-grams, a stretch of the text at a time; none without letters."""
    for start in range(0, len(text), STRETCH):
        codes = np.frombuffer(f" {text[start:start + STRETCH].lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[codes]
        kept = letter.copy()
        kept[0] = True
        kept[1:] |= letter[:-1]
        codes, letter = np.where(letter, codes, 0)[kept], letter[kept]
        n = len(codes) - GRAM + 1
        if n > 0:
            hashes, whole = np.zeros(n, np.uint64), np.ones(n, bool)
            for i in range(GRAM):
                hashes = (hashes ^ codes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
                hashes ^= hashes >> np.uint64(29)
                if 0 < i < GRAM - 1:
                    whole &= letter[i:i + n]
            yield hashes[whole]


class LanguageFilter:
    """Languages by n-gram; ``contained`` gives, for each n-gram, the numbers of its languages."""

    def __init__(self, languages: list[str], hashes: np.ndarray, contained: list[list[int]]):
        self.languages = languages
        largest = max(np.bincount([n for found in contained for n in found], minlength=1)) if contained else 1
        self.table = np.zeros((1 << int(16 * largest).bit_length(), -(-len(languages) // 8) or 1), np.uint8)
        masks = np.zeros((len(hashes), self.table.shape[1]), np.uint8)
        for row, found in enumerate(contained):
            for n in found:
                masks[row, n // 8] |= 1 << n % 8
        for places in self._places(hashes):
            np.bitwise_or.at(self.table, places, masks)
        filled = self._count(self.table) / len(self.table)
        self.by_chance = filled ** PLACES

    def _places(self, hashes: np.ndarray) -> list[np.ndarray]:
        last = np.uint64(len(self.table) - 1)
        return [(hashes >> np.uint64(i * 32)) & last for i in range(PLACES)]

    def _count(self, masks: np.ndarray) -> np.ndarray:
        """Set bits for each language."""
        counts = [np.bincount(column, minlength=256) @ _BITS for column in masks.T]
        return np.concatenate(counts)[:max(len(self.languages), 1)]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language, and how clearly it leads: 0.5 is a tie with the next one, 1 means that no other has hits."""
        n, hits = 0, 0
        for hashes in grams(text or ""):
            first, *others = (self.table[p] for p in self._places(hashes))
            for masks in others:
                first &= masks
            n, hits = n + len(hashes), hits + self._count(first)
        if not n or not self.languages:
            return UNDETERMINED, 0.0
        real = np.maximum((hits - n * self.by_chance) / (1 - self.by_chance), 0)
        best = int(real.argmax())
        next_best = np.delete(real, best).max(initial=0)
        return self.languages[best], float(real[best] / (real[best] + next_best)) if real[best] else 0.0


def _count_documents(languages: list[str]):
    """Map task: for each language, how many of the documents met have an n-gram."""
    number = {name: i for i, name in enumerate(languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                found: dict[int, list[np.ndarray]] = {}
                for lang, text in zip(*(c.to_pylist() for c in batch.slice(i, 200).columns), strict=True):
                    parts = [np.unique(g) for g in grams(text or "")]
                    if parts:
                        found.setdefault(number[lang], []).append(np.unique(np.concatenate(parts)))
                for lang, sets in found.items():
                    values, counts = np.unique(np.concatenate(sets), return_counts=True)
                    yield pa.record_batch([pa.array(values.view(np.int64)), pa.array(np.full(len(values), lang)), pa.array(counts)],
                                          ["gram", "lang", "docs"])
    return run


def learn(docs: DataFrame, id_col: str = "doc_id", lang_col: str = "lang", text_col: str = "text",
          max_examples: int = MAX_EXAMPLES) -> LanguageFilter:
    """The filter of all languages in ``docs``, each from at most ``max_examples`` documents.

    Rows without a language teach nothing.  Rows that repeat an id are chosen together.
    """
    # A hash puts each id into a class; every 64 classes halve the share of ids that reach them.
    at = F.shiftrightunsigned(F.xxhash64(F.col(id_col).cast("string")), 11) + 1
    known = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.floor(64 * (53 - F.log2(at))).alias("rare"), F.col(text_col).alias("text"))
    rarest = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("rare")))
    chosen = (known.groupBy("lang", "rare").agg(F.count(F.lit(1)).alias("n")).select("lang", "rare", "n", rarest.alias("total"))
              .where((F.col("total") <= max_examples) | (F.col("total") == F.col("n")))
              .groupBy("lang").agg(F.min("rare").alias("last"), F.max("total").alias("n"))
              .orderBy(F.desc("n"), "lang").collect())  # one row for each language
    languages = [r["lang"] for r in chosen]
    if not languages:
        return LanguageFilter([], np.empty(0, np.uint64), [])
    last = F.create_map(*[F.lit(v) for r in chosen for v in (r["lang"], r["last"])])
    counts = (known.where(F.col("rare") >= last[F.col("lang")]).select("lang", "text")
              .mapInArrow(_count_documents(languages), "gram long, lang long, docs long").groupBy("gram", "lang").agg(F.sum("docs").alias("docs")))
    size = F.array(*[F.lit(float(r["n"])) for r in chosen])
    shares = counts.groupBy("gram").agg(F.collect_list(F.struct((F.col("docs") / size[F.col("lang")]).alias("share"), "lang")).alias("found"))
    least = F.greatest(F.lit(MIN_SHARE), MIN_PART * F.array_max("found.share"))
    contained = F.transform(F.filter("found", lambda f: f["share"] >= least), lambda f: f["lang"])
    # A share of MIN_SHARE leaves at most 1 / MIN_SHARE times as many n-grams as a document has on average.
    table = shares.select("gram", contained.alias("languages")).where(F.size("languages") > 0).toArrow()
    return LanguageFilter(languages, table["gram"].to_numpy().view(np.uint64), table["languages"].to_pylist())


def _predict(languages: LanguageFilter):
    """Map task: the last column is the text, which language and score replace."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [languages.predict(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                   pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])
    return run


def identify(docs: DataFrame, languages: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``, from the whole text.

    A null text or one without letters is ``und`` with score 0; a text whose n-grams no
    language contains gets the language learned from most documents, also with score 0.
    Repeated rows are judged each time, and extra columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_predict(languages), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; the quarter set aside by a hash of the id teaches nothing."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify(docs, learn(docs.where(~held_out)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
