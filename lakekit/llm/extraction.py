"""Main text of web pages, as the maximum-scoring run of a page's words and tags.

Words add to a run's score and tags take from it.  The weights are learned from
pages that mark their main text with an ``article`` or ``main`` element: a word counts
by how often words in the same kind of element lie inside the marked text, so words in
menus or adverts count against a run.  One pass over the page finds the run with the
highest score, marked or not.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.staging import stage
from lakekit.session import read_table

#: Marked pages that the weights are learned from, at most.  They are chosen by a hash of their id.
MAX_MARKED = 2_000

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select)\b.*?(?:</\1\s*>|\Z)"
                    r"""|<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*+|[^<>]*)>|<[!?/][^>]*>|[^<]+|<""", re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that flow within a line; every other tag ends a block of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MARKS = frozenset(("article", "main"))
#: Elements that never hold main text.
SIDE_ELEMENTS = frozenset("head title nav footer aside form button menu dialog iframe object".split())
#: Words in a class, id or role that name page furniture.
SIDE_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|"
                        r"login|menu|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|replies|reply|"
                        r"search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?)(?:$|[\s_-])", re.I)


#: Names that deny or only mention furniture, as in ``has-sidebar``.
MENTIONS = re.compile(r"(?:^|(?<=\s))(?:has|no|with|without)[_-]\S+", re.I)
#: Names of reader comments, which may well be longer than the text they are about.
COMMENTS = re.compile(r"comments?|disqus|repl(?:y|ies)", re.I)
#: An element with more than this part of a page's words is the page, whatever its name.
MOST_WORDS = 0.8


class Block(NamedTuple):
    """A run of text between block tags: its kind of element, the tags before it, and whether it is marked."""
    kind: str
    side: bool
    tags: int
    words: int
    text: str
    marked: bool


class _Open(NamedTuple):
    """An open element, with what its ancestors say about text inside it."""
    name: str
    kind: str
    side: str | None
    named: int  # the innermost element with a furniture name, -1 for none
    marked: bool


class _Named:
    """An element whose class, id or role names page furniture."""

    def __init__(self, label: str, inside: int, start: int):
        self.label, self.inside, self.start, self.words, self.marks = label, inside, start, None, False


def blocks(page: str) -> list[Block]:
    """The text blocks of a page, in order.  Unclosed and stray tags are tolerated.

    A furniture name is not believed of an element that holds the marked text or nearly all words.
    """
    open_tags = [_Open("", "", None, -1, False)]
    counts: Counter[str] = Counter()  # open elements by name, so that a stray end tag costs nothing
    found: list[tuple[_Open, int, int, str]] = []
    named: list[_Named] = []
    run: list[str] = []
    tags = words = 0

    def close() -> None:
        element = open_tags.pop()
        counts[element.name] -= 1
        if element.named != open_tags[-1].named:
            named[element.named].words = words - named[element.named].start

    for token in (*_TOKEN.finditer(page), None):
        name = token and token[3]
        if token and name is None:
            text = token[0]
            if text[0] != "<" or text == "<":
                run.append(text)
            continue
        name = name.lower() if name else ""
        if name in INLINE:
            tags += 1
            continue
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            found.append((open_tags[-1], tags, text.count(" ") + 1, text))
            words += found[-1][2] if open_tags[-1].side is None else 0
            tags = 0
        if not token:
            break
        tags += 1
        if token[2]:
            while counts[name] and open_tags[-1].name != name:
                close()
            if counts[name]:
                close()
        elif name not in VOID and not token[4].endswith("/"):
            if open_tags[-1].name == "p":
                close()  # a new block closes an open paragraph
            above, mark = open_tags[-1], name in MARKS
            labels = " ".join(filter(None, (x for m in _NAMED.findall(token[4]) for x in m))) if token[4] else ""
            label = f"{name}.{labels}"[:60]
            side = name in SIDE_ELEMENTS or (name == "header" and not above.marked)
            inside = above.named
            if not side and not mark and name not in ("html", "body") and labels and SIDE_NAMES.search(MENTIONS.sub("", labels)):
                named.append(_Named(label, inside, words))
                inside = len(named) - 1
            if mark and inside >= 0:
                named[inside].marks = True
            open_tags.append(_Open(name, above.kind if mark else name, above.side or (label if side else None), inside, above.marked or mark))
            counts[name] += 1
    while len(open_tags) > 1:
        close()

    for element in reversed(named):
        if element.marks and element.inside >= 0:
            named[element.inside].marks = True
    furniture: list[str | None] = []  # for each named element, the label of the outermost one that is believed
    for element in named:
        whole = element.words > MOST_WORDS * words and not COMMENTS.search(element.label)
        outer = furniture[element.inside] if element.inside >= 0 else None
        furniture.append(outer or (None if element.marks or whole else element.label))
    out = []
    for element, n_tags, n_words, text in found:
        side = (furniture[element.named] if element.named >= 0 else None) or element.side
        out.append(Block(side or element.kind, side is not None, n_tags, n_words, text, element.marked))
    return out


def learn_weights(counts: Mapping[str, tuple[int, int]]) -> dict[str, float]:
    """Weight of a word in each kind of element, from its words inside and outside marked text."""
    inside, outside = (sum(c[i] for c in counts.values()) + 1 for i in (0, 1))
    return {kind: max(-5.0, min(3.0, math.log((a + 0.5) / inside) - math.log((b + 0.5) / outside)))
            for kind, (a, b) in counts.items()}


def main_text(page: str, weights: Mapping[str, float], tag_weight: float = -0.05) -> str:
    """The text of the page's best run of blocks, without page furniture; blocks are joined by a blank."""
    found = blocks(page)
    best, best_run, total, start = 0.0, (0, 0), 0.0, 0
    for i, b in enumerate(found):
        word = 0.0 if b.side else weights.get(b.kind, 0.5)  # furniture is left out, so it need not end a run
        score = b.words * word + b.tags * tag_weight
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, best_run = total, (start, i + 1)
    return " ".join(b.text for b in found[slice(*best_run)] if not b.side)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        inside, outside = Counter(), Counter()
        for page in batch.column(0).to_pylist():
            for b in blocks(page or ""):
                (inside if b.marked and not b.side else outside)[b.kind] += b.words
        kinds = sorted(inside.keys() | outside.keys())
        yield pa.record_batch([pa.array(kinds, pa.string()), pa.array([inside[k] for k in kinds], pa.int64()),
                               pa.array([outside[k] for k in kinds], pa.int64())], ["kind", "inside", "outside"])


def fit_weights(spark: SparkSession, pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                max_marked: int = MAX_MARKED) -> dict[str, float]:
    """Word weights learned from at most ``max_marked`` pages that mark their main text."""
    marked = pages.where(F.col(html_col).rlike(r"(?i)<(article|main)\b"))
    chosen = (marked.select(F.col(id_col).alias("chosen"), F.xxhash64(F.col(id_col).cast("string")).alias("mixed"))
              .orderBy("mixed").limit(max_marked).select("chosen"))
    sample = marked.join(F.broadcast(chosen), F.col(id_col) == F.col("chosen"), "left_semi")  # max_marked ids
    counts = sample.select(html_col).mapInArrow(_count_words, "kind string, inside long, outside long")
    sums = stage(spark, counts.groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")), "tag-weights")
    rows = sums.orderBy(F.desc(F.col("inside") + F.col("outside")), "kind").limit(1_000).collect()
    return learn_weights({r["kind"]: (r["inside"], r["outside"]) for r in rows})


def extract(spark: SparkSession, pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
            html_col: str = "html") -> DataFrame:
    """``(page_id, url, text, n_chars)``: the main text of every page.

    A null or empty page, and one without any main text, has an empty text.  Repeated
    rows are read each time, other columns are ignored, and an empty table gives an
    empty result.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    weights = fit_weights(spark, rows, "page_id", "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", weights) for page in batch.column(2).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                   pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(spark, read_table(spark, data_dir, "pages"))
