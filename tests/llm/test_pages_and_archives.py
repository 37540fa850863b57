"""Page text, web archives and clusters on small inputs made up for the tests."""

from __future__ import annotations

import gzip
import os
import random
import time

import pytest

from lakekit.llm import extraction, jaccard_join, warc

TEXT = "".join(f"<p title='a > b'>Balanced trees keep {i} keys in order.</p>" for i in range(9))
WEIGHTS = {"p": 1.0, "div": 0.4, "li": -1.0}


@pytest.mark.parametrize("wrapper", ['class="layout has-sidebar"', 'class="post no-comments"', 'id="search-trees"', "class='widget'", ""])
def test_a_wrapper_named_like_furniture_keeps_its_text(wrapper):
    page = (f"<body><nav>Home</nav><div {wrapper}><h1>Trees</h1>{TEXT}<div class='sidebar'>Buy now</div>"
            "<section class='comments'><p>First!</p></section></div><footer>Imprint</footer></body>")
    text = extraction.main_text(page, WEIGHTS)
    assert text.startswith("Trees Balanced trees keep 0 keys in order. Balanced") and text.endswith("keep 8 keys in order.")


def test_long_comments_are_left_out():
    page = f"<div>{TEXT[:200]}</p></div><div id='comments'>{'<p>I think so too, and here is why.</p>' * 99}</div>"
    assert "why" not in extraction.main_text(page, WEIGHTS) and "Balanced" in extraction.main_text(page, WEIGHTS)


def test_many_open_and_stray_tags_take_linear_time():
    start = time.process_time()
    assert extraction.main_text("<div>" * 100_000 + "<p>deep text " * 50 + "</td></b>" * 100_000, {"p": 9.0, "div": 9.0}, 0.0).startswith("deep text")
    assert time.process_time() - start < 20


def test_the_best_run_equals_trying_all_runs():
    rng = random.Random(14)
    for _ in range(200):
        page = "".join(f"<{t}>{' '.join(['word'] * rng.randrange(1, 6))} {i}</{t}>" for i, t in enumerate(rng.choices(["p", "li", "div", "nav"], k=9)))
        found = extraction.blocks(page)
        scores = [(0.0 if b.side else b.words * WEIGHTS[b.kind]) - 0.05 * b.tags for b in found]
        best = max([sum(scores[i:j]) for i in range(9) for j in range(i + 1, 10)] + [0.0])
        text = extraction.main_text(page, WEIGHTS)
        runs = {" ".join(b.text for b in found[i:j] if not b.side) for i in range(9) for j in range(i + 1, 10)
                if abs(sum(scores[i:j]) - best) < 1e-9}
        assert text in runs or (best == 0.0 and text == "")


def test_archives_are_the_same_each_time_and_name_what_they_revisit(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_PAGES", 10)
    pages = spark.createDataFrame([(7 * i, f"https://example.org/{i}", "same" if i % 9 == 0 else f"page {i}" * 50) for i in range(90)],
                                  "page_id long, url string, html string")
    contents, manifests = [], []
    for run, parts in enumerate((2, 7)):
        manifests.append(warc.write_warc(spark, pages.repartition(parts), f"{tmp_dir}/{run}"))
        names = sorted(n for n in os.listdir(f"{tmp_dir}/{run}") if n.endswith(".gz"))
        contents.append([(n, open(f"{tmp_dir}/{run}/{n}", "rb").read()) for n in names])
    assert contents[0] == contents[1] and len(contents[0]) == 9
    records = b"".join(gzip.decompress(c) for _, c in contents[0]).decode()
    assert records.count("WARC-Refers-To-Target-URI: https://example.org/81\r\n") == 9
    assert records.count(f"WARC-Refers-To: {warc.record_id(567, 'https://example.org/81')}\r\n") == 9
    back = warc.read_warc(manifests[0], f"{tmp_dir}/0")
    assert back.count() == 90 and back.rdd.getNumPartitions() == 9


def test_no_pages_make_no_archive(spark, tmp_dir):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_warc(warc.write_warc(spark, none, f"{tmp_dir}/none"), f"{tmp_dir}/none").count() == 0


def test_near_copies_with_negative_ids_are_linked(spark):
    words = [" ".join(f"w{k}x{j}" for j in range(60)) for k in range(3)]
    rows = [(-5, words[0]), (-6, words[0] + " end"), (-7, words[1]), (8, words[1] + " end"), (-9, words[2]), (-(1 << 62), "lone")]
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.jaccard_groups(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {-5: -6, -6: -6, -7: -7, 8: -7, -9: -9, -(1 << 62): -(1 << 62)}
