"""Corpus operators against brute force on small made-up tables with odd rows."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lakekit.llm import (exact_dedup, extraction, id_filter, jaccard_join, mixing, near_vectors, packing, token_files, toxicity,
                         url_rules, warc)
from lakekit.llm.token_pieces import PieceEncoder, tokenizer_path

DOCS = "text string, doc_id long, source string, id string, key long"  # extra columns with clashing names


def _docs(spark, texts):
    return spark.createDataFrame([(t, i, ["a", "b", None][i % 3], "x", 7) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [[rng.choice(words) for _ in range(rng.choice([1, 4, 5, 60, 200]))] for _ in range(60)]
    near = []
    for doc in base[:40]:
        copy = list(doc)
        copy[rng.randrange(len(copy))] = "edited"
        near.append(copy)
    out = [" ".join(d) for d in base + near] + [" ".join(base[3])] * 9
    return [None, "", " \n ", "Short TEXT", "short text", "é" * 50_000, *out]


def test_exact_duplicates(spark, texts):
    got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(spark, _docs(spark, texts), bucket_bytes=2_000).collect()}
    for i, t in enumerate(texts):
        same = [j for j, u in enumerate(texts) if (u or "") == (t or "")]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(same), len(same), max(same) == i)


def test_directory_doubles_only_where_buckets_are_overfull():
    depth, directory = exact_dedup.grow_directory({0: 10, 1: 10, 12: 1}, capacity=10, max_depth=4)
    assert depth == 4 and len(directory) == 16
    assert directory[0] != directory[1] and len(set(directory[8:])) == 1


def _groups(sets, percent):
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def _shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


@pytest.mark.parametrize("tile_rows", [1_000, 4])
def test_jaccard_groups(spark, texts, tile_rows, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", tile_rows)
    rows = texts + [" ".join(f"c{k}" if k != i else "odd" for k in range(80)) for i in range(30)]
    got = {r["doc_id"]: r for r in jaccard_join.jaccard_groups(spark, _docs(spark, rows)).collect()}
    sets = [_shingles(t) for t in rows]
    assert [got[i]["n_shingles"] for i in range(len(rows))] == [len(s) for s in sets]
    assert [got[i]["component_id"] for i in range(len(rows))] == _groups(sets, 75)


def test_documents_that_only_share_passages_are_not_compared(spark, monkeypatch):
    rng = random.Random(5)
    passages = [" ".join(f"p{i}w{k}" for k in range(30)) for i in range(200)]
    rows = [" ".join(rng.sample(passages, 12)) for _ in range(300)]  # every passage is in about 18 documents
    rows += [rows[7] + " end", rows[8] + " end"]
    members, compare = [], jaccard_join._links_in_clusters

    def counted(spark, docs, found, percent):
        members.append(found.count())
        return compare(spark, docs, found, percent)

    monkeypatch.setattr(jaccard_join, "_links_in_clusters", counted)
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.jaccard_groups(spark, _docs(spark, rows)).collect()}
    assert got == {i: i for i in range(300)} | {300: 7, 301: 8}
    assert 4 <= members[0] <= 30


def test_leading_shingles_travel_packed():
    """They take less than half of their size as rows of five long integers, and come back unchanged."""
    rng = np.random.default_rng(5)
    ids = rng.integers(10**9, 10**9 + 5_000, 2_000)
    rows = np.stack([np.sort(rng.integers(0, 1 << 40, 2_000)), ids % 700, ids % 30, rng.integers(-2**63, 2**63, 2_000), ids])
    data = jaccard_join.pack_rows(rows)
    assert len(data) < 0.5 * rows.nbytes
    assert (jaccard_join.unpack_rows(data, *rows.shape) == rows).all()
    one = rows[:, :1]
    assert (jaccard_join.unpack_rows(jaccard_join.pack_rows(one), 5, 1) == one).all()


def test_sets_meet_at_every_size(spark):
    rng = random.Random(6)
    rows = []
    for n in [5, 8, 11, 23, 28, 31, 33, 42, 120, 128, 150, 170, 500, 520, 680, 2_100]:
        words = [f"{n}v{rng.randrange(10**9)}" for _ in range(n + 4)]
        rows += [" ".join(words), " ".join(words[:-(-3 * n // 4) + 4])]  # three quarters of the set, rounded up
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.jaccard_groups(spark, _docs(spark, rows)).collect()}
    assert got == {i: i - i % 2 for i in range(len(rows))}


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(200, 16))
    rows = np.concatenate([centres, centres[:40] + rng.normal(size=(40, 16)) * 0.1, centres[:5], 3 * centres[:1]]).tolist()
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows + odd)], "vec_id long, embedding array<double>, id int")
    got = {r["vec_id"]: r for r in near_vectors.near_vectors(spark, df, min_shards=3).collect()}
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    assert [got[i]["n_links"] for i in range(len(rows))] == (links.sum(1) - 1).tolist()
    assert all(got[i]["component_id"] <= i and got[i]["kept"] == (got[i]["component_id"] == i) for i in got)
    assert all(got[len(rows) + i]["n_links"] == 0 for i in range(len(odd)))


def test_links_of_small_groups_are_not_lost_beside_a_large_one():
    rng = np.random.default_rng(4)
    centre, pairs = rng.normal(size=(1, 32)), rng.normal(size=(60, 32))
    rows = np.concatenate([pairs, centre + rng.normal(size=(600, 32)) * 0.01, pairs + rng.normal(size=(60, 32)) * 0.01])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)

    class Torn:
        """A graph whose last 60 nodes cannot be reached."""

        def search(self, queries, width):
            sims = queries @ rows.T.astype(np.float32)
            sims[:, -60:] = -1
            ids = np.argsort(-sims, axis=1)[:, :width]
            return ids, np.take_along_axis(sims, ids, 1)

    row, node = near_vectors.find_links(Torn(), rows, rows, np.arange(len(rows)), 0.9)
    want = np.argwhere((rows @ rows.T >= 0.9) & ~np.eye(len(rows), dtype=bool))
    assert sorted(zip(row.tolist(), node.tolist(), strict=True)) == sorted(map(tuple, want.tolist()))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_have_the_ids_of_the_whole_text(name):
    rng = random.Random(5)
    parts = ["Word", "it's", "a,", " ", "  ", "\n", "\t ", "é!", "é.", "12", "x_y", "<|endoftext|>", "...", " ", "ÉCOLE", "'s"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", ""]) for _ in range(12)) for _ in range(400)] + [""]
    texts += ["x \x01 y", "x\x01", "a   b", "a \n b", " \x1c \x1f a", "\x85 \x85 q", "  a  ", "it's 's", "a\tb \t c"]
    texts += ["a <|endoftext|> b", "<|startoftext|>a b <|endoftext|>", "a<|endoftext|>  b c", "<|endoftext |> <|ENDOFTEXT|> a"]
    whole = Tokenizer.from_file(tokenizer_path(name))
    want = [np.array(e.ids, "<u4").tobytes() for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert PieceEncoder(tokenizer_path(name)).encode(texts) == want


def test_packing_and_token_files(spark, texts, tmp_dir):
    path = tokenizer_path("byte_bpe_50k.json")
    ids = [PieceEncoder(path).encode([t or ""])[0] for t in texts]
    pieces = packing.pack(spark, _docs(spark, texts), path, width=64)
    rows = sorted(pieces.collect(), key=lambda r: (r["doc_id"], r["start"]))
    for i, want in enumerate(ids):
        assert b"".join(bytes(r["ids"]) for r in rows if r["doc_id"] == i) == want + bytes(4)
    sequences = {r["sequence_id"]: r for r in packing.sequences(pieces, width=64).collect()}
    assert sum(r["n_tokens"] for r in sequences.values()) == sum(len(x) // 4 + 1 for x in ids)
    assert all(r["n_tokens"] == 64 for s, r in sequences.items() if s != max(sequences))
    token_files.write_token_files(_docs(spark, texts), f"{tmp_dir}/ids", path)
    back = sorted(token_files.read_token_files(spark, f"{tmp_dir}/ids").collect(), key=lambda r: r["doc_id"])
    assert [np.array(r["ids"], "<u4").tobytes() for r in back] == [x + b"\1\0\0\0" for x in ids]
    assert [r["start"] for r in back] == [sum(len(x) // 4 + 1 for x in ids[:i]) for i in range(len(ids))]


def test_packing_follows_the_stored_order_of_unequal_files(spark, tmp_dir):
    sizes, at = [3, 400, 1, 90, 2_000, 7], 0
    for n in sizes:  # appended files get names in no order, so each is written as a folder
        rows = spark.createDataFrame([(i, f"word{i} " * 20) for i in range(at, at + n)], "doc_id long, text string")
        rows.coalesce(1).write.parquet(f"{tmp_dir}/t/n={at:05d}")
        at += n
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        docs = spark.read.parquet(f"{tmp_dir}/t")
        assert docs.rdd.getNumPartitions() > 1
        pieces = corpus_pipeline.pack_sequences(spark, docs, "").select("doc_id", "sequence_id", "offset").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    order = [r["doc_id"] for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"]))]
    assert order == sorted(order) and set(order) == set(range(at))


@pytest.mark.parametrize("weights", [{"a": 0.5, "b": 0.3, "c": 0.15, "d": 0.05}, {"a": 2, "b": 1, "c": 4},
                                     {"hot": 0.5} | {f"s{i}": 0.5 / 199 for i in range(199)}])
def test_schedule_stays_within_one_block_of_the_weights(weights):
    given, total, turns = dict.fromkeys(weights, 0), sum(weights.values()), 5_000
    for t, (source, block, release, deadline, slot) in enumerate(mixing.fair_schedule(weights, dict.fromkeys(weights, turns)), 1):
        assert block == given[source]
        given[source] += 1
        assert slot == t - 1 and release <= slot < deadline
        assert all(abs(given[s] - t * w / total) < 1 + 1e-9 for s, w in weights.items())
        if t == turns:
            break


def test_schedule_goes_on_when_a_source_ends():
    rows = list(mixing.fair_schedule({"a": 0.7, "b": 0.2, "c": 0.1}, {"a": 3, "b": 40, "c": 20}))
    assert len(rows) == 63 and all(release <= slot < deadline for _, _, release, deadline, slot in rows)
    assert [r[4] for r in rows] == sorted({r[4] for r in rows})


def test_mixed_stream_follows_the_weights(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SCHEDULE_ROWS", 1_000)
    weights = {"a": 0.5, "b": 0.3, "c": 0.15, "d": 0.05}
    docs = spark.createDataFrame([(i, "x" * 10, "abcd"[i % 4]) for i in range(12_000)], "doc_id long, text string, source string")
    rows = sorted(mixing.mix(spark, docs, weights, block_chars=10).collect(), key=lambda r: (r["slot"], r["place"]))
    given = dict.fromkeys(weights, 0)
    for t, row in enumerate(rows[:5_000], 1):
        given[row["source"]] += 1
        assert all(abs(given[s] - t * w) < 1 + 1e-9 for s, w in weights.items())


def test_blocks_grow_with_the_corpus(spark, texts, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_BLOCKS", 20)
    rows = mixing.mix(spark, _docs(spark, texts), block_chars=1).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    assert len({r["slot"] for r in rows}) <= 20 + 3  # each of three sources may end with a part of a block


def test_mixing_keeps_every_row(spark, texts):
    rows = mixing.mix(spark, _docs(spark, texts), {"a": 2, "b": 1, "": 1}, block_chars=500).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    with pytest.raises(ValueError, match="without a weight"):
        mixing.mix(spark, _docs(spark, texts), {"a": 1})


def test_url_rules(spark):
    urls = ["http://X.Example.ORG/es/1", "http://example.org/en/12", "http://a.org/x", "https://b.com/de/1?q=1", "http://b.com/fr",
            None, "no-scheme.org/es/", "http://notexample.org/es/2"]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(spark, df).collect()}
    assert got[0] == ("example.org/es/", "block") and got[1] == ("example.org/en/1", "block") and got[2] == ("org/", "allow")
    assert got[3] == ("com/de/", "block") and got[4][0] is None and got[5] == (None, "allow") and got[6][0] is None
    assert got[7] == ("org/", "allow")


def test_mined_rules_block_what_trying_all_combinations_blocks(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(400):
        tokens = {t for t in "abcdef" if rng.random() < 0.5}
        tokens |= {"a2", "a3"} if "a" in tokens else set()  # always together
        bad = {"a", "b"} <= tokens or "f" in tokens and rng.random() < 0.95
        rows.append((sorted(tokens), "block" if bad else "allow"))
    few, sure = 0.02, 0.9
    baskets = [(set(t), v == "block") for t, v in rows]

    def is_rule(tokens):
        fits = [bad for basket, bad in baskets if tokens <= basket]
        return sum(fits) >= few * len(rows) and sum(fits) >= sure * len(fits)

    names = ["a", "a2", "a3", *"bcdef"]
    rules = [set(c) for k in range(1, len(names) + 1) for c in combinations(names, k) if is_rule(set(c))]
    urls = [("".join(c), list(c)) for k in range(1, 5) for c in combinations(names, k)]
    mined = url_rules.mine_block_rules(spark, spark.createDataFrame(rows, "tokens array<string>, verdict string"), few, sure)
    got = {r["url"] for r in url_rules.match_rules(spark.createDataFrame(urls, "url string, tokens array<string>"), mined).collect()}
    assert got == {url for url, tokens in urls if any(r <= set(tokens) for r in rules)} and 0 < len(got) < len(urls)


def test_thirty_shared_query_keys_are_mined_as_one(spark):
    query = "&".join(f"k{i}=1" for i in range(30))
    urls = [f"http://{'ab'[i % 2]}.com/{'de' if i % 3 else 'fr'}/{i}?{query}" for i in range(300)] + [f"http://c.net/x?{query}", "http://c.net/de/"]
    got = url_rules.judge_urls(spark, spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert {r["page_id"]: r["verdict"] for r in got if r["page_id"] >= 300} == {300: "allow", 301: "block"}


def test_archives_round_trip(spark, tmp_dir):
    pages = [(3, "http://a/1", "<p>é</p>"), (5, "http://a/2", "<p>é</p>"), (7, None, None), (8, "http://b/\r\n", ""), (9, "u", "x" * 100_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    back = {r["page_id"]: r for r in warc.read_warc(warc.write_warc(spark, df, f"{tmp_dir}/w", file_bytes=200), f"{tmp_dir}/w").collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in back.items()} == {
        3: ("revisit", 5), 5: ("response", None), 7: ("revisit", 8), 8: ("response", None), 9: ("response", None)}
    for i, _, html in pages:
        body = (html or "").encode()
        assert back[i]["payload_bytes"] == len(body) and back[i]["payload_digest"] == warc.payload_digest(body)
        assert bytes(back[i]["payload"]) == (body if back[i]["record_type"] == "response" else b"")
    assert not [f for f in os.listdir(f"{tmp_dir}/w") if f.endswith(".tmp")]


def test_main_text_leaves_page_furniture_out():
    page = ("<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use cookies here</div>"
            "<h1>Head &amp; line</h1><p>First <b>bold</b>\n part<p>Second part.<aside><p>See also this</p></aside>"
            "<script>var p = '<p>no</p>'</script><p>Third.</p><div id=comments><p>Reader says hello</p></div><footer>(c)</footer>")
    assert extraction.main_text(page, {}) == "Head & line First bold part Second part. Third."
    assert extraction.main_text("", {}) == "" and "a" in extraction.main_text("<<>a", {})


def test_toxicity_learns_words_and_scores_every_row(spark):
    rng = random.Random(2)
    plain = [a + b + "lm" for a in "bcdfghj" for b in "aeiou"]
    rows = []
    for i in range(400):
        words = [rng.choice(plain) for _ in range(30)]
        if i % 4 == 0:
            words[5], words[20] = "vilest", "wretch"
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score_documents(spark, docs.select("doc_id", "text"), docs.select("doc_id", "toxic")).collect()}
    assert len(got) == 402 and all(0 <= r["score"] <= 1 for r in got.values())
    held = [(got[i]["predicted"], toxic) for i, _, toxic in rows if zlib.crc32(str(i).encode()) % 5 == 0]
    assert held and all(a == b for a, b in held)


def test_empty_tables(spark):
    docs = _docs(spark, ["x"]).limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    path = tokenizer_path("byte_bpe_50k.json")
    for df in (exact_dedup.exact_duplicates(spark, docs), jaccard_join.jaccard_groups(spark, docs), mixing.mix(spark, docs),
               packing.pack(spark, docs, path), extraction.extract(spark, pages), url_rules.judge_urls(spark, pages)):
        assert df.count() == 0


@pytest.mark.parametrize("table_rows", [1 << 19, 1])
def test_rows_are_picked_and_dropped_by_id(spark, table_rows, monkeypatch):
    monkeypatch.setattr(id_filter, "TABLE_ROWS", table_rows)  # one row of bits is full at once
    rows = spark.createDataFrame([(i if i else None, "t", 1) for i in range(400)] + [(7, "again", 2)], "id long, at string, bits int")
    ids = spark.createDataFrame([(i,) for i in range(0, 900, 7)] + [(7,), (None,)], "id long")
    got = sorted(r["id"] for r in id_filter.rows_listed(spark, rows, "id", ids).collect())
    assert got == sorted([*range(7, 400, 7), 7])
    rest = [r["id"] for r in id_filter.rows_not_listed(spark, rows, "id", ids).collect()]
    assert rest.count(None) == 1 and sorted(filter(None, rest)) == [i for i in range(400) if i % 7]


def test_plain_words_need_no_whole_text_encoding(monkeypatch):
    """Where white space only separates words, no place in the text sends a plain word to the slow path."""
    path = tokenizer_path("word_bpe_49k.json")
    pieces, tokenizer = PieceEncoder(path), Tokenizer.from_file(path)
    texts = ["First words\nof a line", "\nthen  two\n\nmore ", ""]
    slow = []
    encode = pieces._encode
    monkeypatch.setattr(pieces, "_encode", lambda words: slow.extend(w for w in words if w.strip()) or encode(words))
    assert [np.frombuffer(x, "<u4").tolist() for x in pieces.encode(texts)] == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert slow == []


def test_known_pieces_take_little_memory():
    pieces = PieceEncoder(tokenizer_path("byte_bpe_50k.json"))
    pieces.encode(["some words"])
    words = ["".join(w) for w in product("abcdefgh", repeat=5)]
    tracemalloc.start()
    before = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes()
    pieces.encode([" ".join(words)])
    kept = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert kept < 60 * len(words)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_word_is_merged_once_whatever_sign_follows(name, monkeypatch):
    pieces, merged = PieceEncoder(tokenizer_path(name)), []
    merge = pieces._merger.ids
    monkeypatch.setattr(pieces._merger, "ids", lambda words: merged.extend(words) or merge(words))
    pieces.encode(["so word, word. word! word; word"])
    assert sum("word" in w for w in merged) == 1
