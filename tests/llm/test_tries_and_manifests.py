"""Conversation tries, language identification and Merkle manifests against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from lakekit.llm import language_id, merkle_manifest, prefix_trie

TURNS = "text string, conv_id long, turn long, role string, id string"
DOCS = "doc_id long, source string, lang string, n_chars long, text string, received string, rank string, digest int"


def _brute_trie(turns, others):
    """Every node's values, from the sets of conversations that begin alike."""
    paths = defaultdict(list)
    for text, conv, turn, role, _ in turns:
        if conv is not None:
            paths[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(paths.get(c, []))) for c in {*paths, *others}}
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(paths):
        ends[paths[conv]].append(conv)
        for d in range(len(paths[conv]) + 1):
            members[paths[conv][:d]].append(conv)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p in sorted(members, key=len, reverse=True):
        leaves[p] += not children[p]
        if p:
            saved[p] += (len(members[p]) - 1) * len(p[-1][1].encode())
            leaves[p[:-1]] += leaves[p]
            saved[p[:-1]] += saved[p]
    return Counter((m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p],
                    hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p, m in members.items())


@pytest.mark.parametrize("shard_turns", [250_000, 40])
def test_prefix_trie(spark, shard_turns):
    rng = random.Random(8)
    turns = []  # made-up chat turns
    for conv in range(-3, 150):
        talk = [rng.choice(["hello", "héllo", "", None]) for _ in range(rng.randrange(1, 7))] if conv % 3 else ["hot"] * 4
        turns += [(text, conv, t, ["user", "bot", None][t % 3], "x") for t, text in enumerate(talk)]
    turns += [("no number", 5, None, "user", "x"), ("hot", 6, 3, "user", "x"), ("nobody's", None, 1, "user", "x"), ("é" * 90_000, 7, 90, "user", "x")]
    turns += [(f"long {t}", conv, t, "user", "x") for conv in (200, 201) for t in range(300)]
    turns += [("a:b", 300, 0, "user", "x"), ("b", 301, 0, "user:a", "x")]
    others = [900, 901, 5]
    rows = spark.createDataFrame(turns, TURNS).repartition(5)
    got = prefix_trie.prefix_trie(spark, rows, spark.createDataFrame([(o,) for o in others], "conv_id long"), shard_turns)
    assert got.columns == prefix_trie.RESULT
    assert Counter(map(tuple, got.collect())) == _brute_trie(turns, others)


def test_ids_of_a_shared_conversation_are_digested_in_order_across_chunks():
    shard = prefix_trie._Shard(0, prefix_trie.Skeleton([]))
    for conv in range(10_000):
        shard.add(conv, b"")
    shard.finish()
    chunks = [r[-1] for r in shard.rows if r[0] == prefix_trie.ENDS]
    assert len(chunks) == 3 and ",".join(chunks) == ",".join(map(str, range(10_000)))


def test_trie_of_no_conversations_is_empty(spark):
    got = prefix_trie.prefix_trie(spark, spark.createDataFrame([], TURNS))
    assert got.columns == prefix_trie.RESULT and got.count() == 0


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _brute_tree(nodes):
    """A tree's root and, for each leaf, the nodes before and after its own on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, a in zip(paths, at, strict=True):
            path.append((nodes[a - a % 3:a], nodes[a + 1:a - a % 3 + 3]))
        nodes = [_h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        at = [a // 3 for a in at]
    return nodes[0], paths


def _brute_manifest(rows):
    def leaf(row, text):
        return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))

    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append(row)
    trees = []
    for name in sorted(sources, key=lambda s: (s is not None, (s or "").encode())):
        group = sorted(sources[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4]), leaf(r, r[5])))
        trees.append((group, *_brute_tree([leaf(r, r[4]) for r in group])))
    root, above = _brute_tree([t[1] for t in trees])
    for (group, subroot, paths), rest in zip(trees, above, strict=True):
        for row, path in zip(group, paths, strict=True):
            folded = leaf(row, row[5])
            for before, after in path + rest:
                folded = _h(*before, folded, *after)
            yield (row[0], leaf(row, row[4]), subroot, root, _h(*(n for b, a in path + rest for n in b + a)), folded, folded == root)


@pytest.mark.parametrize("levels", [9, 1])
def test_manifest(spark, levels):
    rng = random.Random(9)
    rows = []
    for i in range(90):
        text = rng.choice([None, "", "a\nb", "é" * 50_000, f"text {i}"])
        source = rng.choice(["hot", "hot", "hot", "ä", "z", "", None, f"s{i % 4}"])
        rows.append((i * 2 ** 55 // 7, source, rng.choice(["en", None]), rng.choice([3, None]), text,  # deliberately corrupted copies:
                     text.replace("\n", "") if text else text, "x", 1))
    rows += [rows[3], rows[3], (None, "hot", None, None, None, None, None, None), (rows[0][0], "hot", None, None, "other", "wrong", None, None)]
    got = merkle_manifest.manifest(spark, spark.createDataFrame(rows, DOCS).repartition(4), "received", levels)
    assert Counter(map(tuple, got.collect())) == Counter(_brute_manifest(rows))


def test_manifest_of_one_row_and_of_none(spark):
    row = (1, "a", None, 3, "abc", "abc", "x", 1)
    assert [tuple(r) for r in merkle_manifest.manifest(spark, spark.createDataFrame([row], DOCS), "received").collect()] == list(_brute_manifest([row]))
    assert merkle_manifest.manifest(spark, spark.createDataFrame([], DOCS)).count() == 0


SYLLABLES = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ten", "mi"], "cc": ["ère", "ou", "lo"]}


def _text(rng, lang, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(2, 4))) for _ in range(words))


def test_languages(spark):
    rng = random.Random(10)
    rows = [(i, lang, _text(rng, lang)) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    rows += [(500, None, _text(rng, "aa")), (501, "aa", None), (501, "aa", None)]
    model = language_id.learn(spark.createDataFrame(rows, "doc_id long, lang string, text string"), max_examples=30)
    assert sorted(model.languages) == ["aa", "bb", "cc"]
    new = [(_text(rng, lang, n), lang) for lang in SYLLABLES for n in (3, 50, 60_000)]
    new += [(None, "und"), ("", "und"), (" 12 !? \n", "und"), (_text(rng, "aa", 30).upper() + "... " + _text(rng, "bb", 90), "bb")]
    docs = spark.createDataFrame([(i, t, "x", 0.5) for i, (t, _) in enumerate(new)], "doc_id long, text string, lang string, score double")
    got = {r["doc_id"]: r for r in language_id.identify(docs, model).collect()}
    assert [got[i]["lang_pred"] for i in range(len(new))] == [lang for _, lang in new]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    unknown = spark.createDataFrame([(1, "привет мир")], "doc_id long, text string")
    assert [tuple(r) for r in language_id.identify(unknown, model).collect()] == [(1, model.languages[0], 0.0)]


def test_filter_returns_every_language_that_contains_an_ngram():
    rng = random.Random(11)
    hashes = next(language_id.grams("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3_000))))
    contained = [[n for n in range(20) if (int(h) >> n) % 5 == 0] for h in hashes]
    found = language_id.LanguageFilter([f"l{n}" for n in range(20)], hashes, contained)
    masks = found.table[found._places(hashes)[0]] & found.table[found._places(hashes)[1]]
    hits = [{n for n in range(20) if m[n // 8] >> n % 8 & 1} for m in masks]
    assert all(set(c) <= h for c, h in zip(contained, hits, strict=True))
    assert sum(map(len, hits)) - sum(map(len, contained)) < 0.02 * 20 * len(hashes)


def test_no_labelled_documents(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, text string")
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert [tuple(r) for r in language_id.identify(docs, language_id.learn(none)).collect()] == [(1, "und", 0.0)]
    assert language_id.identify(none, language_id.learn(none)).count() == 0
