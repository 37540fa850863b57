"""PageRank against an exact dense solution, and the completion model's
held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest

from lakekit.operators.graph import weighted_pagerank


def exact_pagerank(edges: list[tuple[int, int, float]], d: float = 0.85) -> dict[int, float]:
    ids = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[ix[u], ix[v]] += w
    out = m.sum(axis=1)
    p = np.where(out[:, None] > 0, m / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    # rank = (1-d)/n + d * p^T rank, solved directly
    r = np.linalg.solve(np.eye(n) - d * p.T, np.full(n, (1 - d) / n))
    return {v: r[ix[v]] / r.sum() for v in ids}


def test_pagerank_matches_dense_solution_with_dangling_nodes_and_self_loops(spark):
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 3, 2.0), (3, 4, 1.0), (1, 5, 1.0), (6, 1, 4.0),
             (6, 6, 1.0)]  # 4 and 5 have no out-edges
    df = spark.createDataFrame(edges, "src long, dst long, weight double")
    got = {r["id"]: r["rank"] for r in weighted_pagerank(df).collect()}
    want = exact_pagerank(edges)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0)


def _auc(scores: list[float], labels: list[int]) -> float:
    order = np.argsort(scores, kind="mergesort")
    s = np.asarray(scores)[order]
    y = np.asarray(labels)[order]
    ranks = np.empty(len(s))
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[i:j + 1] = (i + j) / 2 + 1
        i = j + 1
    pos = y.sum()
    neg = len(y) - pos
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)
