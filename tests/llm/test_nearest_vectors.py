"""Exact search against all products."""

import numpy as np
import pytest

from voltcensus.llm import nearest_vectors as nv


def brute_force(rows, query_ids, k=5):
    whole = [(i, np.floor(256 * np.array(v, dtype=float))) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    found = set()
    for q in query_ids:
        for query in [v for i, v in whole if i == q][:1]:
            scored = sorted((-int(query @ v), i) for i, v in whole if i != q and len(v) == len(query))
            found |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k])}
    return found


@pytest.mark.parametrize("blocks", [(512, 8192), (3, 50)])
def test_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(nv, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(nv, "CANDIDATE_BLOCK", blocks[1])
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(5, 8))
    rows = [(i, (centres[i % 5] + 0.2 * rng.normal(size=8)).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(40)]  # equal vectors: ties
    rows += [(500, None), (550, []), (600, [None] * 8), (650, [float("nan")] * 8), (700, [float("inf")] * 8), (750, [1.0, 2.0]), (751, [2.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' as score")
    found = nv.nearest(vectors.filter("vec_id % 50 = 0"), vectors).collect()
    assert {tuple(r) for r in found} == brute_force(rows, range(0, 1050, 50))
    assert len(found) == len(set(found))


def test_empty_tables(spark):
    vectors = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>")
    assert nv.nearest(vectors, vectors).count() == 0
    assert nv.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_pivots_spare_most_products():
    rng = np.random.default_rng(9)
    rows = np.round(256 * (rng.normal(size=(40, 16))[rng.integers(0, 40, 5000)] + 0.05 * rng.normal(size=(5000, 16))))
    rows *= 256 / np.linalg.norm(rows, axis=1, keepdims=True)
    rows = np.floor(rows)
    block = nv.Block(np.arange(5000), rows, nv.pivot_distances(rows, rows[: nv.PIVOTS]))
    asked = nv.Block(*(part[:50] for part in block))
    found, evaluated = nv.search_block(asked, block, 5)
    assert evaluated < 0.1 * 50 * 5000
    products = rows[:50] @ rows.T
    products[np.arange(50), np.arange(50)] = -np.inf
    assert sorted(p for _, _, p in found) == sorted(np.sort(products, axis=1)[:, -5:].ravel())
