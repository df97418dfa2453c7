"""Groups of similar vectors against the cosines of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from voltcensus.llm import similar_vectors as module
from voltcensus.llm.similar_vectors import similar_vectors

SCHEMA = "vec_id long, embedding array<double>"


def by_all_pairs(ids, vectors, cosine):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= cosine
    np.fill_diagonal(linked, False)
    found = {}
    for start in np.argsort(ids):
        reached = [start] if ids[start] not in found else []
        while reached:
            one = reached.pop()
            if ids[one] not in found:
                found[ids[one]] = (int(linked[one].sum()), int(ids[start]), one == start)
                reached.extend(np.flatnonzero(linked[one]))
    return found


def near(rng, vectors, cosine):
    """A vector at this cosine from each, in a random direction."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    aside = rng.normal(size=vectors.shape)
    aside -= (aside * units).sum(axis=1, keepdims=True) * units
    return cosine * units + math.sqrt(1 - cosine**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)


@pytest.fixture
def planted():
    """Random vectors, pairs just above and below the limit, chains, and groups of equal and near copies."""
    rng = np.random.default_rng(11)
    base = rng.normal(size=(900, 32))
    parts = [base, near(rng, base[:300], 0.9501), near(rng, base[300:400], 0.9499), 3.0 * base[:20], np.repeat(base[:1], 150, axis=0)]
    parts += [base[5] + 0.02 * rng.normal(size=(250, 32)), near(rng, near(rng, base[400:450], 0.951), 0.951)]
    vectors = np.concatenate(parts)
    return rng.permutation(len(vectors)) + 1, vectors


@pytest.mark.parametrize("block_rows", [module.BLOCK_ROWS, 60])
def test_equals_all_pairs(spark, planted, monkeypatch, block_rows):
    monkeypatch.setattr(module, "BLOCK_ROWS", block_rows)
    ids, vectors = planted
    rows = [(int(i), v.tolist()) for i, v in zip(ids, vectors)]
    got = similar_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), certainty=math.inf).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == by_all_pairs(ids, vectors, 0.95)


def test_few_links_go_unseen(spark):
    rng = np.random.default_rng(12)
    base = rng.normal(size=(4000, 48))
    vectors = np.concatenate([base, near(rng, base, 0.9505)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = similar_vectors(spark.createDataFrame(rows, SCHEMA)).filter("n_links = 1").count()
    assert found >= 0.995 * len(vectors)


def test_odd_vectors_take_no_part(spark):
    rows = [
        (1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [math.nan, 1.0]), (6, [math.inf, 1.0]), (None, [1.0, 1.0]),
        (7, [1.0, 1.0]), (8, [1e200, 1e200]), (9, [1e-200, 1e-200]), (10, [2.0]), (11, [1.0, 0.0]), (7, [1.0, 1.0]), (7, [-1.0, 0.0]),
    ]
    got = sorted((tuple(r) for r in similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == sorted(
        [(i, 0, i, True) for i in range(1, 7)] + [(None, 0, None, True), (7, 3, 7, True), (7, 3, 7, True), (7, 0, 7, True)]
        + [(8, 3, 7, False), (9, 3, 7, False), (10, 1, 10, True), (11, 1, 10, False)], key=str,
    )
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError, match="cosine"):
        similar_vectors(spark.createDataFrame([], SCHEMA), cosine=0.0)
