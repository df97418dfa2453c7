"""Vector codes against Lloyd's rounds that compare every part with every entry."""

from __future__ import annotations

import math

import numpy as np

from voltcensus.llm.vector_codes import assign, learn_codes

SCHEMA = "vec_id long, embedding array<double>, label string"


def by_comparing_all(vectors, parts, entries, rounds, scale):
    x = np.floor(np.array(vectors) * scale).astype(np.int64).reshape(len(vectors), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        squares = ((x[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        codes = squares.argmin(axis=2)
        if turn < rounds:
            for p in range(parts):
                for e in range(books.shape[1]):
                    if (codes[:, p] == e).any():
                        books[p, e] = x[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    return codes, squares.min(axis=2).sum(axis=1), books


def test_equals_comparing_all(spark):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(size=(300, 12)), np.round(rng.normal(size=(300, 12))), np.ones((40, 12))])
    vectors = vectors[rng.permutation(len(vectors))]
    rows = [(i, v.tolist(), None) for i, v in enumerate(vectors)]
    odd = [(900, None, "a"), (901, [], None), (902, [1.0, None] * 6, None), (903, [math.nan] * 12, None), (904, [-math.inf] * 12, None)]
    table = spark.createDataFrame([*rows, *odd], SCHEMA).repartition(5)
    coded, books = learn_codes(table, ["vec_id"], parts=3, entries=9, rounds=5, scale=10)
    codes, errors, expected = by_comparing_all(vectors, 3, 9, 5, 10)
    assert (books == expected).all()
    assert {r.vec_id: (list(r.code), r.error) for r in coded.collect()} == {i: (c.tolist(), e) for i, (c, e) in enumerate(zip(codes, errors))}


def test_bounds_spare_most_comparisons():
    rng = np.random.default_rng(5)
    middles = rng.integers(-1000, 1000, size=(8, 6))
    x = middles[rng.integers(0, 8, 4000)] + rng.integers(-30, 30, size=(4000, 6))
    history = (middles + rng.integers(-200, 200, size=(8, 6)))[None]
    state, compared = None, []
    for _ in range(5):
        state, n = assign(x, history, state)
        compared.append(n)
        assert (state[0] == ((x[:, None] - history[-1]) ** 2).sum(axis=2).argmin(axis=1)).all()
        means = [x[state[0] == e].sum(axis=0) // max(1, (state[0] == e).sum()) for e in range(8)]
        history = np.concatenate([history, np.array(means)[None]])
    assert compared[0] == len(x) and sum(compared[1:]) < len(x) / 4


def test_lengths_repeats_and_few_rows(spark):
    rows = [(1, [0.5, 1.0, 2.0], "a"), (1, [0.5, 1.0, 2.0], "a"), (None, [4.0], None), (7, [1e300, -1e300, 0.0], "b")]
    coded, books = learn_codes(spark.createDataFrame(rows, SCHEMA), ["label", "vec_id"], parts=2, scale=2)
    assert coded.columns == ["label", "vec_id", "code", "error"] and books.shape == (2, 4, 2)
    assert [r.error for r in coded.collect()] == [0, 0, 0, 0]
    nothing, books = learn_codes(spark.createDataFrame([(1, None, "a")], SCHEMA), ["vec_id"])
    assert nothing.count() == 0 and nothing.columns == ["vec_id", "code", "error"] and books.size == 0
