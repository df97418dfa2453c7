"""Language-model scores against word counts and sums over all ways to spell a word."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltcensus.llm import lm_scoring
from voltcensus.llm.subwords import Vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in WORD.findall(text or "")]


@pytest.fixture
def small():
    """Every byte and a few longer pieces, with made-up probabilities."""
    pieces = [bytes([b]) for b in range(256)] + [b"ab", b" a", b"abc", b"bc", b" ab", b"cab"]
    weights = np.arange(1, len(pieces) + 1, dtype=float)
    return Vocabulary(pieces, np.log(weights / weights.sum()), np.arange(256))


def all_ways(data, logs):
    """Probability of all segmentations of some bytes together, by trying each."""
    if not data:
        return 1.0
    return sum(math.exp(log) * all_ways(data[len(piece) :], logs) for piece, log in logs.items() if data.startswith(piece))


TEXTS = ["ab abc Cab", "AB ab\tabcab", None, "", "  ", "zzz ab", "é abc", "abc " * 500]


@pytest.mark.parametrize("frequent", [lm_scoring.FREQUENT_WORDS, 1])
def test_scores(spark, small, monkeypatch, frequent):
    monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", frequent)  # with 1, words are looked up by a join
    rows = [(i, text, i % 3 != 1) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").withColumn("n_tokens", F.lit("x"))
    got = {r.doc_id: r for r in lm_scoring.score_texts(docs, F.col("learn"), small, ["doc_id"]).collect()}
    counts = Counter(token for _, text, learn in rows if learn for token in [*words(text), None])  # None ends a text
    total, kinds = sum(counts.values()), len(counts)
    fitted, end = lm_scoring.fit_pieces(lm_scoring.count_words(docs, F.col("learn")), counts[None], small)
    logs = dict(zip(fitted.pieces, fitted.logs, strict=True))
    assert math.isclose(sum(map(math.exp, fitted.logs)) + math.exp(end), 1.0)
    for doc_id, text, _ in rows:
        tokens = [*words(text), None]
        row = got[doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        base = sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        spelled = {w: math.log10(all_ways(b" " + w.encode(), logs)) for w in set(tokens) - {None}}
        assert math.isclose(row.score, sum(spelled[t] for t in tokens[:-1]) + end / math.log(10), rel_tol=1e-6)


def test_without_rows_or_training_rows(spark, small):
    docs = spark.createDataFrame([(1, "ab zz", None), (2, None, False)], "doc_id long, text string, learn boolean")
    got = {r.doc_id: r for r in lm_scoring.score_texts(docs, F.col("learn"), small, ["doc_id"]).collect()}
    assert {i: (r.n_tokens, r.n_known, r.train_tokens) for i, r in got.items()} == {1: (3, 0, 0), 2: (1, 0, 0)}
    assert all(math.isfinite(r.score) and r.base_score == 0 for r in got.values())
    assert lm_scoring.score_texts(docs.limit(0), F.col("learn"), small, ["doc_id"]).count() == 0
