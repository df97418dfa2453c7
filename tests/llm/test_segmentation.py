"""Sampled segmentations against all segmentations of short texts, and exact decoding."""

import math
from collections import Counter

import numpy as np

from voltcensus.llm.segmentation import decode, encode


def segmentations(text, vocabulary):
    """Every way to spell ``text`` in pieces, with its probability among them."""
    ids = {p: i for i, p in enumerate(vocabulary.pieces) if p and i not in set(vocabulary.byte_ids.tolist())}

    def spell(data):
        if not data:
            yield (), 0.0
        for n in range(1, len(data) + 1):
            if data[:n] in ids:
                for rest, log in spell(data[n:]):
                    yield (ids[data[:n]], *rest), log + vocabulary.logs[ids[data[:n]]]

    words = [[]]
    for i, word in enumerate((" " + text).split(" ")[1:]):
        words = [[*w, s] for w in words for s in spell((" " + word).encode())]
    found = {sum((s[0] for s in w), ()): math.exp(sum(s[1] for s in w)) for w in words}
    total = sum(found.values())
    return {ids: p / total for ids, p in found.items()}


def test_every_text_is_restored(spark, vocabulary, odd_texts):
    docs = spark.createDataFrame([*enumerate(odd_texts), (None, "a b")], "doc_id long, text string").selectExpr("*", "1 as sample")
    encoded = encode(docs, vocabulary, "doc_id", samples=3)
    assert encoded.columns == ["doc_id", "sample", "ids", "log_prob", "log_inclusion"]
    rows = decode(encoded, vocabulary).collect()
    texts = dict(enumerate(odd_texts)) | {None: "a b"}
    assert {r.doc_id for r in rows} == set(texts)
    assert all(r.text == (texts[r.doc_id] or "") for r in rows)
    distinct = encoded.selectExpr("doc_id", "ids").distinct().count()
    assert distinct == len(rows)
    assert encode(docs.limit(0), vocabulary, "doc_id").count() == 0


def test_short_texts_give_all_their_segmentations(spark, vocabulary):
    docs = spark.createDataFrame([(1, "the an"), (2, "I")], "doc_id long, text string")
    rows = encode(docs, vocabulary, "doc_id", samples=200).collect()
    for doc_id, text in ((1, "the an"), (2, "I")):
        own = [r for r in rows if r.doc_id == doc_id]
        expected = segmentations(text, vocabulary)
        assert {tuple(r.ids) for r in own} >= {ids for ids, p in expected.items() if p > 1e-11}
        for row in own:
            assert math.isclose(math.exp(row.log_prob), expected[tuple(row.ids)], rel_tol=1e-6)
            assert row.log_inclusion == 0


def test_samples_follow_the_distribution_without_replacement(spark, vocabulary):
    n, text = 6000, "an the"
    docs = spark.range(n).selectExpr("id as doc_id", f"'{text}' as text")
    expected = segmentations(text, vocabulary)
    rows = encode(docs, vocabulary, "doc_id", samples=2).collect()
    first = Counter(tuple(r.ids) for r in rows if r.sample == 0)
    second = Counter(tuple(r.ids) for r in rows if r.sample == 1)
    for ids, p in expected.items():
        after = sum(q / (1 - q) for other, q in expected.items() if other != ids) * p
        for seen, chance in ((first[ids], p), (second[ids], after)):
            assert abs(seen / n - chance) < 5 * math.sqrt(chance * (1 - chance) / n) + 1e-3
    weights = Counter()
    for row in rows:
        weights[tuple(row.ids)] += math.exp(row.log_prob - row.log_inclusion) / n
    for ids, p in expected.items():
        if p > 0.01:
            assert abs(weights[ids] - p) < 0.05
    assert np.isclose(sum(weights.values()), 1, atol=0.1)


def test_samples_do_not_depend_on_partitions(spark, vocabulary):
    docs = spark.range(300).selectExpr("id as doc_id", "concat('row ', id, ' of thanedble words') as text")
    both = [sorted(map(str, encode(docs.repartition(k), vocabulary, "doc_id").collect())) for k in (1, 7)]
    assert both[0] == both[1]
