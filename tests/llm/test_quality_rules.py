"""Measures against their definitions, and texts kept or rejected by the ratio."""

import random
import re
from collections import Counter

from voltcensus.llm.quality_rules import MEASURES, judge, learn_ratios


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }


def test_measures(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a", "a b", "a a a", "a a a a", "é# <b>\r\né# <b>\r\n\n", "x y z x y z\nx y z", "ß " * 20_000]
    texts += [rng.choice(" \n").join(rng.choices("abcd| ", k=rng.randint(1, 60))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as n_words")
    ratios = learn_ratios(docs, docs.limit(0))
    found = {r.doc_id: r for r in judge(docs, ratios, ["doc_id"]).collect()}
    for doc_id, text in enumerate(texts):
        expected = measured(text)
        assert {m: found[doc_id][m] for m in MEASURES} == expected, text
        n, repeated = expected["n_words"], expected["n_repeat_words"]
        assert found[doc_id].base_failed == (n < 50 or 100 * repeated > 50 * n)


def test_texts_unlike_trusted_ones_are_rejected(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices(["an", "the", "re", "ing"], k=rng.randint(1, 3)))
    rows = []
    for doc_id in range(300):
        words = [word() for _ in range(80)]
        if doc_id % 10 == 0:  # invented junk
            words = [w.upper() + "!!" for w in words]
        rows.append((doc_id, " ".join(words)))
    docs = spark.createDataFrame([*rows, rows[1], rows[10], (None, rows[2][1])], "doc_id long, text string")
    trusted = docs.filter("doc_id % 10 <> 0 and doc_id % 3 = 0")
    judged = judge(docs, learn_ratios(docs, trusted), ["doc_id"])
    verdicts = judged.collect()
    assert len(verdicts) == 303
    assert all(r.kept == (r.doc_id is None or r.doc_id % 10 != 0) for r in verdicts)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert judge(docs, learn_ratios(docs, docs), ["doc_id"]).count() == 0
