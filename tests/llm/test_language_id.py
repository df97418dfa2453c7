"""Language models on small invented languages."""

import random

import numpy as np
import pytest

from voltcensus.llm import language_id as li

SYLLABLES = {"aa": ["the", "ing", "an", "er"], "bb": ["un", "ich", "ei", "ö"], "cc": ["que", "ó", "ci", "as"]}


def text(lang, words, rng):
    """Invented words of one invented language."""
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [(i, text(lang, 40, rng), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), [8, 3, 1], k=400))]
    return spark.createDataFrame([*rows, (900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string")


def test_held_out_accuracy(spark, labelled):
    models = li.train_models(labelled)
    assert sorted(models) == sorted(SYLLABLES)
    rng = random.Random(2)
    rows = [(i, text(lang, 6, rng).upper() + " 12!", lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    found = li.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), models)
    assert found.filter("lang <> lang_pred").count() <= 2
    assert found.filter("accepted").count() >= 118
    assert found.filter("score < 0 or score > 1").count() == 0


def test_odd_texts(spark, labelled):
    rows = [(1, None), (2, ""), (3, "12 !?\n"), (4, "zxq vvkw jjp " * 30), (5, "the" * 50_000), (6, "thean"), (6, "thean"), (None, "ich un")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'old' as score", "7 as note")
    found = li.identify(docs, li.train_models(labelled))
    assert found.columns == ["doc_id", "text", "note", "lang_pred", "score", "cross_entropy", "accepted"]
    rows = found.collect()
    assert [r.lang_pred for r in rows] == ["und", "und", "und", rows[3].lang_pred, "aa", "aa", "aa", "bb"]
    assert [r.accepted for r in rows[:4]] == [False] * 4
    assert all(r.score == 0 and r.cross_entropy is None for r in rows[:3])
    assert li.identify(docs.limit(0), li.train_models(labelled)).count() == 0
    untrained = li.identify(docs, li.train_models(labelled.limit(0)), keep=["doc_id"])
    assert {(r.lang_pred, r.accepted) for r in untrained.collect()} == {("und", False)}


def test_probabilities_after_any_context_add_up_to_one():
    rng = random.Random(3)
    data = text("aa", 200, rng).encode()
    model = li.fit(li.spell(data, np.array([0, len(data)])))
    alphabet = sorted(set(data.decode()) - {" "})
    for context in ["", "t", "th", "ngt", "inge", "xx"]:
        total = 0.0
        for letter in [*alphabet, ""]:  # an ending word is the empty letter
            word = (context + letter).encode()
            spelled = li.spell(word, np.array([0, len(word)]))
            end = 1 + len(context) + 1
            if letter or context:
                total += np.exp(model.score(spelled, np.array([max(0, end - li.ORDER)]), np.array([end])))[0]
        unseen = li.UNKNOWN_LETTERS
        word = (context + "q").encode()
        end = len(context) + 2
        rare = model.score(li.spell(word, np.array([0, len(word)])), np.array([max(0, end - li.ORDER)]), np.array([end]))
        total += unseen * np.exp(rare)[0]
        if context:
            assert abs(total - 1) < 1e-6, context
