"""Fill-in-the-middle texts against slices of Python strings, and back again."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from voltcensus.llm.fill_in_middle import BLOCK, MARKERS, fill_in_middle, restore


def expected(doc_id, text):
    """(n, form, prefix, middle, output) by plain slicing."""
    text = text or ""
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digits[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(d % (len(text) + 1) for d in draws[:2])
    if not text or any(m in text for m in MARKERS) or draws[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    p, s, m = (mark + part for mark, part in zip(MARKERS, (text[:a], text[b:], text[a:b]), strict=True))
    form, output = ("spm", s + p + m) if draws[3] % 100 < 20 else ("psm", p + s + m)
    return len(text), form, a, b - a, output


def test_equals_slicing_and_comes_back(documents, odd_texts):
    edges = ["ab" * (BLOCK // 2), "é" * (BLOCK - 1), "🙂" * (BLOCK + 1), "a<P>b", "$1 \\Q{2}\\E <", "S>x<", "<", "é\r\n"]
    texts = [*odd_texts, *edges]
    rows = [(i, text, None) for i, text in enumerate(texts * 6)] + [(None, "no id", None), (3, "same id", None)]
    made = fill_in_middle(documents(rows)).withColumn("back", restore(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(rows)
    for row in made:
        assert (row.n, row.form, row.prefix_units, row.middle_units, row.output) == expected(row.doc_id, row.text)
        assert row.back == (row.text or "")
    assert {row.form for row in made} == {"plain", "psm", "spm"}


def test_cuts_between_other_units(documents):
    family = "👨‍👩‍👧"
    rows = fill_in_middle(documents([(i, family * 3, None) for i in range(40)]), unit="\\X", moved_percent=100).collect()
    assert {r.n for r in rows} == {3} and {r.prefix_units for r in rows} == {0, 1, 2, 3}
    assert all(part.replace(family, "") == "" for r in rows for m in MARKERS for part in [r.output.split(m)[1].split("<")[0]])


def test_other_markers_clashing_columns_and_empty_tables(spark, documents):
    docs = documents([(i, f"text number {i}", None) for i in range(30)]).withColumns({"n": F.lit("x"), "key": F.lit(1)})
    marks = ("[$0", "{\\1", "|.*")
    made = fill_in_middle(docs, markers=marks, moved_percent=100)
    assert all(r.back == r.text for r in made.withColumn("back", restore(F.col("output"), F.col("form"), marks)).collect())
    assert made.columns == ["doc_id", "text", "source", "key", "n", "form", "prefix_units", "middle_units", "output"]
    assert fill_in_middle(docs.limit(0)).count() == 0
    for wrong in [("<a>", "<a>", "<b>"), ("<a", "<ab", "<c"), ("", "<b>", "<c>"), ("<<", "<b", "<c")]:
        with pytest.raises(ValueError, match="markers"):
            fill_in_middle(docs, markers=wrong)
