"""Targets and samples of the source mix."""

from pyspark.sql import functions as F

from voltcensus.llm.mixing import mix_sources, repeated


def filled(sizes: dict, weights=(3, 1, 2), share=1.5, epochs=2) -> dict:
    """Water-filling by its definition: share by weight, cap, reshare what is left."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, full, left = {}, set(), share * sum(sizes.values())
    while len(full) < len(names):
        level = left / sum(weight[s] for s in names if s not in full)
        over = {s for s in names if s not in full and weight[s] * level >= epochs * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in names if s not in full}
        target |= {s: epochs * sizes[s] for s in over}
        left -= sum(epochs * sizes[s] for s in over)
        full |= over
    return target


def rows_of(sizes: dict) -> list:
    """Documents of 1 to 7 words that add up to each source's size."""
    rows, doc_id = [], 0
    for source, size in sizes.items():
        while size > 0:
            n = min(size, doc_id % 7 + 1)
            rows.append((doc_id, "word " * n, source))
            size, doc_id = size - n, doc_id + 1
    return rows


def test_targets_and_taken_words(documents):
    sizes = {"a": 40, "b": 900, "c": 310, None: 77, "É": 500}
    mixed = mix_sources(documents(rows_of(sizes)))
    totals = mixed.groupBy("source").agg(F.first("target"), F.sum("taken"), F.first("source_size")).collect()
    expected = filled(sizes)
    assert {r[0]: r[3] for r in totals} == sizes
    for source, target, taken, _ in totals:
        assert abs(target - expected[source]) < 1e-6
        assert abs(taken - target) <= 1
    assert mixed.filter("taken > 2 * size or taken < 0").count() == 0


def test_reruns_agree_and_seeds_differ(documents):
    docs = documents(rows_of({"a": 300, "b": 200}))
    taken = [sorted(map(tuple, mix_sources(docs, seed=s).select("doc_id", "taken").collect())) for s in (1, 1, 2)]
    assert taken[0] == taken[1] != taken[2]


def test_odd_rows(documents, spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, " \t\n", None), (4, "x y", "b"), (4, "x y", "b"), (None, "z", "b"), (5, "w " * 9000, "b")]
    docs = documents(rows).withColumns({"size": F.lit("kept out"), "note": F.lit("stays")})
    mixed = mix_sources(docs)
    assert mixed.count() == len(rows)
    assert mixed.filter("note = 'stays'").count() == len(rows)
    assert {r.taken for r in mixed.filter("source is null or source = 'a'").collect()} == {0}
    total = mixed.filter("source = 'b'").agg(F.sum("taken"), F.first("target")).first()
    assert abs(total[0] - total[1]) <= 2
    assert mix_sources(documents([])).count() == 0


def test_repeated_documents(documents):
    docs = documents(rows_of({"a": 60, "b": 400}))
    mixed = mix_sources(docs)
    copies = repeated(mixed)
    assert copies.columns == docs.columns
    times = {r.doc_id: r["count"] for r in copies.groupBy("doc_id").count().collect()}
    for row in mixed.collect():
        assert abs(times.get(row.doc_id, 0) - row.taken / row.size) <= 0.5


def test_any_other_columns_pass_through(documents):
    names = ["rest", "passes", "cut_id", "cut_draw", "_draw", "_source", "weight", "cap", "target", "dotted.name"]
    docs = documents(rows_of({"a": 30, "b": 20})).withColumns({name: F.lit("kept") for name in names})
    mixed = mix_sources(docs)
    assert mixed.columns == ["doc_id", "text", "source", *(n for n in names if n != "target"), "size", "source_size", "target", "taken"]
    assert {r["rest"] + r["dotted.name"] for r in mixed.collect()} == {"keptkept"}
