"""The pipeline's stages on a small invented corpus."""

import random

import corpus_pipeline


def corpus(spark, folder):
    """Three invented languages, junk, a text in none of them, copies and short texts; all made up for the test."""
    rng = random.Random(9)
    syllables = {"aa": ["the", "ing", "an", "er"], "bb": ["un", "ich", "ei", "ö"], "cc": ["que", "ó", "ci", "as"]}

    def text(parts, words):
        return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))

    rows = []
    for i in range(360):
        lang = rng.choice(list(syllables))
        rows.append((i, text(syllables[lang], rng.randint(60, 120)), lang, f"src{i % 4}", i % 9 == 0))
    rows = [(i, t.upper().replace(" ", "&& ") if junk else t, lang, source, 0) for i, t, lang, source, junk in rows]
    rows += [(1000, rows[1][1], "aa", "src1", 0), (1001, rows[1][1] + " the", "aa", None, 0), (1002, None, None, None, 0)]
    rows += [(1003, text(["zx", "qv", "wj"], 80), None, "src0", 0), (1004, "too short", "aa", "src2", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 9 != 0)) for i in range(0, 360, 2)], "doc_id long, quality int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return docs


def test_stages(spark, tmp_path):
    docs = corpus(spark, tmp_path)
    folder, columns, ids = str(tmp_path), docs.columns, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, folder)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    clean = {i for i in range(360) if i % 9}
    assert clean <= ids[0] and not ids[0] & ({*range(360)} - clean) and not ids[0] & {1002, 1004}
    assert ids[1] == ids[0] - {1003}
    assert ids[2] == clean
    assert ids[3] <= ids[2] and ids[4] == ids[3]
    assert docs.groupBy("sample").count().count() == 2


def test_run_gives_the_last_stage(spark, tmp_path):
    corpus(spark, tmp_path)
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() > 300 and "ids" in result.columns


def test_texts_that_agree_to_80_percent_are_near_duplicates(spark):
    def changed(*places):
        return " ".join(f"new{i}" if i in places else f"w{i}" for i in range(104))

    rows = [(1, changed()), (2, changed(20, 50)), (3, changed(10, 35, 80))]  # 0.82 and 0.74 like the first
    kept = corpus_pipeline.keep_distinct(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id for r in kept.collect()} == {1, 3}


def test_repeats_of_a_document_get_samples_of_their_own(spark):
    text = " ".join(["thanedble", "understanding", "internationally"] * 10)
    docs = spark.createDataFrame([(i, text) for i in (1, 2, 1, 2, 1)], "doc_id long, text string")
    rows = corpus_pipeline.tokenize(spark, docs, "").collect()
    assert sorted({(r.doc_id, r.copy) for r in rows}) == [(1, 0), (1, 1), (1, 2), (2, 0), (2, 1)]
    assert len({tuple(r.ids) for r in rows}) == len(rows) == 10
