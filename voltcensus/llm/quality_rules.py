"""Quality rules: texts must look more like trusted ones than the corpus at large does.

Words and word pairs are hashed into buckets. Two multinomials over the buckets,
one of trusted texts and one of the whole corpus, give every bucket a
log-likelihood ratio, and a text is kept if its mean ratio reaches a fixed
threshold. A few counts that need no model reject very short and very
repetitive texts first. Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltcensus.llm.tables import WORD, materialized, with_summary

BUCKETS = 1 << 20
"""One row each in the table of ratios, which is small enough to send to every executor."""
PRIOR = 16.0
"""Occurrences by which every bucket's ratio is drawn towards 1, so that rare n-grams decide little."""
LEAST_RATIO = -0.17
"""Mean log-ratio below which a text is rejected."""
TRUSTED_TEXTS = 500_000
"""About this many trusted texts at most, chosen by hash, are learned from; the corpus counts cover every text."""
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _hashed_words(text: Column) -> Column:
    return F.transform(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def _n_grams(hashes: Column) -> Column:
    """The bucket of every word and of every pair of neighbouring words."""
    bucket = lambda hashed: F.pmod(hashed, F.lit(BUCKETS))
    following = F.slice(hashes, 2, F.greatest(F.size(hashes), F.lit(1)))
    pairs = F.zip_with(hashes, following, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    pairs = F.filter(pairs, lambda p: p["b"].isNotNull())
    return F.concat(F.transform(hashes, bucket), F.transform(pairs, lambda p: bucket(F.xxhash64(p["a"], p["b"]))))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more, from (hash, place) of all windows in order of hash."""
    same = lambda x, i: F.coalesce(x["hash"] == F.get(windows, i)["hash"], F.lit(False))
    return F.sort_array(F.transform(F.filter(windows, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["place"]))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with ``hashes`` (of its words) and the counts that the fixed rules use.

    Null texts count as empty. ``n_repeat_words`` counts the words that lie in
    three-word windows found twice or more in the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    window = lambda i: F.struct(
        F.xxhash64(F.get("hashes", i), F.get("hashes", i + 1), F.get("hashes", i + 2)).alias("hash"), i.alias("place")
    )
    places = F.when(F.size("hashes") > 2, F.sequence(F.lit(0), F.size("hashes") - 3)).otherwise(F.array().cast("array<int>"))
    gaps = F.transform(F.col("_places"), lambda p, i: F.least(F.coalesce(F.get("_places", i + 1) - p, F.lit(3)), F.lit(3)))
    return (
        docs.drop("hashes", *MEASURES)
        .withColumns({"hashes": _hashed_words(text), "_lines": lines})
        .withColumn("_windows", F.sort_array(F.transform(places, window)))
        .withColumn("_places", _repeated_words(F.col("_windows")))
        .withColumns({
            "n_words": F.size("hashes").cast("long"),
            "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.aggregate(gaps, F.lit(0), lambda a, b: a + b).cast("long"),
        })
        .drop("_lines", "_windows", "_places")
    )


def learn_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(``bucket``, ``ratio``) from all ``docs`` and those whose ``doc_id`` is in ``trusted``; at most one row a bucket."""
    trusted = trusted.select(F.col("doc_id").alias("_id")).filter("_id is not null").distinct()
    share = TRUSTED_TEXTS / max(trusted.count(), 1)
    chosen = trusted.filter(F.pmod(F.xxhash64("_id", F.lit("trusted")), F.lit(1 << 20)) < share * (1 << 20))
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"), "left")
    grams = marked.select(F.col("_id").isNotNull().cast("long").alias("own"), _hashed_words(F.col("text")).alias("hashes"))
    counts = materialized(
        grams.select("own", F.explode(_n_grams(F.col("hashes"))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("all"), F.sum("own").alias("own"))
    )
    total, own = counts.agg(F.sum("all"), F.sum("own")).first()
    scale = total / own if own else 0.0
    ratio = F.log((F.col("own") * scale + PRIOR) / (F.col("all") + PRIOR)) if own else F.lit(0.0)
    return materialized(counts.select("bucket", ratio.alias("ratio")))


def judge(docs: DataFrame, ratios: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs``, the measures, ``base_failed``, ``ratio`` and ``kept`` for every row.

    Fails at once: fewer than 50 words, or more than half of them repeated.
    Any other text is kept if its mean log-ratio is ``LEAST_RATIO`` or more; an
    n-gram that the ratios lack counts 0, and so does a text without words.
    """
    row = [*keep, *MEASURES, "_row"]
    measured = measure(docs).withColumn("_row", F.monotonically_increasing_id())
    grams = measured.select(*row, F.explode_outer(_n_grams(F.col("hashes"))).alias("bucket"))
    scored = grams.join(F.broadcast(ratios), "bucket", "left").groupBy(*row).agg(
        (F.sum(F.coalesce("ratio", F.lit(0.0))) / F.count("*")).alias("ratio")
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = ~failed & (F.col("ratio") >= LEAST_RATIO)
    return scored.select(*keep, *MEASURES, failed.alias("base_failed"), "ratio", kept.alias("kept"))


def keep_good(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text the rules keep, unchanged."""
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    rejected = judge(keyed, ratios, ["doc_id", "_text"]).filter(~F.col("kept"))
    rejected = materialized(rejected.select(F.col("doc_id").alias("_id"), F.col("_text").alias("_hash")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash"))
    return with_summary(keyed, rejected, same, "left_anti").drop("_text")
