"""Language-model scores of texts: the probability of all their segmentations together.

The model is a unigram model over the pieces of an existing subword vocabulary,
with an end after each text. A text's probability is the sum over every way to
spell it in pieces. Since no piece spans two words, it is a product over words,
so every distinct word of the corpus is scored once. The vocabulary's own
scores are the starting point; expected piece counts over all training words
then fit them to the corpus. A plain word model comes along for comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltcensus.llm.subwords import Matcher, Vocabulary, build_lattice, expected_counts, split_units
from voltcensus.llm.tables import materialized
from voltcensus.llm.word_arrays import chunks, gather, split_words

ROUNDS = 2
"""Passes of expected counts over the training words."""
PIECE_PRIOR = 0.1
LATTICE_BYTES = 1 << 20
FREQUENT_WORDS = 1 << 18
"""This many of the most frequent words are sent to every executor; texts' other words are joined by key."""


def count_words(docs: DataFrame, training: Column) -> DataFrame:
    """(``word``, ``n``): every distinct word of ``docs``, A to Z lower-cased, and its count in training texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learned = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for start, end, data, offsets in chunks(batch.column(0)):
                words = split_words(data, offsets, lower=True)
                _, chosen, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
                own = np.repeat(learned[start:end], words.counts())
                text, bounds = gather(words.data, words.starts[chosen], words.ends[chosen])
                buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(text)]
                counts = np.bincount(which, weights=own, minlength=len(chosen)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.Array.from_buffers(pa.string(), len(chosen), buffers), pa.array(counts)], names=["word", "n"]
                )

    counted = docs.select("text", F.coalesce(training, F.lit(False)).alias("own")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def fit_pieces(words: DataFrame, texts: int, vocabulary: Vocabulary) -> tuple[Vocabulary, float]:
    """The vocabulary with probabilities fitted to ``words``, and the log-probability that a text ends."""
    spark, size = words.sparkSession, len(vocabulary.pieces)
    usable = np.isfinite(vocabulary.logs)
    end = 0.0
    for _ in range(ROUNDS):
        shared = spark.sparkContext.broadcast(vocabulary)

        def expect(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            matcher, total = Matcher(shared.value), np.zeros(size)
            for batch in batches:
                weights = batch.column(1).to_numpy().astype(float)
                for start, end, data, offsets in chunks(batch.column(0), LATTICE_BYTES):
                    units = split_units(data, offsets)
                    weight = np.bincount(units.uses, weights=weights[start:end], minlength=len(units.starts))
                    total += expected_counts(build_lattice(matcher, units), weight, size)
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["piece", "n"])

        rows = words.filter("n > 0").mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n")).collect()
        counts = np.where(usable, PIECE_PRIOR, 0.0)
        counts[[r[0] for r in rows]] += [r[1] for r in rows]
        total = counts.sum() + texts + 1
        with np.errstate(divide="ignore"):
            vocabulary = vocabulary.with_logs(np.log(counts / total))
        end = math.log((texts + 1) / total)
    return vocabulary, end


def score_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``words`` as (``key``, ``n``, ``log10``): a 64-bit hash, the count and the probability of all segmentations."""
    shared = words.sparkSession.sparkContext.broadcast(vocabulary)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(shared.value)
        for batch in batches:
            for start, end, data, offsets in chunks(batch.column(0), LATTICE_BYTES):
                units = split_units(data, offsets)
                lattice = build_lattice(matcher, units)
                logs = lattice.before[lattice.finals][units.uses] / math.log(10)
                keys = split_words(data, offsets).hashes().view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), batch.column(1).slice(start, end - start), pa.array(logs)], names=["key", "n", "log10"]
                )

    return words.mapInArrow(score, "key long, n long, log10 double")


def _most_frequent(scored: DataFrame) -> DataFrame:
    """Up to ``FREQUENT_WORDS`` of the words with the highest counts, by a count that a histogram of few rows gives."""
    level = F.floor(8 * F.log2(F.col("n") + 1.0))
    room, least = FREQUENT_WORDS, math.inf
    for row in scored.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row.level
    return scored.filter(level >= least)


def score_texts(docs: DataFrame, training: Column, vocabulary: Vocabulary, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Tokens are a text's words, A to Z lower-cased, and one end. ``base_score``
    is the text's log10 probability by word counts with one added to each, and
    ``score`` that of the subword model, both learned from the rows for which
    ``training`` holds. Null texts count as empty. Every row of ``docs`` gives one.
    """
    words = materialized(count_words(docs, training))
    texts = docs.filter(training).count()
    fitted, end = fit_pieces(words, texts, vocabulary)
    scored = materialized(score_words(words, fitted))
    counted, kinds = scored.filter("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens = counted + texts
    floor = math.log10(tokens + kinds + (texts > 0) + 1)
    frequent = _most_frequent(scored).toArrow().sort_by("key")
    shared = docs.sparkSession.sparkContext.broadcast([frequent.column(i).to_numpy() for i in range(3)])
    closing = (1 if texts else 0, math.log10(texts + 1) - floor, end / math.log(10))
    width = len(keep)
    parts = ["row", "key", "times", "n_tokens", "n_known", "base_score", "score"]

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, logs = shared.value
        base = np.log10(counts + 1.0) - floor
        for batch in batches:
            numbers = batch.column(width).to_numpy()
            for start, end, data, offsets in chunks(batch.column(width + 1)):
                words = split_words(data, offsets, lower=True)
                rows, n = np.arange(end - start), words.counts()
                hashes, which = np.unique(words.hashes().view(np.int64), return_inverse=True)
                at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
                found = keys[at] == hashes if len(keys) else np.zeros(len(hashes), dtype=bool)
                known = found & (counts[at] > 0) if len(keys) else found
                text = np.repeat(rows, n)
                values = [1, base[at], logs[at]] if len(keys) else [0, 0, 0]
                sums = [
                    np.bincount(text, weights=np.where(ok, value, 0)[which], minlength=len(rows)) + last
                    for ok, value, last in zip([known, found, found], values, closing, strict=True)
                ]
                rare = np.flatnonzero(~found[which])
                whole = [numbers[start:end], numbers[start:end], rows * 0, n + 1, sums[0].astype(np.int64), *sums[1:]]
                none = np.zeros(len(rare), dtype=np.int64)
                single = [numbers[start:end][text[rare]], hashes[which[rare]], none + 1, none, none, none * 0.0, none * 0.0]
                order = pa.array(np.concatenate([rows, text[rare]]))
                left = [column.slice(start, end - start).take(order) for column in batch.columns[:width]]
                made = [pa.array(np.concatenate(pair)) for pair in zip(whole, single, strict=True)]
                yield pa.RecordBatch.from_arrays([*left, *made], names=[*keep, *parts])

    rest = docs.select(*keep)
    schema = rest.withColumns(
        {name: F.lit(0).cast("double" if name.endswith("score") else "long") for name in parts}
    ).schema
    numbered = docs.select(*keep, F.monotonically_increasing_id().alias("row"), "text")
    found = numbered.mapInArrow(look_up, schema).join(scored, "key", "left")
    add = lambda name, value: F.sum(F.col(name) + F.when(F.col("times") > 0, value).otherwise(0)).alias(name)
    return (
        found.groupBy(*keep, "row")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            add("n_known", (F.col("n") > 0).cast("long")),
            F.lit(tokens).cast("long").alias("train_tokens"),
            add("base_score", F.log10(F.col("n") + 1.0) - floor),
            add("score", F.col("log10")),
        )
        .drop("row")
    )
