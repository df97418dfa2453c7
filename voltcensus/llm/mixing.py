"""Mixing the sources of a corpus to target weights by capped water-filling.

Every source gets a share of the word budget in proportion to its weight, but
never more than a fixed number of passes over its own words; what a capped
source cannot use goes to the others by weight until no share is above its cap.
A share is then met exactly: every document as often as the share holds whole
passes, and the rest of the share from documents in a seeded random order, the
last of them in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltcensus.llm.tables import materialized, with_summary, word_count

BUCKET_BITS = 12
"""The seeded order is searched in 2**12 ranges, so one task orders 1 in 4096 documents of a source."""


def water_fill(sources: DataFrame, budget: Column) -> DataFrame:
    """``sources`` (one row each, with ``weight`` and ``cap``) with ``target``.

    Targets add up to ``budget``, or to all caps if those hold less. A source
    is capped exactly if filling it and all sources that fill up sooner leaves
    the others at a level at or above its own. The window runs over one row
    per source, never over documents.
    """
    order = [(F.col("cap") / F.col("weight")).asc(), F.col("source").asc_nulls_last()]
    sooner = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (budget - F.coalesce(F.sum("cap").over(sooner), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        sources.withColumn("_level", level)
        .withColumn("_full", F.col("cap") <= F.col("weight") * F.col("_level"))
        .withColumn("_level", F.max(F.when(~F.col("_full"), F.col("_level"))).over(Window.partitionBy(F.lit(1))))
        .withColumn("target", F.when(F.col("_full"), F.col("cap")).otherwise(F.col("weight") * F.col("_level")))
        .drop("_full", "_level")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``, all in words.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share ``share`` times all words, none above ``max_epochs`` times its own.
    ``taken`` says how many words the mix takes of a document, repeats counted:
    a source's taken words add up to its target, to within one word for every
    copy of the one document taken in part. Needs columns ``doc_id``, ``text``
    and ``source``; others pass through, and columns named like the new ones
    are replaced. Null and empty texts have size 0 and are never taken. Rows
    that repeat a doc_id are ordered as one. The same seed gives the same mix.
    """
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    docs = docs.drop("size", "source_size", "target", "taken")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw.alias("draw"))
    bucket = F.shiftright(F.col("draw"), 64 - BUCKET_BITS)
    buckets = materialized(sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words")))

    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    sources = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = sources.withColumns({
        "weight": F.get(listed, F.pmod(place, F.lit(len(weights)))),
        "cap": F.col("source_size") * F.lit(max_epochs),
        "_budget": F.sum("source_size").over(Window.partitionBy(F.lit(1))) * F.lit(share),
    })
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = materialized(
        water_fill(sources, F.col("_budget"))
        .withColumn("passes", passes.cast("long"))
        .withColumn("rest", F.round(F.col("target")).cast("long") - F.col("passes") * F.col("source_size"))
        .select("source", "source_size", "target", "passes", "rest")
    )

    cut = _cuts(sized, buckets, plan, bucket)
    # The documents' own columns travel as one, so their names can't clash with those of the plan.
    own = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_document")
    rows = docs.select(own, "source", "doc_id", word_count(F.col("text")).alias("size"), draw.alias("_draw"))
    rows = with_summary(rows, cut.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    order, at = F.struct("_draw", "doc_id"), F.struct("cut_draw", "cut_id")
    extra = (
        F.when(F.col("cut_words").isNull() | (order < at), F.when(F.col("rest") > 0, F.col("size")).otherwise(0))
        .when(order == at, F.round(F.col("size") * F.col("cut_part") / F.col("cut_words")))
        .otherwise(0)
    )
    taken = (F.col("passes") * F.col("size") + extra).cast("long")
    return rows.withColumn("taken", taken).select("_document.*", "size", "source_size", "target", "taken")


def _cuts(sized: DataFrame, buckets: DataFrame, plan: DataFrame, bucket: Column) -> DataFrame:
    """``plan`` with the place in each source's seeded order where the rest of its share ends.

    Bucket totals show in which range of the order that place lies; only the
    documents of that range are then put in order.
    """
    running = Window.partitionBy("source").orderBy("bucket")
    ranges = buckets.withColumn("before", F.sum("words").over(running) - F.col("words"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    reached = (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words"))
    ends = materialized(
        ranges.join(plan.select(F.col("source").alias("_source"), "rest"), same)
        .filter(reached)
        .select("_source", F.col("bucket").alias("_bucket"), "before", "rest")
    )
    inside = with_summary(sized.withColumn("bucket", bucket), ends, same & (F.col("bucket") == F.col("_bucket")), "inner")
    ordered = inside.groupBy("source", "draw", "doc_id").agg(
        F.sum("size").alias("words"), F.first("before").alias("before"), F.first("rest").alias("rest")
    )
    running = Window.partitionBy("source").orderBy("draw", "doc_id")
    ordered = ordered.withColumn("part", F.col("rest") - F.col("before") - F.sum("words").over(running) + F.col("words"))
    cuts = ordered.filter((F.col("part") >= 0) & (F.col("part") < F.col("words"))).select(
        F.col("source").alias("_source"),
        F.col("draw").alias("cut_draw"),
        F.col("doc_id").alias("cut_id"),
        F.col("words").alias("cut_words"),
        F.col("part").alias("cut_part"),
    )
    return materialized(plan.join(cuts, same, "left").drop("_source"))


def repeated(mixed: DataFrame) -> DataFrame:
    """One row for each time the mix takes a document, a part of at least half counting as whole."""
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    copies = F.explode(F.array_repeat(F.lit(1), times))
    return mixed.select("*", copies.alias("_copy")).drop("_copy", "size", "source_size", "target", "taken")


def number_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with ``copy``, which numbers the rows of equal doc_id and text from 0."""
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    return docs.withColumn("copy", F.row_number().over(same) - 1)
