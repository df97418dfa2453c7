"""Exact percentiles of whole numbers in groups of any size.

Rows are first counted by value. The counts of wide ranges of values then show
in which range each percentile lies, and only there values are put in order, so
no task orders a whole group, however many rows or values it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 12
"""Values that differ only in their last bits, as many as these, are in one range."""


def percentiles(df: DataFrame, group: str, value: str, percents: Sequence[int], count: str) -> DataFrame:
    """One row per ``group``: its rows as ``count`` and the percentiles of ``value`` as ``p<percent>``.

    The p-th percentile is the smallest value such that at least p percent of
    the group's rows have it or less, so it always occurs. NULL is a group of
    its own; rows whose value is NULL do not count.
    """
    valued = df.where(F.col(value).isNotNull())
    values = valued.groupBy(F.col(group).alias("_group"), F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    values = values.withColumn("_range", F.shiftright("_value", RANGE_BITS)).checkpoint()
    of_group = Window.partitionBy("_group")
    ranges = values.groupBy("_group", "_range").agg(F.sum("_rows").alias("_rows"))
    ranges = ranges.withColumns({
        "_all": F.sum("_rows").over(of_group),
        "_before": F.sum("_rows").over(of_group.orderBy("_range")) - F.col("_rows"),
    })
    # Percentile p is the row with this number in the group's order.
    wanted = F.array(*[F.struct(F.lit(p).alias("p"), F.ceil((F.col("_all") * p) / 100).alias("nth")) for p in percents])
    within = F.filter(wanted, lambda w: (w["nth"] > F.col("_before")) & (w["nth"] <= F.col("_before") + F.col("_rows")))
    chosen = ranges.select(F.col("_group").alias("_g"), F.col("_range").alias("_r"), "_all", "_before", within.alias("_wanted"))
    same = F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_range") == F.col("_r"))
    running = Window.partitionBy("_group", "_range").orderBy("_value")
    placed = values.join(chosen.where(F.size("_wanted") > 0), same).withColumn("_last", F.col("_before") + F.sum("_rows").over(running))
    hit = lambda p: F.exists(
        "_wanted", lambda w: (w["p"] == p) & (w["nth"] <= F.col("_last")) & (w["nth"] > F.col("_last") - F.col("_rows"))
    )
    return placed.groupBy(F.col("_group").alias(group)).agg(
        F.max("_all").alias(count), *[F.max(F.when(hit(p), F.col("_value"))).alias(f"p{p}") for p in percents]
    )
