"""Which columns determine others, and how many rows break each such rule.

A rule keeps one row of each value for certain, so only pairs of values that
occur together more than once can save further rows. How they are counted
depends on how often the values occur:

* Pairs of common values are few. Every task counts its own before the shuffle.
* A row with a rare value goes once, with the hashes of its other values, to the
  task that has all rows with that value. Most rare values turn out to be there
  alone and need no pairs at all.

So the shuffle carries a row once for each of its rare values, not once for each
pair of columns.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COMMON_VALUES = 10_000
"""A value is common if it has more than one in so many rows; a column can have no more such values."""

# The code of NULL, which is a value of dependents only.
_NULL = 0


def column_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(``determinant``, ``dependent``, ``rows``, ``determinant_values``, ``exceptions``) for each ordered pair of ``columns``.

    ``rows`` have a determinant, and ``exceptions`` are the fewest of them that
    would have to go for every value of it to occur with one dependent value.
    NULL counts as a value of the dependent, not of the determinant. Values are
    told apart by 64 bits of hash.
    """
    codes = df.select(F.array(*[F.when(F.col(c).isNotNull(), F.xxhash64(c)).otherwise(_NULL) for c in columns]).alias("codes"))
    totals = _column_totals(codes, df.count() / COMMON_VALUES)
    rare = [_is_rare(F.col("codes")[i], totals[i]["common"] if i in totals else []) for i in range(len(columns))]
    rows = codes.select("codes", F.array(*rare).alias("rare"))
    repeated = _common_pairs(rows).union(_rare_pairs(rows)).where("n > 1")

    both = F.array(
        F.struct(F.col("i").alias("determinant"), F.col("a").alias("value"), F.col("j").alias("dependent"), "n"),
        F.struct(F.col("j").alias("determinant"), F.col("b").alias("value"), F.col("i").alias("dependent"), "n"),
    )
    kept = repeated.select(F.inline(both)).where(F.col("value") != _NULL).groupBy("determinant", "value", "dependent").agg(F.max("n").alias("n"))
    saved = kept.groupBy("determinant", "dependent").agg(F.sum(F.col("n") - 1).alias("saved"))
    rules = [
        (i, j, columns[i], columns[j], *((totals[i]["rows"], totals[i]["determinant_values"]) if i in totals else (0, 0)))
        for i, j in itertools.permutations(range(len(columns)), 2)
    ]
    names = "_i int, _j int, determinant string, dependent string, rows bigint, determinant_values bigint"
    found = saved.withColumnsRenamed({"determinant": "_i", "dependent": "_j"})
    return df.sparkSession.createDataFrame(rules, names).join(found, ["_i", "_j"], "left").select(
        "determinant", "dependent", "rows", "determinant_values",
        (F.col("rows") - F.col("determinant_values") - F.coalesce("saved", F.lit(0))).alias("exceptions"),
    )


def _column_totals(codes: DataFrame, least: float) -> dict[int, dict]:
    """By column: its ``rows`` with a value, its ``determinant_values``, and those in more than ``least`` rows as ``common``."""
    values = codes.select(F.posexplode("codes").alias("i", "a")).where(F.col("a") != _NULL).groupBy("i", "a").agg(F.count(F.lit(1)).alias("n"))
    totals = values.groupBy("i").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("determinant_values"), F.collect_list(F.when(F.col("n") > least, F.col("a"))).alias("common")
    )
    return {row["i"]: row.asDict() for row in totals.collect()}  # one row a column


def _is_rare(code: Column, common: list[int]) -> Column:
    return ~code.isin([_NULL, *common])


def _common_pairs(rows: DataFrame) -> DataFrame:
    """``i``, ``a``, ``j``, ``b`` and ``n``: how often value ``a`` of column ``i`` meets ``b`` of ``j``, if both are common or NULL."""
    common = rows.select(F.transform("codes", lambda code, i: F.when(~F.get("rare", i), code)).alias("codes"))
    first = common.select(F.posexplode("codes").alias("i", "a"), "codes").where("a is not null")
    later = F.slice("codes", F.col("i") + 2, F.size("codes"))
    met = first.select("i", "a", F.posexplode(later).alias("after", "b")).where("b is not null")
    return met.groupBy("i", "a", (F.col("i") + F.col("after") + 1).alias("j"), "b").agg(F.count(F.lit(1)).alias("n"))


def _rare_pairs(rows: DataFrame) -> DataFrame:
    """The same for pairs with a rare value, which is ``a``; if both are rare, ``a`` is that of the earlier column."""
    places = F.filter(F.transform("rare", lambda rare, i: F.when(rare, i)), lambda i: i.isNotNull())
    hosted = rows.select(F.explode(places).alias("i"), "codes", "rare")
    own = lambda code, j: F.when((j > F.col("i")) | ((j < F.col("i")) & ~F.get("rare", j)), code)
    sent = hosted.select("i", F.get("codes", F.col("i")).alias("a"), F.transform("codes", own).alias("others")).repartition("i", "a")
    together = sent.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("i", "a"))).where("_rows > 1")
    met = together.select("i", "a", F.posexplode("others").alias("j", "b")).where("b is not null")
    return met.groupBy("i", "a", "j", "b").agg(F.count(F.lit(1)).alias("n"))
