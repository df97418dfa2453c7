"""Shared steps of the corpus jobs: materialized results and joins with summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcensus.session import shared_root

WORD = r"[^\x20\x09-\x0D]+"
"""A word: a run of characters other than the six ASCII white-space characters."""

BROADCAST_ROWS = 100_000
"""Summaries of at most this many narrow rows are sent to every executor; larger ones are joined by key."""


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the session's shared checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def with_summary(df: DataFrame, summary: DataFrame, on: Column, how: str = "left") -> DataFrame:
    """Join ``df`` with a materialized summary, broadcast only when its counted size allows it."""
    small = summary.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return df.join(F.broadcast(summary) if small else summary, on, how)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
