"""Grouped counts, sorted counts, top-k and the most frequent value per group.

Every count is ``count(*)``: NULL keys form their own group and repeated rows
count each time. Ties are broken the same way everywhere, by the group keys
ascending with NULL last, so results are deterministic and comparable.

Plans (see ``tests/test_plans.py``):

* ``count_by`` is a two-phase hash aggregate; only partial counts cross the
  shuffle, so a key holding a third of all rows costs no more than any other.
* ``top_k`` plans as ``TakeOrderedAndProject``: each partition keeps its own k
  best rows, no global sort.
* ``top_per_group`` is two hash aggregates; the second picks the winner with
  ``min_by`` over a composite rank, which also aggregates map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tie_break(keys: Sequence[str]) -> list[Column]:
    """Sort expressions for the deterministic tie-break: keys ascending, NULL last."""
    return [F.col(k).asc_nulls_last() for k in keys]


def count_by(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """One row per distinct combination of ``keys`` with its row count as ``name``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sort_by_count(df: DataFrame, count_column: str, keys: Sequence[str]) -> DataFrame:
    """Order grouped counts by count descending, then by the tie-break."""
    return df.orderBy(F.col(count_column).desc(), *tie_break(keys))


def sorted_counts(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Grouped counts, largest first."""
    return sort_by_count(count_by(df, keys, name), name, keys)


def top_k(df: DataFrame, keys: Sequence[str], k: int, name: str) -> DataFrame:
    """The ``k`` groups with the largest counts; never more than ``k`` rows."""
    if k < 1:
        raise ValueError(f"k must be a positive integer, got {k}")
    return sorted_counts(df, keys, name).limit(k)


def _rank_key(count_column: str, keys: Sequence[str]) -> Column:
    # Smaller is better: larger count first, then keys ascending with NULL last.
    parts: list[Column] = [F.negative(F.col(count_column))]
    for k in keys:
        parts.extend([F.col(k).isNull(), F.col(k)])
    return F.struct(*parts)


def top_per_group(df: DataFrame, group: str, keys: Sequence[str], name: str) -> DataFrame:
    """For each value of ``group``, the combination of ``keys`` seen most often.

    Exactly one row per group value (NULL included): the group, the winning
    keys and their count as ``name``.
    """
    return pick_best(count_by(df, [group, *keys], name), group, keys, name)


def pick_best(counts: DataFrame, group: str | Sequence[str], keys: Sequence[str], name: str) -> DataFrame:
    """Winner per group of one or more columns from rows already counted as ``name``, by the same rank."""
    groups = [group] if isinstance(group, str) else list(group)
    winners = counts.groupBy(*groups).agg(
        F.min_by(F.struct(*[F.col(k) for k in keys], F.col(name)), _rank_key(name, keys)).alias("_winner")
    )
    return winners.select(*groups, *[F.col(f"_winner.{c}").alias(c) for c in [*keys, name]])
