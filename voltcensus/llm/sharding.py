"""Stable assignment of rows to shards by jump consistent hashing.

A row's shard depends on its key and the number of shards alone, so no ring
table is kept, any executor can recompute it, and growing from n to n + 1
shards moves about 1 in n + 1 rows, all of them into the new shard
(Lamping and Veach, 2014).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUMBERING_BLOCKS = 1024
"""Blocks into which each shard's rows are split to number them in parallel."""


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0, of each unsigned 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    jumping = np.arange(len(state))
    while len(jumping):
        state[jumping] = state[jumping] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[jumping] >> np.uint64(33)).astype(np.float64) + 1.0
        target = np.floor((shard[jumping] + 1) * (2.0**31 / draw))
        inside = target < shards
        jumping = jumping[inside]
        shard[jumping] = target[inside].astype(np.int64)
    return shard


def assign_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``grown_shard`` (with one shard more).

    The key column may have any type Spark can hash. Rows with equal keys share
    a shard, and so do all rows with a null key. An empty table gives no rows.
    Columns of ``df`` named ``shard`` or ``grown_shard`` are replaced.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    rest = df.drop("shard", "grown_shard")
    hashed = rest.withColumn("shard", F.xxhash64(F.col(f"`{key}`")))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("shard")
            keys = batch.column(at).to_numpy(zero_copy_only=False).view(np.uint64)
            columns = [column for i, column in enumerate(batch.columns) if i != at]
            names = [name for i, name in enumerate(batch.schema.names) if i != at]
            placed = [pa.array(jump_hash(keys, n).astype(np.int32)) for n in (shards, shards + 1)]
            yield pa.RecordBatch.from_arrays([*columns, *placed], names=[*names, "shard", "grown_shard"])

    schema = rest.withColumns({"shard": F.lit(0), "grown_shard": F.lit(0)}).schema
    return hashed.mapInArrow(place, schema)


def number_slots(placed: DataFrame, key: str) -> DataFrame:
    """``placed`` with ``slot``: each row's position in its shard, from 0 without gaps.

    Each shard is numbered in blocks of hashed keys, so no task holds a whole
    shard; a block starts where the counts of the blocks before it end. Rows
    with equal keys get neighbouring slots in any order.
    """
    block = F.pmod(F.xxhash64(F.col(f"`{key}`"), F.lit("slot")), F.lit(NUMBERING_BLOCKS)).cast("int")
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.select("shard", block.alias("_block"))
        .groupBy("shard", "_block")
        .agg(F.count("*").alias("_rows"))
        .select("shard", "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy("shard", "_block").orderBy(F.col(f"`{key}`"))
    return (
        placed.withColumn("_block", block)
        .withColumn("_nth", F.row_number().over(inside) - 1)
        .join(starts, ["shard", "_block"])
        .withColumn("slot", F.col("_start") + F.col("_nth"))
        .drop("_block", "_nth", "_start")
    )
