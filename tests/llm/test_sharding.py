"""Jump consistent hashing and the numbering of rows in their shards."""

import numpy as np
from pyspark.sql import functions as F

from voltcensus.llm.sharding import assign_shards, jump_hash, number_slots


def jump(key: int, shards: int) -> int:
    """The published definition for one key."""
    last, at = -1, 0
    while at < shards:
        last = at
        key = (key * 2862933555777941757 + 1) % 2**64
        at = int((last + 1) * (2**31 / ((key >> 33) + 1)))
    return last


def test_hash_equals_its_definition():
    keys = np.random.default_rng(5).integers(0, 2**64, 400, dtype=np.uint64)
    for shards in (1, 2, 16, 1000):
        assert jump_hash(keys, shards).tolist() == [jump(int(k), shards) for k in keys]


def test_growth_moves_rows_only_into_the_new_shard(spark):
    placed = assign_shards(spark.range(20_000), "id", 16)
    moved = placed.filter("shard <> grown_shard")
    assert {r[0] for r in moved.select("grown_shard").distinct().collect()} == {16}
    assert 900 < moved.count() < 1500
    again = assign_shards(spark.range(20_000), "id", 17).select("id", F.col("shard").alias("next"))
    assert placed.join(again, "id").filter("grown_shard <> next").count() == 0


def test_slots_have_no_gaps(spark):
    rows = [(i % 900 if i % 50 else None, "t") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, shard string")
    placed = number_slots(assign_shards(docs, "doc_id", 5), "doc_id")
    assert set(placed.columns) == {"doc_id", "shard", "grown_shard", "slot"}
    per_shard = placed.groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("slots")).collect()
    assert sum(len(r.slots) for r in per_shard) == 3000
    for row in per_shard:
        assert row.slots == list(range(len(row.slots)))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long")
    assert number_slots(assign_shards(docs, "doc_id", 4), "doc_id").count() == 0
