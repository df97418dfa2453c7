"""Connected components against a plain search."""

import random

from pyspark.sql import functions as F

from voltcensus.llm.components import _large_star, connected_components


def test_equals_a_plain_search(spark):
    rng = random.Random(6)
    edges = [(rng.randint(1, 300), rng.randint(1, 300)) for _ in range(170)]
    edges += [(1000, n) for n in range(1001, 1080)] + [(n, n + 1) for n in range(2000, 2030)] + [(7, 7), (None, 3), (4, None)]
    root = {n: n for edge in edges for n in edge if None not in edge and edge[0] != edge[1]}
    for _ in root:
        for a, b in edges:
            if a in root and b in root:
                root[a] = root[b] = min(root[a], root[b])
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len(root) and {r.node: r.component for r in found} == root


def test_edges_of_a_large_centre_are_split(spark):
    few = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    session = spark.newSession()
    for key, value in few.items():
        session.conf.set(key, value)
    # Half of all nodes have an edge to node 0, the others one to their neighbour.
    low = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") - 1)
    edges = session.range(1, 40_001, 1, 8).select(F.col("id").alias("high"), low.alias("low"))
    moved = _large_star(edges).agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")))
    assert moved.collect()[0][0] == 40_000
    assert "skew=true" in moved._jdf.queryExecution().executedPlan().toString()
