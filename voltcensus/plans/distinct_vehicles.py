"""How many different vehicles were registered in any period, from small stored summaries.

Each snapshot leaves one sketch of its vehicle ids, a few kilobytes however many
vehicles it holds. Sketches of several snapshots merge into that of all their
vehicles, each counted once, so any period is answered without reading a record
again, and a new snapshot adds a sketch without touching the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKETCH_BITS = 13
"""2**13 registers: estimates are off by about 1.2% (one standard deviation)."""

_SCHEMA = "sketch binary, snapshot string"


def store_summaries(records: DataFrame, snapshot: str, vehicle: str, path: str) -> None:
    """Write one summary for each ``snapshot`` in ``records``, replacing those of the same snapshots only.

    NULL ids do not count, and a snapshot with no others has an empty summary.
    """
    sketches = records.groupBy(F.col(snapshot).alias("snapshot")).agg(F.hll_sketch_agg(vehicle, SKETCH_BITS).alias("sketch"))
    (
        sketches.repartition("snapshot").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot").parquet(path)
    )


def distinct_by_period(spark: SparkSession, path: str, name: str) -> DataFrame:
    """(``first_snapshot``, ``last_snapshot``, ``name``) for every period between stored snapshots, single ones included."""
    stored = spark.read.schema(_SCHEMA).parquet(path)
    snapshots = sorted(r["snapshot"] for r in stored.select("snapshot").distinct().collect())
    calendar = F.lit(snapshots).cast("array<string>")
    place = F.array_position(calendar, F.col("snapshot")).cast("int")
    periods = (
        stored.withColumn("first", F.explode(F.sequence(F.lit(1), place)))
        .withColumn("last", F.explode(F.sequence(place, F.lit(len(snapshots)))))
        .groupBy("first", "last").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias(name))
    )
    named = lambda column: F.get(calendar, F.col(column) - 1)
    return periods.select(named("first").alias("first_snapshot"), named("last").alias("last_snapshot"), name)
