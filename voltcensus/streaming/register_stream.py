"""The current register kept up to date while snapshots of it arrive, in any order.

What is known of a vehicle is the record in its latest snapshot so far and the
names of all snapshots that hold it. Two such states merge into one by taking
the later record and all names, so neither the order of arrival nor a snapshot
that is delivered or processed again makes a difference, and a late snapshot
never replaces newer values.

Each micro-batch adds the states of its own vehicles as one segment, published
by one rename; :func:`read_register` merges the segments, so the register can
be read at any moment and is current after each batch. An arrival costs in
proportion to its own size. When many segments have gathered they are merged
into a new generation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltcensus.plans.register import VEHICLE
from voltcensus.schema import COLUMN_TYPES, COLUMNS
from voltcensus.sources.fs import FileSystem
from voltcensus.sources.generations import current_generation, publish
from voltcensus.streaming.file_arrivals import stream_id, with_trigger

_ROW = ", ".join(f"{column}: {kind}" for column, kind in COLUMN_TYPES.items())
_STATE = f"{VEHICLE} bigint, latest struct<snapshot: string, row: struct<{_ROW}>>, seen array<string>"

MERGE_AT = 16
"""Segments that a register gathers before they are merged."""


def vehicle_states(records: DataFrame, snapshot: str) -> DataFrame:
    """One row per vehicle: its greatest record in its last snapshot, and the names of its snapshots."""
    return records.where(F.col(VEHICLE).isNotNull()).groupBy(VEHICLE).agg(
        F.max(F.struct(F.col(snapshot).alias("snapshot"), F.struct(*COLUMNS).alias("row"))).alias("latest"),
        F.collect_set(snapshot).alias("seen"),
    )


def merged_states(states: DataFrame) -> DataFrame:
    """States of the same vehicle joined into one."""
    names = F.array_distinct(F.flatten(F.collect_list("seen")))
    return states.groupBy(VEHICLE).agg(F.max("latest").alias("latest"), names.alias("seen"))


def _states(spark: SparkSession, register: str) -> DataFrame:
    current = current_generation(spark, register)
    if current is None or not FileSystem(spark, current).list_names(current):
        return spark.createDataFrame([], _STATE)
    return spark.read.schema(_STATE).option("recursiveFileLookup", "true").parquet(current)


def read_register(spark: SparkSession, register: str) -> DataFrame:
    """Every vehicle once: the table's columns as its last snapshot shows them, ``last_snapshot`` and ``snapshots``."""
    latest = merged_states(_states(spark, register))
    return latest.select("latest.row.*", F.col("latest.snapshot").alias("last_snapshot"), F.size("seen").cast("long").alias("snapshots"))


def start_register(
    snapshots: DataFrame, snapshot: str, register: str, unmatched: str, checkpoint: str, *, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the register at ``register`` current with every record that the stream ``snapshots`` brings.

    The stream has the table's columns and ``snapshot``, the name of the
    snapshot that holds a record, whose values sort by time. Records without a
    vehicle id cannot be matched and are added to ``unmatched`` as they are,
    each once, also if a batch is repeated after a stop.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.persist()
        name = f"{stream_id(session, checkpoint)}-{batch_id:012d}"
        _add_segment(session, unmatched, batch.where(F.col(VEHICLE).isNull()), name)
        if current_generation(session, register) is None:
            publish(session, register, FileSystem(session, register).mkdirs, keep_earlier=True)
        current = current_generation(session, register)
        _add_segment(session, current, vehicle_states(batch, snapshot), uuid.uuid4().hex)
        batch.unpersist()
        if len(FileSystem(session, current).list_names(current)) >= MERGE_AT:
            states = merged_states(_states(session, register))
            publish(session, register, lambda folder: states.write.parquet(f"{folder}/merged"))

    writer = snapshots.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def _add_segment(spark: SparkSession, folder: str, rows: DataFrame, name: str) -> None:
    """Write ``rows`` as one part of ``folder`` that appears at once; a part that is there already stays."""
    files, target = FileSystem(spark, folder), f"{folder}/part-{name}"
    if files.exists(target):
        return
    staging = f"{folder}/_staging-{uuid.uuid4().hex}"
    rows.write.parquet(staging)
    files.rename(staging, target)
