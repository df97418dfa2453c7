"""Structured Streaming over delivered files as they arrive.

Two kinds of streaming query, chained through the typed table:

* :func:`start_ingest` watches a drop folder. The stream lists new files
  (``binaryFile`` with only the path selected, so file contents are not read
  by the listing). Each micro-batch takes the files that have arrived and loads
  them, each bound by its own header, with the batch loader
  (:func:`voltcensus.plans.ingest.load_each`): all are read and written in one
  job and then become visible a few files at a time, in table segments named
  after the stream and the batch. The checkpoint records which files each batch
  holds, and a batch that is replayed after a restart skips the segments that
  are already committed: every file is loaded exactly once, and a file's rows
  become visible together. Late files load
  like any other, however old; nothing is dropped for lateness. For that the
  source remembers every file it has seen, about 200 bytes each; move loaded
  files out of the folder and start a new checkpoint when they are many millions.

* :func:`start_city_counts`, :func:`start_year_partitions` and
  :func:`start_top_vehicle_per_postal_code` read the table's committed
  segments as a stream and keep aggregates current with Spark's state store
  (checkpointed per table generation, so counts survive restarts and start
  afresh when a query is started after a replace). Their sinks are idempotent, so a
  replayed batch writes the same result again:

  - city counts: complete output, the whole result published anew per batch
    (read it with :func:`voltcensus.sources.sinks.read_parquet`);
  - year partitions: update output, only the years a batch touched are
    rewritten (dynamic partition overwrite), the NULL year never;
  - top vehicle per postal code: complete output of the (code, make,
    model) counts, one row per distinct combination however many rows were
    loaded, from which each batch picks the winners afresh.

All queries use ``availableNow`` by default: process what is there, then
stop. Pass ``trigger={"processingTime": "1 minute"}`` to keep them running.
``state_partitions`` sets the number of state-store partitions of an
aggregate when it first starts (default: the session's shuffle partitions);
size it to the state, not to the input.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltcensus.operators.frequency import pick_best
from voltcensus.plans.ingest import load_each
from voltcensus.schema import TABLE_SCHEMA
from voltcensus.sources.generations import current_generation
from voltcensus.sources.sinks import write_parquet, write_year_partitions
from voltcensus.sources.table import create_table, load_ids, segments_pattern


# The fixed schema of the binaryFile source; ``content`` is never selected.
_LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# How many arrived files a micro-batch reads at most; their names pass through the driver.
FILES_PER_TRIGGER = 10_000


def with_trigger(writer, trigger: dict | None):
    """``writer`` with ``trigger``, by default processing what is there and then stopping."""
    return writer.trigger(**(trigger or {"availableNow": True}))


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a checkpoint keeps for its stream, the same after every restart."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def start_ingest(spark: SparkSession, watch_dir: str, table: str, checkpoint: str, *,
                 name_filter: str | None = None, max_files_per_batch: int = 10_000,
                 trigger: dict | None = None) -> StreamingQuery:
    """Load every file that appears in ``watch_dir`` into ``table``, once.

    At most ``max_files_per_batch`` files become visible together, in the order
    of their arrival; reading them is one job for up to ``FILES_PER_TRIGGER``.
    ``name_filter`` (such as ``*.csv``) leaves other files alone. Several
    streams may feed one table, each with its own checkpoint, as long as they
    do not write at the same time.
    """
    create_table(spark, table)
    reader = (
        spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
        .option("maxFileAge", "36500d").option("maxFilesPerTrigger", max(FILES_PER_TRIGGER, max_files_per_batch))
    )
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    arrivals = reader.load(watch_dir).select("modificationTime", "path")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        # The listing may name a file more than once.
        paths = [r["path"] for r in sorted(set(batch.collect()))]
        if paths:
            session = batch.sparkSession
            first = f"stream-{stream_id(session, checkpoint)}-batch-{batch_id:012d}"
            groups = [paths[i : i + max_files_per_batch] for i in range(0, len(paths), max_files_per_batch)]
            loads = {f"{first}-{n}" if n > 1 else first: group for n, group in enumerate(groups, 1)}
            for committed in loads.keys() & set(load_ids(session, table)):
                del loads[committed]
            for _ in load_each(session, loads, table):
                pass  # each load is visible by now

    writer = arrivals.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def _stateful_session(spark: SparkSession, state_partitions: int | None) -> SparkSession:
    """The session to start a stateful query in.

    The number of state partitions is fixed when a query first starts (and
    kept in its checkpoint). A child session carries the chosen number, so the
    caller's own settings are left alone.
    """
    if state_partitions is None:
        return spark
    if state_partitions < 1:
        raise ValueError(f"state_partitions must be positive, got {state_partitions}")
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return session


def table_stream(spark: SparkSession, table: str) -> DataFrame:
    """The committed segments of the table's present generation as a stream of rows."""
    create_table(spark, table)
    reader = spark.readStream.schema(TABLE_SCHEMA).option("maxFileAge", "36500d")
    return reader.parquet(segments_pattern(spark, table))


def _state_location(spark: SparkSession, table: str, checkpoint: str) -> str:
    """Where an aggregate keeps its progress: apart for every generation of the table."""
    create_table(spark, table)
    return f"{checkpoint.rstrip('/')}/{current_generation(spark, table).rpartition('/')[2]}"


def start_city_counts(spark: SparkSession, table: str, output: str, checkpoint: str, *,
                      trigger: dict | None = None,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Keep ``output`` holding cars per city over every row loaded so far."""
    rows = table_stream(_stateful_session(spark, state_partitions), table)
    counts = rows.groupBy("City").agg(F.count(F.lit(1)).alias("num_electric_cars"))

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch, output)

    writer = (
        counts.writeStream.outputMode("complete").foreachBatch(write_counts).option(
            "checkpointLocation", _state_location(spark, table, checkpoint)
        )
    )
    return with_trigger(writer, trigger).start()


def start_year_partitions(spark: SparkSession, table: str, output: str, checkpoint: str, *,
                          trigger: dict | None = None,
                          state_partitions: int | None = None) -> StreamingQuery:
    """Keep ``output`` partitioned by model year, rewriting only touched years."""
    rows = table_stream(_stateful_session(spark, state_partitions), table)
    counts = rows.groupBy("Model_Year").agg(F.count(F.lit(1)).alias("num_cars"))

    def write_years(batch: DataFrame, batch_id: int) -> None:
        # The first batch of a generation clears years that only an earlier one held.
        write_year_partitions(batch, output, keep_other_years=batch_id > 0)

    writer = counts.writeStream.outputMode("update").foreachBatch(write_years).option(
        "checkpointLocation", _state_location(spark, table, checkpoint)
    )
    return with_trigger(writer, trigger).start()


def start_top_vehicle_per_postal_code(spark: SparkSession, table: str, output: str, checkpoint: str, *,
                                      trigger: dict | None = None,
                                      state_partitions: int | None = None) -> StreamingQuery:
    """Keep ``output`` holding the most registered make and model per postal code."""
    keys = ["Make", "Model"]
    rows = table_stream(_stateful_session(spark, state_partitions), table)
    pairs = rows.groupBy("Postal_Code", *keys).agg(F.count(F.lit(1)).alias("popularity"))

    def write_winners(batch: DataFrame, batch_id: int) -> None:
        write_parquet(pick_best(batch, "Postal_Code", keys, "popularity"), output)

    writer = (
        pairs.writeStream.outputMode("complete").foreachBatch(write_winners).option(
            "checkpointLocation", _state_location(spark, table, checkpoint)
        )
    )
    return with_trigger(writer, trigger).start()
