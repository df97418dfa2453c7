"""Late deliveries, day by day, while files arrive.

A file's name says when it was due. Each day's counts are a window over arrival
times: while its day lasts they are updated with every batch, and once the
watermark has passed the day its state is dropped, so state covers days under
way and not the past. What was reported stays in the output, which holds one
partition per day and is rewritten only for days that a batch touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltcensus.streaming.file_arrivals import with_trigger

_COUNTS = "files bigint, late_files bigint, max_days_late int, arrival_date date"


def utc_date(moment: Column) -> Column:
    """The date at a moment in UTC, whatever the session's time zone."""
    return F.to_utc_timestamp(moment, F.current_timezone()).cast("date")


def days_late(file_name: Column, arrived_at: Column) -> Column:
    """Days from the due date ``YYYYMMDD`` in a file's name to its arrival; 0 if it came in time or has no valid date."""
    due = F.try_to_date(F.regexp_extract(file_name, r"(?<!\d)(\d{8})(?!\d)", 1), "yyyyMMdd")
    return F.greatest(F.coalesce(F.date_diff(utc_date(arrived_at), due), F.lit(0)), F.lit(0))


def start_delivery_watch(
    files: DataFrame, output: str, checkpoint: str, *, delay: str = "1 hour", trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``output`` holding each day's deliveries from the stream ``files``.

    The stream has one row for each file, with ``file_name`` and ``arrived_at``,
    about in the order of arrival: rows may come up to ``delay`` behind later
    ones. How late a file is after its due date does not matter.
    """
    timed = files.withColumn("_late", days_late(F.col("file_name"), F.col("arrived_at"))).withWatermark("arrived_at", delay)
    counts = timed.groupBy(F.window("arrived_at", "1 day").alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("_late") > 0).alias("late_files"),
        F.max("_late").alias("max_days_late"),
    )
    daily = counts.select("files", "late_files", "max_days_late", utc_date(F.col("day.start")).alias("arrival_date"))

    def write_days(batch: DataFrame, batch_id: int) -> None:
        (
            batch.repartition("arrival_date").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("arrival_date").parquet(output)
        )

    writer = daily.writeStream.outputMode("update").foreachBatch(write_days).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def read_delivery_watch(spark: SparkSession, output: str) -> DataFrame:
    """One row per UTC date with arrivals, as last reported."""
    return spark.read.schema(_COUNTS).parquet(output).select("arrival_date", "files", "late_files", "max_days_late")
