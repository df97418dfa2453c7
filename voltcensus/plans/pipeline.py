"""The report job and the end-to-end job.

:func:`run_reports` computes the four reports over a table, publishes them
together as Parquet under an output root, logs a short summary of each and
returns them stacked (read back from what was written, so the result is what a
reader of the outputs sees). The four are one generation: readers find the
whole earlier set until the whole new one is there, also if a run stops midway.
:func:`run` ingests one source and, only if its reconciliation passes, runs the
reports.

Each report scans only the one to three columns it groups by. Summaries are
computed from the small written results, never from the table.
"""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcensus.operators.frequency import tie_break
from voltcensus.operators.summary import summarize
from voltcensus.plans import reports
from voltcensus.plans.ingest import ingest
from voltcensus.session import shared_root
from voltcensus.sources.generations import publish, require_generation
from voltcensus.sources.sinks import read_year_partitions, write_year_partitions
from voltcensus.sources.table import read_table

log = logging.getLogger(__name__)

# Names of the datasets in each published set of reports.
CITY_OUTPUT = "electric_cars_per_city"
TOP_THREE_OUTPUT = "top_3_most_popular_vehicles"
PER_POSTAL_OUTPUT = "popular_vehicle_by_postal_code"
YEAR_OUTPUT = "cars_by_model_year"


def _log_summaries(summaries: list[DataFrame]) -> None:
    """Compute the summaries in one job and log one line per result."""
    stacked = functools.reduce(DataFrame.unionByName, summaries)
    for row in stacked.collect():
        log.info(
            "%s: %d rows, %d columns, first rows %s",
            row["report"], row["row_count"], row["column_count"], row["preview"],
        )


def run_reports(spark: SparkSession, table: DataFrame, output_root: str) -> DataFrame:
    """Publish the four reports of ``table`` under ``output_root``; return them stacked.

    The stacked year counts hold the NULL year, which the published ones leave out.
    """
    shared_root(spark)
    year_counts = reports.cars_per_model_year(table).checkpoint()

    def write(folder: str) -> None:
        for name, report in (
            (CITY_OUTPUT, reports.cars_per_city),
            (TOP_THREE_OUTPUT, reports.top_three_vehicles),
            (PER_POSTAL_OUTPUT, reports.top_vehicle_per_postal_code),
        ):
            report(table).write.option("compression", "snappy").parquet(f"{folder}/{name}")
        write_year_partitions(year_counts, f"{folder}/{YEAR_OUTPUT}")

    folder = publish(spark, output_root, write)
    city, top_three, per_postal = _written(spark, folder)
    ranked = lambda count, *keys: [F.col(count).desc(), *tie_break(keys)]
    _log_summaries([
        summarize(city, "cars_per_city", ranked("num_electric_cars", "City")),
        summarize(top_three, "top_three_vehicles", ranked("popularity", "Make", "Model")),
        summarize(per_postal, "top_vehicle_per_postal_code", ranked("popularity", "Postal_Code", "Make", "Model")),
        summarize(year_counts, "cars_per_model_year", ranked("num_cars", "Model_Year")),
    ])
    return reports.stack_reports(city, top_three, per_postal, year_counts)


def _written(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [spark.read.parquet(f"{folder}/{name}") for name in (CITY_OUTPUT, TOP_THREE_OUTPUT, PER_POSTAL_OUTPUT)]


def read_reports(spark: SparkSession, output_root: str) -> DataFrame:
    """The four reports last published under ``output_root``, stacked."""
    folder = require_generation(spark, output_root)
    return reports.stack_reports(*_written(spark, folder), read_year_partitions(spark, f"{folder}/{YEAR_OUTPUT}"))


def run(spark: SparkSession, source: str | list[str], table: str, output_root: str, *,
        mode: str = "replace", by: str = "lines") -> DataFrame:
    """Ingest ``source`` into ``table``, reconcile, then write the reports.

    A failed reconciliation raises before any report is computed. Replace
    mode (the default) makes the job safe to rerun.
    """
    ingest(spark, source, table, mode=mode, by=by)
    return run_reports(spark, read_table(spark, table), output_root)
