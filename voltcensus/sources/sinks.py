"""Parquet outputs of the reports.

* :func:`write_parquet` replaces whatever was published at a path with one
  result, and :func:`read_parquet` reads the latest. A run that stops at any
  moment leaves the earlier result readable (see ``generations.py``).
* :func:`write_year_partitions` writes per-year counts under
  ``model_year=<year>`` directories and replaces only the years it holds
  (dynamic partition overwrite), so years absent from this run keep their
  earlier counts. The NULL year is never written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcensus.plans.reports import drop_null_year
from voltcensus.sources.generations import publish, require_generation

YEAR_PARTITION = "model_year"
YEAR_COUNTS_SCHEMA = "num_cars bigint, model_year int"


def write_parquet(result: DataFrame, path: str) -> None:
    """Publish ``result`` at ``path`` as snappy Parquet; until it is complete readers find the earlier output."""
    publish(result.sparkSession, path, lambda folder: result.write.option("compression", "snappy").parquet(folder))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """The result that :func:`write_parquet` last published at ``path``."""
    return spark.read.parquet(require_generation(spark, path))


def write_year_partitions(year_counts: DataFrame, path: str, *, keep_other_years: bool = True) -> None:
    """Write ``Model_Year, num_cars`` rows partitioned by ``model_year``.

    Years that the rows lack keep their earlier counts unless told otherwise.

    One file per year: the rows are first clustered by year, which is a shuffle
    of at most one row per year.
    """
    rows = drop_null_year(year_counts).select(
        F.col("num_cars").cast("bigint").alias("num_cars"), F.col("Model_Year").cast("int").alias(YEAR_PARTITION)
    )
    (
        rows.repartition(YEAR_PARTITION)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_other_years else "static")
        .option("compression", "snappy")
        .partitionBy(YEAR_PARTITION)
        .parquet(path)
    )


def read_year_partitions(
    spark: SparkSession, path: str, lo: int | None = None, hi: int | None = None
) -> DataFrame:
    """Read year counts back as ``Model_Year int, num_cars bigint``.

    ``lo`` and ``hi`` bound the years inclusively; the bound is a filter on the
    partition column, so only matching directories are listed and read.
    """
    df = spark.read.schema(YEAR_COUNTS_SCHEMA).parquet(path)
    if lo is not None:
        df = df.where(F.col(YEAR_PARTITION) >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col(YEAR_PARTITION) <= F.lit(hi))
    return df.select(F.col(YEAR_PARTITION).alias("Model_Year"), F.col("num_cars"))
