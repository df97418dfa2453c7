"""Checks that a load took every source row: counts, comparisons and audits.

The source side comes from :func:`voltcensus.sources.csv_files.scan_lines`
(one row per file). Two source measures exist and differ on purpose:

* physical lines minus the header, which is what a line-oriented check
  expects and which flags files with blank lines or quoted line breaks;
* CSV records after the header, which is what a correct load produces.

Every comparison is a one-row DataFrame built from two single-row aggregates
stacked and folded (never a join), so only two numbers reach the driver when
:func:`require_match` checks it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


class ReconciliationError(AssertionError):
    """A loaded table's row count differs from its source's."""


def source_line_count(files: DataFrame) -> DataFrame:
    """One row: ``source_rows`` = sum over files of (physical lines - 1)."""
    return files.agg(F.coalesce(F.sum(F.col("lines") - 1), F.lit(0)).cast("bigint").alias("source_rows"))


def source_record_total(files: DataFrame) -> DataFrame:
    """One row: ``source_records`` = CSV records after the header, over all files."""
    return files.agg(F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("source_records"))


def source_record_count(files: DataFrame) -> DataFrame:
    """Per file: ``file_name``, ``source_records``."""
    return files.select("file_name", F.col("records").cast("bigint").alias("source_records"))


def reconciliation(source: DataFrame, table: DataFrame, source_column: str = "source_rows") -> DataFrame:
    """One row: the source count, ``table_rows`` and whether they are equal.

    ``source`` is a one-row frame holding ``source_column``; ``table`` is the
    loaded table, every row counted (repeats and all-NULL rows included).
    """
    left = source.select(
        F.col(source_column).cast("bigint").alias(source_column), F.lit(None).cast("bigint").alias("table_rows")
    )
    right = table.agg(F.count(F.lit(1)).alias("table_rows")).select(
        F.lit(None).cast("bigint").alias(source_column), F.col("table_rows")
    )
    folded = left.unionByName(right).agg(
        F.coalesce(F.max(source_column), F.lit(0)).cast("bigint").alias(source_column),
        F.max("table_rows").alias("table_rows"),
    )
    return folded.withColumn("matches", F.col(source_column) == F.col("table_rows"))


def require_match(result: DataFrame) -> Row:
    """Return the single reconciliation row; raise naming both counts if unequal."""
    row = result.first()
    source_column = result.columns[0]
    if not row["matches"]:
        raise ReconciliationError(
            f"the table does not hold what its source does: {source_column} = {row[source_column]}, "
            f"table_rows = {row['table_rows']}"
        )
    return row


def per_file_reconciliation(files: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per file: source lines, source records and the rows it put in the table.

    ``loaded`` holds ``file_path, table_rows``, counted from the table's
    lineage column; files that loaded nothing show 0. ``matches`` compares
    lines with rows. Both inputs have one row per file, so the join is between
    two small sides.
    """
    joined = files.join(loaded, on="file_path", how="left")
    table_rows = F.coalesce(F.col("table_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "file_name",
        (F.col("lines") - 1).cast("bigint").alias("source_rows"),
        F.col("records").cast("bigint").alias("source_records"),
        table_rows.alias("table_rows"),
        ((F.col("lines") - 1) == table_rows).alias("matches"),
    )


def require_files_match(per_file: DataFrame) -> None:
    """Raise naming the first file whose records and loaded rows differ."""
    require_rows_match(per_file.where(F.col("source_records") != F.col("table_rows")).orderBy("file_name").limit(1).collect())


def require_rows_match(per_file: Iterable[Row]) -> None:
    """Raise naming the first of the files in ``per_file`` whose records and loaded rows differ."""
    for row in per_file:
        if row["source_records"] != row["table_rows"]:
            raise ReconciliationError(
                f"the table does not hold what {row['file_name']} does: source_records = {row['source_records']}, "
                f"table_rows = {row['table_rows']}"
            )


def line_record_audit(files: DataFrame) -> DataFrame:
    """Per file: lines, blank and continuation lines, records, CRLF and BOM traits."""
    return files.select(
        "file_name",
        F.col("lines").cast("bigint"),
        F.col("blank_lines").cast("bigint"),
        F.col("records").cast("bigint"),
        F.col("continuation_lines").cast("bigint"),
        "crlf",
        "bom",
    )
