"""A short, bounded description of a result: row count, column count, preview.

The preview is computed with ``orderBy(...).limit(5)`` (top-k per partition, no
global sort) and the row count with a plain aggregate; the two single-row
results are stacked and folded into one row, so nothing larger than five rows
ever reaches one task or the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREVIEW_ROWS = 5


def row_text(columns: Sequence[str]) -> Column:
    """One row as text: its values joined by ``'|'``, NULL written as empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def summarize(result: DataFrame, name: str, order: Sequence[Column]) -> DataFrame:
    """One row: report, row_count, column_count and the first five rows as text.

    ``order`` is the result's own sort order; the preview follows it.
    """
    columns = result.columns
    # At most PREVIEW_ROWS rows reach the window below, so its single
    # partition is bounded.
    first_rows = result.orderBy(*order).limit(PREVIEW_ROWS)
    numbered = first_rows.select(
        F.struct(F.row_number().over(Window.orderBy(*order)).alias("n"), row_text(columns).alias("t")).alias("p")
    )
    preview = numbered.agg(F.sort_array(F.collect_list("p")).alias("p")).select(
        F.transform("p", lambda x: x["t"]).alias("preview"), F.lit(None).cast("bigint").alias("row_count")
    )
    counted = result.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(None).cast("array<string>").alias("preview"), F.col("row_count")
    )
    return preview.unionByName(counted).agg(
        F.lit(name).alias("report"),
        F.max("row_count").alias("row_count"),
        F.lit(len(columns)).cast("int").alias("column_count"),
        F.coalesce(F.max("preview"), F.array().cast("array<string>")).alias("preview"),
    )
