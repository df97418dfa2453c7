"""Ingest jobs: delivered CSV files into the typed registration table.

:func:`load` parses every file under a source path (each bound by its own
header), conforms the records and writes them to the table in one job, all
or nothing. :func:`bulk_load` is the strict variant: fields bind by position
and any integer field that does not convert fails the load. :func:`ingest`
is the full step a scheduler runs: create the table if absent, load, then
reconcile the table against its source and raise on a mismatch.

Cost per ingest, on a source of N bytes: one text scan of N for line counts,
quote states and headers (its small result is checkpointed to the shared
folder, so it is never recomputed), one CSV parse of N feeding the write, and
one scan of the table's row count. Each written row carries the file it came from in a
lineage column outside the declared schema, so a per-file reconciliation
reads one column of the new segment instead of parsing the source again.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from voltcensus.functions.conform import converts, type_records
from voltcensus.operators.reconcile import (
    ReconciliationError,
    per_file_reconciliation,
    reconciliation,
    require_files_match,
    require_match,
    source_line_count,
    source_record_total,
)
from voltcensus.schema import COLUMN_TYPES, INTEGER_COLUMNS, SOURCE_FILE_COLUMN
from voltcensus.sources.csv_files import file_statistics, read_positional, read_records, require_paths, scan_splits
from voltcensus.sources.table import (
    committed_segment,
    create_table,
    discard_staged,
    publish_loads,
    read_table,
    rows_per_source_file,
    stage_loads,
    staged_rows,
    write,
)

log = logging.getLogger(__name__)

# How many rejected files an error names.
NAMED_FILES = 20


class SourceScan(NamedTuple):
    """What one pass over a source's text found, per split and per file."""

    splits: DataFrame
    files: DataFrame


def scan_source(spark: SparkSession, source: str | list[str]) -> SourceScan:
    """Line statistics of ``source``, materialized in the shared folder.

    A file without a single byte lacks even its header and raises :class:`ReconciliationError`.
    """
    splits = scan_splits(spark, source)
    files = file_statistics(splits).checkpoint()
    source_files = spark.read.text(require_paths(spark, source))
    # The list of files stays in the JVM unless one is missing; only a file without lines gives no row.
    if len(source_files._jdf.inputFiles()) > files.count():
        found = {row["file_path"].rpartition("/")[2] for row in files.select("file_path").toLocalIterator()}
        empty = sorted({path.rpartition("/")[2] for path in source_files.inputFiles()} - found)
        raise ReconciliationError(f"{len(empty)} source files without even a header: {empty[:NAMED_FILES]}")
    return SourceScan(splits, files)


def typed_with_source(records: DataFrame, *, strict: bool = False) -> DataFrame:
    """Typed table rows of text records, with the file each came from."""
    typed = type_records(records, strict=strict, keep=["file_path"])
    return typed.withColumnRenamed("file_path", SOURCE_FILE_COLUMN)


def conformed_rows(spark: SparkSession, source: str | list[str], scan: SourceScan | None = None) -> DataFrame:
    """Typed table rows for every record under ``source``, with their source file."""
    return typed_with_source(read_records(spark, source, splits=scan and scan.splits))


def load(spark: SparkSession, source: str | list[str], table: str, *, mode: str = "append",
         scan: SourceScan | None = None, load_id: str | None = None) -> str | None:
    """Write every record under ``source`` to ``table`` as one all-or-nothing step.

    ``mode`` is ``'append'`` or ``'replace'``. The table is created if absent.
    A failure (for example an in-form integer out of range) re-raises and
    leaves the table as it was. Returns the segment written (None when a load
    with ``load_id`` was already committed).
    """
    create_table(spark, table)
    if load_id is not None and committed_segment(spark, table, load_id):
        return None
    return write(spark, table, conformed_rows(spark, source, scan), mode, load_id=load_id)


# Spark writes a local file's path with one slash or three after its scheme.
_SCHEME = r"^[^/]*/+"


def _place(path: str) -> str:
    return re.sub(_SCHEME, "/", path)


def _place_column(path: str) -> Column:
    return F.regexp_replace(path, _SCHEME, "/")


def _listed_files(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """The places of the files that each path stands for: itself, or those of a folder or pattern."""
    files = lambda some: [_place(file) for file in spark.read.text(require_paths(spark, some)).inputFiles()]
    single = {unquote(file): file for file in files(paths)}
    return {path: [single[_place(path)]] if _place(path) in single else files(path) for path in paths}


def load_each(
    spark: SparkSession, loads: dict[str, list[str]], table: str, *, checked: bool = False
) -> Iterator[tuple[str, str, list[Row]]]:
    """Append many loads, given as load ids and their source paths, one after the other and each all or nothing.

    Yields each load's id and segment once its rows are visible, before the
    next one's are; with ``checked`` also ``file_name``, ``source_records`` and
    ``table_rows`` of each of its files, counted from the rows as written. All
    loads are read, written and counted together, so many small ones cost little
    more than one large one. If the job that writes them fails,
    the two halves are loaded by themselves: when a load raises, those before
    it are in the table.
    """
    if not loads:
        return
    try:
        paths = list(dict.fromkeys(path for own in loads.values() for path in own))
        scan = scan_source(spark, paths) if checked else None
        listed = _listed_files(spark, paths)
        owners = [(file, load_id) for load_id, own in loads.items() for path in own for file in listed[path]]
        owner = F.broadcast(spark.createDataFrame(owners, "_file string, _load string"))
        rows = conformed_rows(spark, paths, scan).join(owner, _place_column(SOURCE_FILE_COLUMN) == F.col("_file"), "left")
        known = F.coalesce("_load", F.raise_error(F.concat(F.lit("no load for "), F.col(SOURCE_FILE_COLUMN))).cast("string"))
        staging = stage_loads(spark, table, rows.withColumn("_load", known), "_load")
    except Exception:
        if len(loads) == 1:
            raise
        ids = list(loads)
        for half in (ids[: len(ids) // 2], ids[len(ids) // 2 :]):
            yield from load_each(spark, {load_id: loads[load_id] for load_id in half}, table, checked=checked)
        return
    try:
        counted: dict[str, list[Row]] = {load_id: [] for load_id in loads}
        if scan:
            files = scan.files.join(owner, _place_column("file_path") == F.col("_file")).withColumnRenamed("_load", "load")
            found = files.join(staged_rows(spark, table, staging, loads), ["load", "file_path"], "left").select(
                "load", "file_name", F.col("records").alias("source_records"), F.coalesce("table_rows", F.lit(0)).alias("table_rows")
            )
            for row in found.orderBy("file_name").collect():  # one short row for each of the given files
                counted[row["load"]].append(row)
        for load_id, segment in publish_loads(spark, table, staging, loads):
            yield load_id, segment, counted[load_id]
    finally:
        discard_staged(spark, table, staging)


def bulk_load(spark: SparkSession, source: str | list[str], table: str, *, sep: str = ",",
              header: bool = True) -> str | None:
    """Strictly append ``source`` to ``table``: columns by position, no junk allowed.

    Empty fields are NULL and short rows pad with NULL; any other integer
    field that is not a whole number in range fails the load and the table is
    left unchanged. Returns the segment written.
    """
    create_table(spark, table)
    rows = typed_with_source(read_positional(spark, source, sep=sep, header=header), strict=True)
    return write(spark, table, rows, "append")


class RejectedFilesError(ValueError):
    """Some files held values that do not convert and were left out of a strict load."""


def bulk_load_each(spark: SparkSession, source: str | list[str], table: str, *, sep: str = ",",
                   header: bool = True) -> DataFrame:
    """Strictly load every file under ``source`` on its own terms, in two jobs.

    A file loads only if every integer field in it converts, as with
    :func:`bulk_load` per file; the files that pass are appended together in
    one all-or-nothing step. The first job checks all files at once (one
    boolean per file, aggregated before the shuffle), the second parses again
    and writes only the clean files. Returns ``file_path, loaded`` per file if
    all were loaded; otherwise, once the clean files are in the table, it
    raises :class:`RejectedFilesError` with the first names and their number.
    """
    create_table(spark, table)
    raw = read_positional(spark, source, sep=sep, header=header)
    clean_row = F.lit(True)
    for column in INTEGER_COLUMNS:
        clean_row = clean_row & converts(F.col(column), COLUMN_TYPES[column])
    verdict = raw.groupBy("file_path").agg(F.bool_and(clean_row).alias("loaded")).checkpoint()
    # One row per file goes to every task; a join by key would put each file's records into one.
    clean = raw.join(F.broadcast(verdict.where("loaded")), "file_path", "left_semi")
    write(spark, table, typed_with_source(clean, strict=True), "append")
    rejected = verdict.where("not loaded")
    names = [unquote(r["file_path"].rpartition("/")[2]) for r in rejected.orderBy("file_path").take(NAMED_FILES)]
    if names:
        raise RejectedFilesError(f"{rejected.count()} files hold values that do not convert: {', '.join(names)}")
    return verdict


def check_lines(spark: SparkSession, files: DataFrame, table: str) -> Row:
    """Compare the table's rows with the source's physical lines; raise on mismatch."""
    return require_match(reconciliation(source_line_count(files), read_table(spark, table)))


def check_records(spark: SparkSession, files: DataFrame, table: str) -> Row:
    """Compare the table's rows with the source's CSV records; raise on mismatch."""
    return require_match(reconciliation(source_record_total(files), read_table(spark, table), "source_records"))


def per_file_check(spark: SparkSession, files: DataFrame, segment: str | None) -> DataFrame:
    """Per file: source lines and records against the rows it put in ``segment``.

    The rows are counted from the table itself (the segment's lineage column),
    so the check needs no second parse of the source.
    """
    if segment is None:
        contributed = files.sparkSession.createDataFrame([], "file_path string, table_rows bigint")
    else:
        contributed = rows_per_source_file(spark, segment)
    return per_file_reconciliation(files, contributed)


def check_files(spark: SparkSession, files: DataFrame, segment: str | None) -> Row:
    """Compare each file's records with its rows in ``segment``; raise on mismatch, else return the totals."""
    per_file = per_file_check(spark, files, segment).checkpoint()
    require_files_match(per_file)
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("source_records", "table_rows")]
    return per_file.agg(*totals, F.lit(True).alias("matches")).first()


def ingest(spark: SparkSession, source: str | list[str], table: str, *, mode: str = "append",
           by: str = "lines", load_id: str | None = None) -> Row:
    """Create ``table`` if absent, load ``source`` into it, then reconcile.

    ``by='lines'`` compares the whole table with the source's physical lines
    minus one header per file; ``by='records'`` compares it with the CSV
    records; ``by='files'`` compares each file's records with the rows that
    this load added for it, which also suits appends to a table with rows.
    A mismatch raises :class:`ReconciliationError` after the load has
    committed. Returns the reconciliation row, for ``'files'`` the totals.

    With ``load_id`` the job can be started again after a stop at any moment:
    a load that is already in the table is checked but not repeated.
    """
    if by not in ("lines", "records", "files"):
        raise ValueError(f"by must be 'lines', 'records' or 'files', got {by!r}")
    if mode not in ("append", "replace"):
        raise ValueError(f"mode must be 'append' or 'replace', got {mode!r}")
    scan = scan_source(spark, source)
    segment = load(spark, source, table, mode=mode, scan=scan, load_id=load_id)
    if by == "lines":
        row = check_lines(spark, scan.files, table)
    elif by == "records":
        row = check_records(spark, scan.files, table)
    else:
        row = check_files(spark, scan.files, segment or committed_segment(spark, table, load_id))
    log.info("Load reconciled: %s", row.asDict())
    return row
