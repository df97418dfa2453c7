"""Loading deliveries of many files: each file on its own terms, day by day, or as a backlog."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcensus.functions.conform import in_range, whole_number_text
from voltcensus.operators.reconcile import ReconciliationError, require_rows_match
from voltcensus.plans.ingest import load_each, per_file_check, scan_source, typed_with_source
from voltcensus.schema import COLUMN_TYPES, INTEGER_COLUMNS
from voltcensus.sources.csv_files import incomplete_files, read_records
from voltcensus.sources.table import create_table, load_ids, read_table, rows_of_loads, withdraw, write


def ingest_each(spark: SparkSession, source: str | list[str], table: str) -> DataFrame:
    """Load every file under ``source`` all or nothing, and reconcile each by itself.

    A file with a whole number out of its column's range adds nothing; the
    others load together in one write. Returns ``file_name``, ``source_rows``
    (lines less one), ``table_rows`` (what the file added) and ``matches``;
    a mismatch is reported, not raised.
    """
    create_table(spark, table)
    scan = scan_source(spark, source)
    records = read_records(spark, source, splits=scan.splits)
    fits = F.lit(True)
    for column in INTEGER_COLUMNS:
        fits = fits & in_range(F.col(column), COLUMN_TYPES[column])
    sound = records.groupBy("file_path").agg(F.bool_and(fits).alias("sound")).where("sound").checkpoint()
    segment = write(spark, table, typed_with_source(records.join(F.broadcast(sound), "file_path", "left_semi")))
    return per_file_check(spark, scan.files, segment).select("file_name", "source_rows", "table_rows", "matches")


def _by_name(paths: Iterable[str]) -> dict[str, str]:
    """Each path by its file's name, by which loads know it; two files of one name are an error."""
    found: dict[str, str] = {}
    for path in paths:
        name = path.rstrip("/").rpartition("/")[2]
        if found.setdefault(name, path) != path:
            raise ValueError(f"two files have the name {name}: {found[name]} and {path}")
    return found


def _digest(names: Iterable[str]) -> str:
    return hashlib.sha256("/".join(sorted(names)).encode()).hexdigest()


def append_days(spark: SparkSession, days: Iterable[tuple[str, list[str]]], table: str) -> list[tuple]:
    """Append each day's files as one load, in the order given, and check it before the next.

    Returns (day, files, source_records, rows_before, rows_after, matches) for
    each. A difference raises; the days before it stay. A day that is started
    again loads only those of its files that the table lacks, be it after a
    stop or because a file came late; the others count with the rows they have.
    """
    create_table(spark, table)
    days = [(day, _by_name(paths)) for day, paths in days]
    loaded = rows_of_loads(spark, table, [f"day-{day}" for day, _ in days])
    missing = lambda day, named: {name: path for name, path in named.items() if name not in loaded[f"day-{day}"]}
    load_id = lambda day, new: f"day-{day}-{_digest(new)}"
    wanted = [(day, missing(day, named)) for day, named in days]
    appends = load_each(spark, {load_id(day, new): list(new.values()) for day, new in wanted if new}, table, checked=True)
    done, checks, after = [], {}, read_table(spark, table).count()
    for day, named in days:
        before, new, own = after, missing(day, named), loaded[f"day-{day}"]
        records = sum(own.get(name, 0) for name in named)
        if new:
            while load_id(day, new) not in checks:
                appended, _, files = next(appends)
                require_rows_match(files)
                checks[appended] = files
            added = {row["file_name"]: row["table_rows"] for row in checks[load_id(day, new)]}
            records, after = records + sum(added.values()), before + sum(added.values())
            own.update({name: rows for name, rows in added.items() if rows})
        done.append((day, len(named), records, before, after, True))
    held = read_table(spark, table).count()
    if held != after:
        raise ReconciliationError(f"the table does not hold what its loads added: expected rows = {after}, table_rows = {held}")
    return done


def _file_load(name: str) -> str:
    """The load id of a file that is its own load."""
    return f"file-{_digest([name])}"


def append_backlog(spark: SparkSession, paths: Iterable[str], table: str) -> int:
    """Append each file as its own load, known by its name; return how many were not in the table yet.

    Two files of one name in a backlog are an error, since the second would never be loaded.
    """
    create_table(spark, table)
    known = set(load_ids(spark, table))
    loads = {_file_load(name): [path] for name, path in _by_name(paths).items() if _file_load(name) not in known}
    return sum(1 for _ in load_each(spark, loads, table))


def withdraw_incomplete(spark: SparkSession, source: str | list[str], table: str) -> dict[str, int]:
    """Take back the loads of all files under ``source`` that lack a column of the table, all or none.

    For files that :func:`append_backlog` loaded. Returns each withdrawn file's
    name and number of rows. Corrected files can then be appended under the
    same names.
    """
    names = {_file_load(row["file_name"]): row["file_name"] for row in incomplete_files(spark, source).toLocalIterator()}
    return {names[load_id]: rows for load_id, rows in withdraw(spark, table, names).items()}


def withdraw_days(spark: SparkSession, table: str, first: str, last: str) -> dict[str, int]:
    """Take back what :func:`append_days` loaded for the days ``first`` to ``last``, all or none.

    Days are written as they were for the appends, such as 2025-03-01, and
    compared as text. Returns the rows withdrawn for each day that had a load;
    the days can be appended again.
    """
    days = {load_id: load_id.removeprefix("day-").rpartition("-")[0] for load_id in load_ids(spark, table) if load_id.startswith("day-")}
    found: dict[str, int] = {}
    for load_id, rows in withdraw(spark, table, [i for i, day in days.items() if first <= day <= last]).items():
        found[days[load_id]] = found.get(days[load_id], 0) + rows
    return found


def rejected_integers(spark: SparkSession, source: str | list[str]) -> DataFrame:
    """(``file_name``, ``column_name``, ``value``, ``records``): integer fields whose text is not a whole number.

    A load turns these into NULL; the log keeps the exact text, and how many
    records of the file hold it.
    """
    fields = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in INTEGER_COLUMNS])
    texts = read_records(spark, source).select("file_path", F.explode(fields).alias("field")).select("file_path", "field.*")
    junk = texts.where((F.col("value") != "") & (whole_number_text(F.col("value")) == ""))
    name = F.url_decode(F.regexp_replace(F.regexp_extract("file_path", "[^/]*$", 0), r"\+", "%2B"))
    return junk.groupBy(name.alias("file_name"), "column_name", "value").agg(F.count(F.lit(1)).alias("records"))
