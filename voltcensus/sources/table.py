"""The typed registration table as a directory of Parquet segments.

Layout of a table location ``T`` (an empty generation is an empty table)::

    T/gen-<n>/seg-<stamp>-<id>/part-*.parquet   committed rows, one directory per load
    T/gen-<n>/_kept-gen-<m>-seg-<stamp>-<id>/   empty; that load of generation m belongs to n as well
    T/_staging-<id>/                            a load being written (hidden)

Spark's file readers skip names that start with ``_`` or ``.``, so staging and
replaced data are never read. Every load is one Spark write job into its own
hidden staging directory; a failed job leaves nothing visible (the staging
directory is removed), and a successful one is published by a single
directory rename. Readers therefore see all of a load or none of it.

Readers use the generation with the highest number. Appends add segments to it;
a replace writes the next generation beside it and publishes that with one
rename, so a reader sees the old rows or the new ones, never both. Earlier
generations stay for readers that have begun; delete them when none is left.
:func:`withdraw` takes loads back by publishing a generation that names those
that stay, so no row is copied; keep the generations that it names.
The table assumes one writer at a time.

``append(..., load_id=...)`` makes an append idempotent: the segment is named
after the id, and a second append with the same id is skipped. Streaming
ingest uses the micro-batch id for this, which gives exactly-once loads
across restarts.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcensus.schema import COLUMN_TYPES, COLUMNS, SOURCE_FILE_COLUMN, TABLE_DDL, TABLE_SCHEMA
from voltcensus.sources.fs import FileSystem
from voltcensus.sources.generations import current_generation, generation, publish

SEGMENT_PREFIX = "seg-"
LOAD_PREFIX = f"{SEGMENT_PREFIX}load-"
KEPT_PREFIX = "_kept-"
_LOAD_FOLDER = "load"
_LOAD_ID = re.compile(r"^[A-Za-z0-9_.-]+$")


def _new_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:12]}"


def to_table_columns(df: DataFrame, *more: Column) -> DataFrame:
    """Bind ``df`` to the table's columns by name, cast them, and add the lineage column and any ``more``.

    The source-file column is kept when ``df`` has one and NULL otherwise.
    """
    missing = [c for c in COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"missing table columns: {missing}")
    source = F.col(SOURCE_FILE_COLUMN) if SOURCE_FILE_COLUMN in df.columns else F.lit(None)
    return df.select(
        *[F.col(f"`{c}`").cast(COLUMN_TYPES[c]).alias(c) for c in COLUMNS],
        source.cast("string").alias(SOURCE_FILE_COLUMN),
        *more,
    )


def _segment_places(spark: SparkSession, location: str) -> dict[str, str]:
    """Each committed segment's name and its place below ``location``, oldest first."""
    current = current_generation(spark, location)
    places = {}
    for name in FileSystem(spark, location).list_names(current) if current else []:
        if name.startswith(SEGMENT_PREFIX):
            places[name] = f"{current.rpartition('/')[2]}/{name}"
        elif name.startswith(KEPT_PREFIX):
            number, _, kept = name.removeprefix(KEPT_PREFIX).partition(f"-{SEGMENT_PREFIX}")
            places[SEGMENT_PREFIX + kept] = f"{number}/{SEGMENT_PREFIX}{kept}"
    return dict(sorted(places.items()))


def segments_pattern(spark: SparkSession, location: str) -> str:
    """A path pattern for the table's segments, those that later appends add included."""
    current = current_generation(spark, location).rpartition("/")[2]
    kept = [place for place in _segment_places(spark, location).values() if not place.startswith(f"{current}/")]
    own = f"{current}/{SEGMENT_PREFIX}*"
    return f"{location.rstrip('/')}/" + (f"{{{','.join([own, *kept])}}}" if kept else own)


def _data_path(spark: SparkSession, location: str) -> str:
    """What to read for the table's rows: its generation's folder, or a pattern if that keeps earlier segments."""
    current, pattern = current_generation(spark, location), segments_pattern(spark, location)
    return pattern if pattern.endswith("}") else current


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Every committed row of the table, with the declared schema.

    A location without generations is read as plain Parquet files.
    """
    path = _data_path(spark, location) if current_generation(spark, location) else location
    return spark.read.schema(TABLE_SCHEMA).option("recursiveFileLookup", "true").parquet(path)


def segments(spark: SparkSession, location: str) -> list[str]:
    """Names of the committed segments, oldest first."""
    return list(_segment_places(spark, location))


def _write_staged(spark: SparkSession, location: str, rows: DataFrame, segment: str) -> str:
    """Write ``rows`` as ``segment`` in a hidden directory and return that directory."""
    fs = FileSystem(spark, location)
    staging = f"{location.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    try:
        to_table_columns(rows).write.option("compression", "snappy").parquet(f"{staging}/{segment}")
    except BaseException:
        if fs.exists(staging):
            fs.delete_own(staging)
        raise
    return staging


def create_table(spark: SparkSession, location: str) -> bool:
    """Create an empty table at ``location`` unless one is there already.

    Returns True when a table was created. Creating is a directory, not a
    Spark job: :func:`read_table` applies the declared schema, so an empty
    generation reads as zero rows with the table's columns. An existing table
    is left exactly as it is, rows included, so creating twice changes nothing.
    """
    fs = FileSystem(spark, location)
    if current_generation(spark, location):
        return False
    if fs.list_names(location):
        raise FileExistsError(f"{location} holds something other than a registration table")
    fs.mkdirs(generation(location, 0))
    return True


def append(spark: SparkSession, location: str, rows: DataFrame, *, load_id: str | None = None) -> str | None:
    """Add ``rows`` to the table as one all-or-nothing step; return the new segment.

    Any failure of the write job re-raises and leaves the table unchanged.
    With ``load_id`` the append is idempotent; it returns None when a segment
    for that id is already committed.
    """
    create_table(spark, location)
    segment = _segment_name(load_id)
    if load_id is not None and committed_segment(spark, location, load_id):
        return None
    staging = _write_staged(spark, location, rows, segment)
    fs, target = FileSystem(spark, location), f"{current_generation(spark, location)}/{segment}"
    fs.rename(f"{staging}/{segment}", target)
    fs.delete_own(staging)
    return target


def stage_loads(spark: SparkSession, location: str, rows: DataFrame, load: str) -> str:
    """Write the rows of many loads in one job, hidden from readers; return the folder for :func:`publish_loads`.

    The column ``load`` holds each row's load id.
    """
    staging = f"{location.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    try:
        to_table_columns(rows, F.col(load).alias(_LOAD_FOLDER)).write.option("compression", "snappy").partitionBy(_LOAD_FOLDER).parquet(staging)
    except BaseException:
        discard_staged(spark, location, staging)
        raise
    return staging


def publish_loads(spark: SparkSession, location: str, staging: str, ids: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Make the loads of :func:`stage_loads` visible one by one, but for those that the table has; yield each id and segment.

    The table's segments are listed once for each generation, not for each load.
    """
    files, root, listed, places = FileSystem(spark, location), location.rstrip("/"), None, {}
    for load_id in ids:
        current, segment = current_generation(spark, location), _segment_name(load_id)
        if current != listed:
            listed, places = current, _segment_places(spark, location)
        if segment not in places:
            staged = f"{staging}/{_LOAD_FOLDER}={load_id}"
            files.mkdirs(staged)  # a load without rows has no folder yet
            files.rename(staged, f"{current}/{segment}")
            places[segment] = f"{current.rpartition('/')[2]}/{segment}"
        yield load_id, f"{root}/{places[segment]}"


def staged_rows(spark: SparkSession, location: str, staging: str, ids: Iterable[str]) -> DataFrame:
    """``load``, ``file_path`` and ``table_rows``: what each load adds with :func:`publish_loads`, or has in the table already."""
    places = _segment_places(spark, location)
    committed = {load_id: places[_segment_name(load_id)] for load_id in ids if _segment_name(load_id) in places}
    rows = _rows_by_load(spark, [staging]).where(~F.col("load").isin(list(committed)))
    return rows.union(_rows_by_load(spark, [f"{location.rstrip('/')}/{place}" for place in committed.values()])) if committed else rows


def discard_staged(spark: SparkSession, location: str, staging: str) -> None:
    """Remove what is left of a folder that :func:`stage_loads` made in this run."""
    files = FileSystem(spark, location)
    if files.exists(staging):
        files.delete_own(staging)


def replace(spark: SparkSession, location: str, rows: DataFrame, *, load_id: str | None = None) -> str | None:
    """Make ``rows`` the table's only rows and return their segment.

    On failure the old rows stay. With ``load_id``, a replace that is already
    the table's present state is skipped and returns None.
    """
    create_table(spark, location)
    segment = _segment_name(load_id)
    if load_id is not None and committed_segment(spark, location, load_id):
        return None
    write_segment = lambda folder: to_table_columns(rows).write.option("compression", "snappy").parquet(f"{folder}/{segment}")
    return f"{publish(spark, location, write_segment, keep_earlier=True)}/{segment}"


def _segment_name(load_id: str | None) -> str:
    if load_id is None:
        return f"{SEGMENT_PREFIX}{_new_id()}"
    if not _LOAD_ID.match(load_id):
        raise ValueError(f"load_id may hold only letters, digits, '_', '.', '-': {load_id!r}")
    return f"{LOAD_PREFIX}{load_id}"


def committed_segment(spark: SparkSession, location: str, load_id: str) -> str | None:
    """The segment that holds the rows of ``load_id``, or None if they are not in the table."""
    place = _segment_places(spark, location).get(_segment_name(load_id))
    return place and f"{location.rstrip('/')}/{place}"


def load_ids(spark: SparkSession, location: str) -> list[str]:
    """The ids of the loads in the table that were given one."""
    return [n.removeprefix(LOAD_PREFIX) for n in segments(spark, location) if n.startswith(LOAD_PREFIX)]


def withdraw(spark: SparkSession, location: str, ids: Iterable[str]) -> dict[str, int]:
    """Take the loads ``ids`` back out of the table, all or none; return the rows that each had.

    Rows go with their load, not by their content, so equal rows of other loads
    stay. The other loads keep their ids, and a withdrawn one can be loaded
    again. Ids that the table does not hold are left out, so a second call
    changes nothing. No row is rewritten: the cost is a few metadata calls for
    each load that stays, and a count of the rows that go.
    """
    places, root = _segment_places(spark, location), location.rstrip("/")
    gone = {load_id: places.pop(_segment_name(load_id)) for load_id in set(ids) if _segment_name(load_id) in places}
    if not gone:
        return {}
    name = F.regexp_extract("_metadata.file_path", f".*/{LOAD_PREFIX}([^/]+)/", 1)
    rows = spark.read.schema(TABLE_SCHEMA).parquet(*[f"{root}/{place}" for place in gone.values()])
    counts = dict(rows.groupBy(name).count().collect())
    files = FileSystem(spark, location)

    def keep_others(folder: str) -> None:
        files.mkdirs(folder)
        for place in places.values():
            files.mkdirs(f"{folder}/{KEPT_PREFIX}{place.replace('/', '-')}")

    publish(spark, location, keep_others, keep_earlier=True)
    return {load_id: counts.get(load_id, 0) for load_id in sorted(gone)}


def write(
    spark: SparkSession, location: str, rows: DataFrame, mode: str = "append", *, load_id: str | None = None
) -> str | None:
    """Append or replace, by ``mode``; return the segment written."""
    if mode not in ("append", "replace"):
        raise ValueError(f"mode must be 'append' or 'replace', got {mode!r}")
    return (append if mode == "append" else replace)(spark, location, rows, load_id=load_id)


def rows_per_source_file(spark: SparkSession, segment: str) -> DataFrame:
    """Rows per source file in one committed segment: ``file_path, table_rows``.

    Reads only the lineage column.
    """
    return (
        spark.read.schema(f"{SOURCE_FILE_COLUMN} string").parquet(segment)
        .groupBy(F.col(SOURCE_FILE_COLUMN).alias("file_path"))
        .agg(F.count(F.lit(1)).alias("table_rows"))
    )


def _rows_by_load(spark: SparkSession, folders: list[str]) -> DataFrame:
    """``load``, ``file_path`` and ``table_rows`` for the loads in ``folders``, committed or staged.

    Reads only the lineage column.
    """
    load = F.regexp_extract("_metadata.file_path", f".*/(?:{LOAD_PREFIX}|{_LOAD_FOLDER}=)([^/]+)/", 1)
    rows = spark.read.schema(f"{SOURCE_FILE_COLUMN} string").option("recursiveFileLookup", "true").parquet(*folders)
    return rows.groupBy(load.alias("load"), F.col(SOURCE_FILE_COLUMN).alias("file_path")).agg(F.count(F.lit(1)).alias("table_rows"))


def rows_of_loads(spark: SparkSession, location: str, ids: Iterable[str]) -> dict[str, dict[str, int]]:
    """File name to rows for each of ``ids``, with the loads named after it with a hyphen, such as ``<load_id>-2``.

    Files that gave no rows are absent. All loads are counted in one job.
    """
    found: dict[str, dict[str, int]] = {load_id: {} for load_id in ids}
    owners, folders = {}, []
    for name, place in _segment_places(spark, location).items():
        load = name.removeprefix(LOAD_PREFIX)
        ends = [*(m.start() for m in re.finditer("-", load)), len(load)]
        own = [load[:end] for end in ends if load[:end] in found] if name.startswith(LOAD_PREFIX) else []
        if own:
            owners[load] = own
            folders.append(f"{location.rstrip('/')}/{place}")
    for row in _rows_by_load(spark, folders).collect() if folders else []:
        file = unquote((row["file_path"] or "").rpartition("/")[2])
        for load_id in owners[row["load"]]:
            found[load_id][file] = found[load_id].get(file, 0) + row["table_rows"]
    return found


def register_table(spark: SparkSession, name: str, location: str) -> None:
    """Expose the table's present generation to SQL under ``name``; call it again after a replace or a withdrawal."""
    create_table(spark, location)
    path = FileSystem(spark, location).qualify(_data_path(spark, location))
    quoted = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({TABLE_DDL}) USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{quoted}'"
    )
