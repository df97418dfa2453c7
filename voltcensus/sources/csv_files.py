"""Reading delivered CSV files.

Both passes read files as text in splits, so a single large file is shared by
many tasks whatever its records hold:

1. :func:`scan_splits` finds out, for every split and for both possible states
   at its start (inside a quoted field or not), how it ends and what it counts.
   Chained per file these few rows give each split's true starting state, and
   :func:`file_statistics` sums them to one row per file.

2. :func:`read_records` and :func:`read_positional` join lines into records
   inside each split, put the few records that cross a split's edge together
   from their parts, and parse each record with ``from_csv``.

CSV dialect: comma separator, double quotes, doubled quotes inside quoted
fields, quoted fields may span lines. A quote opens a field only at the field's
start; elsewhere it is text. Blank lines are not records; a CR before LF and a
leading byte-order mark are not data. Bytes that are not valid UTF-8 read as the
replacement character and change nothing around them.

Both passes run in one session of their own, which has the caller's settings but
keeps them, so files are cut alike even if settings change or executors come and
go in between.
"""

from __future__ import annotations

import csv
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltcensus.schema import COLUMNS, FIELDS
from voltcensus.session import shared_root
from voltcensus.sources.fs import FileSystem

# The batch functions below run on executors; ship them by value so they need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UTF8_BOM_BYTES = 3

# Split tables of at most this many narrow rows are sent to every executor.
BROADCAST_SPLITS = 100_000

# A record is put together in one task. More text than this of a file in splits without
# the start or end of any record means a quote that never closes.
LONGEST_FIELD_BYTES = 512 * 1024 * 1024

_COUNTS = ["lines", "bytes", "cr_lines", "ends_0", "ends_1", "continued_0", "continued_1", "blank_0", "blank_1"]
_SPLIT_SCHEMA = (
    "file_path string, file_size bigint, block_start bigint, block_length bigint, first_line string, "
    + ", ".join(f"{name} bigint" for name in _COUNTS)
)


def _line_ends(sep: str) -> tuple[str, str]:
    """Patterns of lines that end inside a quoted field: begun outside one, and inside one."""
    s = re.escape(sep)
    rest = rf'(?:[^"{s}][^{s}]*)?'
    field = rf'(?:[^"{s}][^{s}]*|"(?:[^"]|"")*"{rest})?'
    opened = r'"(?:[^"]|"")*$'
    return rf"^(?:{field}{s})*{opened}", rf'^(?:[^"]|"")*(?:$|"{rest}{s}(?:{field}{s})*{opened})'


def _quote_states(values: pa.Array, patterns: tuple[str, str], start: int) -> np.ndarray:
    """Whether each line begins inside a quoted field (1) or not, and the state after the last.

    A line either keeps the state, flips it or sets it whatever it was; the
    state is the last one set, flipped as often as lines since then ask.
    """
    ends = np.zeros((2, len(values)), dtype=np.int64)
    ends[1] = 1
    quoted = np.flatnonzero(pc.match_substring(values, '"').to_numpy(zero_copy_only=False))
    if len(quoted):
        some = values.take(pa.array(quoted))
        for state in (0, 1):
            ends[state, quoted] = pc.match_substring_regex(some, patterns[state]).to_numpy(zero_copy_only=False)
    sets = ends[0] == ends[1]
    flips = np.concatenate([[0], np.cumsum(ends[0] > ends[1])])
    last = np.maximum.accumulate(np.concatenate([[0], np.where(sets, np.arange(1, len(values) + 1), 0)]))
    value = np.concatenate([[start], ends[0]])[last]
    return (value + flips - flips[last]) % 2


def _segments(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Runs of rows of one split, with the split's path and start."""
    paths, starts = batch.column("file_path"), batch.column("block_start").to_numpy()
    codes = paths.dictionary_encode().indices.to_numpy()
    cuts = np.flatnonzero((codes[1:] != codes[:-1]) | (starts[1:] != starts[:-1])) + 1
    for a, b in zip([0, *cuts], [*cuts, len(batch)], strict=True):
        yield (paths[a].as_py(), int(starts[a])), batch.slice(a, b - a)


def _summarize_splits(sep: str):
    patterns = _line_ends(sep)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, row = None, {}

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([row], schema=_arrow_split_schema())

        for batch in batches:
            for split, lines in _segments(batch) if len(batch) else ():
                values = lines.column("value")
                if split != current:
                    if current is not None:
                        yield done()
                    current = split
                    first = values[0].as_py() if split[1] == 0 else None
                    row = dict.fromkeys(_COUNTS, 0) | {"file_path": split[0], "block_start": split[1], "ends_1": 1}
                    row |= {name: lines.column(name)[0].as_py() for name in ("file_size", "block_length")}
                    row["first_line"] = first
                blank = pc.is_in(values, pa.array(["", "\r"])).to_numpy(zero_copy_only=False)
                row["lines"] += len(values)
                row["bytes"] += pc.sum(lines.column("size")).as_py() + len(values)
                row["cr_lines"] += pc.sum(pc.ends_with(values, "\r")).as_py()
                for state in ("0", "1"):
                    inside = _quote_states(values, patterns, row[f"ends_{state}"])
                    row[f"ends_{state}"] = int(inside[-1])
                    row[f"continued_{state}"] += int(inside[:-1].sum())
                    row[f"blank_{state}"] += int((blank & (inside[:-1] == 0)).sum())
        if current is not None:
            yield done()

    return summarize


def _arrow_split_schema() -> pa.Schema:
    kinds = {"string": pa.string(), "bigint": pa.int64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in _SPLIT_SCHEMA.split(", "))])


def literal_path(path: str) -> str:
    """``path`` with pattern characters escaped, so that Spark's readers take it as it is."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def require_paths(spark: SparkSession, path: str | list[str]) -> list[str]:
    """The source paths for a reader; raise FileNotFoundError for one that is absent.

    A path that exists is read literally, whatever characters it holds; any
    other is a pattern.
    """
    paths = []
    for p in [path] if isinstance(path, str) else path:
        if FileSystem(spark, p).exists(p):
            paths.append(literal_path(p))
        elif any(ch in p for ch in "*?[{"):
            paths.append(p)
        else:
            raise FileNotFoundError(f"no such source: {p}")
    return paths


def _steady_session(spark: SparkSession) -> SparkSession:
    """A session with the settings that ``spark`` has now, and with a fixed number of cores to cut files for."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    cores = spark.conf.get("spark.sql.files.minPartitionNum", None) or spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.files.minPartitionNum", str(cores))
    return session


def _text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(require_paths(spark, path)).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_block_length").alias("block_length"),
        F.make_valid_utf8("value").alias("value"),
        F.octet_length("value").alias("size"),
    )


def line_counts(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``file_path`` and ``lines`` of every file under ``path`` that has any."""
    text = spark.read.option("lineSep", "\n").text(require_paths(spark, path))
    return text.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(F.count(F.lit(1)).alias("lines"))


def scan_splits(spark: SparkSession, path: str | list[str], sep: str = ",") -> DataFrame:
    """One row per split of the files under ``path``, written to the shared folder.

    ``inside`` says whether the split starts inside a quoted field and
    ``ends_inside`` whether it ends in one. Only these rows are shuffled.
    """
    shared_root(spark)
    splits = _text(_steady_session(spark), path).mapInArrow(_summarize_splits(sep), _SPLIT_SCHEMA)
    order = Window.partitionBy("file_path").orderBy("block_start")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    sets, flips = F.col("ends_0") == F.col("ends_1"), (F.col("ends_0") > F.col("ends_1")).cast("bigint")
    count = lambda column: F.coalesce(column, F.lit(0))
    chained = (
        splits.withColumn("_flips", F.sum(flips).over(order))
        .withColumn("_value", count(F.last(F.when(sets, F.col("ends_0")), ignorenulls=True).over(earlier)))
        .withColumn("_since", count(F.last(F.when(sets, F.col("_flips")), ignorenulls=True).over(earlier)))
        .withColumn("inside", (F.col("_value") + F.col("_flips") - flips - F.col("_since")) % 2 == 1)
    )
    true = lambda name: F.when(F.col("inside"), F.col(f"{name}_1")).otherwise(F.col(f"{name}_0"))
    return chained.select(
        "file_path", "file_size", "block_start", "block_length", "first_line", "lines", "bytes", "cr_lines", "inside",
        (true("ends") == 1).alias("ends_inside"), true("continued").alias("continued"), true("blank").alias("blank"),
    ).checkpoint()


def file_statistics(splits: DataFrame) -> DataFrame:
    """One row per file with its line and record statistics.

    Columns: file_path, file_name, lines (physical LF-terminated lines),
    blank_lines (empty or CR-only lines outside quotes), continuation_lines
    (lines that begin inside a quoted field), records (CSV records after the
    header), crlf (every line ends CR LF), bom (starts with a UTF-8 byte-order
    mark) and header (the first line, without BOM and CR).

    Law: ``lines - 1 = records + blank_lines + continuation_lines`` for every
    file with a header line.
    """
    sums = [F.sum(c).alias(c) for c in ("lines", "bytes", "cr_lines", "continued", "blank")]
    files = splits.groupBy("file_path").agg(
        F.max("file_size").alias("file_size"), F.max("first_line").alias("first_line"), *sums
    )
    blank_lines = F.col("blank") - F.col("first_line").isin("", "\r").cast("bigint")
    return files.select(
        "file_path",
        # Paths are URI-encoded ('%20'), which leaves '+' literal.
        F.url_decode(F.regexp_replace(F.regexp_extract("file_path", "[^/]*$", 0), r"\+", "%2B")).alias("file_name"),
        F.col("lines"),
        blank_lines.alias("blank_lines"),
        F.col("continued").alias("continuation_lines"),
        (F.col("lines") - 1 - blank_lines - F.col("continued")).alias("records"),
        ((F.col("cr_lines") == F.col("lines")) & (F.col("lines") > 0)).alias("crlf"),
        (F.col("file_size") - F.col("bytes")).isin(UTF8_BOM_BYTES, UTF8_BOM_BYTES - 1).alias("bom"),
        F.regexp_replace(F.col("first_line"), r"\r\z", "").alias("header"),
    )


def scan_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The statistics of :func:`file_statistics` for the files under ``path``."""
    return file_statistics(scan_splits(spark, path))


def header_fields(header: str) -> list[str]:
    """Split one header line into field names with the CSV dialect."""
    rows = list(csv.reader([header]))
    return rows[0] if rows else []


def incomplete_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``file_name`` and ``missing``, the source headers that the file lacks, for every file that lacks any."""

    @F.udf("array<string>")
    def missing(header):
        present = set(header_fields(header))
        return [name for name, _, _ in FIELDS if name not in present]

    # One row per file, so a plain Python function is enough here.
    files = scan_lines(spark, path).select("file_name", missing("header").alias("missing"))
    return files.where(F.size("missing") > 0)


WHOLE, BEGUN, CONTINUED, ENDED = range(4)
_RECORD_SCHEMA = "file_path string, block_start bigint, places array<int>, part int, record string"


def _join_lines(sep: str, skip_header: bool):
    """Records of each split: whole ones, and the parts of those that cross its edges."""
    patterns = _line_ends(sep)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, open_lines, own = None, 0, [], None

        def rows(texts: pa.Array, part: int) -> pa.RecordBatch:
            n = len(texts)
            columns = [own[0], own[1], own[2]]
            columns = [pa.array([c] * n, kind) for c, kind in zip(columns, [pa.string(), pa.int64(), pa.list_(pa.int32())])]
            return pa.RecordBatch.from_arrays(
                [*columns, pa.array([part] * n, pa.int32()), texts],
                names=["file_path", "block_start", "places", "part", "record"],
            )

        def rest() -> Iterator[pa.RecordBatch]:
            if open_lines:
                yield rows(pa.array(["\n".join(open_lines)]), CONTINUED if crossing else BEGUN)

        crossing = False
        for batch in batches:
            for split, lines in _segments(batch) if len(batch) else ():
                values = lines.column("value")
                if split != current:
                    yield from rest()
                    current, state, open_lines = split, int(lines.column("inside")[0].as_py()), []
                    own = (*split, lines.column("places")[0].as_py())
                    crossing = state == 1
                    if skip_header and split[1] == 0:
                        state = int(_quote_states(values.slice(0, 1), patterns, 0)[-1])
                        values = values.slice(1)
                values = pc.replace_substring_regex(values, r"\r$", "")
                inside = _quote_states(values, patterns, state)
                state = int(inside[-1])
                single = (inside[:-1] == 0) & (inside[1:] == 0)
                filled = pc.not_equal(values, "").to_numpy(zero_copy_only=False)
                yield rows(values.filter(pa.array(single & filled)), WHOLE)
                for i in np.flatnonzero(~single):
                    open_lines.append(values[i].as_py())
                    if inside[i + 1] == 0:
                        yield rows(pa.array(["\n".join(open_lines)]), ENDED if crossing else WHOLE)
                        open_lines, crossing = [], False
        yield from rest()

    return join


def _require_closed_quotes(edges: DataFrame) -> None:
    """Raise for a file of which too much lies in splits that neither begin nor end a record."""
    swallowed = edges.where("inside and ends_inside and continued = lines").groupBy("file_path").agg(F.sum("bytes").alias("bytes"))
    found = swallowed.where(F.col("bytes") > LONGEST_FIELD_BYTES).first()
    if found:
        raise ValueError(f"{found['file_path']}: {found['bytes']} bytes lie inside quotes; one may never close")


def _records(path: str | list[str], splits: DataFrame, sep: str, header: bool) -> DataFrame:
    """``file_path``, ``places`` and the text of every record; ``splits`` has ``places`` of each file."""
    keys = ["file_path", "block_start", "block_length"]
    wanted = splits.select(*keys, "inside", "places")
    text = _text(splits.sparkSession, path).drop("file_size", "size")
    edges = splits.where("inside or ends_inside").checkpoint()
    crossed = not edges.isEmpty()
    if crossed:
        _require_closed_quotes(edges)

    # States are known for the splits of the scan; a file that has changed since then must not lose lines.
    known = F.coalesce("inside", F.raise_error(F.lit("files are split otherwise than when they were scanned")).cast("boolean"))

    def joined(some: DataFrame, how: str) -> DataFrame:
        if some.limit(BROADCAST_SPLITS + 1).count() <= BROADCAST_SPLITS:
            rows = text.join(F.broadcast(some), keys, how)
        else:  # a shuffle mixes lines, so they are numbered and put in order again
            rows = text.withColumn("_line", F.monotonically_increasing_id()).join(some, keys, how)
            rows = rows.repartition(*keys).sortWithinPartitions(*keys, "_line")
        rows = rows.select("file_path", "block_start", known.alias("inside"), "places", "value")
        return rows.mapInArrow(_join_lines(sep, header), _RECORD_SCHEMA)

    whole = joined(wanted, "left").where(F.col("part") == WHOLE).select("file_path", "places", "record")
    if not crossed:
        return whole
    # A record that crosses edges begins in one split and ends in a later one.
    begins = F.sum((F.col("part") == BEGUN).cast("int")).over(
        Window.partitionBy("file_path").orderBy("block_start", F.col("part") == BEGUN)
    )
    crossing = (
        joined(edges.select(wanted.columns), "inner").where(F.col("part") != WHOLE)
        .withColumn("_nth", begins)
        .groupBy("file_path", "places", "_nth")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block_start", "record"))),
                                      lambda part: part["record"]), "\n").alias("record"))
    )
    return whole.unionByName(crossing.select("file_path", "places", "record"))


def _parsed(records: DataFrame, width: int, sep: str) -> DataFrame:
    """``file_path`` and the 17 columns as text, each from its place among the record's fields."""
    schema = ", ".join(f"_c{i} string" for i in range(max(width, 1)))
    options = {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE", "maxCharsPerColumn": "-1"}
    options["inputBufferSize"] = "4096"  # allocated for every record, and a million characters unless set
    # As a table function the parser runs once for each record; a filter on parsed columns would repeat an expression.
    fields = records.select("file_path", "places", F.inline(F.array(F.from_csv("record", F.lit(schema), options))))
    listed: Column = F.array(*[F.col(f"_c{i}") for i in range(max(width, 1))])
    rows = fields.select("file_path", "places", listed.alias("_values"))
    return rows.select("file_path", *[F.get("_values", F.get("places", F.lit(i))).alias(c) for i, c in enumerate(COLUMNS)])


def read_records(spark: SparkSession, path: str | list[str], *, splits: DataFrame | None = None) -> DataFrame:
    """Every CSV record under ``path``, bound by its own file's header.

    Returns ``file_path`` plus the 17 table columns as raw text (NULL where
    the file has no such header or the row is short). ``splits`` may pass the
    result of :func:`scan_splits` for the same path to avoid a second scan.
    """
    if splits is None:
        splits = scan_splits(spark, path)

    @F.udf("array<int>")
    def places(header):
        position = {name: i for i, name in enumerate(header_fields(header))}  # the last duplicate wins
        return [position.get(name) for name, _, _ in FIELDS]

    # One row per file, so a plain Python function is enough here.
    files = file_statistics(splits).select("file_path", places("header").alias("places")).checkpoint()
    width = files.agg(F.max(F.array_max("places"))).first()[0]
    if width is None:
        return _empty_records(spark)
    return _parsed(_records(path, splits.join(files, "file_path"), ",", True), width + 1, ",")


def read_positional(
    spark: SparkSession, path: str | list[str], *, sep: str = ",", header: bool = True, splits: DataFrame | None = None
) -> DataFrame:
    """Records bound to the 17 table columns by position, whatever the header says.

    Short rows pad with NULL and extra fields are dropped. Returns
    ``file_path`` and the 17 columns as raw text.
    """
    if splits is None:
        splits = scan_splits(spark, path, sep)
    places = F.array(*[F.lit(i) for i in range(len(COLUMNS))])
    return _parsed(_records(path, splits.withColumn("places", places), sep, header), len(COLUMNS), sep)


def _empty_records(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ", ".join(f"`{name}` string" for name in ["file_path", *COLUMNS]))
