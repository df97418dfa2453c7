"""The typed table: create, append, replace, idempotent loads and failed loads."""

from __future__ import annotations

import os

import pytest

from fixtures import SAMPLE_TYPED, typed_row
from voltcensus.schema import TABLE_SCHEMA
from voltcensus.sources.table import append, create_table, read_table, replace, segments


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def _location(tmp_path, name="table"):
    return str(tmp_path / name)


def test_create_is_idempotent_and_keeps_rows(spark, tmp_path):
    location = _location(tmp_path)
    assert create_table(spark, location)
    empty = read_table(spark, location)
    assert empty.schema == TABLE_SCHEMA and empty.count() == 0
    append(spark, location, spark.createDataFrame(SAMPLE_TYPED, TABLE_SCHEMA))
    assert not create_table(spark, location)
    assert not create_table(spark, location)
    assert _bag(read_table(spark, location)) == sorted(SAMPLE_TYPED)


def test_append_binds_by_name_and_keeps_repeats(spark, tmp_path):
    location = _location(tmp_path)
    create_table(spark, location)
    rows = spark.createDataFrame(SAMPLE_TYPED, TABLE_SCHEMA)
    shuffled = rows.select(*reversed(rows.columns))
    append(spark, location, shuffled)
    append(spark, location, rows)
    assert _bag(read_table(spark, location)) == sorted(SAMPLE_TYPED * 2)


def test_load_id_makes_append_idempotent(spark, tmp_path):
    location = _location(tmp_path)
    rows = spark.createDataFrame(SAMPLE_TYPED, TABLE_SCHEMA)
    assert append(spark, location, rows, load_id="batch-1")
    assert not append(spark, location, rows, load_id="batch-1")
    assert read_table(spark, location).count() == 5
    with pytest.raises(ValueError):
        append(spark, location, rows, load_id="../escape")


def _failing_rows(spark):
    from voltcensus.functions.conform import conform

    # Made-up raw rows whose last Electric Range is out of range for an int.
    text = [tuple("" if v is None else str(v) for v in row) for row in SAMPLE_TYPED]
    text.append(tuple("2147483648" if c == "Electric_Range" else "x" for c in TABLE_SCHEMA.fieldNames()))
    raw = spark.createDataFrame(text, ", ".join(f"{c} string" for c in TABLE_SCHEMA.fieldNames()))
    return conform(raw.repartition(4))


def test_failed_append_keeps_nothing(spark, tmp_path):
    location = _location(tmp_path)
    append(spark, location, spark.createDataFrame(SAMPLE_TYPED, TABLE_SCHEMA))
    before = _bag(read_table(spark, location))
    with pytest.raises(Exception, match="OUT_OF_RANGE"):
        append(spark, location, _failing_rows(spark))
    assert _bag(read_table(spark, location)) == before
    assert not [n for n in os.listdir(location) if n.startswith("_staging")]


def test_failed_replace_keeps_previous_rows(spark, tmp_path):
    location = _location(tmp_path)
    append(spark, location, spark.createDataFrame(SAMPLE_TYPED, TABLE_SCHEMA))
    with pytest.raises(Exception, match="OUT_OF_RANGE"):
        replace(spark, location, _failing_rows(spark))
    assert _bag(read_table(spark, location)) == sorted(SAMPLE_TYPED)


def test_replace_leaves_only_new_rows(spark, tmp_path):
    location = _location(tmp_path)
    append(spark, location, spark.createDataFrame(SAMPLE_TYPED, TABLE_SCHEMA))
    append(spark, location, spark.createDataFrame(SAMPLE_TYPED, TABLE_SCHEMA))
    new = [typed_row(VIN="NEW", Model_Year=2030)]
    replace(spark, location, spark.createDataFrame(new, TABLE_SCHEMA))
    replace(spark, location, spark.createDataFrame(new, TABLE_SCHEMA))
    assert _bag(read_table(spark, location)) == new
    assert len(segments(spark, location)) == 1


def test_staged_rows_are_invisible(spark, tmp_path):
    from voltcensus.sources.table import _write_staged

    location = _location(tmp_path)
    append(spark, location, spark.createDataFrame(SAMPLE_TYPED, TABLE_SCHEMA))
    _write_staged(spark, location, spark.createDataFrame(SAMPLE_TYPED, TABLE_SCHEMA), "seg-stopped")
    assert read_table(spark, location).count() == 5


def test_registered_table_answers_sql(spark, tmp_path):
    from voltcensus.sources.table import register_table

    location = _location(tmp_path, "it's a table")
    register_table(spark, "registrations_under_test", location)
    assert spark.sql("SELECT COUNT(*) FROM registrations_under_test").first()[0] == 0
    append(spark, location, spark.createDataFrame(SAMPLE_TYPED, TABLE_SCHEMA))
    spark.sql("REFRESH TABLE registrations_under_test")
    got = spark.sql("SELECT City, COUNT(*) FROM registrations_under_test GROUP BY City").collect()
    assert sorted(tuple(r) for r in got) == [("Peatmoor", 3), ("Saltreach", 2)]
    spark.sql("DROP TABLE registrations_under_test")


def test_replace_is_published_by_one_rename(spark, tmp_path, monkeypatch):
    from voltcensus.sources.fs import FileSystem

    location = _location(tmp_path)
    append(spark, location, spark.createDataFrame(SAMPLE_TYPED, TABLE_SCHEMA))
    seen = []
    rename = FileSystem.rename

    def watched(self, source, target):
        seen.append(read_table(spark, location).count())
        rename(self, source, target)
        seen.append(read_table(spark, location).count())

    monkeypatch.setattr(FileSystem, "rename", watched)
    one = spark.createDataFrame(SAMPLE_TYPED[:1], TABLE_SCHEMA)
    assert replace(spark, location, one, load_id="monthly")
    assert seen == [5, 1]
    assert replace(spark, location, one, load_id="monthly") is None


def test_withdrawal_is_all_or_nothing_and_every_reader_sees_it(spark, tmp_path, monkeypatch):
    from voltcensus.sources.fs import FileSystem
    from voltcensus.sources.table import load_ids, register_table, withdraw
    from voltcensus.streaming.file_arrivals import start_city_counts
    from voltcensus.sources.sinks import read_parquet

    location, rows = _location(tmp_path), spark.createDataFrame(SAMPLE_TYPED, TABLE_SCHEMA)
    for load_id in "abcd":
        append(spark, location, rows, load_id=load_id)
    begun = read_table(spark, location)
    with monkeypatch.context() as stopped:
        stopped.setattr(FileSystem, "rename", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            withdraw(spark, location, ["a", "c"])
    assert read_table(spark, location).count() == 20
    assert withdraw(spark, location, ["a", "c", "unknown"]) == {"a": 5, "c": 5}
    assert withdraw(spark, location, ["a", "c"]) == {}
    assert withdraw(spark, location, ["d"]) == {"d": 5}
    assert begun.count() == 20 and load_ids(spark, location) == ["b"]
    assert append(spark, location, rows, load_id="b") is None and append(spark, location, rows, load_id="a")
    assert _bag(read_table(spark, location)) == sorted(SAMPLE_TYPED * 2)
    register_table(spark, "registrations_kept", location)
    assert spark.sql("SELECT COUNT(*) FROM registrations_kept").first()[0] == 10
    spark.sql("DROP TABLE registrations_kept")
    output = str(tmp_path / "cities")
    start_city_counts(spark, location, output, str(tmp_path / "progress"), state_partitions=2).awaitTermination()
    assert _bag(read_parquet(spark, output)) == [("Peatmoor", 6), ("Saltreach", 4)]
    assert withdraw(spark, location, ["a", "b"]) == {"a": 5, "b": 5}
    assert read_table(spark, location).count() == 0
