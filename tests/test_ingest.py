"""Ingest jobs: loads, reconciliation, reruns, strict bulk loads and failures."""

from __future__ import annotations

import pytest

from fixtures import HEADER, SAMPLE_CSV, SAMPLE_ROWS, SAMPLE_TYPED, csv_line, write_files
from voltcensus.operators.reconcile import ReconciliationError
from voltcensus.plans import ingest as plans_ingest
from voltcensus.plans.ingest import bulk_load, ingest, load, per_file_check, scan_source
from voltcensus.schema import COLUMNS as SAMPLE_TYPED_COLUMNS
from voltcensus.sources.table import read_table


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_golden_rows(spark, tmp_path):
    source = write_files(tmp_path / "in", {"sample.csv": SAMPLE_CSV})
    table = str(tmp_path / "table")
    row = ingest(spark, source, table)
    assert (row["source_rows"], row["table_rows"], row["matches"]) == (5, 5, True)
    assert _bag(read_table(spark, table)) == sorted(SAMPLE_TYPED)


def test_lines_and_records_disagree_on_blank_lines(spark, tmp_path):
    source = write_files(tmp_path / "in", {"blank.csv": SAMPLE_CSV + "\n"})
    table = str(tmp_path / "table")
    with pytest.raises(ReconciliationError, match="source_rows = 6, table_rows = 5"):
        ingest(spark, source, table, by="lines")
    assert read_table(spark, table).count() == 5  # the rows stay
    row = ingest(spark, source, str(tmp_path / "other"), by="records")
    assert row["source_records"] == 5 and row["matches"]


def test_header_only_passes_and_loads_nothing(spark, tmp_path):
    source = write_files(tmp_path / "in", {"empty.csv": HEADER + "\n"})
    row = ingest(spark, source, str(tmp_path / "table"))
    assert (row["source_rows"], row["table_rows"]) == (0, 0)


def test_append_twice_commits_then_fails(spark, tmp_path):
    source = write_files(tmp_path / "in", {"sample.csv": SAMPLE_CSV})
    table = str(tmp_path / "table")
    ingest(spark, source, table, mode="append")
    with pytest.raises(ReconciliationError, match="source_rows = 5, table_rows = 10"):
        ingest(spark, source, table, mode="append")
    assert read_table(spark, table).count() == 10


def test_replace_rerun_keeps_one_copy(spark, tmp_path):
    source = write_files(tmp_path / "in", {"sample.csv": SAMPLE_CSV})
    table = str(tmp_path / "table")
    for _ in range(2):
        assert ingest(spark, source, table, mode="replace")["matches"]
    assert _bag(read_table(spark, table)) == sorted(SAMPLE_TYPED)


def test_bad_row_late_in_file_keeps_table_unchanged(spark, tmp_path):
    good = write_files(tmp_path / "good", {"sample.csv": SAMPLE_CSV})
    table = str(tmp_path / "table")
    load(spark, good, table)
    # Made-up last record with an Electric Range beyond the int range.
    bad_row = csv_line(SAMPLE_TYPED[0], Electric_Range="2147483648")
    bad = write_files(tmp_path / "bad", {"bad.csv": SAMPLE_CSV + bad_row + "\n"})
    for mode in ("append", "replace"):
        with pytest.raises(Exception, match="OUT_OF_RANGE"):
            load(spark, bad, table, mode=mode)
        assert _bag(read_table(spark, table)) == sorted(SAMPLE_TYPED)
    # The same value in DOL Vehicle ID (a bigint) loads.
    wide = csv_line(SAMPLE_TYPED[0], DOL_Vehicle_ID="2147483648")
    fine = write_files(tmp_path / "fine", {"fine.csv": HEADER + "\n" + wide + "\n"})
    load(spark, fine, table)
    assert read_table(spark, table).where("DOL_Vehicle_ID = 2147483648").count() == 1


def test_strict_bulk_load(spark, tmp_path):
    table = str(tmp_path / "table")
    good = write_files(tmp_path / "good", {"sample.csv": SAMPLE_CSV})
    bulk_load(spark, good, table)
    assert _bag(read_table(spark, table)) == sorted(SAMPLE_TYPED)
    # Made-up record with text in Model Year, late in the file.
    junk = csv_line(SAMPLE_TYPED[2], Model_Year="not a year")
    bad = write_files(tmp_path / "bad", {"bad.csv": SAMPLE_CSV + junk + "\n"})
    with pytest.raises(Exception, match="CONVERSION_ERROR"):
        bulk_load(spark, bad, table)
    assert _bag(read_table(spark, table)) == sorted(SAMPLE_TYPED)


def test_folder_binds_each_file_by_its_header(spark, tmp_path):
    names = HEADER.split(",")
    order = list(reversed(range(len(names))))
    reordered = ",".join(names[i] for i in order) + "\n" + "\n".join(
        ",".join(row.split(",")[i] for i in order) for row in SAMPLE_ROWS
    ) + "\n"
    source = write_files(tmp_path / "in", {"a.csv": SAMPLE_CSV, "b.csv": reordered})
    table = str(tmp_path / "table")
    ingest(spark, source, table)
    assert _bag(read_table(spark, table)) == sorted(SAMPLE_TYPED * 2)


def test_per_file_check(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a.csv": SAMPLE_CSV, "b.csv": SAMPLE_CSV + "\n", "c.csv": HEADER + "\n"})
    scan = scan_source(spark, source)
    segment = load(spark, source, str(tmp_path / "t0"), scan=scan)
    got = {r["file_name"]: tuple(r)[1:] for r in per_file_check(spark, scan.files, segment).collect()}
    assert got == {"a.csv": (5, 5, 5, True), "b.csv": (6, 5, 5, False), "c.csv": (0, 0, 0, True)}
    with pytest.raises(ReconciliationError):
        ingest(spark, source, str(tmp_path / "t1"), by="lines")
    assert ingest(spark, source, str(tmp_path / "t2"), by="files")["matches"]


def test_missing_source_raises_file_not_found(spark, tmp_path):
    missing = str(tmp_path / "absent.csv")
    with pytest.raises(FileNotFoundError, match="no such source"):
        ingest(spark, missing, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        bulk_load(spark, missing, str(tmp_path / "table"))


def test_table_reads_never_show_the_lineage_column(spark, tmp_path):
    source = write_files(tmp_path / "in", {"sample.csv": SAMPLE_CSV})
    table = str(tmp_path / "table")
    segment = load(spark, source, table)
    assert read_table(spark, table).columns == list(SAMPLE_TYPED_COLUMNS)
    lineage = spark.read.parquet(segment).select("_source_file").distinct().collect()
    assert [r[0].endswith("sample.csv") for r in lineage] == [True]


def test_bad_arguments_fail_before_any_write(spark, tmp_path):
    source = write_files(tmp_path / "in", {"sample.csv": SAMPLE_CSV})
    table = str(tmp_path / "table")
    with pytest.raises(ValueError):
        ingest(spark, source, table, by="rows")
    with pytest.raises(ValueError):
        ingest(spark, source, table, mode="upsert")
    assert not (tmp_path / "table").exists()


def test_bulk_load_each_keeps_only_clean_files(spark, tmp_path):
    from voltcensus.plans.ingest import RejectedFilesError, bulk_load_each

    # Made-up second file with text in Model Year; the first file is clean.
    junk = csv_line(SAMPLE_TYPED[2], Model_Year="not a year")
    source = write_files(tmp_path / "in", {"good.csv": SAMPLE_CSV, "bad.csv": SAMPLE_CSV + junk + "\n"})
    table = str(tmp_path / "table")
    with pytest.raises(RejectedFilesError, match="1 files .*: bad.csv$"):
        bulk_load_each(spark, source, table)
    assert _bag(read_table(spark, table)) == sorted(SAMPLE_TYPED)
    assert bulk_load_each(spark, source + "/good.csv", table).first()["loaded"]


def test_bulk_load_each_leaves_the_records_of_a_file_in_their_tasks(spark, tmp_path, monkeypatch):
    plans = []
    write = plans_ingest.write
    explained = lambda rows: rows._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(plans_ingest, "write", lambda spark, table, rows, mode: plans.append(explained(rows)) or write(spark, table, rows, mode))
    source = write_files(tmp_path / "in", {"a.csv": SAMPLE_CSV, "b.csv": SAMPLE_CSV})
    plans_ingest.bulk_load_each(spark, source, str(tmp_path / "table"))
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "hashpartitioning" not in plans[0]
    assert read_table(spark, str(tmp_path / "table")).count() == 10


def test_second_append_passes_its_own_check(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a.csv": SAMPLE_CSV, "b.csv": SAMPLE_CSV})
    table = str(tmp_path / "table")
    for rows in (10, 20):
        row = ingest(spark, source, table, by="files")
        assert (row["source_records"], row["table_rows"], row["matches"]) == (10, 10, True)
        assert read_table(spark, table).count() == rows


def test_restarted_append_adds_nothing_twice(spark, tmp_path):
    source = write_files(tmp_path / "in", {"sample.csv": SAMPLE_CSV})
    table = str(tmp_path / "table")
    for _ in range(2):
        assert ingest(spark, source, table, by="files", load_id="2025-03-01")["table_rows"] == 5
        assert read_table(spark, table).count() == 5


def test_zero_byte_file_fails_the_check(spark, tmp_path):
    source = write_files(tmp_path / "in", {"sample.csv": SAMPLE_CSV, "zero.csv": b""})
    with pytest.raises(ReconciliationError, match="without even a header: .*zero.csv"):
        ingest(spark, source, str(tmp_path / "table"))
