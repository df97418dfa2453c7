"""Deliveries of many files: days that are started again, late files, names that occur twice, and withdrawals."""

from __future__ import annotations

import pytest

from fixtures import HEADER, SAMPLE_CSV, SAMPLE_ROWS, SAMPLE_TYPED, write_files
from voltcensus.plans import ingest
from voltcensus.plans.deliveries import append_backlog, append_days, withdraw_days, withdraw_incomplete
from voltcensus.sources.table import read_table


def test_days_can_be_started_again_and_take_late_files(spark, tmp_path):
    one = HEADER + "\n" + SAMPLE_ROWS[0] + "\n"
    drop = write_files(tmp_path / "drop", {"a b.csv": SAMPLE_CSV, "b.csv": one, "none.csv": HEADER + "\n", "c.csv": SAMPLE_CSV, "late.csv": one})
    table = str(tmp_path / "table")
    first, second = ("2025-03-01", [f"{drop}/a b.csv", f"{drop}/b.csv"]), ("2025-03-02", [f"{drop}/c.csv", f"{drop}/none.csv"])
    assert append_days(spark, [first], table) == [("2025-03-01", 2, 6, 0, 6, True)]
    again = append_days(spark, [first, second], table)
    assert again == [("2025-03-01", 2, 6, 6, 6, True), ("2025-03-02", 2, 5, 6, 11, True)]
    later = ("2025-03-01", [*first[1], f"{drop}/late.csv"])
    for rows_before in (11, 12):
        day, unchanged = append_days(spark, [later, second], table)
        assert day == ("2025-03-01", 3, 7, rows_before, 12, True)
        assert unchanged == ("2025-03-02", 2, 5, 12, 12, True)


def test_a_backlog_never_skips_a_second_file_of_one_name(spark, tmp_path):
    paths = [write_files(tmp_path / month, {"x.csv": SAMPLE_CSV}) + "/x.csv" for month in ("jan", "feb")]
    table = str(tmp_path / "table")
    with pytest.raises(ValueError, match="two files have the name x.csv"):
        append_backlog(spark, paths, table)
    assert append_backlog(spark, paths[:1], table) == 1 and append_backlog(spark, paths[:1], table) == 0
    assert read_table(spark, table).count() == 5


def test_incomplete_files_are_withdrawn_and_can_come_again(spark, tmp_path):
    lacking = SAMPLE_CSV.replace("Electric Utility", "electric utility")
    files = {"good.csv": SAMPLE_CSV, "bom.csv": b"\xef\xbb\xbf" + SAMPLE_CSV.replace("\n", "\r\n").encode(),
             "a b+c.csv": lacking, "none.csv": HEADER.replace("State,", "") + "\n"}
    drop, table = write_files(tmp_path / "drop", files), str(tmp_path / "table")
    paths = [f"{drop}/{name}" for name in files]
    assert append_backlog(spark, paths, table) == 4
    assert withdraw_incomplete(spark, drop, table) == {"a b+c.csv": 5, "none.csv": 0}
    assert sorted(map(tuple, read_table(spark, table).collect()), key=str) == sorted(SAMPLE_TYPED * 2, key=str)
    assert withdraw_incomplete(spark, drop, table) == {}
    write_files(drop, {"a b+c.csv": SAMPLE_CSV})
    assert append_backlog(spark, paths[:3], table) == 1
    assert read_table(spark, table).count() == 15


def test_days_are_withdrawn_with_their_late_files(spark, tmp_path):
    drop = write_files(tmp_path / "drop", {f"{n}.csv": SAMPLE_CSV for n in range(4)})
    table = str(tmp_path / "table")
    days = [(f"2025-03-0{n + 1}", [f"{drop}/{n}.csv"]) for n in range(3)]
    append_days(spark, days, table)
    append_days(spark, [("2025-03-02", [f"{drop}/1.csv", f"{drop}/3.csv"])], table)
    assert withdraw_days(spark, table, "2025-03-02", "2025-03-02") == {"2025-03-02": 10}
    assert [row[3:] for row in append_days(spark, days, table)] == [(10, 10, True), (10, 15, True), (15, 15, True)]


def test_many_loads_are_written_in_one_job_up_to_the_first_that_fails(spark, tmp_path, monkeypatch):
    # The last range is made up for the test: it is out of range, so its file cannot be loaded.
    fields = SAMPLE_ROWS[0].split(",")
    fields[10] = "2147483648"
    files = {f"{n}.csv": SAMPLE_CSV for n in range(5)} | {"5.csv": HEADER + "\n" + ",".join(fields) + "\n", "6.csv": SAMPLE_CSV}
    drop, table = write_files(tmp_path / "drop", files), str(tmp_path / "table")
    writes = []
    stage = ingest.stage_loads
    monkeypatch.setattr(ingest, "stage_loads", lambda *args: writes.append(args) or stage(*args))
    assert append_backlog(spark, [f"{drop}/{n}.csv" for n in range(3)], table) == 3 and len(writes) == 1
    with pytest.raises(Exception, match="OUT_OF_RANGE"):
        append_backlog(spark, [f"{drop}/{name}" for name in files], table)
    assert read_table(spark, table).count() == 25
    assert not [path for path in (tmp_path / "table").iterdir() if path.name.startswith("_staging")]
    with pytest.raises(Exception, match="OUT_OF_RANGE"):
        append_days(spark, [(f"2025-03-0{n + 1}", [f"{drop}/{n}.csv"]) for n in range(4, 7)], str(tmp_path / "days"))
    assert read_table(spark, str(tmp_path / "days")).count() == 5


def test_more_days_take_no_more_jobs(spark, tmp_path):
    drop = write_files(tmp_path / "drop", {f"{n}.csv": SAMPLE_CSV for n in range(8)})
    days = [(f"2025-03-0{n + 1}", [f"{drop}/{n}.csv"]) for n in range(8)]
    jobs = {}
    for some in (2, 8):
        spark.sparkContext.setJobGroup(f"append {some} days", "")
        assert [row[3:] for row in append_days(spark, days[:some], str(tmp_path / f"table-{some}"))] == [(5 * n, 5 * n + 5, True) for n in range(some)]
        jobs[some] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"append {some} days"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[8] <= jobs[2]
