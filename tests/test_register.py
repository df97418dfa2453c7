"""The current register, monthly changes and the history on small invented snapshots."""

from __future__ import annotations

import random

import pytest

from fixtures import HEADER, SAMPLE_TYPED, csv_line, typed_row, write_files
from voltcensus.plans import reports
from voltcensus.plans.register import (
    as_of,
    current_register,
    monthly_exports,
    register_changes,
    register_history,
    reports_by_month,
)
from voltcensus.schema import TABLE_DDL
from voltcensus.streaming import register_stream
from voltcensus.streaming.register_stream import read_register, start_register

ROWS = [
    ("2025-01", 1, "A"), ("2025-01", 2, "A"), ("2025-01", 2, "A"), ("2025-01", 3, "A"), ("2025-01", None, "X"),
    ("2025-02", 1, "B"), ("2025-02", 3, "A"), ("2025-02", 4, None),
    ("2025-04", 2, "A"), ("2025-04", 3, "A"), ("2025-04", 3, "C"), ("2025-04", 4, None),
]
MONTHS = ["2025-01", "2025-02", "2025-04"]


def snapshots(spark, rows=ROWS):
    data = [(*typed_row(DOL_Vehicle_ID=vehicle, City=city), month) for month, vehicle, city in rows]
    return spark.createDataFrame(data, f"{TABLE_DDL}, month string")


def test_changes(spark):
    got = sorted(tuple(r) for r in register_changes(snapshots(spark), "month", MONTHS).collect())
    assert got == [
        ("2025-02", 1, "changed"), ("2025-02", 2, "removed"), ("2025-02", 4, "added"),
        ("2025-04", 1, "removed"), ("2025-04", 2, "added"), ("2025-04", 3, "changed"),
    ]
    assert register_changes(snapshots(spark).limit(0), "month", []).count() == 0


def test_months_whose_files_hold_only_headers_are_empty_registers(spark, tmp_path):
    full = HEADER + "\n" + "\n".join(csv_line(row, DOL_Vehicle_ID=str(i)) for i, row in enumerate(SAMPLE_TYPED)) + "\n"
    names = {"all 2025-01.csv": full, "all 2025-03_1.csv": HEADER + "\n", "all 2025-03_2.csv": HEADER + "\n", "all 2025-04.csv": full}
    rows, months = monthly_exports(spark, write_files(tmp_path / "exports", names))
    assert months == ["2025-01", "2025-03", "2025-04"]
    changes = sorted((r.month, r.change) for r in register_changes(rows, "month", months).collect())
    assert changes == [("2025-03", "removed")] * 5 + [("2025-04", "added")] * 5
    history = register_history(rows, "month", months)
    assert history.count() == 10 and as_of(history, "2025-03").count() == 0
    with pytest.raises(ValueError, match="no month in the name of other.csv"):
        monthly_exports(spark, write_files(tmp_path / "exports", {"other.csv": full}))


def test_history_gives_back_every_month(spark):
    history = register_history(snapshots(spark), "month", [*MONTHS, "2025-03"]).cache()
    periods = sorted((r.DOL_Vehicle_ID or 0, r.City or "", r.valid_from, r.valid_to) for r in history.collect())
    assert periods == [
        (0, "X", "2025-01", "2025-01"), (1, "A", "2025-01", "2025-01"), (1, "B", "2025-02", "2025-02"),
        (2, "A", "2025-01", "2025-01"), (2, "A", "2025-04", "2025-04"), (3, "A", "2025-01", "2025-02"),
        (3, "A", "2025-04", "2025-04"), (3, "C", "2025-04", "2025-04"), (4, "", "2025-02", "2025-02"), (4, "", "2025-04", "2025-04"),
    ]
    whole = register_history(snapshots(spark), "month", MONTHS)
    for month in MONTHS:
        held = snapshots(spark).where(f"month = '{month}'").drop("month").distinct()
        assert sorted(as_of(whole, month).collect(), key=str) == sorted(held.collect(), key=str)


def test_reports_of_every_month(spark):
    rng = random.Random(4)
    data = [
        (*typed_row(City=rng.choice("AB"), Postal_Code=rng.choice("12"), Make=rng.choice("xyz"), Model=rng.choice("mn"),
                    Model_Year=rng.choice([2020, 2021, None]), DOL_Vehicle_ID=i % 80), rng.choice(MONTHS))
        for i in range(400)
    ]
    rows = spark.createDataFrame(data, f"{TABLE_DDL}, month string")
    got = reports_by_month(register_history(rows, "month", MONTHS), MONTHS).collect()
    for month in MONTHS:
        held = rows.where(f"month = '{month}'").drop("month").distinct()
        own = sorted((tuple(r)[1:] for r in got if r.month == month), key=str)
        assert own == sorted((tuple(r) for r in reports.all_reports(held).collect()), key=str)


def test_current_state(spark, tmp_path):
    side = str(tmp_path / "unmatched")
    got = current_register(snapshots(spark), "month", side).collect()
    assert sorted((r.DOL_Vehicle_ID, r.City, r.last_snapshot, r.snapshots) for r in got) == [
        (1, "B", "2025-02", 2), (2, "A", "2025-04", 2), (3, "C", "2025-04", 3), (4, None, "2025-04", 2),
    ]
    assert [r.City for r in spark.read.parquet(side).collect()] == ["X"]


@pytest.mark.parametrize("merge_at", [register_stream.MERGE_AT, 3])
def test_streamed_register_equals_the_whole_in_any_order(spark, tmp_path, monkeypatch, merge_at):
    monkeypatch.setattr(register_stream, "MERGE_AT", merge_at)
    drop, side, register, checkpoint = (str(tmp_path / name) for name in ("drop", "side", "register", "checkpoint"))
    pieces = [[r for r in ROWS if r[0] == "2025-04"], ROWS[:2], [r for r in ROWS if r[0] == "2025-02"], ROWS[2:5], ROWS[5:7]]
    expected = current_register(snapshots(spark), "month", str(tmp_path / "whole"))
    seen = []
    for piece in pieces:  # the newest first, the oldest in two parts, one again
        seen += piece
        snapshots(spark, piece).coalesce(1).write.mode("append").parquet(drop)
        stream = spark.readStream.schema(f"{TABLE_DDL}, month string").parquet(drop)
        start_register(stream, "month", register, side, checkpoint).awaitTermination()
        known = {vehicle for _, vehicle, _ in seen} - {None}
        assert {r.DOL_Vehicle_ID for r in read_register(spark, register).collect()} == known
    assert sorted(read_register(spark, register).collect(), key=str) == sorted(expected.collect(), key=str)
    assert read_register(spark, register).dtypes == expected.dtypes
    assert [r.City for r in spark.read.option("recursiveFileLookup", "true").parquet(side).collect()] == ["X"]
    assert read_register(spark, str(tmp_path / "none")).count() == 0
