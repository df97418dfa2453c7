"""The end-to-end job: ingest, reconcile, write the four reports, read them back."""

from __future__ import annotations

import os

import pytest

from fixtures import SAMPLE_CSV, SAMPLE_TYPED, write_files
from voltcensus.operators.reconcile import ReconciliationError
from voltcensus.plans import pipeline, reports
from voltcensus.plans.pipeline import read_reports, run, run_reports
from voltcensus.schema import TABLE_SCHEMA
from voltcensus.sources.generations import require_generation
from voltcensus.sources.table import read_table


def test_end_to_end_writes_reports(spark, tmp_path):
    source = write_files(tmp_path / "in", {"sample.csv": SAMPLE_CSV})
    table, out = str(tmp_path / "table"), str(tmp_path / "out")
    stacked = run(spark, source, table, out)
    assert sorted(os.listdir(require_generation(spark, out))) == [
        "cars_by_model_year", "electric_cars_per_city", "popular_vehicle_by_postal_code", "top_3_most_popular_vehicles"
    ]
    expected = reports.all_reports(read_table(spark, table))
    assert sorted(stacked.collect(), key=str) == sorted(expected.collect(), key=str)
    published = expected.where("report <> 'cars_per_model_year' or Model_Year is not null")
    assert sorted(read_reports(spark, out).collect(), key=str) == sorted(published.collect(), key=str)
    # Rerunning replaces the table, so the reports do not double.
    again = run(spark, source, table, out)
    assert sorted(again.collect(), key=str) == sorted(expected.collect(), key=str)


def test_failed_check_stops_reports(spark, tmp_path):
    source = write_files(tmp_path / "in", {"sample.csv": SAMPLE_CSV + "\n"})
    out = str(tmp_path / "out")
    with pytest.raises(ReconciliationError):
        run(spark, source, str(tmp_path / "table"), out)
    assert not os.path.exists(out)


def test_report_job_logs_a_summary_per_report(spark, tmp_path, caplog):
    import logging

    table = spark.createDataFrame(SAMPLE_TYPED, TABLE_SCHEMA)
    with caplog.at_level(logging.INFO, logger="voltcensus.plans.pipeline"):
        run_reports(spark, table, str(tmp_path / "out")).count()
    lines = [r.getMessage() for r in caplog.records if r.name == "voltcensus.plans.pipeline"]
    assert len(lines) == 4
    assert any(line.startswith("cars_per_city: 2 rows, 2 columns") for line in lines)
    assert any(line.startswith("top_three_vehicles: 2 rows, 3 columns, first rows ['MERROW|Carryall|3'") for line in lines)


def test_a_stopped_publication_leaves_the_earlier_reports(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    table = spark.createDataFrame(SAMPLE_TYPED, TABLE_SCHEMA)
    run_reports(spark, table, out)
    before = sorted(read_reports(spark, out).collect(), key=str)
    with monkeypatch.context() as patch:
        patch.setattr(pipeline, "write_year_partitions", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):  # three of four reports are written
            run_reports(spark, table.union(table), out)
    assert sorted(read_reports(spark, out).collect(), key=str) == before
    run_reports(spark, table.union(table), out)
    assert {r["count"] for r in read_reports(spark, out).collect()} == {2 * r["count"] for r in before}
