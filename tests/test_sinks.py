"""Report outputs: plain Parquet and year partitions, read back and rerun."""

from __future__ import annotations

import os

import pytest

from voltcensus.sources.generations import current_generation
from voltcensus.sources.sinks import read_parquet, read_year_partitions, write_parquet, write_year_partitions


def test_parquet_sink_replaces_earlier_output(spark, tmp_path):
    path = str(tmp_path / "out" / "electric_cars_per_city")
    write_parquet(spark.createDataFrame([("Old", 1, "x")], "a string, b bigint, c string"), path)
    report = spark.createDataFrame([("Saltreach", 7), (None, 4), ("", 2), ("Peatmoor", 2)], "City string, num_electric_cars bigint")
    write_parquet(report, path)
    back = read_parquet(spark, path)
    assert back.columns == ["City", "num_electric_cars"]
    assert sorted(back.collect(), key=str) == sorted(report.collect(), key=str)
    assert all(name.endswith(".snappy.parquet") for name in os.listdir(current_generation(spark, path)) if name.startswith("part-"))


def test_year_partitions_skip_null_and_keep_absent_years(spark, tmp_path):
    path = str(tmp_path / "cars_by_model_year")
    first = spark.createDataFrame([(2009, 3), (None, 8), (2013, 41), (2017, 1)], "Model_Year int, num_cars bigint")
    write_year_partitions(first, path)
    assert sorted(n for n in os.listdir(path) if not n.startswith(("_", "."))) == ["model_year=2009", "model_year=2013", "model_year=2017"]
    second = spark.createDataFrame([(2013, 6), (2026, 2)], "Model_Year int, num_cars bigint")
    write_year_partitions(second, path)
    back = read_year_partitions(spark, path)
    assert dict(back.collect()) == {2009: 3, 2013: 6, 2017: 1, 2026: 2}
    assert back.schema.simpleString() == "struct<Model_Year:int,num_cars:bigint>"
    assert len([f for f in os.listdir(os.path.join(path, "model_year=2013")) if f.endswith(".parquet")]) == 1


def test_year_range_reads_only_matching_partitions(spark, tmp_path, capsys):
    path = str(tmp_path / "years")
    counts = spark.createDataFrame([(y, y - 2000) for y in range(2010, 2026)], "Model_Year int, num_cars bigint")
    write_year_partitions(counts, path)
    ranged = read_year_partitions(spark, path, 2015, 2017)
    assert sorted(ranged.collect()) == [(2015, 15), (2016, 16), (2017, 17)]
    ranged.explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(model_year" in plan and "(model_year#" in plan
    assert read_year_partitions(spark, path, 1990, 1995).count() == 0


def test_only_null_years_read_back_as_empty(spark, tmp_path):
    path = str(tmp_path / "years_null")
    write_year_partitions(spark.createDataFrame([(None, 4)], "Model_Year int, num_cars bigint"), path)
    back = read_year_partitions(spark, path, 2000, 2030)
    assert back.count() == 0 and back.columns == ["Model_Year", "num_cars"]


def test_failed_report_keeps_the_earlier_one(spark, tmp_path):
    path = str(tmp_path / "report")
    write_parquet(spark.range(3), path)
    failing = spark.range(1000).selectExpr("if(id = 999, raise_error('made to fail'), id) as id")
    with pytest.raises(Exception, match="made to fail"):
        write_parquet(failing, path)
    assert read_parquet(spark, path).count() == 3
