"""Physical plans: pruned scans, partial aggregation, top-k without a sort, no Python."""

from __future__ import annotations

import pytest

from fixtures import SAMPLE_TYPED
from voltcensus.plans import reports
from voltcensus.schema import TABLE_SCHEMA


@pytest.fixture(scope="module")
def table_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("plans") / "table")
    spark.createDataFrame(SAMPLE_TYPED, TABLE_SCHEMA).write.parquet(path)
    return path


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "report, read_schema",
    [
        (reports.cars_per_city, "struct<City:string>"),
        (reports.cars_per_model_year, "struct<Model_Year:int>"),
        (reports.top_three_vehicles, "struct<Make:string,Model:string>"),
        (reports.top_vehicle_per_postal_code, "struct<Postal_Code:string,Make:string,Model:string>"),
    ],
)
def test_reports_scan_only_their_columns(spark, table_path, capsys, report, read_schema):
    plan = _plan(report(spark.read.schema(TABLE_SCHEMA).parquet(table_path)), capsys)
    assert f"ReadSchema: {read_schema}" in plan
    assert "partial_count(1)" in plan
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_top_k_uses_take_ordered(spark, table_path, capsys):
    plan = _plan(reports.top_three_vehicles(spark.read.schema(TABLE_SCHEMA).parquet(table_path)), capsys)
    assert "TakeOrderedAndProject" in plan


def test_winner_per_code_aggregates_partially(spark, table_path, capsys):
    plan = _plan(reports.top_vehicle_per_postal_code(spark.read.schema(TABLE_SCHEMA).parquet(table_path)), capsys)
    assert "partial_min_by" in plan and "Window" not in plan


def test_conform_matches_each_integer_field_once(spark, capsys):
    from voltcensus.functions.conform import conform
    from voltcensus.schema import COLUMNS, INTEGER_COLUMNS

    raw = spark.createDataFrame([tuple("1" for _ in COLUMNS)], ", ".join(f"{c} string" for c in COLUMNS))
    plan = _plan(conform(raw), capsys)
    physical = plan[plan.index("== Physical Plan =="):] if "== Physical Plan ==" in plan else plan
    assert physical.count("regexp_extract(") == len(INTEGER_COLUMNS)
