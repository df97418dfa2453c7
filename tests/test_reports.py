"""The registration reports: counts, ties, NULL groups, top-k and summaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixtures import SAMPLE_TYPED, typed_row
from voltcensus.operators.frequency import tie_break
from voltcensus.operators.summary import summarize
from voltcensus.plans import reports
from voltcensus.schema import TABLE_SCHEMA


@pytest.fixture(scope="module")
def sample(spark):
    return spark.createDataFrame(SAMPLE_TYPED, TABLE_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_sample_reports(sample):
    assert sorted(rows(reports.cars_per_city(sample))) == [("Peatmoor", 3), ("Saltreach", 2)]
    assert rows(reports.top_three_vehicles(sample)) == [("MERROW", "Carryall", 3), ("TAMBER", "Finch", 2)]
    assert sorted(rows(reports.top_vehicle_per_postal_code(sample))) == [
        ("98277", "MERROW", "Carryall", 3), ("98501", "TAMBER", "Finch", 1), ("98502", "TAMBER", "Finch", 1)
    ]
    assert rows(reports.cars_per_model_year(sample)) == [(2012, 2), (2018, 1), (2024, 1), (None, 1)]


@pytest.fixture(scope="module")
def tricky(spark):
    # Made-up rows: ties, NULL keys, repeated rows and near-identical text.
    data = [
        typed_row(City="Istdale", Postal_Code="98726", Make="B", Model="X", Model_Year=2020),
        typed_row(City="Istdale", Postal_Code="98726", Make="A", Model="Y", Model_Year=2020),
        typed_row(City="ISTDALE", Postal_Code=" 98726", Make="A", Model="Y", Model_Year=None),
        typed_row(City="Istdale ", Postal_Code=None, Make=None, Model="Z", Model_Year=None),
        typed_row(City=None, Postal_Code=None, Make=None, Model="Z", Model_Year=2021),
        typed_row(City=None, Postal_Code=None, Make="C", Model=None, Model_Year=2021),
        typed_row(City=None, Postal_Code=None, Make="C", Model=None, Model_Year=2021),
        typed_row(City="Lorvale", Postal_Code="98001", Make="D", Model="W", Model_Year=2019),
        typed_row(City="Lorvale", Postal_Code="98001", Make="E", Model="W", Model_Year=2019),
    ]
    return spark.createDataFrame(data, TABLE_SCHEMA)


def test_null_is_a_group_and_text_compares_exactly(tricky):
    got = dict(rows(reports.cars_per_city(tricky)))
    assert got == {"Istdale": 2, "ISTDALE": 1, "Istdale ": 1, None: 3, "Lorvale": 2}
    assert sum(got.values()) == tricky.count()
    years = dict(rows(reports.cars_per_model_year(tricky)))
    assert years == {2020: 2, None: 2, 2021: 3, 2019: 2}


def test_sorted_by_count_with_deterministic_ties(tricky):
    # Count descending; ties by the key ascending (byte order), NULL last.
    assert rows(reports.cars_per_city(tricky)) == [
        (None, 3), ("Istdale", 2), ("Lorvale", 2), ("ISTDALE", 1), ("Istdale ", 1)
    ]


def test_top_k_never_adds_ties_beyond_k(tricky):
    top = rows(reports.top_three_vehicles(tricky))
    assert top == [("A", "Y", 2), ("C", None, 2), (None, "Z", 2)]
    all_pairs = sorted((n for _, _, n in rows(reports.make_model_counts(tricky))), reverse=True)
    assert [n for _, _, n in top] == all_pairs[:3]
    assert len(rows(reports.top_vehicles(tricky, 100))) == len(all_pairs)
    with pytest.raises(ValueError):
        reports.top_vehicles(tricky, 0)


def test_top_vehicle_per_postal_code_one_row_per_code(tricky):
    got = {r[0]: r[1:] for r in rows(reports.top_vehicle_per_postal_code(tricky))}
    assert set(got) == {"98726", " 98726", None, "98001"}
    # Tied pairs: the first by Make, then Model, with NULL last.
    assert got["98726"] == ("A", "Y", 1)
    assert got["98001"] == ("D", "W", 1)
    assert got[None] == ("C", None, 2)
    counts = rows(reports.postal_vehicle_counts(tricky))
    best = {}
    for code, _, _, n in counts:
        best[code] = max(best.get(code, 0), n)
    assert {c: v[2] for c, v in got.items()} == best


def test_stacked_reports_label_each_part(tricky):
    stacked = reports.all_reports(tricky)
    assert stacked.columns == ["report", "City", "Postal_Code", "Make", "Model", "Model_Year", "count"]
    per_report = dict(rows(stacked.groupBy("report").count()))
    assert per_report == {"cars_per_city": 5, "top_three_vehicles": 3, "top_vehicle_per_postal_code": 4,
                          "cars_per_model_year": 4}


def test_summary_counts_and_previews(tricky, spark):
    city = reports.cars_per_city(tricky)
    row = summarize(city, "cars_per_city", [F.col("num_electric_cars").desc(), *tie_break(["City"])]).first()
    assert row["report"] == "cars_per_city" and row["row_count"] == 5 and row["column_count"] == 2
    assert row["preview"] == ["|3", "Istdale|2", "Lorvale|2", "ISTDALE|1", "Istdale |1"]
    empty = spark.createDataFrame([], "City string, num_electric_cars bigint")
    row = summarize(empty, "cars_per_city", [F.col("num_electric_cars").desc()]).first()
    assert row["row_count"] == 0 and row["preview"] == []


def test_drop_null_year(tricky):
    kept = rows(reports.drop_null_year(reports.cars_per_model_year(tricky)))
    assert None not in [y for y, _ in kept] and sum(n for _, n in kept) == tricky.count() - 2


def test_city_and_state_and_repeated_rows(spark):
    # Made-up rows: one city name in two states, and one row repeated three times.
    data = [typed_row(City="Orton", State="WA")] * 3 + [typed_row(City="Orton", State="OR"), typed_row(City=None)]
    table = spark.createDataFrame(data, TABLE_SCHEMA)
    assert rows(reports.cars_per_city_and_state(table)) == [("Orton", "WA", 3), ("Orton", "OR", 1), (None, None, 1)]
    repeated = rows(reports.repeated_rows(table))
    assert repeated == [typed_row(City="Orton", State="WA") + (3,)]
