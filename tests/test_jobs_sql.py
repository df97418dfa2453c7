"""Each job over the registration tables equals its plain-SQL statement in DuckDB."""

from __future__ import annotations

import collections
import os

import duckdb
import pytest

from voltcensus.plans import analyses, jobs

CASES = [
    (jobs.cars_per_city, jobs.CARS_PER_CITY_SQL),
    (jobs.cars_per_model_year, jobs.CARS_PER_MODEL_YEAR_SQL),
    (jobs.top_three_vehicles, jobs.TOP_THREE_VEHICLES_SQL),
    (jobs.top_k_vehicles, jobs.TOP_K_VEHICLES_SQL),
    (jobs.make_model_counts, jobs.MAKE_MODEL_COUNTS_SQL),
    (jobs.postal_vehicle_counts, jobs.POSTAL_VEHICLE_COUNTS_SQL),
    (jobs.top_vehicle_per_postal_code, jobs.TOP_VEHICLE_PER_POSTAL_CODE_SQL),
    (jobs.drop_null_year, jobs.YEAR_COUNTS_WITHOUT_NULL_SQL),
    (jobs.result_summary, jobs.CARS_PER_CITY_SUMMARY_SQL),
    (jobs.table_scan, jobs.TABLE_SCAN_SQL),
    (jobs.header_mapping, jobs.HEADER_MAPPING_SQL),
    (jobs.empty_to_null, jobs.EMPTY_TO_NULL_SQL),
    (jobs.lenient_integer_coercion, jobs.LENIENT_INTEGER_COERCION_SQL),
    (jobs.conform_records, jobs.CONFORM_RECORDS_SQL),
    (jobs.top_vehicle_per_postal_code_from_records, jobs.TOP_VEHICLE_PER_POSTAL_CODE_FROM_RECORDS_SQL),
    (jobs.snapshot_reports, jobs.SNAPSHOT_REPORTS_SQL),
    (jobs.partitioned_year_sink, jobs.YEAR_COUNTS_WITHOUT_NULL_SQL),
    (jobs.cars_in_year_range, jobs.CARS_IN_YEAR_RANGE_SQL),
    (jobs.cars_per_city_and_state, jobs.CARS_PER_CITY_AND_STATE_SQL),
    (jobs.repeated_table_rows, jobs.REPEATED_TABLE_ROWS_SQL),
    (analyses.cars_within_radius, analyses.CARS_WITHIN_RADIUS_SQL),
    (analyses.place_name_variants, analyses.PLACE_NAME_VARIANTS_SQL),
    (analyses.range_percentiles, analyses.RANGE_PERCENTILES_SQL),
    (analyses.column_dependencies, analyses.COLUMN_DEPENDENCIES_SQL),
    (analyses.registration_cube, analyses.REGISTRATION_CUBE_SQL),
    (analyses.cars_per_utility, analyses.CARS_PER_UTILITY_SQL),
]


def _bag(rows):
    return collections.Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for table in ("ev_table", "ev_records"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_equals_sql(spark, data_dir, duck, job, sql):
    got = _bag(job(spark, data_dir).collect())
    expected = _bag(duck.execute(sql).fetchall())
    assert got == expected
