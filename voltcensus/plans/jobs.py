"""Ready-to-run jobs over a folder of registration tables.

Each job takes a ``SparkSession`` and a folder holding the registration
tables as Parquet (``ev_table.parquet``: the typed table left by earlier
loads; ``ev_records.parquet``: snapshot records as raw text with a
``source_file`` column) and returns a lazy DataFrame. Jobs that write
outputs put them in a fresh location under the session's shared checkpoint
folder unless given one.

Beside each job is the same computation in plain SQL over views named after
the tables; the tests run both and compare. The SQL pins the same tie-break
as the DataFrame code (keys ascending, NULL last) so that tied groups agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcensus.functions.conform import blank_to_null, conform, map_columns, parse_integers, type_records
from voltcensus.operators.frequency import count_by, tie_break
from voltcensus.operators.summary import summarize
from voltcensus.plans import register, reports
from voltcensus.schema import COLUMNS, INTEGER_COLUMNS
from voltcensus.session import new_location, shared_root
from voltcensus.sources.sinks import read_year_partitions, write_year_partitions
from voltcensus.sources.table import read_table


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def registration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed registration table, read with its declared schema."""
    return read_table(spark, table_path(data_dir, "ev_table"))


def snapshot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw snapshot records, every field as text."""
    return spark.read.parquet(table_path(data_dir, "ev_records"))


# ---------------------------------------------------------------- reports


def cars_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered cars per city, largest count first."""
    return reports.cars_per_city(registration_table(spark, data_dir))


CARS_PER_CITY_SQL = """
SELECT City, COUNT(*) AS num_electric_cars
FROM ev_table
GROUP BY City
ORDER BY num_electric_cars DESC, City ASC NULLS LAST
"""


def cars_per_model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered cars per model year, ordered by count."""
    return reports.cars_per_model_year(registration_table(spark, data_dir))


CARS_PER_MODEL_YEAR_SQL = """
SELECT Model_Year, COUNT(*) AS num_cars
FROM ev_table
GROUP BY Model_Year
ORDER BY num_cars DESC, Model_Year ASC NULLS LAST
"""


def top_three_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three make and model pairs with the most registrations."""
    return reports.top_three_vehicles(registration_table(spark, data_dir))


TOP_THREE_VEHICLES_SQL = """
SELECT Make, Model, COUNT(*) AS popularity
FROM ev_table
GROUP BY Make, Model
ORDER BY popularity DESC, Make ASC NULLS LAST, Model ASC NULLS LAST
LIMIT 3
"""

TOP_K_DEFAULT = 10


def top_k_vehicles(spark: SparkSession, data_dir: str, k: int = TOP_K_DEFAULT) -> DataFrame:
    """The ``k`` make and model pairs with the most registrations."""
    return reports.top_vehicles(registration_table(spark, data_dir), k)


TOP_K_VEHICLES_SQL = f"""
SELECT Make, Model, COUNT(*) AS popularity
FROM ev_table
GROUP BY Make, Model
ORDER BY popularity DESC, Make ASC NULLS LAST, Model ASC NULLS LAST
LIMIT {TOP_K_DEFAULT}
"""


def make_model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations for every make and model pair, largest first."""
    return reports.make_model_counts(registration_table(spark, data_dir))


MAKE_MODEL_COUNTS_SQL = """
SELECT Make, Model, COUNT(*) AS popularity
FROM ev_table
GROUP BY Make, Model
ORDER BY popularity DESC, Make ASC NULLS LAST, Model ASC NULLS LAST
"""


def postal_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations for every postal code, make and model combination."""
    return reports.postal_vehicle_counts(registration_table(spark, data_dir))


POSTAL_VEHICLE_COUNTS_SQL = """
SELECT Postal_Code, Make, Model, COUNT(*) AS popularity
FROM ev_table
GROUP BY Postal_Code, Make, Model
"""


def top_vehicle_per_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each postal code, the make and model registered most often there."""
    return reports.top_vehicle_per_postal_code(registration_table(spark, data_dir))


def _top_vehicle_per_postal_code_sql(source: str) -> str:
    return f"""
SELECT Postal_Code, Make, Model, popularity FROM (
  SELECT Postal_Code, Make, Model, COUNT(*) AS popularity,
         ROW_NUMBER() OVER (PARTITION BY Postal_Code
                            ORDER BY COUNT(*) DESC, Make ASC NULLS LAST, Model ASC NULLS LAST) AS rank
  FROM {source}
  GROUP BY Postal_Code, Make, Model
) AS ranked
WHERE rank = 1
"""


TOP_VEHICLE_PER_POSTAL_CODE_SQL = _top_vehicle_per_postal_code_sql("ev_table")


def cars_per_city_and_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered cars per (City, State), largest count first."""
    return reports.cars_per_city_and_state(registration_table(spark, data_dir))


CARS_PER_CITY_AND_STATE_SQL = """
SELECT City, State, COUNT(*) AS num_electric_cars
FROM ev_table
GROUP BY City, State
ORDER BY num_electric_cars DESC, City ASC NULLS LAST, State ASC NULLS LAST
"""


def repeated_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the typed table that occur more than once, with their number of copies."""
    return reports.repeated_rows(registration_table(spark, data_dir))


REPEATED_TABLE_ROWS_SQL = (
    "SELECT " + ", ".join(COLUMNS) + ", COUNT(*) AS copies FROM ev_table GROUP BY "
    + ", ".join(COLUMNS) + " HAVING COUNT(*) > 1"
)


def drop_null_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-year counts without the NULL-year group."""
    return reports.drop_null_year(reports.cars_per_model_year(registration_table(spark, data_dir)))


YEAR_COUNTS_WITHOUT_NULL_SQL = """
SELECT Model_Year, COUNT(*) AS num_cars
FROM ev_table
WHERE Model_Year IS NOT NULL
GROUP BY Model_Year
"""


def result_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and first five rows of the cars-per-city report."""
    shared_root(spark)
    # Counted and previewed from one result; a sorted one would be computed twice, first to find its ranges.
    city = count_by(registration_table(spark, data_dir), ["City"], "num_electric_cars").checkpoint()
    return summarize(city, "cars_per_city", [F.col("num_electric_cars").desc(), *tie_break(["City"])])


CARS_PER_CITY_SUMMARY_SQL = """
WITH city AS (
  SELECT City, COUNT(*) AS num_electric_cars FROM ev_table GROUP BY City
), first_rows AS (
  SELECT * FROM city ORDER BY num_electric_cars DESC, City ASC NULLS LAST LIMIT 5
)
SELECT 'cars_per_city' AS report,
       (SELECT COUNT(*) FROM city) AS row_count,
       CAST(2 AS INTEGER) AS column_count,
       (SELECT list(coalesce(City, '') || '|' || CAST(num_electric_cars AS VARCHAR)
                    ORDER BY num_electric_cars DESC, City ASC NULLS LAST) FROM first_rows) AS preview
"""


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row of the typed table with its declared schema."""
    return registration_table(spark, data_dir)


TABLE_SCAN_SQL = "SELECT * FROM ev_table"


# ------------------------------------------------------ conforming records


def header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot records narrowed to the 17 table fields by exact name, as text."""
    return map_columns(snapshot_records(spark, data_dir))


HEADER_MAPPING_SQL = "SELECT " + ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in COLUMNS) + " FROM ev_records"


def empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 mapped text fields with every empty string turned into NULL."""
    return blank_to_null(map_columns(snapshot_records(spark, data_dir)))


EMPTY_TO_NULL_SQL = "SELECT " + ", ".join(f"NULLIF({c}, '') AS {c}" for c in COLUMNS) + " FROM ev_records"


def lenient_integer_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four integer fields of the snapshot records parsed leniently."""
    mapped = map_columns(snapshot_records(spark, data_dir), INTEGER_COLUMNS)
    return parse_integers(mapped)


# Trim ASCII white space, then an optional sign and ASCII digits; else NULL.
_WHOLE_NUMBER_SQL = r"'^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$'"


def _integer_sql(column: str, sql_type: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({column}, {_WHOLE_NUMBER_SQL}) "
        f"THEN CAST(regexp_extract({column}, {_WHOLE_NUMBER_SQL}, 1) AS {sql_type}) END"
    )


_SQL_TYPES = {"Model_Year": "INTEGER", "Electric_Range": "INTEGER", "Base_MSRP": "INTEGER", "DOL_Vehicle_ID": "BIGINT"}

LENIENT_INTEGER_COERCION_SQL = (
    "SELECT " + ", ".join(f"{_integer_sql(c, t)} AS {c}" for c, t in _SQL_TYPES.items()) + " FROM ev_records"
)


def conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot records as typed table rows."""
    return conform(snapshot_records(spark, data_dir))


CONFORM_RECORDS_SQL = (
    "SELECT "
    + ", ".join(
        f"{_integer_sql(c, _SQL_TYPES[c])} AS {c}" if c in _SQL_TYPES else f"NULLIF({c}, '') AS {c}" for c in COLUMNS
    )
    + " FROM ev_records"
)


def top_vehicle_per_postal_code_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most registered make and model per postal code over conformed snapshot records."""
    return reports.top_vehicle_per_postal_code(conform(snapshot_records(spark, data_dir)))


TOP_VEHICLE_PER_POSTAL_CODE_FROM_RECORDS_SQL = _top_vehicle_per_postal_code_sql(
    f"({CONFORM_RECORDS_SQL}) AS conformed"
)


def snapshot_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four reports over all conformed snapshot records, stacked."""
    return reports.all_reports(conform(snapshot_records(spark, data_dir)))


def stacked_reports_sql(source: str) -> str:
    """The four reports over ``source`` stacked, in SQL."""
    return f"""
WITH t AS (SELECT * FROM {source}),
top3 AS (
  SELECT Make, Model, COUNT(*) AS n FROM t GROUP BY Make, Model
  ORDER BY n DESC, Make ASC NULLS LAST, Model ASC NULLS LAST LIMIT 3
),
per_postal AS ({_top_vehicle_per_postal_code_sql("t")})
SELECT 'cars_per_city' AS report, City, CAST(NULL AS VARCHAR) AS Postal_Code, CAST(NULL AS VARCHAR) AS Make,
       CAST(NULL AS VARCHAR) AS Model, CAST(NULL AS INTEGER) AS Model_Year, COUNT(*) AS count
FROM t GROUP BY City
UNION ALL
SELECT 'top_three_vehicles', NULL, NULL, Make, Model, NULL, n FROM top3
UNION ALL
SELECT 'top_vehicle_per_postal_code', NULL, Postal_Code, Make, Model, NULL, popularity FROM per_postal
UNION ALL
SELECT 'cars_per_model_year', NULL, NULL, NULL, NULL, Model_Year, COUNT(*) FROM t GROUP BY Model_Year
"""


SNAPSHOT_REPORTS_SQL = stacked_reports_sql(f"({CONFORM_RECORDS_SQL}) AS conformed")


# ----------------------------------------------------------- year outputs


def partitioned_year_sink(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write per-year counts partitioned by model year and read them back."""
    output = output or new_location(spark, "cars_by_model_year")
    write_year_partitions(reports.cars_per_model_year(registration_table(spark, data_dir)), output)
    return read_year_partitions(spark, output)


YEAR_RANGE_DEFAULT = (2015, 2020)


def cars_in_year_range(
    spark: SparkSession, data_dir: str, lo: int = YEAR_RANGE_DEFAULT[0], hi: int = YEAR_RANGE_DEFAULT[1],
    output: str | None = None,
) -> DataFrame:
    """Year-partitioned car counts read back for model years ``lo`` to ``hi``."""
    if lo > hi:
        raise ValueError(f"lo must not exceed hi: {lo} > {hi}")
    output = output or new_location(spark, "cars_by_model_year")
    write_year_partitions(reports.cars_per_model_year(registration_table(spark, data_dir)), output)
    return read_year_partitions(spark, output, lo, hi)


CARS_IN_YEAR_RANGE_SQL = f"""
SELECT Model_Year, COUNT(*) AS num_cars
FROM ev_table
WHERE Model_Year BETWEEN {YEAR_RANGE_DEFAULT[0]} AND {YEAR_RANGE_DEFAULT[1]}
GROUP BY Model_Year
"""


def current_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle once, as the last snapshot that holds it shows it."""
    typed = type_records(snapshot_records(spark, data_dir), keep=["source_file"])
    return register.current_register(typed, "source_file", new_location(spark, "records-without-id"))
