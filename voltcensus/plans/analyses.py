"""Ready-to-run analyses over a folder of registration tables, beyond the standing reports.

As in ``jobs.py``, each takes a ``SparkSession`` and the folder, and has the
same computation in plain SQL beside it, which the tests compare it with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltcensus.functions.conform import parse_integers
from voltcensus.operators.dependencies import column_dependencies as dependencies_between
from voltcensus.operators.name_variants import name_variants
from voltcensus.operators.nearby import rows_within
from voltcensus.operators.percentiles import percentiles
from voltcensus.plans import reports
from voltcensus.plans.distinct_vehicles import distinct_by_period, store_summaries
from voltcensus.plans.jobs import registration_table, snapshot_records
from voltcensus.schema import COLUMNS
from voltcensus.session import new_location, shared_root


def cars_within_radius(spark: SparkSession, data_dir: str, metres: float = 500.0) -> DataFrame:
    """For every place where cars are registered, the cars at most ``metres`` away."""
    return rows_within(registration_table(spark, data_dir), "Vehicle_Location", metres, "cars")


CARS_WITHIN_RADIUS_SQL = r"""
WITH places AS (
  SELECT Vehicle_Location, COUNT(*) AS n,
         CAST(regexp_extract(Vehicle_Location, '^POINT \((\S+) (\S+)\)$', 1) AS DOUBLE) AS lon,
         CAST(regexp_extract(Vehicle_Location, '^POINT \((\S+) (\S+)\)$', 2) AS DOUBLE) AS lat
  FROM ev_table WHERE regexp_full_match(Vehicle_Location, 'POINT \([-0-9.]+ [-0-9.]+\)') GROUP BY Vehicle_Location
)
SELECT a.Vehicle_Location, CAST(SUM(b.n) AS BIGINT) AS cars
FROM places AS a JOIN places AS b
  ON 2 * 6371000 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
     + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) <= 500
GROUP BY a.Vehicle_Location
"""


def place_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """County and city names at most one character apart, with the cars and postal codes that speak for either."""
    shared_root(spark)
    return name_variants(registration_table(spark, data_dir), ["County", "City"], "Postal_Code").withColumnRenamed(
        "shared", "shared_postal_codes"
    )


PLACE_NAME_VARIANTS_SQL = """
WITH places AS (
  SELECT 'County' AS field, County AS name, Postal_Code FROM ev_table WHERE County IS NOT NULL
  UNION ALL
  SELECT 'City', City, Postal_Code FROM ev_table WHERE City IS NOT NULL
), names AS (
  SELECT field, name, COUNT(*) AS cars, list(DISTINCT Postal_Code) FILTER (Postal_Code IS NOT NULL) AS codes,
         trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' ') AS plain
  FROM places GROUP BY field, name
)
SELECT a.field, a.name, b.name AS variant, a.cars AS name_cars, b.cars AS variant_cars,
       CAST(len(list_intersect(coalesce(a.codes, []), coalesce(b.codes, []))) AS BIGINT) AS shared_postal_codes
FROM names AS a JOIN names AS b ON a.field = b.field AND a.name < b.name
WHERE a.plain = b.plain OR (abs(length(a.plain) - length(b.plain)) <= 1 AND (
  list_has_any(
    list_transform(range(1, length(a.plain) + 2), lambda i: a.plain[1:i - 1] || '|' || a.plain[i + 1:]),
    list_transform(range(1, length(b.plain) + 2), lambda i: b.plain[1:i - 1] || '|' || b.plain[i + 1:]))
  OR list_contains(list_transform(range(1, length(a.plain) + 1), lambda i: a.plain[1:i - 1] || a.plain[i + 1:]), b.plain)
  OR list_contains(list_transform(range(1, length(b.plain) + 1), lambda i: b.plain[1:i - 1] || b.plain[i + 1:]), a.plain)))
"""


def range_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How electric range is spread within each make, over the cars whose range is known."""
    shared_root(spark)
    known = registration_table(spark, data_dir).where("Electric_Range > 0")
    return percentiles(known, "Make", "Electric_Range", (10, 25, 50, 75, 90), "cars")


RANGE_PERCENTILES_SQL = """
SELECT Make, COUNT(*) AS cars,
       """ + ",\n       ".join(
    f"list_sort(list(Electric_Range))[CAST(ceil(COUNT(*) * {p} / 100.0) AS BIGINT)] AS p{p}" for p in (10, 25, 50, 75, 90)
) + """
FROM ev_table WHERE Electric_Range > 0 GROUP BY Make
"""


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of the table's columns how far the one determines the other."""
    shared_root(spark)
    return dependencies_between(registration_table(spark, data_dir), COLUMNS)


COLUMN_DEPENDENCIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS determinant, '{b}' AS dependent, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows,
       COUNT(*) AS determinant_values, CAST(COALESCE(SUM(n - kept), 0) AS BIGINT) AS exceptions
FROM (SELECT a, SUM(n) AS n, MAX(n) AS kept
      FROM (SELECT {a} AS a, {b} AS b, COUNT(*) AS n FROM ev_table WHERE {a} IS NOT NULL GROUP BY ALL) GROUP BY a)"""
    for a in COLUMNS for b in COLUMNS if a != b
)


def registration_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations by county, make and vehicle type, with every subtotal."""
    return reports.registration_cube(registration_table(spark, data_dir))


REGISTRATION_CUBE_SQL = """
SELECT County, Make, Electric_Vehicle_Type, GROUPING(County) = 1 AS all_counties, GROUPING(Make) = 1 AS all_makes,
       GROUPING(Electric_Vehicle_Type) = 1 AS all_types, COUNT(*) AS num_cars
FROM ev_table GROUP BY CUBE (County, Make, Electric_Vehicle_Type)
"""


def cars_per_utility(spark: SparkSession, data_dir: str) -> DataFrame:
    """The electric cars each utility has to supply."""
    return reports.cars_per_utility(registration_table(spark, data_dir))


CARS_PER_UTILITY_SQL = """
WITH named AS (
  SELECT list_distinct(list_filter(list_transform(string_split(coalesce(Electric_Utility, ''), '||'),
                                                  lambda x: trim(x, ' ')), lambda x: x <> '')) AS names
  FROM ev_table
)
SELECT utility, COUNT(*) AS num_cars, CAST(SUM(CAST(len(names) > 1 AS BIGINT)) AS BIGINT) AS shared_cars
FROM (SELECT names, unnest(CASE WHEN len(names) = 0 THEN [NULL] ELSE names END) AS utility FROM named) GROUP BY utility
"""


def distinct_vehicles_by_period(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """About how many different vehicles each period between snapshots saw, from summaries stored at ``summaries``."""
    summaries = summaries or new_location(spark, "vehicle-summaries")
    records = parse_integers(snapshot_records(spark, data_dir).select("source_file", "DOL_Vehicle_ID"))
    store_summaries(records, "source_file", "DOL_Vehicle_ID", summaries)
    return distinct_by_period(spark, summaries, "vehicles")
