"""The four registration reports, plus the wider counts they are built from.

Each report takes a DataFrame with the typed table's columns and returns a
lazy DataFrame with fixed column names:

========================  =============================================  ======================
report                    columns                                        order
========================  =============================================  ======================
cars_per_city             City, num_electric_cars                        count descending
top_three_vehicles        Make, Model, popularity                        count descending, <= 3
top_vehicle_per_postal    Postal_Code, Make, Model, popularity           none
cars_per_model_year       Model_Year, num_cars                           count descending
========================  =============================================  ======================

Text keys compare exactly (case, padding and Unicode form matter) and NULL is
a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltcensus.operators.frequency import count_by, sorted_counts, top_k, top_per_group

# Column layout of the stacked reports; a report fills only its own columns.
STACKED_SCHEMA = (
    "report string, City string, Postal_Code string, Make string, Model string, Model_Year int, count bigint"
)


def cars_per_city(table: DataFrame) -> DataFrame:
    """Registered cars per city, largest count first."""
    return sorted_counts(table, ["City"], "num_electric_cars")


def cars_per_model_year(table: DataFrame) -> DataFrame:
    """Registered cars per model year, ordered by count rather than by year."""
    return sorted_counts(table, ["Model_Year"], "num_cars")


def make_model_counts(table: DataFrame) -> DataFrame:
    """Registrations for every (Make, Model) pair, largest count first."""
    return sorted_counts(table, ["Make", "Model"], "popularity")


def top_vehicles(table: DataFrame, k: int) -> DataFrame:
    """The ``k`` (Make, Model) pairs with the most registrations."""
    return top_k(table, ["Make", "Model"], k, "popularity")


def top_three_vehicles(table: DataFrame) -> DataFrame:
    """The three (Make, Model) pairs with the most registrations."""
    return top_vehicles(table, 3)


def postal_vehicle_counts(table: DataFrame) -> DataFrame:
    """Registrations for every (Postal_Code, Make, Model) combination."""
    return count_by(table, ["Postal_Code", "Make", "Model"], "popularity")


def top_vehicle_per_postal_code(table: DataFrame) -> DataFrame:
    """For each postal code (NULL included) the make and model registered most."""
    return top_per_group(table, "Postal_Code", ["Make", "Model"], "popularity")


def cars_per_city_and_state(table: DataFrame) -> DataFrame:
    """Registered cars per (City, State), largest count first.

    Separates same-named cities in different states, which the city report
    counts as one group.
    """
    return sorted_counts(table, ["City", "State"], "num_electric_cars")


def repeated_rows(table: DataFrame) -> DataFrame:
    """Rows that occur more than once, exactly (NULLs equal), with their count.

    Copies are combined in the partial aggregate before the shuffle, so a row
    repeated millions of times sends one partial count per task.
    """
    return (
        table.groupBy(*table.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def registration_cube(table: DataFrame) -> DataFrame:
    """Registrations by county, make and vehicle type with all subtotals and the grand total.

    ``all_counties``, ``all_makes`` and ``all_types`` say which columns a row
    totals over; a NULL without its flag is a group of its own. Rows are counted
    by all three columns first, and only those counts are added up eight times.
    """
    keys = {"County": "all_counties", "Make": "all_makes", "Electric_Vehicle_Type": "all_types"}
    cells = count_by(table, list(keys), "num_cars")
    totals = [F.grouping(key).cast("boolean").alias(flag) for key, flag in keys.items()]
    return cells.cube(*keys).agg(*totals, F.sum("num_cars").alias("num_cars"))


def cars_per_utility(table: DataFrame) -> DataFrame:
    """Cars that each utility has to supply, and how many of them name another one too.

    A car may name several utilities, separated by ``||``, and counts once for
    each; cars that name none are the group NULL.
    """
    listed = F.transform(F.split("Electric_Utility", r"\|\|"), lambda name: F.trim(name))
    names = F.array_distinct(F.filter(F.coalesce(listed, F.array()), lambda name: name != ""))
    counted = count_by(table.select(names.alias("names")), ["names"], "cars")
    named = counted.select(F.explode_outer("names").alias("utility"), "cars", F.size("names").alias("named"))
    shared = F.sum(F.when(F.col("named") > 1, F.col("cars")).otherwise(0))
    return named.groupBy("utility").agg(F.sum("cars").alias("num_cars"), shared.alias("shared_cars"))


def drop_null_year(year_counts: DataFrame) -> DataFrame:
    """Per-year counts without the NULL-year group, as written by year."""
    return year_counts.where(F.col("Model_Year").isNotNull())


# Key columns of the stacked layout, with their types.
_STACKED_KEYS = (("City", "string"), ("Postal_Code", "string"), ("Make", "string"), ("Model", "string"),
                 ("Model_Year", "int"))


def _stacked_part(result: DataFrame, label: str, count_column: str, keep: Sequence[str]) -> DataFrame:
    present = set(result.columns)
    return result.select(
        *keep,
        F.lit(label).alias("report"),
        *[(F.col(c) if c in present else F.lit(None)).cast(t).alias(c) for c, t in _STACKED_KEYS],
        F.col(count_column).cast("bigint").alias("count"),
    )


def stack_reports(
    city: DataFrame, top_three: DataFrame, per_postal: DataFrame, per_year: DataFrame, *, keep: Sequence[str] = ()
) -> DataFrame:
    """Stack the four report results into one frame labelled by report, after the columns ``keep`` that all have."""
    return (
        _stacked_part(city, "cars_per_city", "num_electric_cars", keep)
        .unionByName(_stacked_part(top_three, "top_three_vehicles", "popularity", keep))
        .unionByName(_stacked_part(per_postal, "top_vehicle_per_postal_code", "popularity", keep))
        .unionByName(_stacked_part(per_year, "cars_per_model_year", "num_cars", keep))
    )


def all_reports(table: DataFrame) -> DataFrame:
    """The four reports over ``table``, stacked with a report label."""
    return stack_reports(
        cars_per_city(table), top_three_vehicles(table), top_vehicle_per_postal_code(table), cars_per_model_year(table)
    )
