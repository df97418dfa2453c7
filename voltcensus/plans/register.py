"""The register of vehicles over time: the current state, changes from month to month, and its history.

All jobs take typed rows of many snapshots of the whole register. A vehicle is
known by its DOL_Vehicle_ID, so rows meet in one shuffle on that column, and a
vehicle has only a few rows in each snapshot.

Months come from the delivered files rather than from rows: a month whose files
hold only headers is an empty register, and one without files is passed over.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltcensus.operators.frequency import count_by, pick_best, tie_break
from voltcensus.plans.ingest import conformed_rows, scan_source
from voltcensus.plans.reports import stack_reports
from voltcensus.schema import COLUMNS, SOURCE_FILE_COLUMN

VEHICLE = "DOL_Vehicle_ID"


def current_register(records: DataFrame, snapshot: str, unmatched: str) -> DataFrame:
    """One row per vehicle, as its last snapshot shows it.

    ``records`` has the table's columns and ``snapshot``, whose values sort by
    time. Adds ``last_snapshot`` and ``snapshots``, the number of snapshots
    that hold the vehicle. Values always come from one whole record: of several
    in the last snapshot, the greatest. Rows without a vehicle id cannot be
    matched and are written to ``unmatched`` as they are.
    """
    records.where(F.col(VEHICLE).isNull()).write.parquet(unmatched)
    row = F.struct(*COLUMNS)
    return (
        records.where(F.col(VEHICLE).isNotNull())
        .repartition(VEHICLE)
        .groupBy(VEHICLE, snapshot)
        .agg(F.max(row).alias("row"))
        .groupBy(VEHICLE)
        .agg(
            F.max_by("row", snapshot).alias("row"),
            F.max(snapshot).alias("last_snapshot"),
            F.count(F.lit(1)).alias("snapshots"),
        )
        .select("row.*", "last_snapshot", "snapshots")
    )


def monthly_exports(spark: SparkSession, source: str | list[str]) -> tuple[DataFrame, list[str]]:
    """Typed rows of all exports under ``source`` with their ``month``, and every month that has files.

    The month is the ``YYYY-MM`` in a file's name; a file without one is an error.
    """
    scan = scan_source(spark, source)
    of_name = lambda name: F.regexp_extract(name, r"(\d{4}-\d{2})[^/]*$", 1)
    months = [r[0] for r in scan.files.select(of_name("file_name")).distinct().collect()]
    if "" in months:
        raise ValueError(f"no month in the name of {scan.files.where(of_name('file_name') == '').first()['file_name']}")
    return conformed_rows(spark, source, scan).withColumn("month", of_name(SOURCE_FILE_COLUMN)), sorted(months)


def _calendar(months: Iterable[str]) -> Column:
    """All months in order; there is one short text for each, however large the register."""
    return F.lit(sorted(set(months))).cast("array<string>")


def register_changes(rows: DataFrame, month: str, months: Iterable[str]) -> DataFrame:
    """(``month``, ``DOL_Vehicle_ID``, ``change``): vehicles added, removed or changed since the month before.

    ``rows`` has the table's columns and ``month``; ``months`` names every month
    that was delivered. Each is compared with the one before it; the first has
    no changes. A vehicle's state is the set of its distinct rows, so repeats
    and order do not matter; states are compared by their size and 128 bits of
    hash.
    """
    calendar = _calendar(months)
    vehicle = Window.partitionBy(VEHICLE).orderBy("n")
    # Hashes skip NULLs, so they also cover which columns are NULL.
    absent = [F.col(c).isNull() for c in COLUMNS]
    states = (
        rows.where(F.col(VEHICLE).isNotNull())
        .select(
            VEHICLE,
            F.array_position(calendar, F.col(month)).alias("n"),
            F.xxhash64(*COLUMNS, *absent).alias("a"),
            F.xxhash64(*absent, *reversed(COLUMNS)).alias("b"),
        )
        .distinct()
        .groupBy(VEHICLE, "n")
        .agg(F.struct(F.count(F.lit(1)), F.bit_xor("a"), F.bit_xor("b")).alias("state"))
        .withColumns({
            "before": F.lag("n").over(vehicle), "after": F.lead("n").over(vehicle), "old": F.lag("state").over(vehicle)
        })
    )
    follows = F.coalesce(F.col("before") == F.col("n") - 1, F.lit(False))
    arrival = F.when(~follows & (F.col("n") > 1), "added").when(follows & (F.col("old") != F.col("state")), "changed")
    leaves = F.coalesce(F.col("after") != F.col("n") + 1, F.lit(True)) & (F.col("n") < F.size(calendar))
    events = F.array(
        F.struct(F.col("n").alias("n"), arrival.alias("change")),
        F.struct((F.col("n") + 1).alias("n"), F.when(leaves, "removed").alias("change")),
    )
    return (
        states.select(VEHICLE, F.explode(events).alias("event"))
        .where("event.change is not null")
        .select(F.get(calendar, F.col("event.n") - 1).alias("month"), VEHICLE, F.col("event.change").alias("change"))
    )


def register_history(rows: DataFrame, month: str, months: Iterable[str]) -> DataFrame:
    """The table's columns, ``valid_from`` and ``valid_to``: each distinct record and the months that hold it.

    ``rows`` has the table's columns and ``month``; ``months`` names every month
    that was delivered. A record that is missing in some month and comes back
    has a row for each unbroken run of months, so :func:`as_of` gives exactly
    the distinct records of any month. Records meet in one shuffle, at most
    once for each month and task.
    """
    calendar = _calendar(months)
    place = F.array_position(calendar, F.col(month)).cast("int")
    held = rows.groupBy(*COLUMNS).agg(F.array_sort(F.collect_set(place)).alias("_held"))
    first = F.filter("_held", lambda n: ~F.array_contains("_held", n - 1))
    last = F.filter("_held", lambda n: ~F.array_contains("_held", n + 1))
    runs = held.select(*COLUMNS, F.explode(F.arrays_zip(first.alias("first"), last.alias("last"))).alias("_run"))
    named = lambda end: F.get(calendar, F.col(f"_run.{end}") - 1)
    return runs.select(*COLUMNS, named("first").alias("valid_from"), named("last").alias("valid_to"))


def as_of(history: DataFrame, month: str) -> DataFrame:
    """The distinct records that the register held in ``month``, from its history."""
    return history.where((F.col("valid_from") <= month) & (F.col("valid_to") >= month)).select(*COLUMNS)


def reports_by_month(history: DataFrame, months: Iterable[str]) -> DataFrame:
    """The four registration reports as of every month, stacked, with ``month``.

    All months are counted together in one pass for each report: a row of the
    history counts for every month of its period, and is added up with others
    before it is shuffled.
    """
    covered = F.filter(_calendar(months), lambda m: (m >= F.col("valid_from")) & (m <= F.col("valid_to")))
    keys = ["City", "Postal_Code", "Make", "Model", "Model_Year"]
    rows = history.select(*keys, F.explode(covered).alias("month"))
    pairs = ["Make", "Model"]
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.col("popularity").desc(), *tie_break(pairs)))
    top_three = count_by(rows, ["month", *pairs], "popularity").withColumn("_rank", rank).where("_rank <= 3").drop("_rank")
    per_code = count_by(rows, ["month", "Postal_Code", *pairs], "popularity")
    return stack_reports(
        count_by(rows, ["month", "City"], "num_electric_cars"),
        top_three,
        pick_best(per_code, ["month", "Postal_Code"], pairs, "popularity"),
        count_by(rows, ["month", "Model_Year"], "num_cars"),
        keep=["month"],
    )
