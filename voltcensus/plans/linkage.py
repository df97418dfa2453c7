"""Finding out which known vehicle a record without a vehicle id belongs to.

A record is described by several keys, each the vehicle's ten VIN characters with
a group of other fields: all of them, the place, or what kind of car it is with a
part of the place. The first key that known records share decides: if they all
belong to one vehicle it is that one, and if not the record stays without an id.
So fields that a move or a typing error has changed do not matter as long as the
others tell the vehicle apart.

Known records are reduced to one row for each key before they are joined, so no
record is compared with all vehicles of a common VIN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltcensus.plans.register import VEHICLE
from voltcensus.schema import COLUMNS

PLACE = ("County", "City", "State", "Postal_Code", "Legislative_District", "Vehicle_Location", "Electric_Utility", "Census_Tract")
CAR = ("Make", "Model", "Model_Year", "Electric_Vehicle_Type", "CAFV_Eligibility", "Electric_Range", "Base_MSRP")

# From the most telling to the least; each is used with the VIN.
KEYS = (
    (*PLACE, *CAR),
    PLACE,
    ("Vehicle_Location", "Census_Tract", "Legislative_District", *CAR),
    ("Postal_Code", *CAR),
    ("Vehicle_Location", "Postal_Code"),
    ("Census_Tract", "Postal_Code"),
)


def _key(nth: int) -> Column:
    """64 bits of hash that are equal for records equal in VIN and the fields of the ``nth`` key, NULL included."""
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in ("VIN", *KEYS[nth])]
    return F.xxhash64(F.concat_ws("\x1f", F.lit(str(nth)), *texts))


def find_vehicles(records: DataFrame, known: DataFrame) -> DataFrame:
    """``records`` with ``DOL_Vehicle_ID`` filled in from the ``known`` records that fit, or NULL if none decides.

    Both have the table's columns; ``records`` keeps its others. Equal records
    get equal ids. A record without a VIN, or without anything but a VIN, is not
    taken for any vehicle, and an id that ``records`` has already is not used.
    """
    keys = F.array(*[_key(n) for n in range(len(KEYS))])
    listed = known.where(F.col(VEHICLE).isNotNull() & F.col("VIN").isNotNull()).select(VEHICLE, F.explode(keys).alias("_k"))
    vehicles = listed.groupBy("_k").agg(F.min(VEHICLE).alias("_low"), F.max(VEHICLE).alias("_high"))

    described = F.coalesce(*[F.col(c).cast("string") for c in (*PLACE, *CAR)]).isNotNull() & F.col("VIN").isNotNull()
    texts = records.select(*[c for c in COLUMNS if c != VEHICLE]).where(described).distinct()
    asked = texts.select(_key(0).alias("_record"), F.posexplode(keys).alias("_nth", "_k"))
    decided = asked.join(vehicles, "_k").groupBy("_record").agg(
        F.min_by(F.when(F.col("_low") == F.col("_high"), F.col("_low")), F.col("_nth")).alias("_vehicle")
    )
    found = records.withColumn("_own", _key(0)).join(decided, F.col("_own") == F.col("_record"), "left")
    return found.select(*[F.col("_vehicle").alias(VEHICLE) if c == VEHICLE else F.col(c) for c in records.columns])
