"""The typed registration table: its columns, types and source headers.

Everything else derives from the single list below: the Spark schema of the
table, the headers used when binding CSV files by name, and the set of
integer columns that are parsed from text.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Source CSV header, table column and SQL type of the 17 registration fields,
# in the table's column order.
FIELDS: tuple[tuple[str, str, str], ...] = (
    ("VIN (1-10)", "VIN", "string"),
    ("County", "County", "string"),
    ("City", "City", "string"),
    ("State", "State", "string"),
    ("Postal Code", "Postal_Code", "string"),
    ("Model Year", "Model_Year", "int"),
    ("Make", "Make", "string"),
    ("Model", "Model", "string"),
    ("Electric Vehicle Type", "Electric_Vehicle_Type", "string"),
    ("Clean Alternative Fuel Vehicle (CAFV) Eligibility", "CAFV_Eligibility", "string"),
    ("Electric Range", "Electric_Range", "int"),
    ("Base MSRP", "Base_MSRP", "int"),
    ("Legislative District", "Legislative_District", "string"),
    ("DOL Vehicle ID", "DOL_Vehicle_ID", "bigint"),
    ("Vehicle Location", "Vehicle_Location", "string"),
    ("Electric Utility", "Electric_Utility", "string"),
    ("2020 Census Tract", "Census_Tract", "string"),
)

COLUMNS: tuple[str, ...] = tuple(column for _, column, _ in FIELDS)
COLUMN_TYPES: dict[str, str] = {column: sql_type for _, column, sql_type in FIELDS}
INTEGER_COLUMNS: tuple[str, ...] = tuple(c for c, t in COLUMN_TYPES.items() if t != "string")

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType()}

TABLE_SCHEMA = T.StructType(
    [T.StructField(column, _SPARK_TYPES[sql_type], True) for _, column, sql_type in FIELDS]
)

# Written beside the 17 columns in every load: the file a row came from (NULL
# for rows not loaded from a file). Not part of the declared schema, so table
# reads never return it; per-file reconciliation counts it.
SOURCE_FILE_COLUMN = "_source_file"

TABLE_DDL = ", ".join(f"`{c}` {t.upper()}" for c, t in COLUMN_TYPES.items())
