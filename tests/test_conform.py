"""Header mapping, empty-to-NULL and integer parsing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixtures import SAMPLE_ROWS, SAMPLE_TYPED
from voltcensus.functions.conform import conform, lenient_integer, map_columns, strict_integer
from voltcensus.schema import COLUMNS, FIELDS, TABLE_SCHEMA


def _records(spark, rows, columns=COLUMNS):
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns))


def test_schema_has_seventeen_typed_columns():
    assert len(FIELDS) == 17
    assert [f.name for f in TABLE_SCHEMA.fields] == list(COLUMNS)
    types = {f.name: f.dataType.simpleString() for f in TABLE_SCHEMA.fields}
    assert types["Model_Year"] == "int" and types["DOL_Vehicle_ID"] == "bigint"
    assert sum(t == "string" for t in types.values()) == 13


def test_sample_rows_conform_to_expected_values(spark):
    # The sample rows contain no quoted commas, so a plain split gives the fields.
    raw = [tuple(row.split(",")) for row in SAMPLE_ROWS]
    got = conform(_records(spark, raw)).collect()
    assert [tuple(r) for r in got] == SAMPLE_TYPED
    assert conform(_records(spark, raw)).schema == TABLE_SCHEMA


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2021", 2021), ("300", 300), ("79999", 79999), ("0", 0), ("007", 7), ("+5", 5), ("-5", -5),
        (" 12 ", 12), ("\t12", 12), ("-0", 0), ("2147483647", 2147483647), ("-2147483648", -2147483648),
        ("invalid", None), ("12.0", None), ("1e3", None), ("1,000", None), ("1_000", None), ("0x1F", None),
        (" ", None), ("", None), (None, None), ("12\u2028", None), ("\u0662\u0660", None), ("2O21", None),
        ("N/A", None), ("+", None), ("--5", None), ("12 3", None),
    ],
)
def test_lenient_integer(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(lenient_integer(F.col("v"), "int", "v")).first()[0] == expected


def test_out_of_range_integer_fails_whatever_ansi_says(spark):
    df = spark.createDataFrame([("2147483648",)], "v string")
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            with pytest.raises(Exception, match="OUT_OF_RANGE"):
                df.select(lenient_integer(F.col("v"), "int", "v")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    # The same text fits a bigint column.
    assert df.select(lenient_integer(F.col("v"), "bigint", "v")).first()[0] == 2147483648
    huge = spark.createDataFrame([("0000099999999999999999999",)], "v string")
    with pytest.raises(Exception, match="OUT_OF_RANGE"):
        huge.select(lenient_integer(F.col("v"), "bigint", "v")).collect()
    padded = spark.createDataFrame([("000000000000002147483647",)], "v string")
    assert padded.select(lenient_integer(F.col("v"), "int", "v")).first()[0] == 2147483647


def test_strict_integer_rejects_junk(spark):
    ok = spark.createDataFrame([("42",), (None,)], "v string")
    assert [r[0] for r in ok.select(strict_integer(F.col("v"), "int", "v")).collect()] == [42, None]
    bad = spark.createDataFrame([("not a year",)], "v string")
    with pytest.raises(Exception, match="CONVERSION_ERROR"):
        bad.select(strict_integer(F.col("v"), "int", "v")).collect()


def test_empty_to_null_keeps_other_text_exact(spark):
    row = {c: "" for c in COLUMNS}
    row.update(City=" ", County="  7", State="NULL", Make="null", Model="É", VIN="Istdale ")
    got = conform(_records(spark, [tuple(row[c] for c in COLUMNS)])).first().asDict()
    assert got["City"] == " " and got["County"] == "  7" and got["State"] == "NULL"
    assert got["Make"] == "null" and got["Model"] == "É" and got["VIN"] == "Istdale "
    assert got["Postal_Code"] is None and got["Model_Year"] is None and got["Census_Tract"] is None


def test_map_columns_binds_by_exact_name(spark):
    # Made-up records: reordered columns, a lower-case 'city', an extra column, no Make.
    columns = ["city", "Model", "VIN", "extra", *[c for c in COLUMNS if c not in ("City", "Model", "VIN", "Make")]]
    values = ["lower", "M", "V", "x", *[c.lower() for c in columns[4:]]]
    df = spark.createDataFrame([tuple(values)], ", ".join(f"`{c}` string" for c in columns))
    got = map_columns(df).first().asDict()
    assert list(got) == list(COLUMNS)
    assert got["City"] is None and got["Make"] is None
    assert got["Model"] == "M" and got["VIN"] == "V" and got["County"] == "county"


def test_conform_keeps_every_row(spark):
    rows = [tuple("" for _ in COLUMNS)] * 3 + [tuple("x" for _ in COLUMNS)]
    assert conform(_records(spark, rows)).count() == 4
