"""Column expressions that turn raw registration text into typed values.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; no Python runs per row.

Integer text rule: after trimming ASCII white space, a value must be an
optional ``+`` or ``-`` followed by ASCII digits. ``'007'`` is 7, ``'+5'`` is 5,
``' 12 '`` is 12. Anything else (``'12.0'``, ``'1e3'``, ``'1,000'``, ``'0x1F'``,
``'2_021'``, Arabic-Indic digits, a trailing U+2028) is not a whole number.
A whole number that does not fit the column's type is an error that fails the
job, whatever the session's ANSI setting: the digits are matched once, cast
with ``try_cast`` (NULL rather than an error beyond the bigint range), range
checked, and ``raise_error`` stops the task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltcensus.schema import COLUMN_TYPES, COLUMNS, INTEGER_COLUMNS

# Optional sign and ASCII digits between ASCII white space; \z rather than $
# so that a trailing Unicode line separator does not match.
_WHOLE_NUMBER = r"^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*\z"

# Value range per integer type.
_RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def empty_to_null(value: Column) -> Column:
    """NULL for the empty string; every other value, NULL included, unchanged."""
    return F.nullif(value, F.lit(""))


def whole_number_text(text: Column) -> Column:
    """The signed digits of a whole number, '' for other text, NULL for NULL."""
    return F.regexp_extract(text, _WHOLE_NUMBER, 1)


def _parse_whole_number(
    text: Column, sql_type: str, column_name: str, *, strict: bool, number: Column | None = None
) -> Column:
    if sql_type not in _RANGES:
        raise ValueError(f"not an integer type: {sql_type}")
    low, high = _RANGES[sql_type]
    # ``number`` may be precomputed in an earlier projection so that the
    # regular expression runs once per value.
    if number is None:
        number = whole_number_text(text)
    # Exact for every whole number that fits a bigint; NULL beyond that.
    value = number.try_cast("bigint")
    fits = value.isNotNull() & (value >= F.lit(low)) & (value <= F.lit(high))
    out_of_range = F.raise_error(
        F.concat(
            F.lit(f"[OUT_OF_RANGE] value out of range for {column_name} {sql_type.upper()}: '"),
            text,
            F.lit("'"),
        )
    )
    not_a_number: Column = F.lit(None).cast(sql_type)
    if strict:
        not_a_number = F.raise_error(
            F.concat(
                F.lit(f"[CONVERSION_ERROR] cannot convert to {sql_type.upper()} in {column_name}: '"),
                text,
                F.lit("'"),
            )
        )
    return (
        F.when(text.isNull() | (text == F.lit("")), F.lit(None).cast(sql_type))
        .when(number == F.lit(""), not_a_number)
        .when(fits, value.cast(sql_type))
        .otherwise(out_of_range)
    )


def converts(text: Column, sql_type: str) -> Column:
    """True when ``text`` is NULL, empty, or a whole number within ``sql_type``."""
    low, high = _RANGES[sql_type]
    value = whole_number_text(text).try_cast("bigint")
    return (
        text.isNull()
        | (text == F.lit(""))
        | (value.isNotNull() & (value >= F.lit(low)) & (value <= F.lit(high)))
    )


def in_range(text: Column, sql_type: str) -> Column:
    """False only for a whole number that does not fit ``sql_type``."""
    return converts(text, sql_type) | (whole_number_text(text) == F.lit(""))


def lenient_integer(
    text: Column, sql_type: str = "int", column_name: str = "value", *, number: Column | None = None
) -> Column:
    """Parse a whole number; other text becomes NULL, out of range fails."""
    return _parse_whole_number(text, sql_type, column_name, strict=False, number=number)


def strict_integer(
    text: Column, sql_type: str = "int", column_name: str = "value", *, number: Column | None = None
) -> Column:
    """Parse a whole number; empty text is NULL, anything else not in range fails."""
    return _parse_whole_number(text, sql_type, column_name, strict=True, number=number)


def map_columns(df: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Select ``columns`` from ``df`` by exact, case-sensitive name, in that order.

    A column ``df`` lacks becomes all NULL strings; columns not asked for are
    dropped. Names are matched in Python and read by position, so Spark's
    case-insensitive resolution can never bind ``city`` to ``City``.
    """
    present = {name: i for i, name in enumerate(df.columns)}  # the last duplicate wins
    positional = df.toDF(*[f"_pos{i}" for i in range(len(df.columns))])
    return positional.select(
        *[
            (F.col(f"_pos{present[name]}") if name in present else F.lit(None))
            .cast("string")
            .alias(name)
            for name in columns
        ]
    )


def blank_to_null(df: DataFrame, columns: Iterable[str] = COLUMNS) -> DataFrame:
    """Apply :func:`empty_to_null` to each of ``columns``, keeping column order."""
    wanted = set(columns)
    return df.select(*[empty_to_null(F.col(c)).alias(c) if c in wanted else F.col(c) for c in df.columns])


def parse_integers(df: DataFrame, *, strict: bool = False, columns: Iterable[str] = INTEGER_COLUMNS) -> DataFrame:
    """Type the integer columns of a text frame; the others pass through.

    As in :func:`type_records`, each value is matched once in a first
    projection and typed in a second.
    """
    wanted = [c for c in df.columns if c in set(columns)]
    matched = df.select("*", *[whole_number_text(F.col(c)).alias(f"_number_{c}") for c in wanted])
    parse = strict_integer if strict else lenient_integer
    return matched.select(
        *[
            parse(F.col(c), COLUMN_TYPES[c], c, number=F.col(f"_number_{c}")).alias(c) if c in wanted else F.col(c)
            for c in df.columns
        ]
    )


def type_records(df: DataFrame, *, strict: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """The 17 typed table columns (plus ``keep``) from text columns of the same names.

    Two projections: the first matches each integer field against the
    whole-number pattern once, the second types every column from it. Spark
    keeps the two apart because the match is used more than once, so the
    regular expression runs once per value.
    """
    matched = df.select(
        *[F.col(c) for c in COLUMNS],
        *[whole_number_text(F.col(c)).alias(f"_number_{c}") for c in INTEGER_COLUMNS],
        *[F.col(k) for k in keep],
    )
    parse = strict_integer if strict else lenient_integer
    return matched.select(
        *[
            (
                parse(F.col(c), COLUMN_TYPES[c], c, number=F.col(f"_number_{c}"))
                if COLUMN_TYPES[c] != "string"
                else empty_to_null(F.col(c))
            ).alias(c)
            for c in COLUMNS
        ],
        *[F.col(k) for k in keep],
    )


def conform(df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Raw records to typed table rows: map by name, empty to NULL, parse integers.

    Row count is preserved: nothing is filtered or deduplicated. With
    ``strict=True`` an integer field that is not a whole number fails the job
    instead of becoming NULL.
    """
    return type_records(map_columns(df), strict=strict)
