"""Fill-in-the-middle training texts by counted patterns.

A text is cut at two seeded places into prefix, middle and suffix, and its parts
are put in another order, each behind a marker, so that a model learns to write
what stands between two given ends. One pattern count gives a text's length in
units; a pattern made for each row, with the two lengths as its counts, then
finds all three parts in one match and puts them in their new order. Counted
quantifiers are possessive, so a match never goes back over a long text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKERS = ("<P>", "<S>", "<M>")
"""What stands before the prefix, the suffix and the middle."""

BLOCK = 64
"""Units that a text's length is counted by; only what is left at its end is counted one by one."""


def count_units(text: Column, unit: str = ".") -> Column:
    """How many matches of ``unit`` a text has, one after another from its start.

    A count keeps what it matches in memory, which for single characters takes
    many times the text; blocks of units take little more than the text.
    """
    block = f"(?s)(?:{unit}){{{BLOCK}}}+"
    blocks, steps = F.regexp_count(text, F.lit(block)), F.regexp_count(text, F.lit(f"{block}|{unit}"))
    return blocks.cast("long") * (BLOCK - 1) + steps


def _draw(key: Column, place: int) -> Column:
    """The ``place``-th group of eight digits of a hexadecimal hash as a number."""
    return F.conv(F.substring(key, 8 * place + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame,
    *,
    unit: str = ".",
    markers: tuple[str, str, str] = MARKERS,
    moved_percent: int = 90,
    suffix_first_percent: int = 20,
    seed: int = 1,
) -> DataFrame:
    """``docs`` with ``n``, ``form``, ``prefix_units``, ``middle_units`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``: the text as it is, without cuts. Of all texts ``moved_percent``
    are rearranged, ``suffix_first_percent`` of those with the suffix first.
    ``unit`` is one element of a Java pattern that matches everywhere, such as
    ``.`` for code points or ``\\X`` for what readers see as one character;
    ``n`` is the text's length in it.

    Both cuts are drawn from ``seed`` and ``doc_id``, so a run that is repeated
    gives the same texts, and rows that repeat a doc_id draw the same numbers.
    Null texts count as empty. Empty texts and those that hold a marker stay
    plain. A null doc_id draws like an empty one. Columns of ``docs`` named
    like the new ones are replaced.
    """
    _check(markers)
    before, between, last = (F.lit(m) for m in markers)
    docs = docs.drop("n", "form", "prefix_units", "middle_units", "output")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    text = F.coalesce("text", F.lit(""))
    one, two = (F.pmod(_draw(F.col("_key"), place), F.col("n") + 1) for place in (0, 1))
    plain = (F.col("n") == 0) | (_draw(F.col("_key"), 2) % 100 >= moved_percent)
    for marker in (before, between, last):
        plain = plain | F.contains(text, marker)
    form = F.when(plain, "plain").when(_draw(F.col("_key"), 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    group = lambda units: F.concat(F.lit(f"((?:{unit}){{"), units.cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit(r"(?s)\A"), group(F.col("prefix_units")), group(F.col("middle_units")), F.lit(r"(.*+)\z"))
    prefix, suffix, middle = (re.sub(r"([\\$])", r"\\\1", m) + f"${g}" for m, g in zip(markers, (1, 3, 2), strict=True))
    order = F.when(F.col("form") == "spm", suffix + prefix + middle).otherwise(prefix + suffix + middle)
    moved = F.col("form") != "plain"
    return (
        docs.withColumns({"_key": key, "n": count_units(text, unit)})
        .withColumns({"form": form, "_from": F.least(one, two), "_to": F.greatest(one, two)})
        .withColumns({
            "prefix_units": F.when(moved, F.col("_from")), "middle_units": F.when(moved, F.col("_to") - F.col("_from"))
        })
        .withColumn("output", F.when(moved, F.regexp_replace(text, pattern, order)).otherwise(text))
        .drop("_key", "_from", "_to")
    )


def restore(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    _check(markers)
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in markers))
    in_order = F.when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.concat(parts[1], parts[3], parts[2]))
    return F.when(form == "plain", output).otherwise(in_order)


def _check(markers: tuple[str, str, str]) -> None:
    """Markers must be told from each other and from any text beside them."""
    first = {m[:1] for m in markers}
    if len(set(markers)) < 3 or "" in first or any(c in m[1:] for c in first for m in markers) or any(
        a != b and b.startswith(a) for a in markers for b in markers
    ):
        raise ValueError(f"markers must differ and hold their first characters nowhere else: {markers}")
