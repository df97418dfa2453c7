"""Pairs of names that differ by at most one character.

Two names are one insertion, deletion or replacement apart exactly if they, or
they with one character left out, have a text in common. So every distinct name
is listed under itself and each of its shortened forms, names that share a form
meet in a join, and the few that meet are confirmed by their edit distance. No
name is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def folded(name: Column) -> Column:
    """A name in lower case, without spaces at its ends and with single ones inside."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def _forms(name: Column) -> Column:
    """``name`` and every text that is left when one of its characters goes."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length(name), F.lit(1))),
        lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name))),
    )
    return F.array_distinct(F.concat(F.array(name), shorter))


def name_variants(df: DataFrame, columns: list[str], evidence: str) -> DataFrame:
    """(``field``, ``name``, ``variant``, ``name_cars``, ``variant_cars``, ``shared``): pairs of similar names in each of ``columns``.

    Names are compared folded, but given as they are stored, the smaller first.
    ``name_cars`` and ``variant_cars`` count the rows with each, ``shared`` the
    distinct non-NULL values of ``evidence`` that occur with both.
    """
    fields = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("name")) for c in columns]))
    rows = df.select(fields.alias("_f"), F.col(evidence).alias("_seen")).select("_f.*", "_seen").where(F.col("name").isNotNull())
    places = rows.groupBy("field", "name", "_seen").agg(F.count(F.lit(1)).alias("cars")).checkpoint()
    names = places.groupBy("field", "name").agg(F.sum("cars").alias("cars")).withColumn("plain", folded(F.col("name")))

    listed = names.select("field", "plain").distinct().withColumn("form", F.explode(_forms(F.col("plain"))))
    met = listed.join(listed.withColumnRenamed("plain", "other"), ["field", "form"]).where(F.levenshtein("plain", "other") <= 1)
    similar = met.select("field", "plain", "other").distinct()
    left = names.select("field", "plain", "name", F.col("cars").alias("name_cars"))
    right = names.select("field", F.col("plain").alias("other"), F.col("name").alias("variant"), F.col("cars").alias("variant_cars"))
    pairs = similar.join(left, ["field", "plain"]).join(right, ["field", "other"]).where(F.col("name") < F.col("variant"))
    pairs = pairs.select("field", "name", "variant", "name_cars", "variant_cars")

    known = places.where(F.col("_seen").isNotNull()).select("field", "name", "_seen")
    both = pairs.join(known, ["field", "name"]).join(known.withColumnRenamed("name", "variant"), ["field", "variant", "_seen"])
    shared = both.groupBy("field", "name", "variant").agg(F.count(F.lit(1)).alias("_shared"))
    return pairs.join(shared, ["field", "name", "variant"], "left").withColumn("shared", F.coalesce("_shared", F.lit(0))).drop("_shared")
