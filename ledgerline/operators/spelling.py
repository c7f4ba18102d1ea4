"""Matching misspelt texts to known names without comparing every text with every name.

Two texts within a distance of two can both be turned into one text by deleting at most two
characters each. So texts and names meet on what is left of them after deletions, and only those that
meet are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparison_key(text: str | Column) -> Column:
    """A text in lower case, without surrounding white space, and with plain spaces for no-break ones."""
    col = F.col(text) if isinstance(text, str) else text
    return F.lower(F.regexp_replace(F.translate(col, "\u00a0", " "), r"\A\s+|\s+\z", ""))


def without_characters(text: Column, most: int) -> Column:
    """The distinct texts left after deleting up to ``most`` characters."""
    def shorter(t: Column) -> Column:
        places = F.when(F.length(t) > 0, F.sequence(F.lit(1), F.length(t))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))

    left = last = F.array(text)
    for _ in range(most):
        last = F.array_distinct(F.flatten(F.transform(last, shorter)))
        left = F.concat(left, last)
    return F.array_distinct(left)


def nearest_names(texts: DataFrame, names: DataFrame, most: int = 2) -> DataFrame:
    """The name nearest to each text: ``text, name, distance``, for texts with one within ``most``.

    ``texts`` and ``names`` each have one column, ``text`` and ``name``, without repeats. The distance is the
    fewest characters to insert, delete or replace between their comparison keys. A text whose smallest
    distance is shared by two names has no nearest one. Texts much longer than every name cannot match
    and are not taken apart.
    """
    known = names.select("name", comparison_key("name").alias("name_key"))
    longest = known.agg(F.max(F.length("name_key"))).first()[0] or 0
    keyed = texts.select(comparison_key("text").alias("key")).where(F.length("key") <= longest + most).distinct()
    met = keyed.withColumn("left", F.explode(without_characters(F.col("key"), most))).join(
        known.withColumn("left", F.explode(without_characters(F.col("name_key"), most))), "left").select("key", "name", "name_key").distinct()
    near = met.withColumn("distance", F.levenshtein("key", "name_key")).where(F.col("distance") <= most)
    found = near.groupBy("key").agg(
        F.min("distance").alias("distance"), F.min_by("name", "distance").alias("name"),
        F.array_agg("distance").alias("all")).where(F.size(F.filter("all", lambda d: d == F.col("distance"))) == 1)
    return texts.join(found, comparison_key("text") == F.col("key")).select("text", "name", "distance")
