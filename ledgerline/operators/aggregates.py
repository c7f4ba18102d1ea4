"""Grouped aggregations with exact decimal semantics.

Means of ``decimal(38,4)`` values follow Spark's decimal average: the mean is exact to 8 places
(rounded half-up) and is then rounded half-up again to 4 places for storage. Both Spark steps
run as a partial aggregate before the shuffle and a final one after it, so a hot key costs one
row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.formatting import rescale_decimal

MEAN_TYPE = "decimal(38,8)"
STORED_TYPE = "decimal(38,4)"


def decimal_mean(c: str | Column) -> Column:
    """Mean of a decimal column rounded half-up to 8 places; null values are skipped.

    ``try_avg`` returns null instead of failing if an exact sum would exceed 38 digits.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.try_avg(col).cast(MEAN_TYPE)


def wide_mean(c: str | Column) -> Column:
    """Mean of a decimal column rounded to 4 places, for means of over 30 digits before the point.

    Whole parts and rests are averaged apart, which leaves the whole parts room for 34 digits.
    """
    col = F.col(c) if isinstance(c, str) else c
    whole = col.cast("decimal(38,0)")
    return F.try_add(F.try_avg(whole), F.try_avg((col - whole).cast("decimal(5,4)")).cast(STORED_TYPE))


def mean_of_sum(total: str, count: str) -> Column:
    """The mean rounded half-up to 8 places, from a ``decimal(38,4)`` sum and the number of values; null for none.

    For sums kept apart from their rows. The division leaves no remainder, so nothing is rounded
    twice. Sums of over 24 digits before the point give null.
    """
    n = F.col(count).cast("decimal(18,0)")
    twice = F.abs(F.col(total).try_cast("decimal(28,4)") * F.lit(200_000_000).cast("decimal(9,0)")).cast("decimal(38,0)") + n
    units = ((twice - twice % (2 * n)) / (2 * n)).cast("decimal(28,0)")
    mean = (units * F.lit("0.00000001").cast("decimal(8,8)")).cast(MEAN_TYPE)
    return F.when(F.col(count) > 0, F.when(F.col(total) < 0, -mean).otherwise(mean))


def grouped_mean(
    df: DataFrame,
    keys: Sequence[str | Column],
    value: str | Column,
    name: str = "avg_value",
    count_name: str | None = "rows",
    keep_precise: str | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Unweighted mean of ``value`` per key, stored as ``decimal(38,4)``.

    A null key is a group of its own. ``count_name`` adds the group's row count (all rows,
    repeats included). ``keep_precise`` keeps the 8-place mean under that name, for sorting.
    """
    aggs = [decimal_mean(value).alias("__mean8"), wide_mean(value).alias("__wide")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    aggs.extend(extra)
    out = df.groupBy(*keys).agg(*aggs)
    out = out.withColumn(name, F.coalesce(rescale_decimal("__mean8", 4), F.col("__wide"))).drop("__wide")
    if keep_precise:
        out = out.withColumnRenamed("__mean8", keep_precise)
    else:
        out = out.drop("__mean8")
    return out


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))
