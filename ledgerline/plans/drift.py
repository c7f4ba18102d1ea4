"""Drift of the source's risk scores, from a small stored summary of each landing day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.cleaning import clean_measure
from ledgerline.functions.timecols import epoch_to_date
from ledgerline.session import work_dir
from ledgerline.sources.files import guard_overlap, read_table

#: Evenly spaced quantiles kept of each day. A share read off them is wrong by less than one part in this number.
POINTS = 400


def day_summaries(raw: DataFrame) -> DataFrame:
    """One row per UTC landing day with risk scores: ``landing_date, scored_rows, quantiles``.

    The quantiles are found in one pass that keeps a bounded summary per day and task.
    """
    scores = raw.select(epoch_to_date(F.unix_seconds("landed_at")).alias("landing_date"), clean_measure("risk_score").cast("double").alias("score"))
    # The middle of each of as many equal shares of the day's scores.
    shares = [(i + 0.5) / POINTS for i in range(POINTS)]
    return scores.where("score IS NOT NULL AND landing_date IS NOT NULL").groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("scored_rows"), F.percentile_approx("score", shares, 20 * POINTS).alias("quantiles"))


def store_summaries(raw: DataFrame, target: str) -> None:
    """Summarise the landing days of ``raw`` and store them by day; summaries of other days stay as they are.

    ``raw`` must hold all rows of its days, and no others are read.
    """
    guard_overlap(raw, target)
    day_summaries(raw).repartition(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "landing_date").parquet(target)


def distribution_drift(summaries: DataFrame, days: int = 7) -> DataFrame:
    """How far each day's scores are from those of the ``days`` before it: ``landing_date, scored_rows, baseline_rows, drift``.

    ``drift`` is the largest difference between the shares of scores up to any one value, null without
    scores before. Every quantile stands for an equal part of its day's rows, so the shares are
    running sums over the quantiles of at most ``days + 1`` days.
    """
    parts = summaries.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(days)))).select(
        F.date_add("landing_date", F.col("back")).alias("day"), (F.col("back") == 0).alias("own"), "scored_rows", "quantiles")
    of_day = Window.partitionBy("day")
    counted = parts.withColumns({
        "scored": F.sum(F.when(F.col("own"), F.col("scored_rows"))).over(of_day),
        "baseline": F.coalesce(F.sum(F.when(~F.col("own"), F.col("scored_rows"))).over(of_day), F.lit(0)),
    }).where("scored IS NOT NULL")
    weight = F.when(F.col("own"), F.lit(1.0)).otherwise(-F.col("scored_rows") / F.col("baseline")) / POINTS
    points = counted.select("day", "scored", "baseline", weight.alias("weight"), F.explode("quantiles").alias("x"))
    up_to = Window.partitionBy("day").orderBy("x").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = points.withColumn("ahead", F.abs(F.sum("weight").over(up_to)))
    return ahead.groupBy(F.col("day").alias("landing_date"), F.col("scored").alias("scored_rows"), F.col("baseline").alias("baseline_rows")).agg(
        F.when(F.first("baseline") > 0, F.least(F.max("ahead"), F.lit(1.0))).alias("drift"))


def risk_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of every landing day of ``txn_raw`` against the week before, from stored summaries."""
    target = work_dir(spark, "day-summaries")
    store_summaries(read_table(spark, data_dir, "txn_raw"), target)
    return distribution_drift(spark.read.parquet(target))
