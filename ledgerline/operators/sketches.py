"""Frequent items in bounded memory: mergeable Misra-Gries summaries.

A Misra-Gries summary with ``k`` counters over ``n`` items underestimates every count by at
most ``n / (k + 1)`` and drops only items rarer than that. Summaries merge by adding counters
and subtracting the (k+1)-th largest, with the same bound over the union (Agarwal et al.,
"Mergeable Summaries", 2012).

Each Spark task folds its Arrow batches into a summary of at most ``k`` counters per group, so
task memory is bounded by ``k`` plus one batch; the shuffle then carries at most ``k`` rows per
group per task, and the final merge runs as an ordinary aggregation plus a per-group limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root, ensure_workers_import


def _prune(counts: pd.DataFrame, k: int) -> pd.DataFrame:
    """Keep at most ``k`` counters per group: subtract the (k+1)-th largest, drop the rest."""
    if counts.empty:
        return counts
    counts = counts.sort_values(["g", "n"], ascending=[True, False], kind="stable")
    rank = counts.groupby("g", sort=False).cumcount()
    cutoff = counts["n"].where(rank == k).groupby(counts["g"]).transform("max").fillna(0)
    counts = counts.assign(n=counts["n"] - cutoff)
    return counts[(rank < k) & (counts["n"] > 0)]


def _summaries(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.DataFrame({"g": pd.Series(dtype="int64"), "v": pd.Series(dtype="object"),
                                "n": pd.Series(dtype="int64")})
        totals: dict[int, int] = {}
        for batch in batches:
            if batch.empty:
                continue
            for g, n in batch.groupby("g").size().items():
                totals[int(g)] = totals.get(int(g), 0) + int(n)
            exact = batch.groupby(["g", "v"], dropna=False).size().rename("n").reset_index()
            merged = pd.concat([summary, exact], ignore_index=True)
            merged = merged.groupby(["g", "v"], dropna=False)["n"].sum().reset_index()
            summary = _prune(merged, k)
        items = summary.assign(kind="item")
        tot = pd.DataFrame({"g": list(totals), "v": [None] * len(totals),
                            "n": list(totals.values()), "kind": "total"})
        out = pd.concat([items, tot], ignore_index=True)
        if not out.empty:
            yield out[["kind", "g", "v", "n"]].astype({"g": "int64", "n": "int64"})

    return run


def frequent_items(
    items: DataFrame,
    group: str,
    value: str,
    k: int = 999,
    min_share: float = 0.0075,
) -> DataFrame:
    """Frequent values per group with estimated counts.

    ``items`` has one row per occurrence; ``group`` is an integer column and ``value`` a text
    column (null is a value). Returns ``group, value, occurrences, group_total`` for values whose
    estimate reaches ``min_share`` of the group's total. Estimates are at most
    ``group_total / (k + 1)`` below the true count. Up to 999 counters, Spark limits the ranking of a
    group before the shuffle. The summaries are stored once, so the items are read once.
    """
    ensure_workers_import(items.sparkSession)
    renamed = items.select(F.col(group).cast("long").alias("g"), F.col(value).cast("string").alias("v"))
    partial = renamed.mapInPandas(_summaries(k), "kind string, g long, v string, n long")
    merged = partial.groupBy("kind", "g", "v").agg(F.sum("n").alias("n"))
    checkpoint_root(items.sparkSession)
    merged = merged.checkpoint()
    totals = merged.where(F.col("kind") == "total").select("g", F.col("n").alias("group_total"))
    counters = merged.where(F.col("kind") == "item").drop("kind")
    w = Window.partitionBy("g").orderBy(F.col("n").desc(), F.col("v").asc_nulls_first())
    top = counters.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= k + 1)
    cut = top.groupBy("g").agg(
        F.when(F.max("__rn") == k + 1, F.min("n")).otherwise(F.lit(0)).alias("__cut")
    )
    est = (
        top.where(F.col("__rn") <= k)
        .join(cut, "g")
        .withColumn("occurrences", F.col("n") - F.col("__cut"))
        .join(totals, "g")
        .where((F.col("occurrences") > 0) & (F.col("occurrences") >= F.col("group_total") * min_share))
    )
    return est.select(
        F.col("g").alias(group), F.col("v").alias(value), "occurrences", "group_total"
    )
