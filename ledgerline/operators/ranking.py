"""Window ranking, latest-per-key and top-k operators.

Catalyst turns ``row_number() <= k`` over a window into a ``WindowGroupLimit`` that runs before
and after the shuffle, so even a key holding a large share of all rows only moves k rows per
input partition. Global top-k stays a sort followed by a limit, which plans as
``TakeOrderedAndProject``: every partition keeps its own k best and one task merges them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.timecols import valid_epoch
from ledgerline.session import checkpoint_root


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def recency_order(epoch: str = "timestamp", tiebreak: str = "txn_id") -> list[Column]:
    """Newest first: greatest valid event time (null and out-of-range last), then greater id.

    In UTC with whole seconds, ordering by the epoch equals ordering by the derived
    (date, time of day) pair, and it cannot run backwards at a clock change.
    """
    return [valid_epoch(epoch).desc_nulls_last(), F.col(tiebreak).desc_nulls_last()]


def rank_within_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Column],
    name: str = "rank",
) -> DataFrame:
    """Number each key's rows 1, 2, 3 ... in ``order``; no gaps and no shared ranks."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def rank_within_key_spread(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    name: str = "rank",
    slices: int | None = None,
) -> DataFrame:
    """Number each key's rows 1, 2, 3 ... in ``order`` without putting a whole key in one task.

    Same result as :func:`rank_within_key`, for keys that may hold a large share of all rows.
    Rows are range-partitioned on (keys, order) into ``slices`` sorted slices, so a hot key is
    spread over consecutive slices. Each row is numbered within its (slice, key) piece; a
    running sum of piece sizes per key, ordered by slice, gives each piece's offset. No task
    holds more than one slice, and the offset table has at most one row per (slice, key).

    The numbered slices are checkpointed (in the session's checkpoint folder), so the slice of
    every row is fixed before the offsets are joined back, even if a stage is recomputed.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_cols = [F.col(k) for k in keys]
    sliced = df.repartitionByRange(n, *key_cols, *order).withColumn("__slice", F.spark_partition_id())
    piece = Window.partitionBy("__slice", *keys).orderBy(*order)
    local = sliced.withColumn("__pos", F.row_number().over(piece)).checkpoint()
    sizes = local.groupBy("__slice", *keys).agg(F.max("__pos").alias("__size"))
    before = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__size").over(before), F.lit(0)))
    o = offsets.select(F.col("__slice").alias("__o_slice"), *[F.col(k).alias(f"__o_{k}") for k in keys],
                       "__offset")
    cond = F.col("__slice") == F.col("__o_slice")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__o_{k}"))
    ranked = local.join(o, cond).withColumn(name, (F.col("__offset") + F.col("__pos")).cast("int"))
    return ranked.drop("__slice", "__pos", "__o_slice", "__offset", *[f"__o_{k}" for k in keys])


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Column],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each key in ``order``, numbered in column ``name``."""
    ranked = rank_within_key(df, keys, order, name)
    return ranked.where(F.col(name) <= k)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Column],
) -> DataFrame:
    """Exactly one row per key: the first in ``order``."""
    return top_k_per_key(df, keys, order, 1, "__rn").drop("__rn")


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str | None = None) -> DataFrame:
    """The ``k`` first rows of ``df`` in ``order``; optionally numbered 1..k in ``name``.

    The numbering runs on the k surviving rows only, in one small task.
    """
    best = df.orderBy(*order).limit(k)
    if name is None:
        return best
    w = Window.orderBy(*order)
    return best.withColumn(name, F.row_number().over(w))


def preview_rows(df: DataFrame, n: int, order: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows in ``order``: each partition keeps its own ``n`` best, one task merges."""
    return df.orderBy(*_cols(order)).limit(n)
