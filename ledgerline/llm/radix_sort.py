"""Global ranks by a distributed radix sort, least significant digit first.

Each pass is a stable counting sort by one digit of the key. The rows of a block that share a digit
are numbered in their present order; the counts of all digits and blocks, summed in order, give the
place where each such run begins. So no task holds more than a block, whatever the keys are, and
no digit's rows are gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def with_rank(rows: DataFrame, keys: Sequence[Column], name: str = "rank", bits: int = 12, block: int = 1 << 20) -> DataFrame:
    """``rows`` with their ranks 1, 2, 3... by ``keys``, 64-bit whole numbers, the most significant first.

    Nulls come last. Rows with equal keys get ranks of their own, in an order that the run fixes.
    ``bits`` is the size of a digit and ``block`` the most rows that are numbered together. The
    keys' ranges are measured first, so that only digits that differ cost a pass.
    """
    checkpoint_root(rows.sparkSession)
    halves = [h for k in keys for h in (F.shiftright(k.cast("long"), 32), k.cast("long").bitwiseAND(0xFFFFFFFF))]
    names = [f"__key{i}" for i in range(len(halves))]
    # Stored, so that every pass sees the rows in one and the same order.
    now = rows.withColumns(dict(zip(names, halves, strict=True))).withColumn(
        "__at", F.monotonically_increasing_id()).checkpoint()
    spans = now.agg(*[f for n in names for f in (F.min(n), F.max(n), F.count_if(F.col(n).isNull()))]).first()
    digits = []
    for i in reversed(range(len(names))):
        low, high, nulls = spans[3 * i] or 0, spans[3 * i + 1] or 0, spans[3 * i + 2]
        value = F.coalesce(F.col(names[i]) - F.lit(low), F.lit(high - low + 1))
        width = (high - low + (nulls > 0)).bit_length()
        digits += [F.shiftright(value, at).bitwiseAND((1 << bits) - 1) for at in range(0, width, bits)]
    for digit in digits or [F.lit(0)]:
        now = _pass(now, digit, block).checkpoint()
    return now.withColumn(name, F.col("__at") + 1).drop(*names, "__at")


def _pass(rows: DataFrame, digit: Column, block: int) -> DataFrame:
    """``rows`` with ``__at`` set to their places after a stable sort by ``digit``."""
    dealt = rows.withColumns({"__digit": digit, "__block": F.floor(F.col("__at") / block)})
    counts = dealt.groupBy("__digit", "__block").agg(F.count(F.lit(1)).alias("__n"))
    # One row per digit: the only sum over all of the data, and its size is fixed by the digit's bits.
    before = F.sum("__all").over(Window.orderBy("__digit").rowsBetween(Window.unboundedPreceding, -1))
    digits = counts.groupBy("__digit").agg(F.sum("__n").alias("__all")).select(
        "__digit", F.coalesce(before, F.lit(0)).alias("__before"))
    earlier = F.sum("__n").over(
        Window.partitionBy("__digit").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.withColumn("__earlier", F.coalesce(earlier, F.lit(0))).join(digits, "__digit").select(
        "__digit", "__block", (F.col("__before") + F.col("__earlier")).alias("__start"))
    own = F.row_number().over(Window.partitionBy("__digit", "__block").orderBy("__at"))
    return dealt.withColumn("__own", own).join(starts, ["__digit", "__block"]).withColumn(
        "__at", F.col("__start") + F.col("__own") - 1).drop("__digit", "__block", "__own", "__start")
