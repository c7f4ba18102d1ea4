"""Token counts kept as additive totals that signed changes update.

A change is a document's counts with a sign: an insert adds them, a delete takes them back, a
revision does both. Changes are committed in named batches, each stored as its own summary by
source, language and tokenizer version. Committing a batch again changes nothing, so a retried
batch counts once. The totals are the sum of all summaries.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.arrow import with_computed
from ledgerline.llm.tokens import token_ids, word_memory
from ledgerline.sources.files import path_exists, read_parquet_optional

KEYS = ("source", "lang", "tokenizer_version")
AMOUNTS = ("documents", "tokens")


def count_tokens(df: DataFrame, tokenizer: str, version: str, text: str = "text") -> DataFrame:
    """Add ``tokens`` and ``tokenizer_version`` to each row; a null or empty text has no tokens.

    Input columns named like an added one are replaced.
    """

    def compute() -> Callable[[pa.RecordBatch], list]:
        memory = word_memory(tokenizer)
        return lambda batch: [[len(token_ids(memory, t)) // 4 for t in batch.column(text).to_pylist()]]

    return with_computed(df, "tokens long", compute).withColumn("tokenizer_version", F.lit(version))


def signed_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """What turns the counted documents ``before`` into those ``after``.

    Both hold rows of :func:`count_tokens`. Every row before is taken back and every row after is
    added, so inserts, deletes and revisions need no matching; unchanged rows cancel out. Either
    side may be ``None``: nothing was there, or nothing is left.
    """
    sides = [
        side.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (F.col("tokens") * sign).alias("tokens"))
        for sign, side in ((-1, before), (1, after)) if side is not None
    ]
    if not sides:
        raise ValueError("signed_changes needs documents before or after")
    return sides[0] if len(sides) == 1 else sides[0].unionByName(sides[1])


def commit_batch(changes: DataFrame, store: str, batch: str) -> bool:
    """Store the summary of one batch of changes under its name; false if that was done before.

    The summary has one row per group, so it is one file, which appears whole or not at all. A batch
    that was stored without its closing mark is stored anew in the same place, so it counts once.
    """
    if not re.fullmatch(r"[A-Za-z0-9_-]+", batch):
        raise ValueError(f"batch name {batch!r} may hold letters, digits, '_' and '-' only")
    summary = changes.groupBy(*KEYS).agg(*(F.sum(a).alias(a) for a in AMOUNTS))
    target = f"{store.rstrip('/')}/batch={batch}"
    if path_exists(changes.sparkSession, f"{target}/_SUCCESS"):
        return False
    summary.where((F.col("documents") != 0) | (F.col("tokens") != 0)).repartition(1).write.mode("overwrite").parquet(target)
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """``documents`` and ``tokens`` per source, language and tokenizer version over all batches.

    Null sources and languages are groups of their own. Groups whose documents are all gone are
    left out. A store without batches gives no rows.
    """
    batches = read_parquet_optional(spark, store)
    if batches is None:
        schema = "source string, lang string, tokenizer_version string, documents long, tokens long"
        return spark.createDataFrame([], schema)
    totals = batches.groupBy(*KEYS).agg(*(F.sum(a).alias(a) for a in AMOUNTS))
    return totals.where((F.col("documents") != 0) | (F.col("tokens") != 0))
