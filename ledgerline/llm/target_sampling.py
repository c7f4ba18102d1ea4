"""Drawing documents that resemble a target collection, by importance resampling.

Each document is scored by how much more likely its words and word pairs are in the target than in
the corpus. Features are hashed into a fixed number of buckets, so both distributions are arrays
of that size. Adding Gumbel noise to the scores and taking the highest ones draws documents
without replacement in proportion to their weights. The noise depends on a document's id alone.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.arrow import with_computed
from ledgerline.llm.radix_sort import with_rank
from ledgerline.session import checkpoint_root, ensure_workers_import

BUCKETS = 10_000
#: A word in UTF-8: ASCII letters and digits, and every character beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each of its words and word pairs."""
    words = WORD.findall((text or "").encode().lower())  # bytes lower-case A to Z only
    single = list(map(crc32, words))
    pairs = map(crc32, [b" " + w for w in words[1:]], single)  # goes on from the first word's checksum
    return len(words), np.array(single + list(pairs), dtype=np.int64) % buckets


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Each task adds up its own texts first, so it sends at most one row per bucket.
    """
    ensure_workers_import(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for t in batch.column(0):
                total += np.bincount(features(t.as_py(), buckets)[1], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    rows = texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(buckets, dtype=np.int64)
    for bucket, n in rows:
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, floored.

    One is added to every count, so that no share is zero.
    """
    size, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = ((t + 1) * (s_all + size) / ((s + 1) * (t_all + size)) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def resample(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text",
    percent: int = 25, least_words: int = 20, seed: int = 7, buckets: int = BUCKETS,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, the likeliest in ``target``.

    Returns one row per row of ``docs``: ``key``, ``n_features``, ``weight`` (the floored mean gain of
    its features, 0 without any), ``score`` (with the noise) and ``rank``, which is null unless the
    row is drawn. Ties go to the smaller key, a null key last. Null texts have no words. Repeated
    rows take part each for itself. Without target texts the smoothed shares still define every score.
    """
    gains = bucket_gains(bucket_counts(docs, text, buckets), bucket_counts(target, text, buckets))

    def compute() -> Callable[[pa.RecordBatch], list]:
        def step(batch: pa.RecordBatch) -> list:
            out = []
            for t in batch.column(1):
                n, found = features(t.as_py(), buckets)
                out.append((n, len(found), int(gains[found].sum()) // max(1, len(found))))
            return [list(x) for x in zip(*out, strict=True)] or [[], [], []]

        return step

    named = docs.select(F.col(key).cast("long").alias("__id"), F.col(text).alias("__text"))
    weighed = with_computed(named, "__words long, n_features long, weight long", compute).drop("__text")
    noise = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("__id").cast("string")), 256), 1, 8), 16, 10)
    even = (noise.cast("double") + 0.5) / 4294967296.0
    checkpoint_root(docs.sparkSession)
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(even)))).checkpoint()

    able = F.col("__words") >= least_words
    ranked = with_rank(scored.where(able), [-F.col("score"), F.col("__id")])
    drawn = scored.where(able).count() * percent // 100
    columns = [F.col("__id").alias(key), "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionByName(
        scored.where(~able).select(*columns, F.lit(None).cast("long").alias("rank")))
