"""Drawing by likeness to a target, and the radix sort behind it, against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from ledgerline.llm.radix_sort import with_rank
from ledgerline.llm.target_sampling import resample


def buckets(text, size):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    return len(words), [crc32(f.encode()) % size for f in words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]]


def plain(docs, target, least, percent, size=10_000):
    found = [(i, *buckets(t, size)) for i, t in docs]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for x in target for b in buckets(x, size)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + size) / ((s[b] + 1) * (t.total() + size)))) for b in s}
    rows = []
    for i, n, f in found:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append((n, i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[0] >= least), key=lambda r: (-r[4], r[1]))
    ranks = {r[1]: k for k, r in enumerate(able[: len(able) * percent // 100], 1)}
    return sorted((*r[1:], ranks.get(r[1])) for r in rows)


def test_draws_equal_plain_python(spark):
    rng = random.Random(2)
    words = "river town Bridge über naïve 中文 x1 the of and in".split()
    docs = [(i * 7, " ".join(rng.choices(words, k=rng.randint(0, 30)))) for i in range(300)]
    docs += [(5000, None), (5001, ""), (5002, "--- !!"), (5003, "long text, " * 20_000), (5004, docs[3][1])]
    target = ["the Bridge in town", None, "über the river"]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, WEIGHT int").repartition(7)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample(df, goal, least_words=5, percent=30)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect())) == plain(docs, target, 5, 30)
    assert resample(df.limit(0), goal).count() == 0
    assert resample(df, goal.limit(0)).count() == len(docs)


def test_null_and_repeated_keys_are_drawn_each_for_itself(spark):
    docs = spark.createDataFrame([(i, "one two three") for i in (None, None, 4, 4, 4)], "doc_id long, text string")
    got = resample(docs, docs, least_words=1, percent=100).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4, 5]


def test_ranks_in_small_blocks(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, 0, 0, 0, -5, rng.randrange(-(1 << 63), 1 << 63)]), rng.randrange(1000) - 500) for _ in range(3000)]
    df = spark.createDataFrame(rows, "a long, b long").repartition(6)
    got = with_rank(df, [F.col("a"), -F.col("b")], block=100).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(rows) + 1))
    assert [(r.a, r.b) for r in got] == sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, -r[1]))
    assert [r["rank"] for r in with_rank(df.select(F.lit(1).alias("a")).limit(3), [F.col("a")]).orderBy("rank").collect()] == [1, 2, 3]
