"""Rules found between columns, and the clustered layout of Silver, against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from ledgerline.operators.dependencies import discover_rules
from ledgerline.plans import contracts
from ledgerline.plans.silver import silver_clean


def all_rules(rows, names, tolerance):
    """Every rule over up to three columns, by counting each set in full."""
    found = {}
    for size in range(4):
        for x in combinations(range(len(names)), size):
            for a in set(range(len(names))) - set(x):
                if any((part, a) in found for n in range(size) for part in combinations(x, n)):
                    continue
                groups = defaultdict(Counter)
                for r in rows:
                    groups[tuple(r[i] for i in x)][r[a]] += 1
                rest = sum(g.total() - max(g.values()) for g in groups.values())
                if rest <= tolerance * len(rows):
                    found[x, a] = (rest, len(groups))
    return sorted((sorted(names[i] for i in x), names[a], *n) for (x, a), n in found.items())


def test_rules_equal_a_full_count(spark):
    rng, names = random.Random(4), ["town", "zip", "street", "flat", "land", "odd"]
    rows = []
    for i in range(600):
        code, street, flat = rng.randrange(12), rng.randrange(9), rng.randrange(5)
        rows.append((f"t{code // 3}" if i % 150 else None, code, street, (code * street + flat) % 7, "x" if i % 200 else "y", code ^ street if i % 90 else None))
    df = spark.createDataFrame(rows, "town string, zip int, street int, flat int, land string, odd int")
    got = discover_rules(df)
    assert sorted(got) == all_rules(rows, names, 0.01)
    assert ([], "land", 3, 1) in got and (["zip"], "town", 4, 12) in got and len(got) > 3
    assert discover_rules(df.limit(0)) == []


def test_rules_of_the_raw_layer(spark, tiny_dir):
    rows = contracts.discovered_rules(spark, tiny_dir).collect()
    assert all(r.determinants == sorted(r.determinants) and r.dependent not in r.determinants for r in rows)
    raw = spark.read.parquet(f"{tiny_dir}/txn_raw.parquet")
    n = raw.count()
    for r in random.Random(1).sample(rows, 5):
        groups = raw.groupBy(*r.determinants, r.dependent).count().groupBy(*r.determinants).agg(
            (F.sum("count") - F.max("count")).alias("rest")).agg(F.sum("rest"), F.count(F.lit(1))).first()
        assert tuple(groups) == (r.exceptions, r.groups) and r.exceptions <= 0.01 * n
