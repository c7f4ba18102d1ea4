"""Graph jobs against brute-force answers computed on small rows and on the test tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.operators.cores import core_numbers
from ledgerline.operators.graph import (
    component_sizes,
    connected_components,
    nodes_of,
    numbered_nodes,
    pagerank,
    undirected_edges,
)
from ledgerline.plans import graphs
from ledgerline.session import checkpoint_root
from ledgerline.sources.files import folder_names


def _brute_components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def _brute_pagerank(weights, nodes, d=0.85, iters=2000):
    idx = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(idx)
    m = np.zeros((n, n))
    for (s, t), w in weights.items():
        m[idx[t], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        dang = r[out == 0].sum()
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        r = (1 - d) / n + d * (m @ share + dang / n)
    return {k: r[i] for k, i in idx.items()}


def test_components_on_small_rows(spark):
    # a chain, a star around a hub, a self-loop, an isolated sender and null sides
    rows = [("e", "d"), ("d", "c"), ("c", "b"), ("b", "a"), ("h", "x1"), ("h", "x2"),
            ("x3", "h"), ("z", "z"), ("q", None), (None, "r"), ("é", "ß"), ("ß", "b")]
    df = spark.createDataFrame(rows, "s string, r string")
    labels = component_sizes(connected_components(nodes_of(df, "s", "r"), undirected_edges(df, "s", "r")))
    got = {row.node: (row.component, row.size) for row in labels.collect()}
    nodes = {x for p in rows for x in p if x is not None}
    pairs = [p for p in rows if None not in p]
    assert got == _brute_components(pairs, nodes)


def test_components_match_union_find_on_table(spark, tiny_dir):
    raw = spark.read.parquet(f"{tiny_dir}/txn_raw.parquet").select("sending_address", "receiving_address")
    got = {r.address: (r.component, r.size) for r in graphs.address_clusters(spark, tiny_dir).collect()}
    rows = [tuple(r) for r in raw.collect()]
    nodes = {x for p in rows for x in p if x is not None}
    assert got == _brute_components([p for p in rows if None not in p], nodes)


def test_numbers_follow_the_order_of_names(spark):
    names = ["b", "a", "ß", "é", "", "B", "b"]
    rows = numbered_nodes(spark.createDataFrame([(n,) for n in names], "node string")).orderBy("id").collect()
    assert [r.node for r in rows] == sorted(set(names))


def test_pagerank_on_small_rows(spark):
    rows = [("a", "b"), ("a", "b"), ("b", "c"), ("c", "a"), ("d", "c"), ("e", None), ("c", "c")]
    df = spark.createDataFrame(rows, "sending_address string, receiving_address string")
    ranks = pagerank(nodes_of(df, "sending_address", "receiving_address"), graphs.transfer_edges(df))
    got = {r.node: r.rank for r in ranks.collect()}
    weights = {}
    for s, t in rows:
        if s is not None and t is not None:
            weights[(s, t)] = weights.get((s, t), 0) + 1
    want = _brute_pagerank(weights, {x for p in rows for x in p if x is not None})
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_pagerank_matches_dense_on_table(spark, tiny_dir):
    raw = spark.read.parquet(f"{tiny_dir}/txn_raw.parquet").select("sending_address", "receiving_address")
    got = {r.address: r.rank for r in graphs.address_influence_rank(spark, tiny_dir).collect()}
    rows = [tuple(r) for r in raw.collect()]
    weights = {}
    for s, t in rows:
        if s is not None and t is not None:
            weights[(s, t)] = weights.get((s, t), 0) + 1
    want = _brute_pagerank(weights, {x for p in rows for x in p if x is not None}, iters=300)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def peeled(edges):
    """Core numbers by taking the node with the fewest neighbours away, again and again."""
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    cores, k = {}, 0
    while near:
        node = min(near, key=lambda n: len(near[n]))
        k = max(k, len(near[node]))
        cores[node] = k
        for other in near.pop(node):
            near[other].discard(node)
    return cores


def test_cores_equal_peeling(spark, sf_dir):
    feed = spark.read.parquet(f"{sf_dir}/transfer_feed.parquet")
    pairs = {tuple(sorted(tuple(r))) for r in feed.select("sending_address", "receiving_address").collect() if None not in tuple(r) and r[0] != r[1]}
    want = peeled(pairs)
    got = {r.address: r for r in graphs.address_cores(spark, sf_dir).collect()}
    assert {a: r.core for a, r in got.items() if r.neighbours} == want
    assert all(r.core == 0 for r in got.values() if not r.neighbours)


def test_cores_of_dense_groups_and_chains(spark):
    rng = random.Random(9)
    edges = {tuple(sorted(rng.sample(range(40), 2))) for _ in range(300)} | {(i, i + 1) for i in range(50, 90)} | {(0, i) for i in range(100, 160)}
    df = spark.createDataFrame([(f"n{b}", f"n{a}") for a, b in edges], "hi string, lo string")
    nodes = df.selectExpr("hi AS node").union(df.selectExpr("lo AS node")).distinct().union(spark.createDataFrame([("alone",)], "node string"))
    got = {r.node: r.core for r in core_numbers(nodes, df).collect()}
    assert got == {f"n{n}": k for n, k in peeled(edges).items()} | {"alone": 0}
    with pytest.raises(RuntimeError, match="settle"):
        core_numbers(nodes, df, steps_per_job=1, max_jobs=2)


def test_rounds_over_small_graphs_write_few_files(spark):
    root = checkpoint_root(spark)
    before = set(folder_names(spark, root))
    held = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        edges = spark.range(1, 200).select(F.col("id").alias("hi"), (F.col("id") - 1).alias("lo"))
        labels = connected_components(spark.range(200).withColumnRenamed("id", "node"), edges)
        assert labels.where("component = 0").count() == 200
    finally:
        for k, v in held.items():
            spark.conf.set(k, v)
    stored = [folder_names(spark, f"{root}/{d}") for d in set(folder_names(spark, root)) - before if d.startswith("rdd-")]
    # The numbered nodes and the first edges come before the rounds.
    assert len(stored) > 4 and sum(sum(n.startswith("part-") for n in names) > 2 for names in stored) <= 2
