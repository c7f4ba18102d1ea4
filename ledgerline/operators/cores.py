"""How deep each node of a graph sits in its core, by agreement between neighbours.

A node's core number is the largest k for which it lies among nodes that each have k neighbours in that
set. Every node starts with its number of neighbours as an estimate and lowers it to the largest k for
which k neighbours have estimates of k or more. When no estimate changes, they are the core numbers (Lü
et al., "The H-index of a network node and its relation to degree and coreness", 2016). Neighbours are
counted by estimate before they are compared, so a hub is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.cycles import ranked_nodes
from ledgerline.session import checkpoint_root


def core_numbers(nodes: DataFrame, edges: DataFrame, steps_per_job: int = 4, max_jobs: int = 250) -> DataFrame:
    """``node, neighbours, core`` for every node.

    ``nodes`` has ``node``; ``edges`` has each undirected edge between two different nodes once, as
    ``hi, lo``. Long chains of nodes need many steps; beyond ``max_jobs`` rounds of ``steps_per_job``
    steps a ``RuntimeError`` is raised.
    """
    checkpoint_root(edges.sparkSession)
    names = ranked_nodes(edges.select(F.col("hi").alias("src"), F.col("lo").alias("dst")))
    numbered = edges.join(names.select(F.col("node").alias("hi"), F.col("rank").alias("a")), "hi").join(
        names.select(F.col("node").alias("lo"), F.col("rank").alias("b")), "lo")
    pairs = numbered.select("a", "b").union(numbered.select("b", "a")).toDF("node", "near").checkpoint()
    start = pairs.groupBy("node").agg(F.count(F.lit(1)).alias("neighbours"))
    now = start.withColumn("core", F.col("neighbours")).checkpoint()

    def step(last: DataFrame) -> DataFrame:
        known = last.select(F.col("node").alias("near"), F.col("core").alias("k"))
        counts = pairs.join(known, "near").groupBy("node", "k").agg(F.count(F.lit(1)).alias("n"))
        reach = F.sum("n").over(Window.partitionBy("node").orderBy(F.desc("k")))
        return counts.withColumn("core", F.least("k", reach)).groupBy("node").agg(F.max("core").alias("core"))

    for _ in range(max_jobs):
        new = now
        for _ in range(steps_per_job):
            new = step(new)
        new = new.join(now.select("node", "neighbours", F.col("core").alias("before")), "node").checkpoint()
        changed = not new.where("core != before").isEmpty()
        now = new.drop("before")
        if not changed:
            break
    else:
        raise RuntimeError(f"core numbers did not settle in {max_jobs * steps_per_job} steps")
    named = now.join(names.withColumnRenamed("node", "name"), F.col("node") == F.col("rank")).select("name", "neighbours", "core")
    return nodes.join(named, F.col("node") == F.col("name"), "left").select(
        "node", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), F.coalesce("core", F.lit(0)).cast("int").alias("core"))
