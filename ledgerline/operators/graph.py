"""Graph operators over address-to-address transactions, as iterative DataFrame jobs.

Connected components use the alternating Large-Star / Small-Star algorithm (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014): every round is a grouped minimum and a
join, it needs O(log n) rounds, and no component is ever gathered into one task, so a hub
address touching a large share of the rows costs a partial aggregate, not a giant group.

PageRank is power iteration: each step joins ranks to weighted out-edges and sums the
contributions per target with partial aggregation. Both loops cut their lineage with reliable
checkpoints in the session's shared checkpoint folder, so a lost executor recomputes at most one
step and the plan stays small. They run on numbers in place of node names, which would otherwise be
most of what every round moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

#: Edges per partition in the rounds of connected components, about. Every task writes files of its own.
EDGES_PER_PART = 50_000


def undirected_edges(df: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct undirected edges ``(hi, lo)`` with ``hi > lo`` between non-null distinct nodes."""
    pairs = df.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    return pairs.select(
        F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")
    ).distinct()


def nodes_of(df: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct non-null node names appearing in either column."""
    return (
        df.select(F.col(a).alias("node")).union(df.select(F.col(b).alias("node")))
        .where(F.col("node").isNotNull()).distinct()
    )


def numbered_nodes(nodes: DataFrame) -> DataFrame:
    """Each ``node`` once, with a whole number ``id`` that rises with its name."""
    checkpoint_root(nodes.sparkSession)
    # Stored, so that a repeated task cannot number the nodes differently.
    return nodes.select("node").distinct().orderBy("node").select("node", F.monotonically_increasing_id().alias("id")).checkpoint()


def _by_number(edges: DataFrame, names: DataFrame, *ends: str) -> DataFrame:
    """``edges`` with the ids of ``names`` in place of the node names in the columns ``ends``."""
    for end in ends:
        ids = names.select(F.col("node").alias(end), F.col("id").alias("__id"))
        edges = edges.join(ids, end).drop(end).withColumnRenamed("__id", end)
    return edges


def _large_star(edges: DataFrame, parts: int) -> DataFrame:
    # Link every larger neighbour of u to the smallest node of u's closed neighbourhood.
    sym = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    # Stored, so that adaptive execution can split the join at a hub: it leaves joins alone that
    # take the partitioning of a grouping.
    low = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).coalesce(parts).checkpoint()
    return (
        sym.where(F.col("v") > F.col("u")).join(low, "u")
        .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        .coalesce(parts).distinct().coalesce(parts)
    )


def _small_star(edges: DataFrame, parts: int) -> DataFrame:
    # Link u and each of its smaller neighbours to the smallest of them.
    low = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(low, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    keep = low.select(F.col("hi"), F.col("m").alias("lo"))
    return moved.where(F.col("hi") != F.col("lo")).union(keep).coalesce(parts).distinct().coalesce(parts)


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label each node with the smallest node of its connected component.

    ``nodes`` has a column ``node`` with both ends of every edge; ``edges`` has ``hi > lo``. Returns
    ``node, component``.
    """
    names = numbered_nodes(nodes)
    current = _by_number(edges, names, "hi", "lo").select("hi", "lo").checkpoint()
    size = current.count()
    # No round adds edges, so this many partitions do for all. With one, all work would fall to a single task.
    parts = max(2, -(-size // EDGES_PER_PART))
    current = current.coalesce(parts)
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current, parts), parts).checkpoint()
        # Both edge sets are distinct, so equal sizes and no new edge mean no change.
        nxt_size = nxt.count()
        changed = nxt_size != size or not nxt.exceptAll(current).isEmpty()
        current, size = nxt, nxt_size
        if not changed:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    # At convergence every edge links a node to its component's smallest node.
    label = current.groupBy("hi").agg(F.min("lo").alias("component"))
    labels = names.join(label, names["id"] == label["hi"], "left").select("node", F.coalesce("component", "id").alias("component"))
    smallest = names.select(F.col("id").alias("component"), F.col("node").alias("name"))
    return labels.join(smallest, "component").select("node", F.col("name").alias("component"))


def component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``size``, the number of nodes sharing each node's component."""
    checkpoint_root(labels.sparkSession)
    # Stored for the same reason as the minima of a star step: a giant component must be split.
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")).checkpoint()
    return labels.join(sizes, "component").select("node", "component", "size")


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 500,
    steps_per_job: int = 5,
) -> DataFrame:
    """Stationary PageRank over weighted directed edges.

    ``nodes`` has ``node``, with both ends of every edge; ``edges`` has ``src, dst, weight``. Each node passes ``damping`` of its
    rank along out-edges in proportion to weight; nodes without out-edges spread theirs evenly
    over all nodes; every node also gets ``(1 - damping) / N``. Returns ``node, rank`` with ranks
    summing to 1.

    With uniform teleport and uniform spreading of dangling rank, the PageRank vector is the
    normalised solution of ``x = damping * P^T x + (1 - damping) / N`` in which nodes without
    out-edges pass nothing (Langville and Meyer, "Deeper Inside PageRank", 2004). That iteration
    needs no global sum per step, so ``steps_per_job`` steps run as one plan between checkpoints.

    Nodes that nobody sends to keep their first value, and nodes without out-edges feed no other. The
    steps therefore run over the nodes between them alone, until the L1 change from one checkpoint to the next
    is below ``tol`` of all rank, and one last step over all edges gives the ranks of all nodes.
    """
    names = numbered_nodes(nodes)
    n = names.count()
    if n == 0:
        return names.select("node", F.lit(None).cast("double").alias("rank"))
    numbered = _by_number(edges, names, "src", "dst").checkpoint()
    out_w = numbered.groupBy("src").agg(F.sum("weight").alias("__out"))
    flow = (
        numbered.join(out_w, "src")
        .select("src", "dst", (F.col("weight") / F.col("__out")).alias("p"))
        .checkpoint()
    )
    teleport = (1.0 - damping) / n
    between = flow.select(F.col("src").alias("id")).distinct().join(flow.select(F.col("dst").alias("id")).distinct(), "id").checkpoint()

    def received(edges: DataFrame, x: Column) -> DataFrame:
        return edges.groupBy(F.col("dst").alias("id")).agg((F.lit(damping) * F.sum(x * F.col("p"))).alias("c"))

    into = flow.join(between.withColumnRenamed("id", "dst"), "dst", "left_semi")
    sources = between.withColumnRenamed("id", "src")
    inner = into.join(sources, "src", "left_semi").select("src", "dst", "p").checkpoint()
    base = between.join(received(into.join(sources, "src", "left_anti"), F.lit(teleport)), "id", "left").select(
        "id", (F.lit(teleport) + F.coalesce("c", F.lit(0.0))).alias("fixed")).checkpoint()

    def step(x: DataFrame) -> DataFrame:
        passed = received(inner.join(x.withColumnRenamed("id", "src"), "src"), F.col("x"))
        return base.join(passed, "id", "left").select("id", (F.col("fixed") + F.coalesce("c", F.lit(0.0))).alias("x"))

    x = base.select("id", F.lit(1.0 / n).alias("x"))
    for _ in range(0, max_iter, steps_per_job):
        prev = x.select("id", F.col("x").alias("prev"))
        for _ in range(steps_per_job):
            x = step(x)
        x = x.checkpoint()
        # Not part of the next plan: Spark's size estimate would square with every checkpoint.
        delta = x.join(prev, "id").agg(F.sum(F.abs(F.col("x") - F.col("prev")))).collect()[0][0] or 0.0
        # All nodes together hold at least what teleporting gives them.
        if delta < tol * (1.0 - damping):
            break
    else:
        raise RuntimeError(f"ranks did not converge in {max_iter} steps")
    last = received(flow.join(x.withColumnRenamed("id", "src"), "src", "left"), F.coalesce("x", F.lit(teleport)))
    ranks = names.join(last, "id", "left").select("node", (F.lit(teleport) + F.coalesce("c", F.lit(0.0))).alias("x")).checkpoint()
    total = ranks.agg(F.sum("x")).collect()[0][0]
    return ranks.select("node", (F.col("x") / F.lit(total)).alias("rank"))
