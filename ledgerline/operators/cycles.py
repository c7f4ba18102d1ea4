"""Short cycles in a graph of timed edges, found from their best-connected node.

Every cycle has one node of highest rank by degree. From there it falls into a path of two edges that
starts at that node and, for cycles of four, one that ends there. Only such paths are built, so the
two edges never meet in a node that outranks the ends, and a hub does not multiply its incoming by
its outgoing edges. Edges meet per node and slice of time, which spreads what is left of a busy node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def ranked_nodes(edges: DataFrame) -> DataFrame:
    """``node`` and ``rank``, a whole number that rises with the number of edges of the node."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    ordered = ends.groupBy("node").agg(F.count(F.lit(1)).alias("degree")).orderBy("degree", "node")
    # Stored, so that a repeated task cannot number the nodes differently.
    return ordered.select("node", F.monotonically_increasing_id().alias("rank")).checkpoint()


def _two_steps(edges: DataFrame, within: int) -> DataFrame:
    """Pairs of edges that meet in ``mid``, from ``start`` to ``end``, at most ``within`` apart in time."""
    slice_ = F.floor(F.col("us") / within)
    first = edges.select(F.col("src").alias("start"), F.col("dst").alias("mid"), F.struct("us", "id", "src").alias("one"),
                         slice_.alias("slice"))
    second = edges.select(F.col("src").alias("mid"), F.col("dst").alias("end"), F.struct("us", "id", "src").alias("two"),
                          F.explode(F.sequence(slice_ - 1, slice_ + 1)).alias("slice"))
    apart = F.col("one.us") - F.col("two.us")
    return first.join(second, ["mid", "slice"]).where(
        (F.abs(apart) <= within) & (apart != 0) & (F.col("start") != F.col("end"))
        & (F.col("mid") < F.greatest("start", "end"))).drop("slice")


def _one_round(steps: list[str], within: int) -> Column:
    """Whether edges in the order of a cycle are also in the order of time, wherever they begin."""
    times = [F.col(f"{s}.us") for s in steps]
    rises = sum((a < b).cast("int") for a, b in zip(times, [*times[1:], times[0]], strict=True))
    return (rises == len(times) - 1) & (F.greatest(*times) - F.least(*times) <= within)


def timed_cycles(edges: DataFrame, within: int) -> DataFrame:
    """Cycles of three or four edges, each later than the one before, all ``within`` microseconds.

    ``edges`` has ``id``, ``us`` (its time), ``src`` and ``dst``, which differ. The nodes of a cycle all
    differ. Returns ``ids`` and ``nodes``, the edges and where they start, in order of time. Every
    combination of edges that makes a cycle gives one row.
    """
    checkpoint_root(edges.sparkSession)
    nodes = ranked_nodes(edges)
    for end in ("src", "dst"):
        edges = edges.join(nodes, F.col(end) == F.col("node")).withColumn(end, F.col("rank")).drop("node", "rank")
    edges = edges.select("id", "us", "src", "dst").checkpoint()
    paths = _two_steps(edges, within).checkpoint()

    out = paths.where("start > end").withColumnRenamed("mid", "left")
    back = paths.where("end > start").select(
        F.col("end").alias("start"), F.col("start").alias("end"), F.col("mid").alias("right"),
        F.col("one").alias("three"), F.col("two").alias("four"))
    closing = edges.select(F.col("dst").alias("start"), F.col("src").alias("end"), F.struct("us", "id", "src").alias("three"))
    three, four = ["one", "two", "three"], ["one", "two", "three", "four"]
    found = out.join(closing, ["start", "end"]).where(_one_round(three, within)).select(F.array_sort(F.array(*three)).alias("steps")).union(
        out.join(back, ["start", "end"]).where((F.col("left") != F.col("right")) & _one_round(four, within)).select(
            F.array_sort(F.array(*four)).alias("steps")))
    # Names come back last, for the few nodes of cycles alone.
    named = found.withColumn("names", F.array().cast("array<string>"))
    for at in range(4):
        name = nodes.select(F.col("rank").alias("at"), F.col("node").alias("name"))
        named = named.join(name, F.get("steps", F.lit(at))["src"] == F.col("at"), "left").withColumn(
            "names", F.array_append("names", F.col("name"))).drop("at", "name")
    return named.select(F.col("steps.id").alias("ids"), F.array_compact("names").alias("nodes"))
