"""Near-duplicate vectors through an index of pivot permutations.

Every vector is described by its nearest reference vectors (pivots). Close vectors have nearly the
same ones, so inverted lists over the pivots retrieve them: two vectors are candidates when they
share at least a set number of their nearest pivots. There is one list for each combination of
that many pivots, which counts the shared ones without comparing lists. Candidates are then
compared by cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.arrow import with_computed
from ledgerline.llm.blocks import in_blocks, units
from ledgerline.operators.graph import connected_components
from ledgerline.session import ensure_workers_import, work_dir


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: only finite components, not all of them zero."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(column: pa.Array) -> np.ndarray:
    """A list column as rows of length 1, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def pivot_count(vectors: int) -> int:
    """The most pivots for so many distinct vectors of one length."""
    return min(4096, max(64, math.isqrt(vectors * 3 // 2)))


def choose_pivots(vectors: DataFrame, sizes: dict[int, int], closest: float = 0.6) -> dict[int, np.ndarray]:
    """For each length, some of its distinct vectors, chosen by a hash of their components.

    ``sizes`` has the number of vectors of each length. Of vectors with a cosine over ``closest``
    only the first is taken: pivots within one dense group would take turns as its members'
    nearest, which hides the members from each other.
    """
    if not sizes:
        return {}
    # Hashes are even over their range, so a bound draws a little over twice the pivots of each length.
    bounds = [(size, int(min(1.0, (2.2 * pivot_count(n) + 50) / n) * (2**64 - 1)) - 2**63) for size, n in sizes.items()]
    bounds = [(size, min(bound, 2**63 - 1)) for size, bound in bounds]
    limits = F.broadcast(vectors.sparkSession.createDataFrame(bounds, "size int, bound long"))
    rows = vectors.select("vector", F.xxhash64("vector").alias("hash")).join(limits, F.size("vector") == F.col("size"))
    drawn_by_size: dict[int, list] = {size: [] for size in sizes}
    for row in rows.where("hash <= bound").select("size", "hash", "vector").collect():
        drawn_by_size[row["size"]].append((row["hash"], row["vector"]))
    pivots = {}
    for size, rows in sorted(drawn_by_size.items()):
        count = pivot_count(sizes[size])
        drawn = unit_rows(pa.array([vector for _, vector in sorted(rows)[: 2 * count]]))
        close = drawn @ drawn.T > closest
        taken: list[int] = []
        for i in range(len(drawn)):
            if len(taken) < count and not close[i, taken].any():
                taken.append(i)
        pivots[size] = drawn[taken]
    return pivots


def inverted_lists(vectors: DataFrame, pivots: dict[int, np.ndarray], nearest: int, shared: int) -> DataFrame:
    """One row per vector and combination of ``shared`` of its ``nearest`` pivots: adds ``near, cell``.

    Pivots are numbered through all lengths, so vectors of different lengths share no cell.
    """
    starts = dict(zip(pivots, np.cumsum([0, *map(len, pivots.values())]).tolist(), strict=False))
    reference = vectors.sparkSession.sparkContext.broadcast(pivots)

    def compute():
        def step(batch: pa.RecordBatch) -> list:
            column = batch.column("vector")
            sizes = column.value_lengths().to_numpy()
            near: list[list[int]] = [[] for _ in sizes]
            cells: list[list[list[int]]] = [[] for _ in sizes]
            for size in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == size)
                likeness = unit_rows(column.take(pa.array(at))) @ reference.value[size].T
                most = min(nearest, likeness.shape[1])
                found = np.sort(np.argpartition(-likeness, most - 1, axis=1)[:, :most], axis=1) + starts[size]
                for i, row in zip(at.tolist(), found.tolist(), strict=True):
                    near[i], cells[i] = row, [list(c) for c in combinations(row, min(shared, most))]
            return [near, cells]

        return step

    listed = with_computed(vectors, "near array<int>, cells array<array<int>>", compute)
    return listed.withColumn("cell", F.explode("cells")).drop("cells")


def _first_cell(cell: list[int], near: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For pairs of rows that meet in ``cell``, whether it is the first of all cells they share."""
    before = np.setdiff1d(np.unique(near[near < cell[-1]]), cell)
    has = (near[:, :, None] == before[None, None, :]).any(axis=1)
    return ~(has[a] & has[b]).any(axis=1)


def _smallest(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Each row's smallest label within its connected rows."""
    while True:
        new = labels.copy()
        np.minimum.at(new, a, labels[b])
        np.minimum.at(new, b, labels[a])
        if (new == labels).all():
            return labels
        labels = new


def compare_cells(cells: DataFrame, least: float) -> DataFrame:
    """Per vector and unit of work: ``id, links, low``.

    ``links`` counts the vectors found at a cosine of ``least`` or more, each pair in one cell only;
    ``low`` is the smallest id that the links found there lead to.
    """
    ensure_workers_import(cells.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches):
            rows = unit_rows(unit.column("vector").combine_chunks())
            block = unit.column("block").to_numpy()
            split = len(rows) if block[0] == block[-1] else int(np.searchsorted(block, block[-1]))
            if split == len(rows):
                if not unit.column("within")[0].as_py():
                    continue  # the other block of the two had no rows
                a, b = np.nonzero(np.triu(rows @ rows.T >= least, 1))
            else:
                a, b = np.nonzero(rows[:split] @ rows[split:].T >= least)
                b += split
            if not len(a):
                continue
            ids, copies = unit.column("id").to_numpy(), unit.column("copies").to_numpy()
            near = np.array(unit.column("near").to_pylist())
            low = _smallest(ids, a, b)
            first = _first_cell(unit.column("cell")[0].as_py(), near, a, b)
            links = np.bincount(a[first], copies[b[first]], len(rows)) + np.bincount(b[first], copies[a[first]], len(rows))
            hit = np.unique(np.concatenate((a, b)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[hit]), pa.array(links[hit].astype(np.int64)), pa.array(low[hit])], names=["id", "links", "low"])

    return in_blocks(cells, "cell", "id").mapInArrow(run, "id long, links long, low long")


def near_duplicates(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    least: float = 0.95,
    nearest: int = 6,
    shared: int = 2,
) -> DataFrame:
    """``key, n_links, component_id, kept`` for every row of ``df``.

    Two vectors are linked when their cosine is at least ``least``, in double precision. ``n_links``
    counts the other rows linked with a row, ``component_id`` is the smallest key reachable by
    links, and ``kept`` marks the rows whose own key that is. Keys are whole numbers without
    repeats. Equal vectors are compared once and counted as often as they occur. Vectors are compared
    with those of their own length. A null or empty vector, one with null or non-finite components,
    and one of zeros link with nothing.

    Pairs are found when at least ``shared`` of their ``nearest`` pivots agree. The number of pivots
    of a length grows with the square root of its number of vectors, from 64 to 4096, so that lists stay short.
    """
    spark, folder = df.sparkSession, work_dir(df.sparkSession, "near-duplicates")
    rows = df.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    hashed = (F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2"))
    sound = rows.where(usable(F.col("vector")))
    sound.select("id", F.size("vector").alias("size"), *hashed).groupBy("h1", "h2").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.min("size").alias("size")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    vectors = sound.join(distinct, F.col("id") == F.col("first")).select("id", "vector", "copies")
    sizes = {r["size"]: r["count"] for r in distinct.groupBy("size").count().collect()}
    points = choose_pivots(vectors, sizes)
    if not points:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    compare_cells(inverted_lists(vectors, points, nearest, shared), least).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    edges = found.where("low < id").select(F.col("id").alias("hi"), F.col("low").alias("lo")).distinct()
    labels = connected_components(distinct.select(F.col("first").alias("node")), edges)
    links = found.groupBy(F.col("id").alias("linked")).agg(F.sum("links").alias("links"))
    groups = distinct.join(labels, F.col("first") == F.col("node")).join(links, F.col("first") == F.col("linked"), "left").select(
        "h1", "h2", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    keyed = rows.select("id", *(F.when(usable(F.col("vector")), h).alias(n)
                                for h, n in zip(hashed, ("h1", "h2"), strict=True)))
    component = F.coalesce("component", "id")
    return keyed.join(groups, ["h1", "h2"], "left").select(
        F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))
