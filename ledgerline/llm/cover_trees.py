"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks come from Lloyd's algorithm, in whole numbers, so the result is the same however the
rows are dealt. Vectors are kept in chunks with one cover tree per part of the vector: every node
covers a run of points within a known distance of its centre. In a round, the triangle inequality
shows for most nodes that one entry is the nearest to all their points. Such a node adds its points'
sum and number at once, read off running sums; only the points of other leaves are compared singly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerline.llm.arrow import small_batches
from ledgerline.session import checkpoint_root, ensure_workers_import

#: Components are multiplied by this and floored.
SCALE = 4096
#: Components from here on count as not finite; below, no distance leaves the range of 64 bits.
MOST = 65536.0
#: Rows that share their trees.
CHUNK_ROWS = 2048
CHUNK = pa.schema({
    "ids": pa.list_(pa.int64()), "labels": pa.list_(pa.int32()), "points": pa.binary(), "orders": pa.binary(),
    "nodes": pa.binary(), "sizes": pa.list_(pa.int32())})


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact squared distance of every row of ``a`` to every row of ``b``."""
    return ((a[:, None] - b) ** 2).sum(axis=2)


class CoverTree:
    """Points in an order in which every node of their cover tree covers a run of them.

    ``nodes`` has six whole numbers per node, parents first: where its run starts and ends in
    ``order``, the point that is its centre, its first child, how many children it has, and the
    greatest squared distance from the centre to a point of the run.
    """

    def __init__(self, points: np.ndarray, order: np.ndarray, nodes: np.ndarray):
        self.points, self.order, self.nodes = points, order, nodes

    @classmethod
    def build(cls, points: np.ndarray, leaf: int = 8) -> CoverTree:
        """The tree of at least one point.

        The centres of a node's children are further apart than half the node's reach, and each
        child covers points within that distance. Nodes of up to ``leaf`` points, or of equal ones,
        have no children.
        """
        order, nodes = np.arange(len(points)), [[0, len(points), 0, 0, 0, 0]]
        for node in nodes:  # grows while it is gone through
            start, end, centre = node[:3]
            left = order[start:end].copy()
            away = _squares(points[left], points[[centre]])[:, 0]
            node[5] = int(away.max())
            if end - start <= leaf or not node[5]:
                continue
            node[3] = len(nodes)
            while len(left):
                near = away <= node[5] // 4
                run, left = left[near], left[~near]
                order[start: start + len(run)] = run
                nodes.append([start, start + len(run), int(centre), 0, 0, 0])
                start, node[4] = start + len(run), node[4] + 1
                if len(left):
                    centre = left[0]
                    away = _squares(points[left], points[[centre]])[:, 0]
        return cls(points, order, np.array(nodes))

    def nearest(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of ``order`` whose points share their nearest row of ``book``: starts, ends, rows.

        Of equally near rows the first counts. Only where the triangle inequality leaves a choice
        are a node's children looked at, and only below the last of them single points.
        """
        found, level = [], self.nodes[:1]
        while len(level):
            start, end, centre, child, children, reach = level.T
            squares = _squares(self.points[centre], book)
            nearest = np.sqrt(np.sort(squares, axis=1)[:, :2])
            # With one row, or in a run of equal points, nothing is left to choose. The factor makes
            # up for rounded roots.
            clear = (nearest[:, -1] - nearest[:, 0]) * (1 - 1e-9) > 2 * np.sqrt(reach)
            clear |= (reach == 0) | (len(book) == 1)
            found.append((start[clear], end[clear], squares[clear].argmin(axis=1)))
            last = ~clear & (children == 0)
            single = _spans(start[last], (end - start)[last])
            found.append((single, single + 1, _squares(self.points[self.order[single]], book).argmin(axis=1)))
            level = self.nodes[_spans(child[~clear], children[~clear])]
        starts, ends, rows = (np.concatenate(x) for x in zip(*found, strict=True))
        return starts, ends, rows

    def totals(self, book: np.ndarray) -> np.ndarray:
        """For every row of ``book`` the sum of the points nearest to it, and last their number."""
        running = np.zeros((len(self.points) + 1, book.shape[1] + 1), dtype=np.int64)
        np.cumsum(self.points[self.order], axis=0, out=running[1:, :-1])
        running[:, -1] = np.arange(len(running))
        starts, ends, rows = self.nearest(book)
        out = np.zeros((len(book), book.shape[1] + 1), dtype=np.int64)
        np.add.at(out, rows, running[ends] - running[starts])
        return out

    def codes(self, book: np.ndarray) -> np.ndarray:
        """The nearest row of ``book`` for every point, in the points' own order."""
        starts, ends, rows = self.nearest(book)
        out = np.empty(len(self.points), dtype=np.uint8)
        out[self.order[_spans(starts, ends - starts)]] = np.repeat(rows, ends - starts)
        return out


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All whole numbers of the spans that begin at ``starts``."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def _chunks(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns batches of ids, labels and vectors into rows of ``CHUNK``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, CHUNK_ROWS) for b in batches for at in range(0, b.num_rows, CHUNK_ROWS)):
            ids, labels, vectors = batch.columns
            values = vectors.flatten().to_numpy().astype(np.float64)
            points = np.floor(values * SCALE).astype(np.int64).reshape(len(batch), -1)
            trees = [CoverTree.build(p) for p in np.split(points, parts, axis=1)]
            row = {
                "ids": ids.to_pylist(), "labels": labels.to_pylist(), "points": points.astype(np.int32).tobytes(),
                "orders": np.array([t.order for t in trees], dtype=np.int32).tobytes(),
                "nodes": np.concatenate([t.nodes for t in trees]).tobytes(), "sizes": [len(t.nodes) for t in trees],
            }
            yield pa.RecordBatch.from_pylist([row], schema=CHUNK)

    return run


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[CoverTree]]]:
    """Each chunk with its trees, one per part of the vectors."""
    for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
        n, parts = len(row["ids"]), len(row["sizes"])
        points = np.frombuffer(row["points"], dtype=np.int32).astype(np.int64).reshape(n, -1)
        orders = np.frombuffer(row["orders"], dtype=np.int32).reshape(parts, n)
        nodes = np.split(np.frombuffer(row["nodes"], dtype=np.int64).reshape(-1, 6), np.cumsum(row["sizes"])[:-1])
        yield row, [CoverTree(*x) for x in zip(np.split(points, parts, axis=1), orders, nodes, strict=True)]


def _refined(chunks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every entry becomes the floored mean of the parts nearest to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), dtype=np.int64)
        for _, trees in _trees(batches):
            total += [tree.totals(book) for tree, book in zip(trees, books, strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "total"])

    # As many rows as the codebooks have numbers, whatever the size of the table.
    sums = chunks.mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total")).collect()
    total = np.array([x for _, x in sorted(sums)], dtype=np.int64).reshape(*books.shape[:2], -1)
    count = total[..., -1:]
    return np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)


def encode_vectors(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    parts: int = 8, entries: int = 16, rounds: int = 6,
) -> tuple[DataFrame, np.ndarray]:
    """Codes for all usable vectors, and the codebooks: parts x entries x components, in whole numbers.

    The rows have ``key``, ``label``, ``code`` (two hex digits per part) and ``error``, the squared
    distance between the vector and what its code stands for. The codebooks start as the vectors with
    the smallest keys. Vectors that are null, or hold null, non-finite or huge components (from
    ``MOST``), are left out. Those of another length than most have no code and no error. Repeated rows
    are coded each for itself; with fewer vectors than ``entries`` the codebooks are shorter. An
    empty table gives no rows and empty codebooks.
    """
    spark = df.sparkSession
    ensure_workers_import(spark)
    small_batches(spark)
    checkpoint_root(spark)
    named = df.select(F.col(key).cast("long").alias(key), F.col(label).cast("int").alias(label), F.col(vector).alias("__v"))
    usable = named.where(F.size("__v") > 0).where(F.forall("__v", lambda x: F.coalesce(F.abs(x) < MOST, F.lit(False))))
    lengths = usable.groupBy(F.size("__v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return usable.select(key, label, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    length = lengths["n"]
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    even = usable.where(F.size("__v") == length)
    first = np.array([r["__v"] for r in even.orderBy(key, "__v").select("__v").limit(entries).collect()], dtype=np.float64)
    books = np.stack(np.split(np.floor(first * SCALE).astype(np.int64), parts, axis=1))
    chunks = even.select(key, label, "__v").mapInArrow(_chunks(parts), from_arrow_schema(CHUNK)).checkpoint()
    for _ in range(rounds):
        books = _refined(chunks, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, trees in _trees(batches):
            codes = np.stack([t.codes(b) for t, b in zip(trees, books, strict=True)], axis=1)
            errors = sum(((t.points - b[c]) ** 2).sum(axis=1) for t, b, c in zip(trees, books, codes.T, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], pa.int64()), pa.array(row["labels"], pa.int32()), pa.array([c.tobytes().hex() for c in codes]), pa.array(errors)],
                names=[key, label, "code", "error"])

    coded = chunks.mapInArrow(run, T.StructType([
        T.StructField(key, T.LongType()), T.StructField(label, T.IntegerType()),
        T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]))
    odd = usable.where(F.size("__v") != length)
    return coded.unionByName(odd.select(key, label, F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))), books


def written(books: np.ndarray) -> str:
    """The SHA-256 digest of all numbers of the codebooks, in order, with commas between them."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
