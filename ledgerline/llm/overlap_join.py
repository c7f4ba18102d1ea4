"""Near-copies of texts: a similarity join on word windows through count-vector trees.

A text is the set of its five-word windows (shingles). Two texts are linked when the shingles they
share are at least three quarters of all they have. Hashing the shingles into groups turns a text into a point,
its count per group, and the sum of the smaller coordinates of two points bounds the shingles
that the texts can share. R-trees over the points use that bound on whole boxes first, then on
points; only pairs that could reach the threshold are verified on the sets.

One tree over a corpus would prune little near its root, so the points are dealt to many trees.
The root level is a very fine grouping with one tree per group, and a point enters the trees of
its rarest groups: so many that two linked texts must meet in one. Texts already known to be
connected are not compared again, which keeps large families of copies cheap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.arrow import with_computed
from ledgerline.llm.blocks import in_blocks, units
from ledgerline.llm.words import Words, row_slices
from ledgerline.operators.graph import connected_components
from ledgerline.session import ensure_workers_import, work_dir

WIDTH = 5
#: Coordinates of a point in the trees. A coordinate stops at ``FULL``, which stands for any larger count.
GROUPS = 256
FULL = 255
#: The shingles with the smallest hashes that deal a text to trees; shorter texts use all of theirs.
MARKS = 32
#: Two longer texts at the threshold share fewer of their marks than this in one of 10^9 cases.
SURE = 7
#: The most rows, of one or two whole numbers, that are sent to all executors to spare a shuffle.
SHIPPED = 4_000_000
#: Children of a tree node.
FAN = 8


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text of a column, with A-Z lower-cased.

    A text of fewer than five words has one shingle, all of it; one without words has none.
    """
    for raw, at in row_slices(column):
        words = Words(raw, at, fold=True)
        windows, each = words.windows(WIDTH), words.hashes()
        for start, n in zip(words.first[:-1], words.count, strict=True):
            if n >= WIDTH:
                yield np.unique(windows[start: start + n - WIDTH + 1])
            elif n:
                whole = hashlib.blake2b(each[start: start + n].tobytes(), digest_size=8).digest()
                yield np.frombuffer(whole, dtype=np.uint64)
            else:
                yield windows[:0]


def pack_set(hashes: np.ndarray) -> bytes:
    """The upper 40 bits of each hash, which tell the shingles of two texts apart."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()


def unpack_set(packed: pa.Buffer) -> np.ndarray:
    parts = np.frombuffer(packed, dtype=np.uint8).reshape(-1, 5)
    return np.pad(parts, ((0, 0), (0, 3))).view("<u8").ravel()


def describe(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_shingles``, ``same`` (a digest of the set) and ``marks`` to each row."""

    def compute():
        def step(batch: pa.RecordBatch) -> list:
            rows = [
                (len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), s[:MARKS].view(np.int64))
                for s in shingle_sets(batch.column(text))
            ]
            return [[r[i] for r in rows] for i in range(3)]

        return step

    return with_computed(df, "n_shingles long, same binary, marks array<long>", compute)


def with_sets(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``shingles``, the set as bytes, and ``counts``, the point, to each row."""

    def compute():
        def step(batch: pa.RecordBatch) -> list:
            sets = list(shingle_sets(batch.column(text)))
            counts = [np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS) for s in sets]
            return [list(map(pack_set, sets)), [np.minimum(c, FULL).astype(np.uint8).tobytes() for c in counts]]

        return step

    return with_computed(df, "shingles binary, counts binary", compute)


def shipped(small: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast if it has few enough rows."""
    return F.broadcast(small) if small.count() <= SHIPPED else small


def count_holders(points: DataFrame) -> DataFrame:
    """How many texts hold each mark, ``tree, holders``, without marks of a single text."""
    marks = points.select(F.explode("marks").alias("tree"))
    return marks.groupBy("tree").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")


def deal_to_trees(points: DataFrame, holders: DataFrame) -> DataFrame:
    """One row per text and tree: ``id, n, tree, known``, from ``id, n, marks``.

    Marks are ordered by how many texts hold them. Of texts that share ``need`` marks or more, the
    first shared mark comes before the last ``need - 1`` of either, so those deal no text. Marks
    of a single text lead nowhere and are left out. ``known`` is the share of a text's marks that others hold.
    """
    held = points.select("id", F.col("n").cast("int").alias("n"), F.explode("marks").alias("tree"))
    need = F.when(F.col("n") <= MARKS * 3 // 4, F.ceil(F.col("n") * 3 / 4)).otherwise(SURE)
    ranked = held.join(holders, "tree").groupBy("id", "n").agg(
        F.array_sort(F.collect_list(F.struct("holders", "tree"))).alias("shared"))
    # The marks of single texts are the first in that order, so they use up places.
    places = F.size("shared") - need + 1
    return ranked.where(places > 0).select(
        "id", "n", F.explode(F.slice("shared", F.lit(1), places.cast("int"))["tree"]).alias("tree"),
        (F.size("shared") / F.least("n", F.lit(MARKS))).alias("known"))


def could_link(n_a: Column, n_b: Column) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return F.least(n_a, n_b) * 4 >= F.greatest(n_a, n_b) * 3


def centre_pairs(dealt: DataFrame) -> DataFrame:
    """Each text with the centre of each of its trees: ``a, b``.

    The centre is the text with the most marks known to others, as an original has among its copies.
    """
    best = dealt.groupBy("tree").agg(F.max(F.struct("known", (-F.col("id")).alias("minus"), F.col("n").alias("m"))).alias("best"))
    met = dealt.join(best, "tree").where(could_link(F.col("n"), F.col("best.m")))
    return met.select(F.col("id").alias("a"), (-F.col("best.minus")).alias("b")).where("a != b").distinct()


def _bound(counts: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the summed smaller coordinates allow a link, for pairs of points or boxes."""
    smaller = np.minimum(counts[a], counts[b])
    return (7 * smaller.sum(axis=1, dtype=np.int64) >= 3 * (sizes[a] + sizes[b])) | (smaller == FULL).any(axis=1)


def tree_pairs(counts: np.ndarray, sizes: np.ndarray, family: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of points of different families whose bound allows a link, by an R-tree.

    Points are packed into boxes in order of family and size. A box has the largest coordinates
    and the smallest size of what it holds; pairs of boxes are opened from the root down.
    """
    order = np.lexsort((sizes, family))
    levels = [(counts[order], sizes[order], family[order], family[order])]
    while len(levels[-1][1]) > FAN:
        c, s, low, high = levels[-1]
        cut = np.arange(0, len(s), FAN)
        levels.append((np.maximum.reduceat(c, cut), np.minimum.reduceat(s, cut),
                       np.minimum.reduceat(low, cut), np.maximum.reduceat(high, cut)))
    a, b = np.triu_indices(len(levels[-1][1]))
    found = []
    waiting = [(len(levels) - 1, a, b)]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > 1 << 14:
            waiting += [(level, x, y) for x, y in zip(np.array_split(a, 2), np.array_split(b, 2), strict=True)]
            continue
        c, s, low, high = levels[level]
        one = (low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b])
        a, b = a[~one], b[~one]
        open_ = _bound(c, s, a, b)
        a, b = a[open_], b[open_]
        if level == 0:
            found.append((order[a], order[b]))
        elif len(a):
            below, step = len(levels[level - 1][1]), np.arange(FAN)
            x = np.repeat(a[:, None] * FAN + step, FAN, axis=1).ravel()
            y = np.tile(b[:, None] * FAN + step, (1, FAN)).ravel()
            real = (x < below) & (y < below) & (x <= y)
            waiting.append((level - 1, x[real], y[real]))
    return tuple(np.concatenate(side) if found else np.zeros(0, np.int64) for side in (zip(*found, strict=True) if found else ((), ())))


def _met_before(tree: int, trees: pa.Array, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For pairs of rows that meet in ``tree``, whether they also meet in a tree of a smaller number."""
    row = np.repeat(np.arange(len(trees)), trees.value_lengths().to_numpy())
    value = trees.flatten().to_numpy()
    names, place, holders = np.unique(value, return_inverse=True, return_counts=True)
    use = (names < tree) & (holders > 1)
    column = np.cumsum(use) - 1
    holds = np.zeros((len(trees), max(int(use.sum()), 1)), dtype=bool)
    holds[row[use[place]], column[place[use[place]]]] = True
    bits = np.packbits(holds, axis=1)
    parts = np.array_split(np.arange(len(a)), len(a) * bits.shape[1] // (1 << 22) + 1)
    return np.concatenate([(bits[a[p]] & bits[b[p]]).any(axis=1) for p in parts])


def search_trees(dealt: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of texts of different families that a tree's bound lets through.

    ``dealt`` has ``id, n, family, counts`` and, in ``trees`` and one at a time in ``tree``, the
    trees of a text. A pair comes from the first tree that it shares.
    """
    ensure_workers_import(dealt.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches):
            counts = np.stack([np.frombuffer(c, dtype=np.uint8) for c in unit.column("counts").to_pylist()])
            ids, block = unit.column("id").to_numpy(), unit.column("block").to_numpy()
            a, b = tree_pairs(counts, unit.column("n").to_numpy(), unit.column("family").to_numpy())
            if not unit.column("within")[0].as_py() or block[0] != block[-1]:
                a, b = a[block[a] != block[b]], b[block[a] != block[b]]
            if len(a):
                new = ~_met_before(unit.column("tree")[0].as_py(), unit.column("trees").combine_chunks(), a, b)
                yield pa.RecordBatch.from_arrays([pa.array(ids[a[new]]), pa.array(ids[b[new]])], names=["a", "b"])

    pairs = in_blocks(dealt, "tree", "id").mapInArrow(run, "a long, b long")
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets are similar enough, as edges ``hi, lo``."""
    ensure_workers_import(pairs.sparkSession)
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                a, b = (unpack_set(s.as_buffer()) for s in (x, y))
                union = np.sort(np.concatenate((a, b)), kind="stable")
                shared = int((union[1:] == union[:-1]).sum())
                linked.append(100 * shared >= 75 * (len(union) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    found = both.select("a", "b", "sa", "sb").mapInArrow(run, "a long, b long")
    return found.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))


def clear(spark: SparkSession, folder: str, tables: Sequence[str]) -> None:
    """Remove tables that this run has written to ``folder`` and no longer reads."""
    for path in (spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{t}") for t in tables):
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def link_copies(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id`` for every row of ``df``.

    ``component_id`` is the smallest key reachable by links, the row's own if it has none. Keys
    are whole numbers without repeats. Rows with equal sets are linked and compared with others
    once. A null text, or one without words, has no shingles and no links.
    """
    spark, folder = df.sparkSession, work_dir(df.sparkSession, "link-copies")
    texts = df.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = stored(describe(texts), "rows")
    # Rows with equal sets have equal sizes and marks, so any row's will do.
    points = stored(rows.where("n_shingles > 0").groupBy("same").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("marks").alias("marks")), "points")
    firsts = points.select("same", F.col("id").alias("first"))
    holders = stored(count_holders(points), "holders")
    dealt = stored(deal_to_trees(points, shipped(holders)), "dealt")
    wanted = shipped(stored(dealt.select("id").distinct(), "wanted"))
    sets = stored(with_sets(texts.join(wanted, "id")).drop("text"), "sets")

    near = stored(verify(centre_pairs(dealt), sets), "near")
    nodes = sets.select(F.col("id").alias("node"))
    families = stored(connected_components(nodes, near.distinct()), "families").withColumnRenamed("component", "family")
    placed = dealt.join(families, F.col("id") == F.col("node")).select("id", "n", "tree", "family")
    mixed = placed.groupBy("tree").agg(F.min("family").alias("low"), F.max("family").alias("high")).where("low < high")
    open_trees = placed.join(mixed.select("tree"), "tree").groupBy("id", "n", "family").agg(F.collect_list("tree").alias("trees"))
    points = open_trees.join(sets.select("id", "counts"), "id").withColumn("tree", F.explode("trees"))
    rest = stored(verify(search_trees(points), sets), "rest")

    edges = near.union(rest).distinct()
    linked = connected_components(firsts.select(F.col("first").alias("node")), edges)
    # The components are stored by now, and the result reads them, the rows and the points.
    clear(spark, folder, ("holders", "dealt", "wanted", "sets", "near", "families", "rest"))
    groups = firsts.join(linked, F.col("first") == F.col("node")).select("same", "component")
    return rows.join(groups, "same", "left").select(
        F.col("id").alias(key), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"))
