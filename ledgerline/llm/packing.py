"""Packing tokenized documents into fixed-length training sequences.

Documents are cut at multiples of the sequence length. Full pieces are sequences of their own;
the rests are packed online in bounded space: every partition keeps a fixed number of open
windows, puts each piece where it leaves the least room, and closes the fullest window when a
piece fits none. The windows still open at the end are merged across partitions by the same
rule.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.arrow import ROWS, small_batches
from ledgerline.llm.tokens import token_ids, word_memory
from ledgerline.session import ensure_workers_import, work_dir

#: Sequence numbers hold the partition above these bits and a running number below.
RUN_BITS = 34


class OpenWindows:
    """A fixed number of windows being filled with pieces."""

    def __init__(self, size: int, most_open: int, first_id: int):
        self.size, self.most_open, self.next_id = size, most_open, first_id
        self.room: list[tuple[int, int]] = []  # free tokens and number of each open window, ascending

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for a piece of ``length``."""
        at = bisect_left(self.room, (length, -1))
        if length == self.size:
            self.next_id += 1
            return self.next_id - 1, 0
        if at < len(self.room):
            free, window = self.room.pop(at)
        else:
            if len(self.room) >= self.most_open:
                self.room.pop(0)
            free, window = self.size, self.next_id
            self.next_id += 1
        if free > length:
            insort(self.room, (free - length, window))
        return window, self.size - free

    def open_ids(self) -> list[int]:
        return [window for _, window in self.room]


def _without(df: DataFrame, *names: str) -> list[T.StructField]:
    """The fields of ``df`` but for these names, whatever their letter case."""
    return [f for f in df.schema if f.name.lower() not in names]


PIECE = "start long, length long, doc_tokens long, ids_crc32 long, ids binary"
PLACE = "sequence_id long, offset long, open boolean"


def _cutter(df: DataFrame, tokenizer: str, text: str, size: int, end_id: int) -> tuple[T.StructType, Callable]:
    """The schema of the pieces of the texts in ``df``, and what turns batches of rows into batches of pieces."""
    added = T._parse_datatype_string(PIECE)
    fields = _without(df, text.lower(), *(f.name for f in added))
    kept, source, schema = [df.columns.index(f.name) for f in fields], df.columns.index(text), T.StructType([*fields, *added])
    names = schema.names

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_memory_pool(pa.system_memory_pool())
        memory, end, step = word_memory(tokenizer), np.uint32(end_id).tobytes(), 4 * size
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
            texts = [token_ids(memory, t) + end for t in batch.column(source).to_pylist()]
            rows = [(i, at // 4, len(ids) // 4, ids[at: at + step]) for i, ids in enumerate(texts) for at in range(0, len(ids), step)]
            of, start, total, ids = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([
                *[batch.column(i).take(pa.array(of)) for i in kept], pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array(total, pa.int64()), pa.array(map(crc32, ids), pa.int64()), pa.array(ids, pa.binary())], names=names)

    return schema, cut


def token_pieces(df: DataFrame, tokenizer: str, text: str = "text", size: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece: the columns of ``df`` but its text, with ``start, length, doc_tokens, ids_crc32, ids``.

    A document's tokens are its text's ids and ``end_id``, so a null or empty text has one token.
    ``ids`` holds the piece's ids as little-endian 32-bit bytes. Input columns named like an added
    one are replaced.
    """
    ensure_workers_import(df.sparkSession)
    small_batches(df.sparkSession)
    schema, cut = _cutter(df, tokenizer, text, size, end_id)
    return df.mapInArrow(cut, schema)


def _filler(schema: T.StructType, size: int, most_open: int, base: int = 0) -> tuple[T.StructType, Callable]:
    """The schema of placed pieces, and what places batches of pieces within a partition.

    ``open`` marks the pieces whose sequence was still open when the partition ended. Full pieces
    are sequences of their own. The places follow the order of the rows. Pieces are passed on as soon
    as their window is closed, so a task holds no more than its open windows.
    """
    out = T.StructType([*schema, *T._parse_datatype_string(PLACE)])
    names = out.names

    def marked(rows: pa.Table, is_open: bool) -> list[pa.RecordBatch]:
        return rows.append_column("open", pa.array([is_open] * len(rows), pa.bool_())).to_batches()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        windows = OpenWindows(size, most_open, base + (TaskContext.get().partitionId() << RUN_BITS))
        held: list[pa.RecordBatch] = []  # the pieces of open windows, which are few
        for batch in batches:
            places = [windows.place(n) for n in batch.column("length").to_pylist()]
            window, offset = np.array(places, dtype=np.int64).reshape(-1, 2).T
            held.append(pa.RecordBatch.from_arrays([*batch.columns, pa.array(window), pa.array(offset)], names=names[:-1]))
            rows = pa.Table.from_batches(held).combine_chunks()
            still = np.isin(rows.column("sequence_id").to_numpy(), np.array(windows.open_ids(), dtype=np.int64))
            yield from marked(rows.filter(pa.array(~still)), False)
            held = rows.filter(pa.array(still)).combine_chunks().to_batches()
        if held:
            yield from marked(pa.Table.from_batches(held), True)

    return out, fill


def _merged(placed: DataFrame, size: int, most_open: int, merged: int) -> DataFrame:
    """Placed pieces with the windows that partitions left open merged, those of about ``merged`` partitions at a time.

    The first placement is stored in the shared checkpoint folder, so a lost executor cannot move
    pieces between sequences.
    """
    spark = placed.sparkSession
    stored = work_dir(spark, "packing")
    placed.write.parquet(stored)
    placed = spark.read.parquet(stored)
    left = placed.where("open").groupBy(F.col("sequence_id").alias("window")).agg(F.sum("length").alias("length"))
    groups = -(-left.count() // (most_open * merged)) or 1
    ordered = left.repartition(groups, "window").sortWithinPartitions(F.desc("length"), "window")
    schema, fill = _filler(ordered.schema, size, most_open, base=1 << 61)
    moved = ordered.mapInArrow(fill, schema).select("window", F.col("sequence_id").alias("into"), F.col("offset").alias("shift"))
    closed = placed.where(~F.col("open"))
    late = placed.where("open").join(moved, F.col("sequence_id") == F.col("window")).withColumns(
        {"sequence_id": F.col("into"), "offset": F.col("offset") + F.col("shift")})
    return closed.unionByName(late.select(closed.columns)).drop("open")


def pack_pieces(pieces: DataFrame, size: int = 1024, most_open: int = 64, merged: int = 32) -> DataFrame:
    """Give each piece its ``sequence_id`` and ``offset``; sequences have no gaps and hold up to ``size``.

    ``pieces`` has ``length`` from 1 to ``size``; its other columns pass through. Each partition
    keeps ``most_open`` windows. Input columns named like an added one are replaced.
    """
    ensure_workers_import(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset", "open")
    schema, fill = _filler(pieces.schema, size, most_open)
    return _merged(pieces.mapInArrow(fill, schema), size, most_open, merged)


def pack_texts(
    df: DataFrame, tokenizer: str, text: str = "text", size: int = 1024, end_id: int = 0,
    most_open: int = 64, merged: int = 32, ids: bool = True,
) -> DataFrame:
    """The pieces of :func:`token_pieces` in the places of :func:`pack_pieces`, with one Python worker per task for both.

    Without ``ids`` the pieces' ids are not kept, only their checksums.
    """
    ensure_workers_import(df.sparkSession)
    small_batches(df.sparkSession)
    df = df.select([f.name for f in _without(df, "sequence_id", "offset", "open")])
    pieces, cut = _cutter(df, tokenizer, text, size, end_id)
    schema, fill = _filler(pieces, size, most_open)
    placed = df.mapInArrow(lambda batches: fill(cut(batches)), schema)
    return _merged(placed if ids else placed.drop("ids"), size, most_open, merged)
