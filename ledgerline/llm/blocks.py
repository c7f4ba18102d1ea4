"""Comparing the rows of large groups with each other in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_blocks(df: DataFrame, key: str, row_id: str, most_rows: int = 2048) -> DataFrame:
    """Lay out ``df`` so that every two rows of a group meet, with few rows of a group at a time.

    A group of over ``most_rows`` is cut into blocks, and each two of its blocks become a unit of
    work. Adds ``unit``, the same for the rows that meet, ``block``, the row's own block, and
    ``within``, true in units of one block. Rows of one partition are in order of ``unit``, then
    ``block``. In units of two blocks, only rows of different blocks are to be compared.
    """
    sizes = df.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("__n"))
    large = sizes.where(F.col("__n") > most_rows)
    cut = df.join(large, F.col(key) == F.col("__key"), "left").drop("__key")
    blocks = F.coalesce(F.ceil(F.col("__n") / most_rows), F.lit(1)).cast("int")
    own: Column = F.pmod(F.xxhash64(row_id), blocks).cast("int")
    spread = cut.withColumn("block", own).withColumn("__other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    pair = F.least("block", "__other"), F.greatest("block", "__other")
    return (
        spread.withColumn("unit", F.xxhash64(key, *pair)).withColumn("within", F.col("block") == F.col("__other"))
        .drop("__n", "__other")
        .repartition("unit").sortWithinPartitions("unit", "block")
    )


def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each unit with at least two rows, from batches in order of ``unit``."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        rest = rest.combine_chunks()
        key = rest.column("unit").to_numpy()
        edges = np.concatenate(([0], np.flatnonzero(key[1:] != key[:-1]) + 1))
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            if end - start > 1:
                yield rest.slice(start, end - start)
        rest = rest.slice(edges[-1])
    if rest is not None and len(rest) > 1:
        yield rest
