"""Adding computed columns to a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.session import ensure_workers_import


#: Rows computed at a time, which bounds what a task holds besides Spark's own batches.
ROWS = 1024


#: Bytes that Spark puts into one Arrow batch; its own limit of 10,000 rows is much for long texts.
BATCH_BYTES = 4 << 20
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``BATCH_BYTES``, unless it has a limit of its own."""
    if spark.conf.get(BATCH_CONF, None) is None:
        spark.conf.set(BATCH_CONF, BATCH_BYTES)


def with_computed(
    df: DataFrame,
    schema: str,
    compute: Callable[[], Callable[[pa.RecordBatch], list]],
) -> DataFrame:
    """``df`` with the columns of ``schema`` added, computed batch by batch in its partitions.

    ``compute`` runs once per task and returns the function that turns a record batch into one
    list or array per added column. An added column replaces an input column of the same name,
    whatever its letter case.
    """
    ensure_workers_import(df.sparkSession)
    small_batches(df.sparkSession)
    added = T._parse_datatype_string(schema)
    names = {f.name.lower() for f in added}
    kept = [f for f in df.schema if f.name.lower() not in names]
    places = [i for i, f in enumerate(df.schema) if f.name.lower() not in names]
    out = T.StructType(kept + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in added]
        # Arrow's own allocator keeps what it frees, which adds up over a worker's tasks.
        pa.set_memory_pool(pa.system_memory_pool())
        step = compute()
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
            new = [
                x.cast(t) if isinstance(x, pa.Array) else pa.array(x, type=t)
                for x, t in zip(step(batch), types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in places] + new, names=[f.name for f in out]
            )

    return df.mapInArrow(run, out)
