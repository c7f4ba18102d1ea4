"""Reading and writing layers.

Writes replace their target folder so reruns are idempotent, and refuse a target that overlaps
what the DataFrame reads: overwriting the folder a plan is reading from would empty it before
the read happens. File counts are a parameter, so large layers keep their write parallelism and
only small, ordered tables are written as one file.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.profiling import cast_texts, inferred_types

# Declared schema of landed transaction files (the raw layer), in delivery order.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("sending_address", T.StringType()),
        T.StructField("receiving_address", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("location_region", T.StringType()),
        T.StructField("ip_prefix", T.StringType()),
        T.StructField("login_frequency", T.IntegerType()),
        T.StructField("session_duration", T.IntegerType()),
        T.StructField("purchase_pattern", T.StringType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("risk_score", T.StringType()),
        T.StructField("anomaly", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]


class OverlappingPathError(ValueError):
    """A write target overlaps a path the written DataFrame reads from."""


class InputNotFoundError(FileNotFoundError):
    """A required input path does not exist."""


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def _normalize(path: str) -> str:
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return os.path.realpath(parsed.path if parsed.scheme else path).rstrip("/") + "/"
    return (parsed.scheme + "://" + parsed.netloc + parsed.path).rstrip("/") + "/"


def paths_overlap(a: str, b: str) -> bool:
    """True when one path is the other or lies inside it."""
    na, nb = _normalize(a), _normalize(b)
    return na.startswith(nb) or nb.startswith(na)


def input_roots(df: DataFrame) -> list[str]:
    """The paths that ``df`` was told to read, however many files lie below them.

    Cached and checkpointed plans name none.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    roots = []
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        relation = leaf.relation() if leaf.getClass().getSimpleName() == "LogicalRelation" else None
        if relation is not None and relation.getClass().getSimpleName() == "HadoopFsRelation":
            paths = relation.location().rootPaths()
            roots += [paths.apply(i).toString() for i in range(paths.size())]
    return roots


def guard_overlap(df: DataFrame, target: str, inputs: Sequence[str] = ()) -> None:
    """Raise :class:`OverlappingPathError` if ``target`` overlaps an input of ``df``.

    Cached plans no longer name their inputs, so callers also pass their own ``inputs``.
    """
    for src in [*inputs, *input_roots(df)]:
        if paths_overlap(src, target):
            raise OverlappingPathError(f"target {target!r} overlaps input {src!r}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in folder ``path``, on any file system Spark can reach; none if it is absent."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def require_path(spark: SparkSession, path: str) -> None:
    """Raise :class:`InputNotFoundError` when ``path`` is absent."""
    if not path_exists(spark, path):
        raise InputNotFoundError(path)


def read_parquet_optional(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet folder, or return ``None`` when it does not exist."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def read_raw_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = RAW_SCHEMA,
    timezone: str = "UTC",
    multi_line: bool = False,
    bad_lines: str | None = None,
) -> DataFrame:
    """Read header CSV files into the raw layer, keeping text exactly as delivered.

    With a declared ``schema`` there is no inference pass. Leading and trailing spaces are kept and
    timestamps are read in ``timezone``. Large files are split over tasks, unless ``multi_line``
    allows quoted values to span lines. A malformed line ends the run; with ``bad_lines`` it is kept
    whole in a text column of that name, which is null in good rows. With ``schema=None`` the header
    names the columns, and one pass over the good rows infers their types the way the contract's type
    rule observes them. A missing folder raises :class:`InputNotFoundError` before any work starts.
    """
    rows = _read_csv(spark, path, schema or csv_text_schema(spark, path), timezone, multi_line, bad_lines)
    if schema is not None:
        return rows
    good = rows.where(F.col(bad_lines).isNull()).drop(bad_lines) if bad_lines else rows
    return cast_texts(rows, inferred_types(good), timezone)


def csv_text_schema(spark: SparkSession, path: str) -> T.StructType:
    """The columns that the header of CSV files names, all of them text."""
    require_path(spark, path)
    names = spark.read.option("header", True).option("escape", '"').csv(path).columns
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def _read_csv(
    spark: SparkSession, path: str, schema: T.StructType, timezone: str, multi_line: bool, bad_lines: str | None
) -> DataFrame:
    require_path(spark, path)
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timeZone", timezone)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .option("mode", "PERMISSIVE" if bad_lines else "FAILFAST")
    )
    if bad_lines:
        schema = T.StructType([*schema.fields, T.StructField(bad_lines, T.StringType())])
        reader = reader.option("columnNameOfCorruptRecord", bad_lines)
    return reader.schema(schema).csv(path)


def write_parquet(
    df: DataFrame,
    target: str,
    files: int | None = None,
    inputs: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write ``df`` as Parquet, replacing ``target``.

    ``files`` sets the number of output files (``None`` keeps the plan's parallelism). The
    target may not overlap an input of ``df``.
    """
    guard_overlap(df, target, inputs)
    # repartition (not coalesce) keeps the upstream stage parallel; only the write narrows.
    out = df.repartition(files) if files is not None else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def write_ordered(
    df: DataFrame,
    target: str,
    order: Sequence,
    inputs: Sequence[str] = (),
    drop: Sequence[str] = (),
) -> None:
    """Write a small result as one Parquet file whose rows are stored in ``order``.

    ``drop`` removes sort-only columns after sorting; a projection keeps the stored order.
    """
    guard_overlap(df, target, inputs)
    ordered = df.coalesce(1).sortWithinPartitions(*order)
    if drop:
        ordered = ordered.drop(*drop)
    ordered.write.mode("overwrite").parquet(target)


def materialize(
    df: DataFrame,
    target: str,
    files: int | None = None,
    inputs: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to ``target`` and return the rows read back, cutting the lineage."""
    write_parquet(df, target, files=files, inputs=inputs)
    return df.sparkSession.read.parquet(target)
