"""Layer sources and sinks: the raw CSV reader, guarded Parquet writes, optional reads."""

from ledgerline.sources.files import (
    RAW_COLUMNS,
    RAW_SCHEMA,
    InputNotFoundError,
    OverlappingPathError,
    guard_overlap,
    materialize,
    path_exists,
    paths_overlap,
    read_parquet_optional,
    read_raw_csv,
    read_table,
    require_path,
    table_path,
    write_ordered,
    write_parquet,
)

__all__ = [
    "RAW_COLUMNS",
    "RAW_SCHEMA",
    "InputNotFoundError",
    "OverlappingPathError",
    "guard_overlap",
    "materialize",
    "path_exists",
    "paths_overlap",
    "read_parquet_optional",
    "read_raw_csv",
    "read_table",
    "require_path",
    "table_path",
    "write_ordered",
    "write_parquet",
]
