"""Column profiling: missing values, cleaning outcomes and CSV-style type inference.

Each profile computes all columns in one aggregation and unpivots the single result row into
one row per column on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.cleaning import cleaning_outcome

# Value shapes a header CSV reader recognises while inferring types.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def missing_value_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, and for text columns the 'none' tokens and empty strings."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    structs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"__null{i}"))
        text = isinstance(f.dataType, T.StringType)
        if text:
            aggs.append(F.count_if(F.lower(c) == "none").alias(f"__none{i}"))
            aggs.append(F.count_if(c == "").alias(f"__empty{i}"))
        none_c = F.col(f"__none{i}") if text else F.lit(None).cast("bigint")
        empty_c = F.col(f"__empty{i}") if text else F.lit(None).cast("bigint")
        structs.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col("__n").alias("rows"),
                F.col(f"__null{i}").alias("null_count"),
                none_c.alias("none_count"),
                empty_c.alias("empty_count"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def cleaning_outcome_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per measure column and outcome (filled_zero, parsed, unparseable): rows, zeros kept."""
    outcomes = ("filled_zero", "parsed", "unparseable")
    aggs = []
    structs = []
    for i, c in enumerate(columns):
        o = cleaning_outcome(c)
        for j, name in enumerate(outcomes):
            aggs.append(F.count_if(o == name).alias(f"__c{i}_{j}"))
            structs.append(
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(name).alias("outcome"),
                    F.col(f"__c{i}_{j}").alias("rows"),
                )
            )
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def _as_text(f: T.StructField) -> Column:
    """A column printed as a CSV writer would: integers in decimal, timestamps with microseconds."""
    c = F.col(f.name)
    if isinstance(f.dataType, T.TimestampType):
        epoch0 = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        utc = F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch0)
        return F.date_format(utc, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


# Inferred types from narrowest to widest; a column takes the widest class of its values.
INFERRED_TYPES = ("IntegerType", "LongType", "DoubleType", "TimestampType", "StringType")
TIMESTAMP_CLASS = INFERRED_TYPES.index("TimestampType")


def value_type_class(t: Column) -> Column:
    """Index into :data:`INFERRED_TYPES` of the narrowest type that can hold text ``t``."""
    is_int_text = t.rlike(INTEGER_PATTERN)
    return (
        F.when(is_int_text & t.try_cast("int").isNotNull(), F.lit(0))
        .when(is_int_text & t.try_cast("bigint").isNotNull(), F.lit(1))
        .when(t.rlike(DOUBLE_PATTERN), F.lit(2))
        .when(t.rlike(TIMESTAMP_PATTERN), F.lit(3))
        .otherwise(F.lit(4))
    )


def infer_csv_types(df: DataFrame) -> DataFrame:
    """The type a header CSV reader would infer for each column from its values printed as text.

    Nulls and empty strings are ignored. IntegerType if every value is an integer literal in
    32-bit range, else LongType if in 64-bit range, else DoubleType if every value is a decimal
    or exponent number or NaN, else TimestampType if every value is a timestamp, else StringType.
    A column with no values is StringType. Surrounding spaces make a value non-numeric.

    The column's type is the widest class among its values, except that numbers beside timestamps
    make it text. All columns are answered by one aggregation.
    """
    names = F.array(*[F.lit(n) for n in INFERRED_TYPES])
    aggs = []
    structs = []
    for i, f in enumerate(df.schema.fields):
        t = _as_text(f)
        present = t.isNotNull() & (t != "")
        aggs.append(F.max(F.when(present, value_type_class(t))).alias(f"__c{i}"))
        aggs.append(F.min(F.when(present, value_type_class(t))).alias(f"__m{i}"))
        # Numbers are no timestamps, so a column with both is text.
        mixed = (F.col(f"__c{i}") == TIMESTAMP_CLASS) & (F.col(f"__m{i}") < TIMESTAMP_CLASS)
        widest = F.when(~mixed, F.element_at(names, F.col(f"__c{i}") + 1))
        inferred = F.coalesce(widest, F.lit("StringType"))
        structs.append(F.struct(F.lit(f.name).alias("column_name"), inferred.alias("inferred_type")))
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def inferred_types(df: DataFrame) -> dict[str, str]:
    """The result of :func:`infer_csv_types` by column name."""
    return {r["column_name"]: r["inferred_type"] for r in infer_csv_types(df).collect()}


def cast_texts(df: DataFrame, types: Mapping[str, str], timezone: str = "UTC") -> DataFrame:
    """``df`` with text columns as the types that :func:`inferred_types` found; times are read in ``timezone``."""
    numbers = {"IntegerType": "int", "LongType": "bigint", "DoubleType": "double"}
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    cast = {c: F.col(c).try_cast(numbers[types[c]]) for c in texts if types.get(c) in numbers}
    times = {c: F.concat(c, F.lit(f" {timezone}")).try_cast("timestamp") for c in texts if types.get(c) == "TimestampType"}
    return df.withColumns(cast | times)
