"""Delivered CSV files of differing layouts, parsed line by line without stopping at a bad one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import work_dir
from ledgerline.sources.files import read_table

WHOLE_NUMBERS = ("txn_id", "timestamp")
TEXTS = ("receiving_address", "amount", "transaction_type", "channel", "location_region", "risk_score")

# A field after its comma: quoted up to the closing quote, or free of commas and not starting with a quote.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'


def split_fields(line: Column) -> Column:
    """The fields of a CSV line as an array of texts; null if a quoted field does not close rightly."""
    led = F.concat(F.lit(","), line)
    found = F.regexp_extract_all(led, F.lit(FIELD), F.lit(1))
    plain = F.transform(found, lambda f: F.when(
        f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    return F.when(led.rlike(rf"\A(?:{FIELD})*+\z"), plain)


def parse_lines(lines: DataFrame) -> DataFrame:
    """One row per data line of ``lines`` (``file_name, line_id, line``), whatever the file's layout.

    The first line of a file names its fields, in any order; columns that it lacks are null. Blank
    lines give no row. A line with another number of fields, a quote that does not close, or a
    ``txn_id`` or ``timestamp`` that is no 64-bit whole number is kept whole in
    ``malformed_line``, with the other columns null.
    """
    headers = lines.groupBy("file_name").agg(F.min(F.struct("line_id", "line")).alias("first")).select(
        "file_name", F.col("first.line_id").alias("header_id"), split_fields(F.col("first.line")).alias("names"))
    data = lines.join(headers, "file_name").where((F.col("line_id") != F.col("header_id")) & F.col("line").rlike(r"\S"))
    data = data.withColumn("fields", split_fields(F.col("line")))

    def field(name: str) -> Column:
        at = F.array_position("names", name).cast("int")
        return F.when(at > 0, F.nullif(F.get("fields", at - 1), F.lit("")))

    named = data.withColumns({f"text_{c}": field(c) for c in (*WHOLE_NUMBERS, *TEXTS)})
    good = F.coalesce(F.size("fields") == F.size("names"), F.lit(False))
    for c in WHOLE_NUMBERS:
        text = F.col(f"text_{c}")
        good = good & (text.isNull() | (text.rlike(r"\A[+-]?[0-9]+\z") & text.try_cast("bigint").isNotNull()))
    judged = named.withColumn("good", good)
    return judged.select(
        "file_name",
        *[F.when(F.col("good"), F.col(f"text_{c}").try_cast("bigint")).alias(c) for c in WHOLE_NUMBERS],
        *[F.when(F.col("good"), F.col(f"text_{c}")).alias(c) for c in TEXTS],
        F.when(~F.col("good"), F.col("line")).alias("malformed_line"))


def count_malformed(rows: DataFrame) -> DataFrame:
    """Rows and malformed lines per file of a result of :func:`parse_lines`."""
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count("malformed_line").alias("malformed"))


def tolerant_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines as a stored table, beside it the number of malformed lines of each file."""
    target = work_dir(spark, "tolerant-csv")
    parse_lines(read_table(spark, data_dir, "delivered_lines")).write.parquet(f"{target}/rows")
    rows = spark.read.parquet(f"{target}/rows")
    count_malformed(rows).write.parquet(f"{target}/malformed")
    return rows
