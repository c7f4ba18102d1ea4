"""Landing audits: reconcile the manifest, remove repeats, audit copies, measure lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.timecols import epoch_to_date, valid_epoch
from ledgerline.operators.dedupe import duplicate_audit, first_delivery
from ledgerline.plans import sqltext as q
from ledgerline.sources.files import RAW_COLUMNS, read_table

LATE_AFTER_SECONDS = 86_400


def reconcile(manifest: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per announced or delivered file with its declared and delivered counts and status.

    Delivered rows are counted per file before the join, so the join sees one row per file on
    both sides.
    """
    counts = delivered.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("delivered_rows")
    )
    m = manifest.select("file_name", "declared_rows")
    joined = m.join(counts, "file_name", "full_outer")
    delivered_rows = F.coalesce(F.col("delivered_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("declared_rows").isNull(), F.lit("unannounced"))
        .when(delivered_rows == 0, F.lit("missing"))
        .when(delivered_rows == F.col("declared_rows"), F.lit("ok"))
        .otherwise(F.lit("count_mismatch"))
    )
    return joined.select(
        "file_name", "declared_rows", delivered_rows.alias("delivered_rows"), status.alias("status")
    )


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unannounced and miscounted files between the landing manifest and ``txn_raw``."""
    return reconcile(read_table(spark, data_dir, "landing_manifest"), read_table(spark, data_dir, "txn_raw"))


def dedupe_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction id: its first delivered copy."""
    return first_delivery(read_table(spark, data_dir, "txn_raw")).select(*RAW_COLUMNS)


def duplicate_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and re-deliveries per landed file."""
    return duplicate_audit(read_table(spark, data_dir, "txn_raw"), columns=["txn_id", "source_file", "landed_at"])


def lateness(df: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC event date: rows, rows landing more than ``late_after`` seconds late, worst delay.

    Delay is landing time minus event time in whole seconds, truncated; rows without a usable
    event time are left out.
    """
    epoch = valid_epoch("timestamp")
    delay_us = F.unix_micros("landed_at") - epoch * F.lit(1_000_000)
    delay = (delay_us - delay_us % F.lit(1_000_000)) / F.lit(1_000_000)
    rows = df.where(epoch.isNotNull()).select(
        epoch_to_date("timestamp").alias("event_date"), delay.cast("bigint").alias("delay")
    )
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay") > late_after).alias("late_rows"),
        F.max("delay").alias("max_delay_seconds"),
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late rows land after their event time, per UTC event date."""
    return lateness(read_table(spark, data_dir, "txn_raw"))


LANDING_RECONCILIATION_SQL = """
SELECT coalesce(m.file_name, d.source_file) AS file_name, m.declared_rows,
       CAST(coalesce(d.n, 0) AS BIGINT) AS delivered_rows,
       CASE WHEN m.file_name IS NULL THEN 'unannounced'
            WHEN coalesce(d.n, 0) = 0 THEN 'missing'
            WHEN d.n = m.declared_rows THEN 'ok' ELSE 'count_mismatch' END AS status
FROM landing_manifest m
FULL OUTER JOIN (SELECT source_file, count(*) AS n FROM txn_raw GROUP BY 1) d
  ON m.file_name = d.source_file
"""

DEDUPE_REDELIVERIES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY landed_at, source_file) AS rn
  FROM txn_raw) WHERE rn = 1
"""

DUPLICATE_ROW_AUDIT_SQL = """
WITH firsts AS (
  SELECT txn_id, min(landed_at) AS first_at FROM txn_raw GROUP BY 1),
first_files AS (
  SELECT r.txn_id, min(r.source_file) AS first_file FROM txn_raw r
  JOIN firsts f ON r.txn_id = f.txn_id AND r.landed_at = f.first_at GROUP BY 1),
distinct_rows AS (
  SELECT source_file, count(*) AS d FROM (SELECT DISTINCT * FROM txn_raw) GROUP BY 1)
SELECT r.source_file, count(*) AS rows, any_value(dr.d) AS distinct_rows,
       count(*) - any_value(dr.d) AS exact_repeats,
       CAST(count(*) FILTER (WHERE r.landed_at > f.first_at
            OR (r.landed_at = f.first_at AND r.source_file > ff.first_file)) AS BIGINT) AS redelivered_rows
FROM txn_raw r JOIN firsts f USING (txn_id) JOIN first_files ff USING (txn_id)
JOIN distinct_rows dr USING (source_file)
GROUP BY r.source_file
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT event_date, count(*) AS rows, CAST(count(*) FILTER (WHERE delay > 86400) AS BIGINT) AS late_rows,
       max(delay) AS max_delay_seconds
FROM (SELECT {q.utc_date('timestamp')} AS event_date,
             CAST(trunc((epoch_us(landed_at) - timestamp * 1000000) / 1000000.0) AS BIGINT) AS delay
      FROM txn_raw WHERE {q.valid_epoch('timestamp')} IS NOT NULL)
GROUP BY 1
"""
