"""Raw to Silver: repair, type and date the delivered transaction rows.

Cleaning is one projection over the raw rows (no shuffle): ``ip_prefix`` separators are
repaired, ``amount`` and ``risk_score`` become exact ``decimal(38,4)`` values (missing is zero,
junk is null) and the UTC date and time of day of the event are appended. Every row and column
is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.cleaning import clean_measure, normalize_separator
from ledgerline.functions.timecols import epoch_to_date, epoch_to_time
from ledgerline.plans import sqltext as q
from ledgerline.sources.files import read_table

MEASURES = ("amount", "risk_score")


def silver_changes(
    raw: DataFrame,
    zone: str = "UTC",
    measures: tuple[str, ...] = MEASURES,
    epoch: str = "timestamp",
    prefix: str = "ip_prefix",
) -> dict:
    """The columns cleaning replaces or adds, by name, as expressions over raw columns."""
    cols = {}
    if prefix in raw.columns:
        cols[prefix] = normalize_separator(prefix)
    for m in measures:
        if m in raw.columns:
            cols[m] = clean_measure(m)
    cols["transaction_date"] = epoch_to_date(epoch, zone)
    cols["transaction_time"] = epoch_to_time(epoch, zone)
    return cols


def clean_to_silver(raw: DataFrame, zone: str = "UTC", **names) -> DataFrame:
    """The Silver form of raw transaction rows, in one ``withColumns`` projection."""
    return raw.withColumns(silver_changes(raw, zone, **names))


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of the delivered transactions (``txn_raw``), one per raw row."""
    return clean_to_silver(read_table(spark, data_dir, "txn_raw"))


SILVER_CLEAN_SQL = f"""
SELECT txn_id, timestamp, sending_address, receiving_address,
       {q.clean_measure('amount')} AS amount,
       transaction_type, location_region,
       replace(ip_prefix, ',', '.') AS ip_prefix,
       login_frequency, session_duration, purchase_pattern, age_group,
       {q.clean_measure('risk_score')} AS risk_score,
       anomaly, landed_at, source_file,
       {q.utc_date('timestamp')} AS transaction_date,
       {q.utc_time('timestamp')} AS transaction_time
FROM txn_raw
"""
