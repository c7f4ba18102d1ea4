"""Analytical reports over the delivered transactions.

Each job reads ``txn_raw`` (only the columns it needs reach the scan), cleans values inline with
built-in expressions and aggregates with partial aggregation before the shuffle. Groups use the
text exactly as delivered, with null as a group of its own, so dirty spellings stay visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.cleaning import clean_measure, normalize_separator
from ledgerline.functions.timecols import (
    epoch_to_date,
    epoch_to_datetime,
    epoch_to_hour,
    epoch_to_time,
)
from ledgerline.operators.aggregates import decimal_mean, grouped_mean, wide_mean
from ledgerline.operators.ranking import (
    latest_per_key,
    rank_within_key_spread,
    recency_order,
    top_k,
    top_k_per_key,
)
from ledgerline.operators.sampling import sample_file_rows
from ledgerline.plans import sqltext as q
from ledgerline.plans.gold import latest_sales
from ledgerline.plans.silver import clean_to_silver
from ledgerline.sources.files import read_table

CATEGORICAL_COLUMNS = (
    "transaction_type",
    "location_region",
    "ip_prefix",
    "purchase_pattern",
    "age_group",
    "anomaly",
)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_raw")


def _risk_mean(df: DataFrame, keys: list, name: str = "avg_risk_score") -> DataFrame:
    cleaned = df.withColumn("__risk", clean_measure("risk_score"))
    return grouped_mean(cleaned, keys, "__risk", name=name, count_name="rows")


# Mean risk per grouping --------------------------------------------------------------------


def risk_by_region_and_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cleaned risk score and rows per delivered region text and UTC transaction date."""
    df = _raw(spark, data_dir).withColumn("transaction_date", epoch_to_date("timestamp"))
    return _risk_mean(df, ["location_region", "transaction_date"]).select(
        "location_region", "transaction_date", "avg_risk_score", "rows"
    )


def risk_by_region_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cleaned risk score and rows per delivered region and transaction type text."""
    return _risk_mean(_raw(spark, data_dir), ["location_region", "transaction_type"]).select(
        "location_region", "transaction_type", "avg_risk_score", "rows"
    )


def risk_by_region_top_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each region's mean risk moved since its last landing day, largest moves of a day first.

    Days are UTC dates of landing; days on which a region has no usable score are skipped. Only
    the means of regions and days are compared, never single rows.
    """
    scored = read_table(spark, data_dir, "txn_raw").where(F.col("landed_at").isNotNull()).select(
        epoch_to_date(F.unix_seconds("landed_at")).alias("landing_date"), "location_region",
        clean_measure("risk_score").alias("risk"))
    daily = grouped_mean(scored, ["landing_date", "location_region"], "risk", "avg_risk_score", None,
                         extra=[F.count("risk").alias("scored_rows")]).where("scored_rows > 0")
    days = Window.partitionBy("location_region").orderBy("landing_date")
    values = ["landing_date", "avg_risk_score", "scored_rows"]
    before = {"previous_date" if v == "landing_date" else f"previous_{v}": F.lag(v).over(days) for v in values}
    moved = daily.withColumns(before).where(F.col("previous_date").isNotNull()).withColumn(
        "change", (F.col("avg_risk_score") - F.col("previous_avg_risk_score")).cast("decimal(38,4)"))
    rank = F.row_number().over(Window.partitionBy("landing_date").orderBy(
        F.abs("change").desc(), F.col("location_region").asc_nulls_last()))
    return moved.withColumn("change_rank", rank).select(
        "landing_date", "location_region", "avg_risk_score", "scored_rows", *before, "change", "change_rank")


def risk_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cleaned risk score and rows per UTC hour of day (null hour for unusable times)."""
    df = _raw(spark, data_dir).withColumn("hour", epoch_to_hour("timestamp"))
    return _risk_mean(df, ["hour"]).select("hour", "avg_risk_score", "rows")


def risk_by_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cleaned risk score and rows per account age group and purchase pattern."""
    return _risk_mean(_raw(spark, data_dir), ["age_group", "purchase_pattern"]).select(
        "age_group", "purchase_pattern", "avg_risk_score", "rows"
    )


def risk_by_ip_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cleaned risk score and rows per repaired network prefix (',' read as '.')."""
    df = _raw(spark, data_dir).withColumn("ip_prefix", normalize_separator("ip_prefix"))
    return _risk_mean(df, ["ip_prefix"]).select("ip_prefix", "avg_risk_score", "rows")


def amount_mean_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cleaned amount per region, with rows and the count of unusable amounts."""
    df = _raw(spark, data_dir).withColumn("__amount", clean_measure("amount"))
    return grouped_mean(
        df, ["location_region"], "__amount", name="avg_amount", count_name="rows",
        extra=[F.count_if(F.col("__amount").isNull()).alias("null_amounts")],
    ).select("location_region", "avg_amount", "rows", "null_amounts")


# Counts ---------------------------------------------------------------------------------------


def daily_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per UTC transaction date and delivered transaction type."""
    df = _raw(spark, data_dir).withColumn("transaction_date", epoch_to_date("timestamp"))
    return df.groupBy("transaction_date", "transaction_type").agg(F.count(F.lit(1)).alias("rows"))


def categorical_value_counts(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Occurrences of every exact value of the categorical columns, null included."""
    return value_counts(_raw(spark, data_dir), columns)


def value_counts(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per (column, exact value text) with its number of rows.

    The columns are unpivoted into (column_name, value) pairs in one projection and counted by
    a single aggregation, so the table is scanned once for all columns.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    )
    return (
        df.select(F.inline(pairs))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def top_receivers_by_sale_count(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` receiving addresses with the most sale rows, ranked 1..k (ties by address)."""
    counts = (
        _raw(spark, data_dir)
        .where((F.col("transaction_type") == "sale") & F.col("receiving_address").isNotNull())
        .groupBy("receiving_address")
        .agg(F.count(F.lit(1)).alias("sale_rows"))
    )
    order = [F.col("sale_rows").desc(), F.col("receiving_address").asc()]
    return top_k(counts, order, k, name="rank").select("rank", "receiving_address", "sale_rows")


def address_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity profile per receiving address: rows, sales, senders, first/last event, mean amount."""
    df = _raw(spark, data_dir).withColumn("__amount", clean_measure("amount"))
    return df.groupBy("receiving_address").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("transaction_type") == "sale").alias("sale_rows"),
        F.count_distinct("sending_address").alias("distinct_senders"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.coalesce(decimal_mean("__amount").cast("decimal(38,4)"), wide_mean("__amount")).alias("avg_amount"),
    )


def sender_receiver_pair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and exact total cleaned amount per (sender, receiver) pair with both known."""
    df = (
        _raw(spark, data_dir)
        .where(F.col("sending_address").isNotNull() & F.col("receiving_address").isNotNull())
        .withColumn("__amount", clean_measure("amount"))
    )
    return df.groupBy("sending_address", "receiving_address").agg(
        F.count(F.lit(1)).alias("rows"),
        F.try_sum("__amount").cast("decimal(38,4)").alias("total_amount"),
    )


# Time rendering and recency -------------------------------------------------------------------


def epoch_to_local_datetime(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Each row's event time as local date-time text, date and time of day in ``zone``."""
    return _raw(spark, data_dir).select(
        "txn_id",
        "source_file",
        epoch_to_datetime("timestamp", zone).alias("local_datetime"),
        epoch_to_date("timestamp", zone).alias("local_date"),
        epoch_to_time("timestamp", zone).alias("local_time"),
    )


def epoch_to_new_york_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's event time rendered in America/New_York (daylight saving applied)."""
    return epoch_to_local_datetime(spark, data_dir, zone="America/New_York")


def sale_recency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address's sales numbered from newest (1) to oldest.

    One address can hold a large share of all sales, so the numbering is spread over sorted
    slices instead of ranking each address in a single task.
    """
    sales = (_raw(spark, data_dir).where(F.col("transaction_type") == "sale")
             .select("txn_id", "receiving_address", "timestamp"))
    ranked = rank_within_key_spread(sales, ["receiving_address"], recency_order(), "recency_rank")
    return ranked.select("txn_id", "receiving_address", "timestamp", "recency_rank")


def latest_event_per_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest transaction of any type per receiving address, with its cleaned amount."""
    latest = latest_per_key(_raw(spark, data_dir), ["receiving_address"], recency_order())
    return latest.select(
        "receiving_address", "txn_id", "transaction_type", "timestamp",
        clean_measure("amount").alias("amount"),
    )


def latest_sale_top_k_per_region(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per region of the kept row, the ``k`` addresses whose latest sale had the largest amount."""
    latest = latest_sales(clean_to_silver(_raw(spark, data_dir)))
    order = [F.col("amount").desc_nulls_last(), F.col("receiving_address").asc_nulls_last()]
    best = top_k_per_key(latest, ["location_region"], order, k, "rank")
    return best.select(
        "location_region", "rank", "receiving_address", "amount", "transaction_date", "transaction_time"
    )


# Approximate aggregates -----------------------------------------------------------------------


def approx_risk_quantiles_by_region(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of cleaned risk per region, in bounded memory.

    ``percentile_approx`` keeps a mergeable quantile summary per group with relative rank
    error 1/``accuracy``; the row count is exact.
    """
    df = _raw(spark, data_dir).withColumn("__risk", clean_measure("risk_score").cast("double"))
    return df.groupBy("location_region").agg(
        F.percentile_approx("__risk", 0.5, accuracy).alias("p50"),
        F.percentile_approx("__risk", 0.9, accuracy).alias("p90"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_distinct_addresses_by_region(
    spark: SparkSession, data_dir: str, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct senders and receivers per region (HyperLogLog++), exact rows."""
    return _raw(spark, data_dir).groupBy("location_region").agg(
        F.approx_count_distinct("receiving_address", rsd).alias("receivers"),
        F.approx_count_distinct("sending_address", rsd).alias("senders"),
        F.count(F.lit(1)).alias("rows"),
    )


def region_stratified_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 20240101
) -> DataFrame:
    """About ``fraction`` of the raw rows of every delivered region text, for manual review.

    Rows are kept independently, so each region's sample size stays within a few standard
    deviations of ``fraction`` times its row count; the same seed gives the same rows.
    """
    return sample_file_rows(_raw(spark, data_dir), fraction, seed)


# Reference SQL (DuckDB, over views named like the tables) -----------------------------------

_RISK = q.clean_measure("risk_score")
_AMOUNT = q.clean_measure("amount")

RISK_BY_REGION_AND_DATE_SQL = f"""
SELECT location_region, {q.utc_date('timestamp')} AS transaction_date,
       {q.mean4(_RISK)} AS avg_risk_score, count(*) AS rows
FROM txn_raw GROUP BY 1, 2
"""

RISK_BY_REGION_AND_TYPE_SQL = f"""
SELECT location_region, transaction_type, {q.mean4(_RISK)} AS avg_risk_score, count(*) AS rows
FROM txn_raw GROUP BY 1, 2
"""

RISK_BY_HOUR_OF_DAY_SQL = f"""
SELECT {q.utc_hour('timestamp')} AS hour, {q.mean4(_RISK)} AS avg_risk_score, count(*) AS rows
FROM txn_raw GROUP BY 1
"""

RISK_BY_CUSTOMER_PROFILE_SQL = f"""
SELECT age_group, purchase_pattern, {q.mean4(_RISK)} AS avg_risk_score, count(*) AS rows
FROM txn_raw GROUP BY 1, 2
"""

RISK_BY_IP_PREFIX_SQL = f"""
SELECT replace(ip_prefix, ',', '.') AS ip_prefix, {q.mean4(_RISK)} AS avg_risk_score,
       count(*) AS rows
FROM txn_raw GROUP BY 1
"""

AMOUNT_MEAN_BY_REGION_SQL = f"""
SELECT location_region, {q.mean4(_AMOUNT)} AS avg_amount, count(*) AS rows,
       CAST(count(*) FILTER (WHERE {_AMOUNT} IS NULL) AS BIGINT) AS null_amounts
FROM txn_raw GROUP BY 1
"""

DAILY_TYPE_COUNTS_SQL = f"""
SELECT {q.utc_date('timestamp')} AS transaction_date, transaction_type, count(*) AS rows
FROM txn_raw GROUP BY 1, 2
"""

CATEGORICAL_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM txn_raw GROUP BY 2"
    for c in CATEGORICAL_COLUMNS
)

TOP_RECEIVERS_BY_SALE_COUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sale_rows DESC, receiving_address) AS INTEGER) AS rank,
       receiving_address, sale_rows
FROM (SELECT receiving_address, count(*) AS sale_rows FROM txn_raw
      WHERE transaction_type = 'sale' AND receiving_address IS NOT NULL GROUP BY 1)
ORDER BY sale_rows DESC, receiving_address LIMIT 10
"""

ADDRESS_ACTIVITY_SUMMARY_SQL = f"""
SELECT receiving_address, count(*) AS rows,
       CAST(count(*) FILTER (WHERE transaction_type = 'sale') AS BIGINT) AS sale_rows,
       count(DISTINCT sending_address) AS distinct_senders,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       {q.mean4(_AMOUNT)} AS avg_amount
FROM txn_raw GROUP BY 1
"""

SENDER_RECEIVER_PAIR_SUMMARY_SQL = f"""
SELECT sending_address, receiving_address, count(*) AS rows,
       CAST(sum({_AMOUNT}) AS DECIMAL(38,4)) AS total_amount
FROM txn_raw WHERE sending_address IS NOT NULL AND receiving_address IS NOT NULL
GROUP BY 1, 2
"""

EPOCH_TO_LOCAL_DATETIME_SQL = f"""
SELECT txn_id, source_file,
       strftime(make_timestamp({q.valid_epoch('timestamp')} * 1000000), '%Y-%m-%d %H:%M:%S') AS local_datetime,
       {q.utc_date('timestamp')} AS local_date,
       {q.utc_time('timestamp')} AS local_time
FROM txn_raw
"""

_NY = "timezone('America/New_York', to_timestamp({v}))".format(v=q.valid_epoch("timestamp"))

EPOCH_TO_NEW_YORK_DATETIME_SQL = f"""
SELECT txn_id, source_file,
       strftime({_NY}, '%Y-%m-%d %H:%M:%S') AS local_datetime,
       CAST({_NY} AS DATE) AS local_date,
       strftime({_NY}, '%H:%M:%S') AS local_time
FROM txn_raw
"""

LATEST_EVENT_PER_ADDRESS_SQL = f"""
SELECT receiving_address, txn_id, transaction_type, timestamp, {_AMOUNT} AS amount
FROM (SELECT *, row_number() OVER (PARTITION BY receiving_address
        ORDER BY {q.valid_epoch('timestamp')} DESC NULLS LAST, txn_id DESC) AS rn FROM txn_raw)
WHERE rn = 1
"""

LATEST_SALE_TOP_K_PER_REGION_SQL = f"""
WITH latest AS (
  SELECT *, {_AMOUNT} AS amt FROM (
    SELECT *, row_number() OVER (PARTITION BY receiving_address
        ORDER BY {q.valid_epoch('timestamp')} DESC NULLS LAST, txn_id DESC) AS rn
    FROM txn_raw WHERE transaction_type = 'sale') WHERE rn = 1),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY location_region
        ORDER BY amt DESC NULLS LAST, receiving_address ASC NULLS LAST) AS INTEGER) AS rank
  FROM latest)
SELECT location_region, rank, receiving_address, amt AS amount,
       {q.utc_date('timestamp')} AS transaction_date, {q.utc_time('timestamp')} AS transaction_time
FROM ranked WHERE rank <= 3
"""

SALE_RECENCY_RANK_SQL = f"""
SELECT txn_id, receiving_address, timestamp,
       CAST(row_number() OVER (PARTITION BY receiving_address
            ORDER BY {q.valid_epoch('timestamp')} DESC NULLS LAST, txn_id DESC) AS INTEGER) AS recency_rank
FROM txn_raw WHERE transaction_type = 'sale'
"""

RISK_BY_REGION_TOP_CHANGES_SQL = f"""
WITH daily AS (
  SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_date, location_region,
         {q.mean4('risk')} AS avg_risk_score, count(risk) AS scored_rows
  FROM (SELECT *, {q.clean_measure('risk_score')} AS risk FROM txn_raw WHERE landed_at IS NOT NULL)
  GROUP BY ALL HAVING count(risk) > 0),
compared AS (
  SELECT *, lag(landing_date) OVER w AS previous_date, lag(avg_risk_score) OVER w AS previous_avg_risk_score,
         lag(scored_rows) OVER w AS previous_scored_rows
  FROM daily WINDOW w AS (PARTITION BY location_region ORDER BY landing_date))
SELECT *, avg_risk_score - previous_avg_risk_score AS change,
       CAST(row_number() OVER (PARTITION BY landing_date ORDER BY abs(avg_risk_score - previous_avg_risk_score) DESC,
            location_region ASC NULLS LAST) AS INTEGER) AS change_rank
FROM compared WHERE previous_date IS NOT NULL
"""
