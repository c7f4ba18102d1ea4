"""The two Gold tables.

1. Mean cleaned risk score per location region, highest first.
2. Each receiving address's latest sale, then the three with the largest amount.

Both sort on numbers and format last: amounts and means are printed with a decimal comma only
after the order is fixed, and each table is stored as one ordered file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.formatting import format_decimal_comma
from ledgerline.operators.aggregates import grouped_mean
from ledgerline.operators.ranking import latest_per_key, recency_order, top_k
from ledgerline.plans import sqltext as q
from ledgerline.plans.silver import clean_to_silver
from ledgerline.session import work_dir
from ledgerline.sources.files import read_table, write_ordered

SALE = "sale"


def gold1_order() -> list:
    """Gold 1 order: 8-place mean descending, nulls last; ties by region ascending, null last."""
    return [F.col("__mean8").desc_nulls_last(), F.col("location_region").asc_nulls_last()]


def gold2_order() -> list:
    """Gold 2 order: amount descending, nulls last; ties by address ascending, null last."""
    return [F.col("amount").desc_nulls_last(), F.col("receiving_address").asc_nulls_last()]


def risk_by_region(silver: DataFrame) -> DataFrame:
    """Mean risk per region as decimals, with the 8-place mean kept as ``__mean8`` for sorting."""
    return grouped_mean(
        silver, ["location_region"], "risk_score", name="avg_risk_score",
        count_name=None, keep_precise="__mean8",
    )


def gold_risk_table(silver: DataFrame, formatted: bool = True) -> DataFrame:
    """Gold table 1 rows, unordered, with ``__mean8`` to sort on (see :func:`gold1_order`).

    ``avg_risk_score`` is printed with a decimal comma when ``formatted``.
    """
    means = risk_by_region(silver)
    value = format_decimal_comma("avg_risk_score") if formatted else F.col("avg_risk_score")
    return means.select("location_region", value.alias("avg_risk_score"), "__mean8")


def latest_sales(silver: DataFrame, sale_value: str = SALE) -> DataFrame:
    """Each receiving address's latest sale (the sale filter runs before the ranking)."""
    sales = silver.where(F.col("transaction_type") == sale_value)
    return latest_per_key(sales, ["receiving_address"], recency_order())


def top_latest_sales(silver: DataFrame, k: int = 3, formatted: bool = True) -> DataFrame:
    """Gold table 2: the ``k`` latest sales with the largest amounts, ordered."""
    best = top_k(latest_sales(silver), gold2_order(), k, name="rank")
    amount = format_decimal_comma("amount") if formatted else F.col("amount")
    return best.select(
        "rank", "receiving_address", amount.alias("amount"), "transaction_date", "transaction_time"
    )


def write_gold_risk(silver: DataFrame, target: str, inputs=()) -> None:
    """Store Gold table 1 as one file in rank order."""
    write_ordered(gold_risk_table(silver), target, gold1_order(), inputs, drop=["__mean8"])


def write_gold_top_sales(silver: DataFrame, target: str, k: int = 3, inputs=()) -> None:
    """Store Gold table 2 as one file in rank order."""
    write_ordered(top_latest_sales(silver, k), target, [F.col("rank")], inputs, drop=["rank"])


def read_gold_risk(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target)


def read_gold_top_sales(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target)


def gold_risk_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold table 1 built from ``txn_raw``, written as one ordered file and read back."""
    silver = clean_to_silver(read_table(spark, data_dir, "txn_raw"))
    target = work_dir(spark, "gold_risk_by_region")
    write_gold_risk(silver, target)
    return read_gold_risk(spark, target)


def gold_top_latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold table 2 built from ``txn_raw``, written as one ordered file and read back."""
    silver = clean_to_silver(read_table(spark, data_dir, "txn_raw"))
    target = work_dir(spark, "gold_top_latest_sales")
    write_gold_top_sales(silver, target)
    return read_gold_top_sales(spark, target)


GOLD_RISK_BY_REGION_SQL = f"""
SELECT location_region,
       replace(CAST(CAST(m8 AS DECIMAL(38,4)) AS VARCHAR), '.', ',') AS avg_risk_score
FROM (SELECT location_region, {q.mean8(q.clean_measure('risk_score'))} AS m8
      FROM txn_raw GROUP BY location_region)
ORDER BY m8 DESC NULLS LAST, location_region ASC NULLS LAST
"""

GOLD_TOP_LATEST_SALES_SQL = f"""
WITH sales AS (
  SELECT receiving_address, txn_id, timestamp,
         {q.clean_measure('amount')} AS amount,
         {q.utc_date('timestamp')} AS transaction_date,
         {q.utc_time('timestamp')} AS transaction_time,
         row_number() OVER (PARTITION BY receiving_address
                            ORDER BY {q.valid_epoch('timestamp')} DESC NULLS LAST, txn_id DESC) AS rn
  FROM txn_raw WHERE transaction_type = 'sale')
SELECT receiving_address, replace(CAST(amount AS VARCHAR), '.', ',') AS amount,
       transaction_date, transaction_time
FROM sales WHERE rn = 1
ORDER BY sales.amount DESC NULLS LAST, receiving_address ASC NULLS LAST
LIMIT 3
"""
