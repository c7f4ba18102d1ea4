"""Each report equals its DuckDB reference query over the same tables, as a multiset of rows."""

from __future__ import annotations

import pytest

from ledgerline.plans import analytics, gold, silver
from tests.conftest import duck_rows, spark_rows

CASES = [
    (analytics.risk_by_region_and_date, analytics.RISK_BY_REGION_AND_DATE_SQL),
    (analytics.risk_by_region_and_type, analytics.RISK_BY_REGION_AND_TYPE_SQL),
    (analytics.risk_by_hour_of_day, analytics.RISK_BY_HOUR_OF_DAY_SQL),
    (analytics.risk_by_customer_profile, analytics.RISK_BY_CUSTOMER_PROFILE_SQL),
    (analytics.risk_by_ip_prefix, analytics.RISK_BY_IP_PREFIX_SQL),
    (analytics.amount_mean_by_region, analytics.AMOUNT_MEAN_BY_REGION_SQL),
    (analytics.daily_type_counts, analytics.DAILY_TYPE_COUNTS_SQL),
    (analytics.categorical_value_counts, analytics.CATEGORICAL_VALUE_COUNTS_SQL),
    (analytics.top_receivers_by_sale_count, analytics.TOP_RECEIVERS_BY_SALE_COUNT_SQL),
    (analytics.address_activity_summary, analytics.ADDRESS_ACTIVITY_SUMMARY_SQL),
    (analytics.sender_receiver_pair_summary, analytics.SENDER_RECEIVER_PAIR_SUMMARY_SQL),
    (analytics.epoch_to_local_datetime, analytics.EPOCH_TO_LOCAL_DATETIME_SQL),
    (analytics.epoch_to_new_york_datetime, analytics.EPOCH_TO_NEW_YORK_DATETIME_SQL),
    (analytics.sale_recency_rank, analytics.SALE_RECENCY_RANK_SQL),
    (analytics.latest_event_per_address, analytics.LATEST_EVENT_PER_ADDRESS_SQL),
    (analytics.latest_sale_top_k_per_region, analytics.LATEST_SALE_TOP_K_PER_REGION_SQL),
    (silver.silver_clean, silver.SILVER_CLEAN_SQL),
    (gold.gold_risk_by_region, gold.GOLD_RISK_BY_REGION_SQL),
    (gold.gold_top_latest_sales, gold.GOLD_TOP_LATEST_SALES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    got = job(spark, sf_dir)
    want = duck_rows(duck, sql)
    assert len(got.columns) == len(duck.execute(sql).description)
    assert spark_rows(got) == want


def test_gold_tables_keep_their_order(spark, sf_dir, duck):
    got = [tuple(r) for r in gold.gold_risk_by_region(spark, sf_dir).collect()]
    want = [tuple(r) for r in duck.execute(gold.GOLD_RISK_BY_REGION_SQL).fetchall()]
    assert got == want
    got2 = [tuple(r) for r in gold.gold_top_latest_sales(spark, sf_dir).collect()]
    want2 = [tuple(r) for r in duck.execute(gold.GOLD_TOP_LATEST_SALES_SQL).fetchall()]
    assert got2 == want2


def test_stratified_sample_bounds(spark, sf_dir):
    from pyspark.sql import functions as F

    raw = spark.read.parquet(f"{sf_dir}/txn_raw.parquet")
    sample = analytics.region_stratified_sample(spark, sf_dir)
    n = {r.location_region: r["count"] for r in raw.groupBy("location_region").count().collect()}
    k = {r.location_region: r["count"] for r in sample.groupBy("location_region").count().collect()}
    for region, rows in n.items():
        assert abs(k.get(region, 0) - 0.01 * rows) <= 4 * (0.01 * rows) ** 0.5 + 2
    assert sample.schema == raw.schema
    assert spark_rows(sample) == spark_rows(analytics.region_stratified_sample(spark, sf_dir))
    assert sample.exceptAll(raw).count() == 0
    assert sample.where(F.col("txn_id").isNull()).count() == 0


def test_zone_rendering_ignores_session_zone(spark, tiny_dir):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        kolkata = spark_rows(analytics.epoch_to_new_york_datetime(spark, tiny_dir))
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = spark_rows(analytics.epoch_to_new_york_datetime(spark, tiny_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert kolkata == utc


def test_clock_change_rendering(spark):
    from ledgerline.functions.timecols import epoch_to_datetime

    df = spark.createDataFrame([(1730613000,), (1730614200,), (None,), (1711785924000,)], "t bigint")
    got = [r[0] for r in df.select(epoch_to_datetime("t", "America/New_York")).collect()]
    assert got == ["2024-11-03 01:50:00", "2024-11-03 01:10:00", None, None]


def test_spread_ranking_equals_window(spark, sf_dir):
    from pyspark.sql import functions as F

    from ledgerline.operators.ranking import rank_within_key, rank_within_key_spread, recency_order

    raw = spark.read.parquet(f"{sf_dir}/txn_raw.parquet")
    # a hot key: every fourth row moved onto one address, plus null addresses
    hot = raw.withColumn("receiving_address", F.when(F.pmod("txn_id", F.lit(4)) == 0, F.lit("hot"))
                         .otherwise(F.col("receiving_address")))
    cols = ["txn_id", "receiving_address", "timestamp", "rank"]
    for slices in (3, 17):
        got = rank_within_key_spread(hot, ["receiving_address"], recency_order(), "rank", slices)
        want = rank_within_key(hot, ["receiving_address"], recency_order(), "rank")
        assert spark_rows(got.select(*cols)) == spark_rows(want.select(*cols))
