"""Approximate aggregates stay within their stated bounds of the exact answers."""

from __future__ import annotations

import bisect
import datetime as dt
import random
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from ledgerline.functions import clean_measure, epoch_to_date, epoch_to_datetime, epoch_to_time
from ledgerline.plans import analytics


def test_quantiles_within_one_percent_of_rank(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/txn_raw.parquet")
    values = {}
    for r in raw.select("location_region", clean_measure("risk_score").cast("double").alias("v")).collect():
        if r.v is not None:
            values.setdefault(r.location_region, []).append(r.v)
    got = {r.location_region: r for r in analytics.approx_risk_quantiles_by_region(spark, sf_dir).collect()}
    rows = {r.location_region: r["count"] for r in raw.groupBy("location_region").count().collect()}
    for region, row in got.items():
        assert row.rows == rows[region]
        vs = sorted(values.get(region, []))
        if not vs:
            assert row.p50 is None and row.p90 is None
            continue
        n = len(vs)
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            lo, hi = bisect.bisect_left(vs, est), bisect.bisect_right(vs, est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_within_five_percent(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/txn_raw.parquet")
    exact = {r.location_region: r for r in raw.groupBy("location_region").agg(
        F.count_distinct("receiving_address").alias("receivers"),
        F.count_distinct("sending_address").alias("senders")).collect()}
    for r in analytics.approx_distinct_addresses_by_region(spark, sf_dir).collect():
        e = exact[r.location_region]
        assert abs(r.receivers - e.receivers) <= 0.05 * e.receivers
        assert abs(r.senders - e.senders) <= 0.05 * e.senders


def test_zone_rendering_matches_zoneinfo(spark):
    rng = random.Random(11)
    zone = ZoneInfo("America/New_York")
    # generated instants, many of them near daylight-saving changes
    epochs = [rng.randint(0, 4_102_444_800) for _ in range(1500)]
    epochs += [1730613000 + rng.randint(-7200, 7200) for _ in range(300)]
    epochs += [1710054000 + rng.randint(-7200, 7200) for _ in range(300)]
    df = spark.createDataFrame([(e,) for e in epochs], "t bigint")
    got = df.select("t", epoch_to_datetime("t", "America/New_York").alias("s"),
                    epoch_to_date("t", "America/New_York").alias("d"),
                    epoch_to_time("t", "America/New_York").alias("h")).collect()
    for r in got:
        local = dt.datetime.fromtimestamp(r.t, tz=dt.timezone.utc).astimezone(zone)
        assert r.s == local.strftime("%Y-%m-%d %H:%M:%S")
        assert r.d == local.date()
        assert r.h == local.strftime("%H:%M:%S")
