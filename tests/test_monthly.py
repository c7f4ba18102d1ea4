"""The monthly run against Silver and Gold built anew from all input so far."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.aggregates import mean_of_sum
from ledgerline.plans import monthly
from ledgerline.plans.gold import top_latest_sales
from ledgerline.quality.rules import suite_from_table
from tests.conftest import spark_rows


@pytest.fixture(scope="module")
def tables(spark, sf_dir):
    return [spark.read.parquet(f"{sf_dir}/{t}.parquet").cache() for t in ("txn_raw", "txn_changes", "dq_rules")]


def until(df, at, month):
    return df.where(F.trunc(at, "month") <= F.lit(month))


def test_a_broken_run_is_repeated_and_reads_its_month_only(spark, tables, tmp_path, monkeypatch):
    raw, changes, rules_table = tables
    rules = suite_from_table(rules_table, "raw_transactions_v1")
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    whole, broken = str(tmp_path / "whole"), str(tmp_path / "broken")
    for month in (january, february):
        monthly.run_month(spark, whole, raw, changes, rules, month)
    monthly.run_month(spark, broken, raw, changes, rules, january)

    def lost(*args, **options):
        raise RuntimeError("lost")

    with monkeypatch.context() as m:
        m.setattr(monthly, "write_gold_top_sales", lost)
        with pytest.raises(RuntimeError, match="lost"):
            monthly.run_month(spark, broken, raw, changes, rules, february)
    # The rows of other months are gone by now, so a run that needed them would differ.
    only = [t.where(F.trunc(at, "month") == F.lit(february)) for t, at in ((raw, "landed_at"), (changes, "changed_at"))]
    assert monthly.run_month(spark, broken, *only, rules, february)
    for table in ("gold_risk_by_region", "gold_top_latest_sales", "silver"):
        assert spark_rows(spark.read.parquet(f"{broken}/{table}").drop("before")) == spark_rows(
            spark.read.parquet(f"{whole}/{table}").drop("before"))


def test_deleted_transactions_stay_deleted(spark, tables, tmp_path):
    raw, changes, _ = tables
    row = raw.where("transaction_type = 'sale' AND location_region = 'Asia' AND risk_score > '1'").limit(1).drop("txn_id", "landed_at")

    def landed(txn, at):
        return row.select(F.lit(txn).cast("long").alias("txn_id"), "*", F.lit(at).cast("timestamp").alias("landed_at")).select(raw.columns)

    def change(txn, number, op, at):
        new = {"change_id": number, "txn_id": txn, "op": op, "changed_at": at}
        made = changes.where("location_region = 'Asia'").limit(1)
        return made.withColumns({c: F.lit(v).cast(made.schema[c].dataType) for c, v in new.items()})

    rows = landed(1, "2024-01-05").union(landed(2, "2024-02-05")).union(landed(1, "2024-02-06")).union(landed(3, "2024-01-07"))
    feed = change(1, 1, "D", "2024-01-09").union(change(2, 2, "delete", "2024-01-10")).union(change(2, 3, "U", "2024-03-01")).union(
        change(3, 4, "x", "2024-01-08"))
    live = {}
    for month in monthly.months_with_input(rows, feed):
        monthly.run_month(spark, str(tmp_path), rows, feed, [], month)
        live[month.month] = {r.txn_id: r.source_file for r in monthly.current_silver(
            spark, str(tmp_path), monthly.finished_runs(spark, str(tmp_path))).collect()}
    file = row.first().source_file
    assert live == {1: {3: file}, 2: {3: file}, 3: {2: file, 3: file}}


def test_mean_of_a_sum_rounds_once(spark):
    rows = [("10.0000", 3), ("-10.0000", 3), ("0.0001", 20000), ("-0.0001", 20000), ("0.0001", 20001), ("5.0000", 0), ("99999999999999999999.9999", 1)]
    df = spark.createDataFrame(rows, "t string, n long").select(F.col("t").cast("decimal(38,4)").alias("t"), "n")
    got = [r[0] for r in df.select(mean_of_sum("t", "n")).collect()]
    want = ["3.33333333", "-3.33333333", "0.00000001", "-0.00000001", "0", None, "99999999999999999999.9999"]
    assert got == [w and Decimal(w) for w in want]


def test_a_run_moves_only_transactions_known_before(spark, tables, tmp_path):
    raw, changes, _ = tables
    store, january, february = str(tmp_path), dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    for month in (january, february):
        monthly.run_month(spark, store, raw, changes, [], month)
    arrived = spark.read.parquet(f"{store}/arrived/run={february}")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = monthly.month_versions(spark, store, [january], arrived)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Known transactions meet their old versions; all others pass without a shuffle.
    assert plan.count("Exchange hashpartitioning") == 2
