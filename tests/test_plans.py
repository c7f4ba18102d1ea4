"""Physical plan shapes that keep the jobs cheap at scale."""

from __future__ import annotations

from ledgerline.plans import analytics, contracts, deliveries, gold, silver
from ledgerline.plans.silver import clean_to_silver
from ledgerline.sources.files import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_shuffle_and_no_python(spark, sf_dir):
    plan = _plan(silver.silver_clean(spark, sf_dir))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_latest_sales_limit_before_shuffle(spark, sf_dir):
    s = clean_to_silver(read_table(spark, sf_dir, "txn_raw"))
    plan = _plan(gold.top_latest_sales(s))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters: [IsNotNull(transaction_type), EqualTo(transaction_type,sale)]" in plan


def test_reports_read_only_needed_columns(spark, sf_dir):
    plan = _plan(analytics.risk_by_region_and_type(spark, sf_dir))
    assert "ReadSchema: struct<transaction_type:string,location_region:string,risk_score:string>" in plan
    assert "partial_try_avg" in plan


def test_per_rule_top_values_limit_before_shuffle(spark, sf_dir):
    plan = _plan(contracts.unexpected_values(spark, sf_dir))
    assert plan.count("WindowGroupLimit") == 2
    assert "partial_count" in plan


def test_dedupe_limits_per_key(spark, sf_dir):
    plan = _plan(deliveries.dedupe_redeliveries(spark, sf_dir))
    assert "WindowGroupLimit" in plan
