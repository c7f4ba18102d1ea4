"""Contract jobs against DuckDB reference queries and against brute-force counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import contracts
from ledgerline.quality import contract as qc
from ledgerline.quality.rules import Rule, UnknownRuleError
from tests.conftest import duck_rows, spark_rows

CASES = [
    (contracts.contract_validation, contracts.CONTRACT_VALIDATION_SQL),
    (contracts.contract_verdict, contracts.CONTRACT_VERDICT_SQL),
    (contracts.unexpected_values, contracts.UNEXPECTED_VALUES_SQL),
    (contracts.quarantine_bad_rows, contracts.QUARANTINE_BAD_ROWS_SQL),
    (contracts.quality_by_source_file, contracts.QUALITY_BY_SOURCE_FILE_SQL),
    (contracts.quality_by_event_date, contracts.QUALITY_BY_EVENT_DATE_SQL),
    (contracts.cleaning_outcome_counts, contracts.CLEANING_OUTCOME_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert spark_rows(job(spark, sf_dir)) == duck_rows(duck, sql)


def test_contract_scans_once(spark, sf_dir):
    plan = contracts.contract_validation(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert "Python" not in plan


def test_quality_report_percentages(spark, sf_dir):
    rows = {r.rule_index: r for r in contracts.quality_report(spark, sf_dir, "run_001").collect()}
    assert len(rows) == 10 and all(r.run_name == "run_001" for r in rows.values())
    r3 = rows[3]
    assert r3.unexpected_percent == pytest.approx(
        100.0 * r3.unexpected_count / (r3.element_count - r3.missing_count))
    assert r3.conformity_percent == pytest.approx(100.0 - r3.unexpected_percent)
    r2 = rows[2]
    assert r2.unexpected_percent == pytest.approx(100.0 * r2.unexpected_count / r2.element_count)
    assert rows[1].missing_percent is None and rows[6].unexpected_percent is None


def test_all_suites_cover_every_rule(spark, sf_dir):
    out = contracts.contract_validation_all_suites(spark, sf_dir)
    rows = {(r.suite_name, r.rule_index): r for r in out.collect()}
    assert len(rows) == 26
    absent = rows[("raw_transactions_v2", 9)]
    assert absent.column_name == "merchant_code" and absent.success is False
    assert absent.element_count is None
    assert rows[("silver_transactions", 1)].observed_value == "DecimalType"
    assert rows[("silver_transactions", 1)].success is True
    assert rows[("silver_transactions", 2)].success is False


def test_frequent_unexpected_values_bounds(spark, sf_dir):
    exact = {(r.rule_index, r.value): r.occurrences
             for r in contracts.unexpected_values(spark, sf_dir, top=10_000).collect()}
    totals = {}
    for (rule, _), n in exact.items():
        totals[rule] = totals.get(rule, 0) + n
    # a tiny summary size forces the pruning path on the test data
    for k in (1000, 150):
        approx = {(r.rule_index, r.value): r.occurrences
                  for r in contracts.approx_frequent_unexpected_values(spark, sf_dir, k=k).collect()}
        for key, n in exact.items():
            e = totals[key[0]]
            if n >= 0.01 * e:
                assert key in approx
            if key in approx:
                assert n >= 0.005 * e
                assert abs(approx[key] - n) <= 0.005 * e
        assert set(approx) <= set(exact)


def test_empty_table_passes_row_rules(spark, sf_dir):
    empty = spark.read.parquet(f"{sf_dir}/txn_raw.parquet").limit(0)
    rules = [Rule(1, "expect_column_values_to_not_be_null", "location_region"),
             Rule(2, "expect_column_values_to_match_regex", "missing_col", regex="x")]
    rows = qc.validate(empty, rules, "s").collect()
    assert rows[0].success is True and rows[0].element_count == 0
    assert rows[1].success is False and rows[1].element_count is None
    verdict = qc.verdict(qc.validate(empty, [], "s"), "s").collect()[0]
    assert verdict.success is True and verdict.rules_evaluated == 0


def test_unknown_rule_raises(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/txn_raw.parquet")
    with pytest.raises(UnknownRuleError):
        qc.validate(df, [Rule(1, "expect_magic", "amount")], "s")


def test_lint_flags_bad_rules(spark):
    # made-up rule rows for the test, some deliberately broken
    rows = [("s", 1, "expect_column_to_exist", "a", None, None, None),
            ("s", 2, "expect_nothing", "a", None, None, None),
            ("s", 3, "expect_column_values_to_be_in_set", "a", [], None, None),
            ("s", 4, "expect_column_values_to_match_regex", "a", None, "([a-z", None),
            ("s", 5, "expect_column_values_to_be_in_type_list", "a", None, None, None),
            ("s", 6, "expect_column_values_to_match_regex", "a", None, "^[0-9]+$", None)]
    df = spark.createDataFrame(rows, "suite_name string, rule_index int, expectation_type string, "
                                     "column_name string, value_set array<string>, regex string, "
                                     "type_list array<string>")
    got = {r.rule_index: r.problem for r in contracts.lint_rules(df).collect()}
    assert got == {1: None, 2: "unknown_type", 3: "missing_value_set", 4: "bad_regex",
                   5: "missing_type_list", 6: None}


def test_raw_type_inference(spark, sf_dir):
    got = {r.column_name: r.inferred_type for r in contracts.raw_type_inference(spark, sf_dir).collect()}
    assert got["txn_id"] == "LongType"
    assert got["login_frequency"] == "IntegerType"
    assert got["risk_score"] == "StringType"
    assert got["landed_at"] == "TimestampType"
    assert got["source_file"] == "StringType"


def test_type_inference_rules(spark):
    df = spark.createDataFrame(
        [("1", "1.5", " 2", "2147483648", None, "2024-01-01 00:00:00.000001", "Infinity"),
         ("-3", "NaN", "4", "5", "", "2024-03-31 23:59:59.999999", "1.0"),
         (None, "1e3", "x", "6", None, None, "2")],
        "a string, b string, c string, d string, e string, f string, g string")
    from ledgerline.operators.profiling import infer_csv_types
    got = {r.column_name: r.inferred_type for r in infer_csv_types(df).collect()}
    assert got == {"a": "IntegerType", "b": "DoubleType", "c": "StringType", "d": "LongType",
                   "e": "StringType", "f": "TimestampType", "g": "StringType"}


def test_missing_value_profile(spark, sf_dir):
    rows = {r.column_name: r for r in contracts.missing_value_profile(spark, sf_dir).collect()}
    raw = spark.read.parquet(f"{sf_dir}/txn_raw.parquet")
    amount = raw.agg(F.count_if(F.col("amount").isNull()), F.count_if(F.lower("amount") == "none"),
                     F.count_if(F.col("amount") == "")).collect()[0]
    assert (rows["amount"].null_count, rows["amount"].none_count, rows["amount"].empty_count) == tuple(amount)
    assert rows["txn_id"].none_count is None and rows["txn_id"].null_count == 0


def test_all_suites_one_scan_equals_separate_runs(spark, sf_dir):
    from ledgerline.plans.silver import clean_to_silver
    from ledgerline.quality.rules import suite_from_table, suite_names

    combined = contracts.contract_validation_all_suites(spark, sf_dir)
    assert combined._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    raw = spark.read.parquet(f"{sf_dir}/txn_raw.parquet")
    rules_df = spark.read.parquet(f"{sf_dir}/dq_rules.parquet")
    separate = []
    for name in suite_names(rules_df):
        target = clean_to_silver(raw) if name.startswith("silver") else raw
        separate += qc.validate(target, suite_from_table(rules_df, name), name).collect()
    assert spark_rows(combined) == spark_rows(spark.createDataFrame(separate, combined.schema))


def test_quarantine_split_keeps_every_row_once(spark, sf_dir):
    from ledgerline.quality.rules import suite_from_table
    from ledgerline.session import work_dir

    raw = spark.read.parquet(f"{sf_dir}/txn_raw.parquet")
    rules = suite_from_table(spark.read.parquet(f"{sf_dir}/dq_rules.parquet"), "raw_transactions_v1")
    bad_dir, good_dir = contracts.quarantine_split(raw, rules, work_dir(spark, "split"))
    bad, good = spark.read.parquet(bad_dir), spark.read.parquet(good_dir)
    assert good.where(F.size("failed_rules") > 0).count() == 0
    assert bad.where(F.size("failed_rules") == 0).count() == 0
    both = bad.drop("failed_rules").unionByName(good.drop("failed_rules"))
    assert spark_rows(both) == spark_rows(raw)
