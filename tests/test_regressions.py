"""Cases in which rows or values were once lost. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerline.operators.aggregates import grouped_mean, wide_mean
from ledgerline.operators.graph import component_sizes, connected_components, pagerank
from ledgerline.operators.profiling import infer_csv_types
from ledgerline.operators.sampling import sample_file_rows
from ledgerline.plans.contracts import lint_rules
from ledgerline.sources.files import RAW_SCHEMA
from ledgerline.streaming import jobs


def raw_rows(spark, rows):
    """Raw rows from dictionaries; columns left out are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in RAW_SCHEMA) for r in rows], RAW_SCHEMA)


def land(spark, folder, name, ids, day, age_days):
    """Land one Parquet file with these ids, last changed ``age_days`` ago."""
    landed = dt.datetime(2024, 1, day)
    part = folder / f"{name}.d"
    raw_rows(spark, [{"txn_id": i, "landed_at": landed, "source_file": name} for i in ids]).coalesce(1).write.parquet(str(part))
    file = next(part.glob("part-*.parquet"))
    target = folder / "landing" / f"{name}-{file.name}"
    target.parent.mkdir(exist_ok=True)
    os.link(file, target)
    changed = dt.datetime.now().timestamp() - 86400 * age_days
    os.utime(target, (changed, changed))


def dedupe(spark, folder):
    jobs.run_to_end(jobs.start_dedupe(
        spark, str(folder / "landing"), str(folder / "out"), str(folder / "state"), files_per_batch=1))
    return sorted((r.txn_id, r.source_file) for r in jobs.read_first_deliveries(spark, str(folder / "out")).collect())


def test_backfill_of_old_files_is_read(spark, tmp_path):
    land(spark, tmp_path, "new", [1, 2], 3, age_days=0)
    dedupe(spark, tmp_path)
    land(spark, tmp_path, "old", [3, 4], 1, age_days=30)
    assert dedupe(spark, tmp_path) == [(1, "new"), (2, "new"), (3, "old"), (4, "old")]


def test_dedupe_of_one_source_file_in_two_parts(spark, tmp_path):
    land(spark, tmp_path, "a", [1, 2], 1, age_days=3)
    (tmp_path / "a.d").rename(tmp_path / "first.d")
    land(spark, tmp_path, "a", [2, 3], 1, age_days=2)
    assert dedupe(spark, tmp_path) == [(1, "a"), (2, "a"), (3, "a")]


def test_numbers_beside_timestamps_are_text(spark):
    df = spark.createDataFrame([("1", "2024-01-01 00:00:00"), ("2024-01-01 00:00:00", None)], "a string, b string")
    assert {r.column_name: r.inferred_type for r in infer_csv_types(df).collect()} == {"a": "StringType", "b": "TimestampType"}


def test_sample_does_not_depend_on_splits(spark, tmp_path):
    spark.range(20000).repartition(3).write.parquet(str(tmp_path / "t"))
    key, found = "spark.sql.files.maxPartitionBytes", []
    before = spark.conf.get(key)
    for size in ("128m", "20k"):
        spark.conf.set(key, size)
        found.append({r.id for r in sample_file_rows(spark.read.parquet(str(tmp_path / "t")), 0.05, 7).collect()})
    spark.conf.set(key, before)
    assert found[0] == found[1] and 800 < len(found[0]) < 1200


def test_lint_uses_the_patterns_that_rules_run_on(spark):
    kind = "expect_column_values_to_match_regex"
    rows = [("s", i, kind, "c", None, p, None) for i, p in enumerate([r"^\p{L}+$", "(?P<x>a)", "("])]
    df = spark.createDataFrame(rows, "suite_name string, rule_index int, expectation_type string, column_name string, "
                                     "value_set array<string>, regex string, type_list array<string>")
    assert {r.rule_index: r.valid for r in lint_rules(df).collect()} == {0: True, 1: False, 2: False}


@pytest.mark.parametrize("digits", [31, 34])
def test_mean_of_very_large_amounts(spark, digits):
    value = Decimal("9" * digits + ".2500")
    df = spark.createDataFrame([("a", value), ("a", value), ("b", Decimal("1.5"))], "k string, v decimal(38,4)")
    assert {r.k: r.avg_value for r in grouped_mean(df, ["k"], "v").collect()} == {"a": value, "b": Decimal("1.5000")}
    assert df.where("k = 'a'").agg(wide_mean("v")).collect()[0][0] == value


def test_ranks_that_do_not_converge_raise(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "node string")
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 3.0), ("a", "c", 1.0)], "src string, dst string, weight double")
    with pytest.raises(RuntimeError):
        pagerank(nodes, edges, max_iter=5)


def test_star_is_one_component(spark):
    edges = spark.range(1, 500).selectExpr("id AS hi", "0L AS lo")
    sizes = component_sizes(connected_components(spark.range(500).withColumnRenamed("id", "node"), edges))
    assert {(r.component, r.size) for r in sizes.collect()} == {(0, 500)}
