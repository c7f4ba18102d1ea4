"""The layered batch job and layer utilities: counts, gating, idempotence, guards."""

from __future__ import annotations

import pytest
from ledgerline.plans.contracts import RAW_SUITE
from ledgerline.plans.silver import clean_to_silver
from ledgerline.quality.rules import suite_from_table
from ledgerline.session import work_dir
from ledgerline.sources.files import OverlappingPathError, table_path


def _rules(spark, d):
    return suite_from_table(spark.read.parquet(f"{d}/dq_rules.parquet"), RAW_SUITE)


def test_silver_write_is_idempotent_and_guarded(spark, tiny_dir):
    raw_path = table_path(tiny_dir, "txn_raw")
    silver = clean_to_silver(spark.read.parquet(raw_path))
    target = work_dir(spark, "silver_twice")
    from ledgerline.sources.files import write_parquet
    write_parquet(silver, target, files=3)
    write_parquet(silver, target, files=3)
    back = spark.read.parquet(target)
    assert back.count() == silver.count()
    assert back.schema == silver.schema
    assert len([f for f in back.inputFiles()]) == 3
    with pytest.raises(OverlappingPathError):
        write_parquet(spark.read.parquet(target), target)
    assert spark.read.parquet(target).count() == silver.count()
