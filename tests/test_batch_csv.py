"""The layered job on a small header CSV with a JSON contract: edge cases end to end."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ledgerline.__main__ import main
from ledgerline.sources.files import read_raw_csv

# Made-up transactions for the test: ties, missing and junk values, midnight, null keys.
EDGE_CSV = """txn_id,timestamp,receiving_address,amount,transaction_type,location_region,ip_prefix,risk_score
1,1700000000,addr_a,900.00,sale,Europe,"192,168",10
2,1700000100,addr_a,5.50,sale,Europe,10.0,none
3,1700000200,addr_a,999.00,purchase,Europe,10.0,20
4,1700000000,addr_b,100.00,sale,Asia,"172,16,0",40.5
5,1700000000,addr_b,200.00,sale,Asia,10.0,NONE
6,1700006399,addr_c,700.00,sale,0,10.0,
7,1700006400,addr_c,none,sale,0,10.0,90
8,1700000300,,50.12345,sale,,10.0,n/a
9,1700000400,addr_d,n/a,sale,Africa,,-1
10,1700000500,addr_e,800.00,Sale,Africa,10.0,2
11,,addr_b,600.00,sale,Asia,10.0,1
"""

REGIONS = ["Europe", "South America", "Asia", "Africa", "North America"]
CONTRACT = {
    "expectation_suite_name": "raw_transactions_v1",
    "expectations": [
        {"expectation_type": "expect_column_to_exist", "kwargs": {"column": "location_region"}},
        {"expectation_type": "expect_column_values_to_not_be_null", "kwargs": {"column": "location_region"}},
        {"expectation_type": "expect_column_values_to_be_in_set",
         "kwargs": {"column": "location_region", "value_set": REGIONS}},
        {"expectation_type": "expect_column_to_exist", "kwargs": {"column": "risk_score"}},
        {"expectation_type": "expect_column_values_to_match_regex",
         "kwargs": {"column": "risk_score", "regex": "^[0-9]+(\\.[0-9]+)?$"}},
        {"expectation_type": "expect_column_values_to_be_in_type_list",
         "kwargs": {"column": "risk_score", "type_list": ["DoubleType", "IntegerType", "FloatType"]}},
        {"expectation_type": "expect_column_to_exist", "kwargs": {"column": "transaction_type"}},
        {"expectation_type": "expect_column_to_exist", "kwargs": {"column": "receiving_address"}},
        {"expectation_type": "expect_column_values_to_not_be_null", "kwargs": {"column": "receiving_address"}},
        {"expectation_type": "expect_column_to_exist", "kwargs": {"column": "amount"}},
    ],
}


@pytest.fixture()
def landed(tmp_path):
    raw = tmp_path / "raw"
    raw.mkdir()
    (raw / "part-0.csv").write_text(EDGE_CSV)
    contract = tmp_path / "contract.json"
    contract.write_text(json.dumps(CONTRACT))
    return str(raw), str(contract), str(tmp_path / "out")


def test_command_line(spark, landed, tmp_path):
    raw, contract, out = landed
    assert main(["--raw", raw, "--format", "csv", "--contract", contract, "--out", out]) == 0
    assert main(["--raw", raw, "--format", "csv", "--contract", contract, "--out", out + "s",
                 "--strict"]) == 1
    assert main(["--raw", str(tmp_path / "nothing"), "--contract", contract, "--out", out]) == 1


def _land(tmp_path, name, text):
    folder = tmp_path / name
    folder.mkdir()
    (folder / "part-0.csv").write_text(text)
    return str(folder)


def _write_contract(tmp_path):
    path = tmp_path / "contract.json"
    if not path.exists():
        path.write_text(json.dumps(CONTRACT))
    return str(path)


def test_times_are_inferred_in_the_given_zone(spark, tmp_path):
    folder = _land(tmp_path, "times", "at,amount\n2024-01-01 00:00:00,1.5\n2024-01-02T03:04:05.678,2\n")
    got = read_raw_csv(spark, folder, schema=None, timezone="America/New_York")
    assert got.dtypes == [("at", "timestamp"), ("amount", "double")]
    assert got.selectExpr("unix_micros(at) AS us").collect()[0].us == 1704085200_000_000
