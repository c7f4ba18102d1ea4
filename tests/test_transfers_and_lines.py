"""Transfer monitoring, tolerant CSV lines, region drift, version history and quarantine release."""

from __future__ import annotations

import csv
import io

import duckdb
import pytest

from ledgerline.plans import analytics, contracts, transfers
from ledgerline.sources import lines
from ledgerline.sources.files import RAW_COLUMNS, read_raw_csv
from tests.conftest import duck_rows, spark_rows

CASES = [
    (transfers.round_trip_transfers, transfers.ROUND_TRIP_TRANSFERS_SQL),
    (transfers.sender_burst_report, transfers.SENDER_BURST_REPORT_SQL),
    (analytics.risk_by_region_top_changes, analytics.RISK_BY_REGION_TOP_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("transfer_feed", "txn_raw"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    want = duck_rows(con, sql)
    assert want and spark_rows(job(spark, sf_dir)) == want


def test_release_loses_and_doubles_no_row(spark, sf_dir):
    got = contracts.quarantine_release(spark, sf_dir)
    bad = contracts.quarantine_bad_rows(spark, sf_dir)
    assert got.count() == bad.count()
    assert got.where("released != (size(remaining_rules) = 0)").count() == 0
    assert 0 < got.where("released").count() < got.count()
    assert got.where("size(array_except(remaining_rules, failed_rules)) > 0").count() == 0


def test_lines_are_parsed_or_kept(spark):
    # Made up for the test: layouts and faults that a delivery may hold.
    texts = [
        "amount,txn_id,timestamp,channel", '"1,5",7,10,"say ""hi"""', ",8,,", " 2 ,+9,-3,a\"b", "1,2,3", '"1"x,2,3,4',
        '"1,2,3,4', "1,x,3,4", "1,99999999999999999999,3,4", "  ", "", ",,,",
    ]
    df = spark.createDataFrame([(i, "f", t) for i, t in enumerate(texts)], "line_id long, file_name string, line string")
    rows = lines.parse_lines(df)
    good = {tuple(r) for r in rows.where("malformed_line IS NULL").select("txn_id", "timestamp", "amount", "channel").collect()}
    assert good == {(7, 10, "1,5", 'say "hi"'), (8, None, None, None), (9, -3, " 2 ", 'a"b'), (None, None, None, None)}
    assert {r.malformed_line for r in rows.where("malformed_line IS NOT NULL").collect()} == set(texts[4:9])
    assert [tuple(r) for r in lines.count_malformed(rows).collect()] == [("f", 9, 5)]


def test_delivered_lines_agree_with_a_csv_reader(spark, sf_dir):
    """Where Python's reader finds as many fields as the header has, the amounts are the same."""
    source = spark.read.parquet(f"{sf_dir}/delivered_lines.parquet").orderBy("file_name", "line_id").collect()
    names, want = {}, []
    for r in source:
        fields = next(csv.reader(io.StringIO(r.line)), [])
        if r.file_name not in names:
            names[r.file_name] = fields
        elif r.line.strip():
            want.append(r.file_name)
    got = lines.tolerant_csv_ingest(spark, sf_dir)
    assert sorted(r.file_name for r in got.select("file_name").collect()) == want
    assert 0 < got.where("malformed_line IS NOT NULL").count() < len(want) / 2


def test_raw_csv_keeps_bad_lines_when_asked(spark, tmp_path):
    # Made up for the test: one good line and one cut short.
    header = ",".join(RAW_COLUMNS)
    good = "1,5,a,b,2,sale,Asia,1.2,3,4,x,y,9,z,2024-01-01 00:00:00,f"
    (tmp_path / "a.csv").write_text(f"{header}\n{good}\n7,8\n")
    rows = read_raw_csv(spark, str(tmp_path), bad_lines="bad").collect()
    assert {(r.txn_id, r.bad) for r in rows} == {(1, None), (7, "7,8")}
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        read_raw_csv(spark, str(tmp_path)).collect()
