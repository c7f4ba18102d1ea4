"""Money cycles, misspelt regions and drift of distributions against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerline.operators.spelling import nearest_names
from ledgerline.plans import contracts, drift, transfers
from ledgerline.plans.silver import silver_clean
from tests.conftest import duck_rows, spark_rows


@pytest.mark.parametrize("job,sql", [
    (transfers.transfer_cycles, transfers.TRANSFER_CYCLES_SQL), (transfers.sender_session_overlap, transfers.SENDER_SESSION_OVERLAP_SQL)])
def test_jobs_equal_reference_sql(spark, sf_dir, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW transfer_feed AS SELECT * FROM read_parquet('{sf_dir}/transfer_feed.parquet')")
    want = duck_rows(con, sql)
    assert want and spark_rows(job(spark, sf_dir)) == want


def test_cycles_through_a_hub_and_among_few(spark):
    """A dense made-up feed: many ties in time, repeated pairs and one address in most transfers."""
    rng, start = random.Random(1), dt.datetime(2024, 1, 1)
    rows = []
    for i in range(260):
        a, b = rng.choice(["hub", *"abcdefg"]), rng.choice(["hub", "hub", *"abcdefg", None])
        rows.append((i, start + dt.timedelta(hours=6 * rng.randrange(120)), a, b, "sale", rng.choice([None, i])))
    rows += rows[:9] + [(900, None, "a", "b", "sale", 1), (901, start, "a", "a", "sale", 1)]
    feed = spark.createDataFrame(rows, "transfer_id long, sent_at timestamp, sending_address string, receiving_address string, "
                                       "transaction_type string, amount_cents long")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("transfer_feed", feed.toArrow())
    want = duck_rows(con, transfers.TRANSFER_CYCLES_SQL)
    assert len(want) > 100 and spark_rows(transfers.money_cycles(feed)) == want
    assert transfers.money_cycles(feed.limit(0)).count() == 0


def traced(rows):
    """Steps of tainted transfers by going through them hand by hand."""
    rows = {r.transfer_id: r for r in rows if r.sent_at}
    steps, last = {i: 0 for i, r in rows.items() if r.transaction_type in ("scam", "phishing")}, 0
    while any(s == last for s in steps.values()):
        received = defaultdict(list)
        for i, s in steps.items():
            if s == last:
                received[rows[i].receiving_address].append(rows[i].sent_at)
        received.pop(None, None)
        last += 1
        for i, r in rows.items():
            if i not in steps and any(dt.timedelta(0) < r.sent_at - at <= dt.timedelta(days=1) for at in received.get(r.sending_address, ())):
                steps[i] = last
    return steps


def test_scam_money_is_traced_hand_by_hand(spark, sf_dir):
    feed = spark.read.parquet(f"{sf_dir}/transfer_feed.parquet")
    got = transfers.scam_funds_trace(spark, sf_dir).collect()
    want = traced(feed.collect())
    assert len(got) == len(want) and {r.transfer_id: r.steps for r in got} == want and max(want.values()) > 1


def test_scam_money_passes_at_most_a_day_later(spark):
    """Made-up transfers: one exactly a day later, one just after, one at the same moment, one to oneself, a long chain."""
    day, start = 86400, dt.datetime(2024, 1, 1, 7)
    rows = [(0, "x", "a", "scam"), (day, "a", "b", "sale"), (day + 1, "a", "c", "sale"), (0, "a", "d", "sale"), (5, "a", "a", "sale"),
            (2 * day, "b", None, "sale"), (2 * day, None, "e", "phishing"), (2 * day + 9, "e", "e", None), (None, "e", "f", "scam")]
    rows += [(3 * day + i * 80_000, f"n{i}", f"n{i + 1}", "scam" if i == 0 else "sale") for i in range(25)]
    data = [(i, None if s is None else start + dt.timedelta(seconds=s), a, b, kind, 1) for i, (s, a, b, kind) in enumerate(rows)]
    feed = spark.createDataFrame([*data, data[0]], "transfer_id long, sent_at timestamp, sending_address string, receiving_address string, "
                                                   "transaction_type string, amount_cents long").cache()
    got = {r.transfer_id: r.steps for r in transfers.tainted_transfers(feed).collect()}
    assert got == traced(feed.collect()) and got[1] == 1 and got[2] == 2 and 3 not in got and got[33] == 24
    assert transfers.tainted_transfers(feed.limit(0)).count() == 0


def test_sessions_meet_once_across_midnight(spark):
    """Made-up times in minutes: pauses of exactly an hour, equal starts, touching ends and single transfers."""
    times = {"a": [0, 60, 120, 1430, 1450, 3000, 3059], "b": [0, 30, 120, 200], "c": [200, 230], "d": [1440, 1440, 1441], "e": [3010], "f": [1380, 1500]}
    start = dt.datetime(2024, 1, 1)
    rows = [(i, start + dt.timedelta(minutes=m), s) for i, (s, m) in enumerate((s, m) for s, ms in times.items() for m in ms)]
    feed = spark.createDataFrame([*rows, *rows[:3], (99, None, "a")], "transfer_id long, sent_at timestamp, sending_address string")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("transfer_feed", feed.toArrow())
    got = spark_rows(transfers.overlapping_sessions(transfers.sender_sessions(feed)))
    assert got == duck_rows(con, transfers.SENDER_SESSION_OVERLAP_SQL) and len(got) == 2


def distance(a, b):
    """Fewest single characters to insert, delete or replace."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(text, names):
    def key(t):
        return t.replace(" ", " ").strip().lower()

    ranked = sorted((distance(key(text), key(n)), n) for n in names)
    if not ranked or ranked[0][0] > 2 or (len(ranked) > 1 and ranked[1][0] == ranked[0][0]):
        return None
    return ranked[0][::-1]


def test_nearest_names_equal_all_pairs(spark):
    rng, names = random.Random(5), ["Asia", "Africa", "Austria", "Australia", "aria", "Oz", "São Tomé"]
    texts = {"", " ", "Asia", "ASIA ", " africa", "ostria", "z", "austrlia", "x" * 500, "Sao Tome", "asai", "airsa", "🙂ia"}
    for name in names:
        for _ in range(60):
            t = list(name)
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(t) + 1)
                t[at: at + rng.randint(0, 1)] = rng.choice(["", "a", "r", "é", " "])
            texts.add("".join(t))
    df = spark.createDataFrame([(t,) for t in sorted(texts)], "text string")
    known = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.text: (r.name, r.distance) for r in nearest_names(df, known).collect()}
    assert got == {t: found for t in texts if (found := nearest(t, names))}
    assert nearest_names(df, known.limit(0)).count() == 0


def test_delivered_regions_are_repaired(spark, sf_dir):
    rows = contracts.region_spelling_repair(spark, sf_dir).collect()
    names = ["Europe", "South America", "Asia", "Africa", "North America"]
    assert {r.location_region: (r.repaired_region, r.distance) for r in rows} == {
        r.location_region: nearest(r.location_region, names) or (None, None) for r in rows}
    total = spark.read.parquet(f"{sf_dir}/txn_raw.parquet").where("location_region IS NOT NULL").count()
    assert sum(r.rows for r in rows) == total and any(r.distance for r in rows)


def exact_drift(days, day):
    own = sorted(days[day])
    base = sorted(x for back in range(1, 8) for x in days.get(day - dt.timedelta(days=back), []))
    if not base:
        return len(own), 0, None
    return len(own), len(base), max(abs(sum(y <= x for y in own) / len(own) - sum(y <= x for y in base) / len(base)) for x in {*own, *base})


@pytest.fixture(scope="module")
def scores(spark, sf_dir):
    silver = silver_clean(spark, sf_dir).where("risk_score IS NOT NULL")
    days = {}
    for r in silver.select(F.to_date("landed_at").alias("day"), F.col("risk_score").cast("double").alias("x")).collect():
        days.setdefault(r.day, []).append(r.x)
    return days


def test_drift_is_near_the_exact_one(spark, sf_dir, scores):
    got = {r.landing_date: r for r in drift.risk_distribution_drift(spark, sf_dir).collect()}
    assert set(got) == set(scores)
    for day, r in got.items():
        n, base, exact = exact_drift(scores, day)
        assert (r.scored_rows, r.baseline_rows) == (n, base)
        assert (r.drift is None) == (exact is None) and abs((r.drift or 0) - (exact or 0)) <= 0.02


def test_new_days_need_no_old_rows(spark, sf_dir, scores, tmp_path):
    raw, store = spark.read.parquet(f"{sf_dir}/txn_raw.parquet"), str(tmp_path / "days")
    late = F.to_date("landed_at") >= F.lit("2024-03-01")
    drift.store_summaries(raw.where(~late), store)
    drift.store_summaries(raw.where(late), store)
    drift.store_summaries(raw.where(late), store)
    got = spark_rows(drift.distribution_drift(spark.read.parquet(store)))
    assert got == spark_rows(drift.risk_distribution_drift(spark, sf_dir)) and len(got) == len(scores)
