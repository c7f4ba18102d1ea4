"""Value semantics that are easy to get wrong: double rounding, session settings, parsing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions import clean_measure, format_decimal_comma
from ledgerline.operators.aggregates import grouped_mean
from ledgerline.plans import gold, silver
from tests.conftest import spark_rows


def test_mean_is_rounded_twice(spark):
    # 19,999 rows of 0.0001 among 40,000: true mean 0.0000499975, 8 places 0.00005000, 4 places 0.0001
    df = spark.range(40_000).select(
        F.lit("k").alias("key"),
        F.when(F.col("id") < 19_999, F.lit("0.0001")).otherwise(F.lit("0")).alias("v"),
    ).withColumn("v", clean_measure("v"))
    row = grouped_mean(df, ["key"], "v", name="m", keep_precise="m8").collect()[0]
    assert row.m8 == Decimal("0.00005000")
    assert row.m == Decimal("0.0001")
    text = df.sparkSession.createDataFrame([(row.m,)], "m decimal(38,4)").select(format_decimal_comma("m")).first()[0]
    assert text == "0,0001"


def test_parsing_rules(spark):
    # made-up measure texts covering every cleaning outcome
    cases = {"NONE": "0.0000", " 12": "12.0000", "1e3": "1000.0000", "1.23455": "1.2346", "-1": "-1.0000",
             "88,25": None, "": None, "n/a": None, "$15.00": None, "NaN": None, " none ": None,
             "1" + "0" * 34: None, "9" * 34: "9" * 34 + ".0000", None: "0.0000", "2.5E2": "250.0000"}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: (None if r.c is None else str(r.c)) for r in df.select("t", clean_measure("t").alias("c")).collect()}
    assert got == cases


def test_results_ignore_session_settings(spark, tiny_dir):
    def snapshot():
        return (spark_rows(silver.silver_clean(spark, tiny_dir)),
                [tuple(r) for r in gold.gold_risk_by_region(spark, tiny_dir).collect()])

    base = snapshot()
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert snapshot() == base
        spark.conf.set("spark.sql.ansi.enabled", "true")
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert snapshot() == base
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        spark.conf.set("spark.sql.session.timeZone", zone)


def _reference_clean(text):
    """The cleaning rule restated with Python decimals."""
    import re
    from decimal import ROUND_HALF_UP, Context, InvalidOperation, localcontext

    if text is None or text.lower() == "none":
        return Decimal("0.0000")
    s = text.strip(" \t\n\r")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    with localcontext(Context(prec=200)):
        try:
            q = Decimal(s).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None
        return None if abs(q) >= Decimal(10) ** 34 else q


def test_cleaning_matches_decimal_rule_on_generated_text(spark):
    import random

    rng = random.Random(7)

    def number():
        sign = rng.choice(["", "", "-", "+"])
        whole = "".join(rng.choice("0123456789") for _ in range(rng.choice([0, 1, 2, 5, 20, 33, 34, 35, 40])))
        frac = "".join(rng.choice("0123456789") for _ in range(rng.choice([0, 1, 4, 5, 9])))
        body = whole + ("." + frac if frac or rng.random() < 0.2 else "")
        if not body.strip("."):
            body = "0"
        exp = rng.choice(["", "", "", f"e{rng.randint(-12, 12)}", f"E+{rng.randint(0, 40)}"])
        pad = rng.choice(["", "", " ", "  ", "\t"])
        return pad + sign + body + exp + rng.choice(["", "", " "])

    def junk():
        return "".join(rng.choice("0123456789.,+-eE $nN aA") for _ in range(rng.randint(0, 8)))

    # made-up measure texts: generated numbers in many shapes plus junk
    texts = [number() for _ in range(2500)] + [junk() for _ in range(500)] + [None, "None", "nOnE"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.c for r in df.select(clean_measure("t").alias("c")).collect()]
    want = [_reference_clean(t) for t in texts]
    bad = [(t, g, w) for t, g, w in zip(texts, got, want) if g != w]
    assert not bad, bad[:5]
