"""Contract jobs: validate the raw layer, publish the result and act on it.

The rule suites live in the ``dq_rules`` table. Suite ``raw_transactions_v1`` is the ten-rule
contract of the raw layer: region present, not null and in the five-region set; risk score
present, numeric text and of a numeric type; transaction type and amount present; receiving
address present and not null.
"""

from __future__ import annotations

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.timecols import epoch_to_date
from ledgerline.operators.dependencies import discover_rules
from ledgerline.operators.profiling import (
    cleaning_outcome_counts as _outcomes,
)
from ledgerline.operators.profiling import infer_csv_types
from ledgerline.operators.profiling import missing_value_profile as _missing
from ledgerline.operators.sketches import frequent_items
from ledgerline.operators.spelling import comparison_key, nearest_names
from ledgerline.plans import sqltext as q
from ledgerline.plans.silver import clean_to_silver, silver_changes
from ledgerline.quality import contract as qc
from ledgerline.quality.rules import (
    IN_SET,
    MAX_RULES,
    REGEX,
    RULE_REGISTRY,
    TYPE_LIST,
    suite_from_table,
    suite_names,
)
from ledgerline.session import work_dir
from ledgerline.sources.files import read_table, write_parquet

RAW_SUITE = "raw_transactions_v1"
SILVER_SUITE = "silver_transactions"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_raw")


def _suite(spark: SparkSession, data_dir: str, name: str = RAW_SUITE):
    return suite_from_table(read_table(spark, data_dir, "dq_rules"), name)


def contract_validation(spark: SparkSession, data_dir: str, suite: str = RAW_SUITE) -> DataFrame:
    """One result row per rule of the raw contract applied to ``txn_raw`` as delivered."""
    return qc.validate(_raw(spark, data_dir), _suite(spark, data_dir, suite), suite)


def contract_validation_all_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every suite of the rule table: ``raw_*`` suites on the raw layer, the Silver suite on Silver.

    Silver's cleaned columns are derived next to the raw ones, so all suites are answered by
    one aggregation over a single scan of the raw table.
    """
    raw = _raw(spark, data_dir)
    rules_df = read_table(spark, data_dir, "dq_rules")
    changed = silver_changes(raw)
    both = raw.select("*", *[expr.alias(f"__silver_{name}") for name, expr in changed.items()])
    raw_view = {c: c for c in raw.columns}
    silver_view = {**raw_view, **{name: f"__silver_{name}" for name in changed}}
    suites = [
        (name, suite_from_table(rules_df, name), silver_view if name.startswith("silver") else raw_view)
        for name in suite_names(rules_df)
    ]
    return qc.validate_suites(both, suites)


def quality_report(spark: SparkSession, data_dir: str, run_name: str = "run_001") -> DataFrame:
    """The raw contract result as a readable table for run ``run_name``, written and read back."""
    report = qc.quality_report(contract_validation(spark, data_dir), run_name)
    target = work_dir(spark, "quality_report")
    write_parquet(report, target, files=1)
    return spark.read.parquet(target)


def contract_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail of the raw contract with the number of rules evaluated and failed."""
    return qc.verdict(contract_validation(spark, data_dir), RAW_SUITE)


def unexpected_values(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The most frequent values that broke each row rule of the raw contract, with counts."""
    return qc.unexpected_values(_raw(spark, data_dir), _suite(spark, data_dir), top)


def approx_frequent_unexpected_values(
    spark: SparkSession, data_dir: str, k: int = 999, min_share: float = 0.0075
) -> DataFrame:
    """Frequent unexpected values per row rule, found with bounded-memory summaries.

    With ``k`` counters per rule, estimates are within ``1/(k+1)`` of the rule's unexpected
    count; listing values whose estimate reaches ``min_share`` keeps every value of at least 1%
    and none below 0.5%.
    """
    rows = qc.unexpected_value_rows(_raw(spark, data_dir), _suite(spark, data_dir))
    found = frequent_items(rows, "rule_index", "value", k=k, min_share=min_share)
    return found.select(F.col("rule_index").cast("int"), "value", "occurrences")


def quarantine_split(df: DataFrame, rules, target: str, inputs=()) -> tuple[str, str]:
    """Write rows breaking any row rule to ``<target>/route=quarantine``, the rest to
    ``<target>/route=accepted``, in one pass; returns the two folders."""
    tagged = qc.failed_rules(df, rules).withColumn(
        "route", F.when(F.size("failed_rules") > 0, F.lit("quarantine")).otherwise(F.lit("accepted"))
    )
    write_parquet(tagged, target, inputs=inputs, partition_by=["route"])
    return f"{target}/route=quarantine", f"{target}/route=accepted"


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows breaking a row rule of the contract, tagged with the rules they broke."""
    target = work_dir(spark, "quarantine")
    quarantine, _ = quarantine_split(_raw(spark, data_dir), _suite(spark, data_dir), target)
    return spark.read.parquet(quarantine)


def repair(rows: DataFrame, rules) -> DataFrame:
    """``rows`` with region names in their allowed spelling and risk scores without white space.

    A region is repaired if it equals an allowed value but for letter case, surrounding white space and
    no-break spaces; a risk score of 'none' becomes 0. Everything else stays as delivered.
    """
    def bare(text):
        return F.regexp_replace(text, r"\A\s+|\s+\z", "")

    region, risk = F.col("location_region"), bare(F.col("risk_score"))
    key = comparison_key(region)
    allowed = [v for r in rules if r.expectation_type == IN_SET and r.column_name == "location_region" for v in r.value_set]
    known = F.coalesce(*[F.when(key == v.lower(), F.lit(v)) for v in allowed], region)
    return rows.withColumns({
        "location_region": known, "risk_score": F.when(F.lower(risk) == "none", F.lit("0")).otherwise(risk)})


def release_repaired(raw: DataFrame, rules, target: str) -> DataFrame:
    """Repair the rows that break a row rule and release those that then break none.

    Under ``target``, ``silver`` receives the good and the released rows, cleaned, and ``quarantine`` the others
    as delivered. Returns the repaired rows with ``failed_rules``, ``remaining_rules`` and ``released``.
    """
    tagged = qc.failed_rules(raw, rules)
    as_sent = F.struct(*raw.columns).alias("sent")
    bad = qc.failed_rules(repair(tagged.where(F.size("failed_rules") > 0).select("*", as_sent), rules), rules, "remaining_rules")
    write_parquet(bad.withColumn("released", F.size("remaining_rules") == 0), f"{target}/judged")
    judged = raw.sparkSession.read.parquet(f"{target}/judged")
    good = tagged.where(F.size("failed_rules") == 0).select(raw.columns)
    write_parquet(clean_to_silver(good.unionByName(judged.where("released").select(raw.columns))), f"{target}/silver")
    write_parquet(judged.where("NOT released").select("sent.*", "failed_rules"), f"{target}/quarantine")
    return judged.drop("sent")


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows after repair, with the rules they broke, those they still break, and the outcome."""
    judged = release_repaired(_raw(spark, data_dir), _suite(spark, data_dir), work_dir(spark, "release"))
    return judged.select("txn_id", "source_file", "location_region", "risk_score", "failed_rules", "remaining_rules", "released")


def region_spelling_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered region text with its rows and the allowed name that it most likely means."""
    allowed = {v for r in _suite(spark, data_dir) if r.expectation_type == IN_SET and r.column_name == "location_region" for v in r.value_set}
    names = spark.createDataFrame([(v,) for v in sorted(allowed)], "name string")
    counts = _raw(spark, data_dir).where("location_region IS NOT NULL").groupBy("location_region").agg(F.count(F.lit(1)).alias("rows"))
    found = nearest_names(counts.select(F.col("location_region").alias("text")), names)
    return counts.join(found, F.col("location_region") == F.col("text"), "left").select(
        "location_region", "rows", F.col("name").alias("repaired_region"), "distance")


def quality_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-rule counts of the raw contract per landed file."""
    out = qc.validate_by(_raw(spark, data_dir), _suite(spark, data_dir), ["source_file"])
    return out.select("source_file", "rule_index", "column_name", "element_count",
                      "missing_count", "unexpected_count", "success")


def quality_by_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-rule counts of the raw contract per UTC event date."""
    raw = _raw(spark, data_dir).withColumn("event_date", epoch_to_date("timestamp"))
    out = qc.validate_by(raw, _suite(spark, data_dir), ["event_date"])
    return out.select("event_date", "rule_index", "column_name", "element_count",
                      "missing_count", "unexpected_count", "success")


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, 'none' tokens and empty strings per raw column."""
    return _missing(_raw(spark, data_dir))


def cleaning_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many amount and risk values were filled with zero, parsed or lost as unparseable."""
    return _outcomes(_raw(spark, data_dir), ["amount", "risk_score"])


def raw_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type a header CSV reader would infer for each raw column."""
    return infer_csv_types(_raw(spark, data_dir))


def discovered_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of ``txn_raw`` that determine others with few exceptions, as proposals for new contract rules."""
    found = discover_rules(_raw(spark, data_dir))
    return spark.createDataFrame(found, "determinants array<string>, dependent string, exceptions long, groups long")


def broken_patterns(rules_df: DataFrame) -> list[str]:
    """The rule table's regexes that Java, which runs the rules, does not compile."""
    rows = rules_df.where(F.col("regex").isNotNull()).select("regex").distinct().limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"the rule table has more than {MAX_RULES} patterns")
    pattern = rules_df.sparkSession.sparkContext._jvm.java.util.regex.Pattern
    broken = []
    for row in rows:
        try:
            pattern.compile(row["regex"])
        except IllegalArgumentException:
            broken.append(row["regex"])
    return broken


def lint_rules(rules_df: DataFrame) -> DataFrame:
    """Check each rule row: a known type carrying the argument that type needs.

    ``problem`` names the first failed condition: unknown_type, missing_value_set, bad_regex or
    missing_type_list; null when the rule is valid.
    """
    t = F.col("expectation_type")
    known = t.isin(*RULE_REGISTRY)
    problem = (
        F.when(~known, F.lit("unknown_type"))
        .when((t == IN_SET) & (F.col("value_set").isNull() | (F.size("value_set") == 0)),
              F.lit("missing_value_set"))
        .when((t == REGEX) & (F.col("regex").isNull() | F.col("regex").isin(broken_patterns(rules_df))),
              F.lit("bad_regex"))
        .when((t == TYPE_LIST) & (F.col("type_list").isNull() | (F.size("type_list") == 0)),
              F.lit("missing_type_list"))
    )
    return rules_df.select(
        "suite_name", "rule_index", problem.isNull().alias("valid"), problem.alias("problem")
    )


def contract_suite_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lint every row of the rule table before a run."""
    return lint_rules(read_table(spark, data_dir, "dq_rules"))


# Reference SQL (DuckDB) for the raw contract's ten rules on txn_raw ------------------------

_REGION_SET = "('Europe', 'South America', 'Asia', 'Africa', 'North America')"
_RISK_PATTERN = r"'^[0-9]+(\.[0-9]+)?$'"

CONTRACT_VALIDATION_SQL = f"""
WITH c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE location_region IS NULL) AS region_null,
         count(*) FILTER (WHERE location_region IS NOT NULL
                          AND location_region NOT IN {_REGION_SET}) AS region_bad,
         count(*) FILTER (WHERE risk_score IS NULL) AS risk_null,
         count(*) FILTER (WHERE risk_score IS NOT NULL
                          AND NOT regexp_matches(risk_score, {_RISK_PATTERN})) AS risk_bad,
         count(*) FILTER (WHERE receiving_address IS NULL) AS addr_null
  FROM txn_raw)
SELECT 'raw_transactions_v1' AS suite_name, CAST(i AS INTEGER) AS rule_index, rule_type,
       column_name, success, CAST(e AS BIGINT) AS element_count, CAST(m AS BIGINT) AS missing_count,
       CAST(u AS BIGINT) AS unexpected_count, observed_value
FROM (
  SELECT 1 AS i, 'expect_column_to_exist' AS rule_type, 'location_region' AS column_name, true AS success,
         NULL AS e, NULL AS m, NULL AS u, NULL AS observed_value FROM c
  UNION ALL SELECT 2, 'expect_column_values_to_not_be_null', 'location_region', region_null = 0,
         n, region_null, region_null, NULL FROM c
  UNION ALL SELECT 3, 'expect_column_values_to_be_in_set', 'location_region', region_bad = 0,
         n, region_null, region_bad, NULL FROM c
  UNION ALL SELECT 4, 'expect_column_to_exist', 'risk_score', true, NULL, NULL, NULL, NULL FROM c
  UNION ALL SELECT 5, 'expect_column_values_to_match_regex', 'risk_score', risk_bad = 0,
         n, risk_null, risk_bad, NULL FROM c
  UNION ALL SELECT 6, 'expect_column_values_to_be_in_type_list', 'risk_score', false,
         NULL, NULL, NULL, 'StringType' FROM c
  UNION ALL SELECT 7, 'expect_column_to_exist', 'transaction_type', true, NULL, NULL, NULL, NULL FROM c
  UNION ALL SELECT 8, 'expect_column_to_exist', 'receiving_address', true, NULL, NULL, NULL, NULL FROM c
  UNION ALL SELECT 9, 'expect_column_values_to_not_be_null', 'receiving_address', addr_null = 0,
         n, addr_null, addr_null, NULL FROM c
  UNION ALL SELECT 10, 'expect_column_to_exist', 'amount', true, NULL, NULL, NULL, NULL FROM c
)
"""

CONTRACT_VERDICT_SQL = f"""
SELECT 'raw_transactions_v1' AS suite_name, bool_and(success) AS success,
       count(*) AS rules_evaluated, CAST(count(*) FILTER (WHERE NOT success) AS BIGINT) AS rules_failed
FROM ({CONTRACT_VALIDATION_SQL})
"""

_UNEXPECTED_ROWS = f"""
  SELECT 2 AS rule_index, 'location_region' AS column_name, CAST(NULL AS VARCHAR) AS value
  FROM txn_raw WHERE location_region IS NULL
  UNION ALL SELECT 3, 'location_region', location_region FROM txn_raw
  WHERE location_region IS NOT NULL AND location_region NOT IN {_REGION_SET}
  UNION ALL SELECT 5, 'risk_score', risk_score FROM txn_raw
  WHERE risk_score IS NOT NULL AND NOT regexp_matches(risk_score, {_RISK_PATTERN})
  UNION ALL SELECT 9, 'receiving_address', NULL FROM txn_raw WHERE receiving_address IS NULL
"""

UNEXPECTED_VALUES_SQL = f"""
SELECT CAST(rule_index AS INTEGER) AS rule_index, column_name, value, occurrences FROM (
  SELECT rule_index, column_name, value, count(*) AS occurrences,
         row_number() OVER (PARTITION BY rule_index ORDER BY count(*) DESC, value ASC NULLS FIRST) AS rn
  FROM ({_UNEXPECTED_ROWS}) GROUP BY 1, 2, 3) WHERE rn <= 20
"""

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN location_region IS NULL THEN 2 END,
      CASE WHEN location_region IS NOT NULL AND location_region NOT IN {_REGION_SET} THEN 3 END,
      CASE WHEN risk_score IS NOT NULL AND NOT regexp_matches(risk_score, {_RISK_PATTERN}) THEN 5 END,
      CASE WHEN receiving_address IS NULL THEN 9 END], lambda x: x IS NOT NULL)::INTEGER[] AS failed_rules
  FROM txn_raw) WHERE len(failed_rules) > 0
"""

_GROUPED_COUNTS = """
SELECT {key}, CAST(rule_index AS INTEGER) AS rule_index, column_name,
       CAST(n AS BIGINT) AS element_count, CAST(m AS BIGINT) AS missing_count,
       CAST(u AS BIGINT) AS unexpected_count, u = 0 AS success
FROM (
  SELECT {key_expr} AS {key}, count(*) AS n,
         count(*) FILTER (WHERE location_region IS NULL) AS region_null,
         count(*) FILTER (WHERE location_region IS NOT NULL AND location_region NOT IN {regions}) AS region_bad,
         count(*) FILTER (WHERE risk_score IS NULL) AS risk_null,
         count(*) FILTER (WHERE risk_score IS NOT NULL AND NOT regexp_matches(risk_score, {pattern})) AS risk_bad,
         count(*) FILTER (WHERE receiving_address IS NULL) AS addr_null
  FROM txn_raw GROUP BY 1) g,
LATERAL (VALUES (2, 'location_region', g.region_null, g.region_null),
                (3, 'location_region', g.region_null, g.region_bad),
                (5, 'risk_score', g.risk_null, g.risk_bad),
                (9, 'receiving_address', g.addr_null, g.addr_null)) AS r(rule_index, column_name, m, u)
"""

QUALITY_BY_SOURCE_FILE_SQL = _GROUPED_COUNTS.format(
    key="source_file", key_expr="source_file", regions=_REGION_SET, pattern=_RISK_PATTERN
)

QUALITY_BY_EVENT_DATE_SQL = _GROUPED_COUNTS.format(
    key="event_date", key_expr=q.utc_date("timestamp"), regions=_REGION_SET, pattern=_RISK_PATTERN
)

CLEANING_OUTCOME_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, o AS outcome,
       CAST(count(*) FILTER (WHERE outcome = o) AS BIGINT) AS rows
FROM (SELECT CASE WHEN {c} IS NULL OR lower({c}) = 'none' THEN 'filled_zero'
                  WHEN {q.clean_measure(c)} IS NOT NULL THEN 'parsed'
                  ELSE 'unparseable' END AS outcome FROM txn_raw),
     (VALUES ('filled_zero'), ('parsed'), ('unparseable')) v(o)
GROUP BY o"""
    for c in ("amount", "risk_score")
)
