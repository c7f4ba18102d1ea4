"""The contract runner: every rule of a suite in one scan, one result row per rule.

Schema rules (column exists, column type in a list) are answered from ``df.schema`` without
reading data. Row rules (not null, in set, regex) become ``count_if`` expressions of a single
aggregation, so a whole suite costs one pass with partial aggregation before the shuffle. The
per-rule rows are produced on the executors with ``inline(array(struct ...))``; nothing but
the suite itself passes through the Spark driver.

Rule semantics:

- not null: unexpected values are the nulls; the missing count is the same.
- in set: non-null values whose text is not exactly in the set are unexpected; nulls are
  skipped and reported as missing.
- regex: non-null values whose text has no match of the pattern (search semantics) are
  unexpected; nulls are skipped and reported as missing.
- A row rule passes only with zero unexpected values; an empty table passes.
- A rule on an absent column fails with null counts; schema rules always have null counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.quality.rules import (
    EXISTS,
    IN_SET,
    NOT_NULL,
    REGEX,
    TYPE_LIST,
    Rule,
    check_known,
)

RESULT_COLUMNS = [
    "suite_name",
    "rule_index",
    "rule_type",
    "column_name",
    "success",
    "element_count",
    "missing_count",
    "unexpected_count",
    "observed_value",
]

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("suite_name", T.StringType()),
        T.StructField("rule_index", T.IntegerType()),
        T.StructField("rule_type", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("element_count", T.LongType()),
        T.StructField("missing_count", T.LongType()),
        T.StructField("unexpected_count", T.LongType()),
        T.StructField("observed_value", T.StringType()),
    ]
)


def type_name(dt: T.DataType) -> str:
    """Class name of a Spark type, as type rules compare it (``StringType``, ``DecimalType``)."""
    return type(dt).__name__


def unexpected_predicate(rule: Rule) -> Column:
    """True for rows whose value breaks a row rule; false (never null) otherwise."""
    c = F.col(rule.column_name)
    if rule.expectation_type == NOT_NULL:
        return c.isNull()
    text = c.cast("string")
    if rule.expectation_type == IN_SET:
        values = list(rule.value_set or ())
        inside = text.isin(*values) if values else F.lit(False)
        return c.isNotNull() & ~inside
    if rule.expectation_type == REGEX:
        return c.isNotNull() & ~text.rlike(rule.regex)
    raise ValueError(f"rule {rule.rule_index} is not a row rule")


def _present(df: DataFrame) -> dict[str, T.StructField]:
    return {f.name: f for f in df.schema.fields}


def applicable_row_rules(df: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """Row rules whose column exists in ``df``, in suite order."""
    cols = _present(df)
    return [r for r in rules if r.is_row_rule and r.column_name in cols]


def _result_struct(
    suite_name: str,
    rule: Rule,
    success: Column,
    element: Column,
    missing: Column,
    unexpected: Column,
    observed: Column,
) -> Column:
    return F.struct(
        F.lit(suite_name).cast("string").alias("suite_name"),
        F.lit(rule.rule_index).cast("int").alias("rule_index"),
        F.lit(rule.expectation_type).alias("rule_type"),
        F.lit(rule.column_name).cast("string").alias("column_name"),
        success.cast("boolean").alias("success"),
        element.cast("bigint").alias("element_count"),
        missing.cast("bigint").alias("missing_count"),
        unexpected.cast("bigint").alias("unexpected_count"),
        observed.cast("string").alias("observed_value"),
    )


def _null(t: str) -> Column:
    return F.lit(None).cast(t)


def validate(
    df: DataFrame, rules: Sequence[Rule], suite_name: str | None = None, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply every rule of a suite to ``df`` in one pass; one row per rule, in suite order.

    Type rules see the type that ``types`` names for a column, for rows kept as text, else the column's own.
    Unknown expectation types raise :class:`~ledgerline.quality.rules.UnknownRuleError`.
    """
    rules = list(rules)
    suite = suite_name if suite_name is not None else (rules[0].suite_name if rules else "")
    return validate_suites(df, [(suite, rules, {c: c for c in df.columns})], types)


def validate_suites(
    base: DataFrame, suites: Sequence[tuple[str, Sequence[Rule], dict[str, str]]], types: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply several suites, each to its own view of ``base``, in a single pass over ``base``.

    Each suite is ``(suite_name, rules, columns)`` where ``columns`` maps the column names its
    rules use to columns of ``base``; a name missing from the map is an absent column. Returns
    one row per rule, suites in the given order and rules in suite order.
    """
    spark = base.sparkSession
    fields = _present(base)
    aggs = [F.count(F.lit(1)).alias("__n")]
    structs = []
    slot = 0
    for suite, rules, columns in suites:
        for r in check_known(list(rules)):
            phys = columns.get(r.column_name)
            present = phys is not None and phys in fields
            if r.expectation_type == EXISTS:
                s = _result_struct(suite, r, F.lit(present), _null("bigint"), _null("bigint"),
                                   _null("bigint"), _null("string"))
            elif r.expectation_type == TYPE_LIST:
                observed = (types or {}).get(phys, type_name(fields[phys].dataType)) if present else None
                ok = present and observed in (r.type_list or ())
                s = _result_struct(suite, r, F.lit(ok), _null("bigint"), _null("bigint"),
                                   _null("bigint"), F.lit(observed))
            elif present:
                physical_rule = replace(r, column_name=phys)
                aggs.append(F.count_if(F.col(phys).isNull()).alias(f"__m{slot}"))
                aggs.append(F.count_if(unexpected_predicate(physical_rule)).alias(f"__u{slot}"))
                u = F.col(f"__u{slot}")
                s = _result_struct(suite, r, u == 0, F.col("__n"), F.col(f"__m{slot}"), u,
                                   _null("string"))
                slot += 1
            else:
                s = _result_struct(suite, r, F.lit(False), _null("bigint"), _null("bigint"),
                                   _null("bigint"), _null("string"))
            structs.append(s)
    if not structs:
        return spark.createDataFrame([], RESULT_SCHEMA)
    source = base.agg(*aggs) if slot else spark.range(1)
    return source.select(F.inline(F.array(*structs))).select(*RESULT_COLUMNS)


def row_rule_aggregates(df: DataFrame, rules: Sequence[Rule]) -> tuple[list[Column], list[Column]]:
    """The aggregate columns of a suite's row rules and the per-rule result structs over them.

    Aggregating ``df`` (whole or grouped) with the first list gives one wide row per group; the
    second list, selected through ``inline(array(...))``, turns it into one row per row rule with
    ``rule_index, column_name, element_count, missing_count, unexpected_count, success``.
    """
    rules = check_known(list(rules))
    cols = _present(df)
    aggs = [F.count(F.lit(1)).alias("__n")]
    structs = []
    for i, r in enumerate(r for r in rules if r.is_row_rule):
        if r.column_name in cols:
            aggs.append(F.count_if(F.col(r.column_name).isNull()).alias(f"__m{i}"))
            aggs.append(F.count_if(unexpected_predicate(r)).alias(f"__u{i}"))
            n, m, u = F.col("__n"), F.col(f"__m{i}"), F.col(f"__u{i}")
            ok = u == 0
        else:
            n, m, u, ok = _null("bigint"), _null("bigint"), _null("bigint"), F.lit(False)
        structs.append(
            F.struct(
                F.lit(r.rule_index).cast("int").alias("rule_index"),
                F.lit(r.column_name).cast("string").alias("column_name"),
                n.cast("bigint").alias("element_count"),
                m.cast("bigint").alias("missing_count"),
                u.cast("bigint").alias("unexpected_count"),
                ok.alias("success"),
            )
        )
    return aggs, structs


ROW_RESULT_TYPE = (
    "array<struct<rule_index:int,column_name:string,element_count:bigint,"
    "missing_count:bigint,unexpected_count:bigint,success:boolean>>"
)


def explode_row_results(wide: DataFrame, structs: list[Column], keys: Sequence[str] = ()) -> DataFrame:
    """One row per (group, row rule) from the wide aggregate of :func:`row_rule_aggregates`."""
    items = F.array(*structs) if structs else F.array().cast(ROW_RESULT_TYPE)
    return wide.select(*keys, F.inline(items))


def validate_by(df: DataFrame, rules: Sequence[Rule], keys: Sequence[str | Column]) -> DataFrame:
    """Row-rule counts per group of ``keys``: one row per (group, row rule).

    Columns: the keys, ``rule_index``, ``column_name``, ``element_count``, ``missing_count``,
    ``unexpected_count``, ``success``. Rules on absent columns give null counts and fail.
    """
    aggs, structs = row_rule_aggregates(df, rules)
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    grouped = df.groupBy(*key_cols).agg(*aggs)
    return explode_row_results(grouped, structs, grouped.columns[: len(key_cols)])


def verdict(results: DataFrame, suite_name: str) -> DataFrame:
    """One row: ``success`` (every rule passed), ``rules_evaluated`` and ``rules_failed``.

    A suite with no rules passes with zero counts.
    """
    return results.agg(
        F.lit(suite_name).alias("suite_name"),
        F.coalesce(F.bool_and("success"), F.lit(True)).alias("success"),
        F.count(F.lit(1)).alias("rules_evaluated"),
        F.count_if(~F.col("success")).alias("rules_failed"),
    )


def quality_report(results: DataFrame, run_name: str) -> DataFrame:
    """The contract result with the run name and percentages per rule.

    ``missing_percent`` is over all rows. ``unexpected_percent`` is over all rows for not-null
    rules and over non-null rows for in-set and regex rules. ``conformity_percent`` is 100 minus
    ``unexpected_percent``. Percentages are null for schema rules and empty denominators.
    """
    n = F.col("element_count").cast("double")
    m = F.col("missing_count").cast("double")
    u = F.col("unexpected_count").cast("double")
    row_rule = F.col("rule_type").isin(NOT_NULL, IN_SET, REGEX)
    denominator = F.when(F.col("rule_type") == NOT_NULL, n).otherwise(n - m)
    unexpected_pct = F.when(row_rule & (denominator > 0), F.lit(100.0) * u / denominator)
    missing_pct = F.when(row_rule & (n > 0), F.lit(100.0) * m / n)
    return results.select(
        *RESULT_COLUMNS,
        F.lit(run_name).cast("string").alias("run_name"),
        missing_pct.alias("missing_percent"),
        unexpected_pct.alias("unexpected_percent"),
        (F.lit(100.0) - unexpected_pct).alias("conformity_percent"),
    )


def failed_rules(df: DataFrame, rules: Sequence[Rule], name: str = "failed_rules") -> DataFrame:
    """Tag each row with the ascending ``rule_index`` values of the row rules it breaks.

    Rows breaking no rule get an empty array. Schema rules tag no rows.
    """
    row_rules = sorted(applicable_row_rules(df, check_known(list(rules))), key=lambda r: r.rule_index)
    if not row_rules:
        return df.withColumn(name, F.array().cast("array<int>"))
    tags = F.array(*[F.when(unexpected_predicate(r), F.lit(r.rule_index)) for r in row_rules])
    return df.withColumn(name, F.filter(tags, lambda x: x.isNotNull()).cast("array<int>"))


def unexpected_value_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per (row, broken row rule): ``rule_index``, ``column_name``, ``value`` as text."""
    row_rules = applicable_row_rules(df, check_known(list(rules)))
    schema = "struct<rule_index:int,column_name:string,value:string>"
    if not row_rules:
        return df.select(F.explode(F.array().cast(f"array<{schema}>")).alias("u")).select("u.*")
    items = F.array(
        *[
            F.when(
                unexpected_predicate(r),
                F.struct(
                    F.lit(r.rule_index).cast("int").alias("rule_index"),
                    F.lit(r.column_name).alias("column_name"),
                    F.col(r.column_name).cast("string").alias("value"),
                ),
            )
            for r in row_rules
        ]
    )
    return df.select(F.explode(F.filter(items, lambda x: x.isNotNull())).alias("u")).select("u.*")


def unexpected_values(df: DataFrame, rules: Sequence[Rule], top: int = 20) -> DataFrame:
    """The ``top`` most frequent unexpected values of each row rule with their counts.

    Ties are broken by value ascending (null first). Rules without unexpected values give no
    rows. The per-rule limit runs before the shuffle, so each partition sends at most ``top``
    values per rule to the final ranking.
    """
    from pyspark.sql import Window

    counted = (
        unexpected_value_rows(df, rules)
        .groupBy("rule_index", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    w = Window.partitionBy("rule_index").orderBy(
        F.col("occurrences").desc(), F.col("value").asc_nulls_first()
    )
    return (
        counted.withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") <= top)
        .drop("__rn")
        .select("rule_index", "column_name", "value", "occurrences")
    )
