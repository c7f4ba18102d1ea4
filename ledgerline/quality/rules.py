"""The data-contract rule model and its registry.

A contract is an ordered suite of rules. Each rule names an expectation type, the column it
checks and, where the type needs one, an argument (a value set, a regex or a list of Spark type
names). Rules are data: they come from a rule table or a JSON contract file, never from code.

Suites are configuration of fixed, small size, so reading one to the Spark driver to build
Column expressions is cheap; :data:`MAX_RULES` guards that bound.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The five expectation types the runner understands, by their contract names.
EXISTS = "expect_column_to_exist"
NOT_NULL = "expect_column_values_to_not_be_null"
IN_SET = "expect_column_values_to_be_in_set"
REGEX = "expect_column_values_to_match_regex"
TYPE_LIST = "expect_column_values_to_be_in_type_list"

# For each type: whether it tests row values, and the argument it needs.
RULE_REGISTRY: dict[str, tuple[bool, str | None]] = {
    EXISTS: (False, None),
    NOT_NULL: (True, None),
    IN_SET: (True, "value_set"),
    REGEX: (True, "regex"),
    TYPE_LIST: (False, "type_list"),
}

ROW_RULE_TYPES = tuple(t for t, (is_row, _) in RULE_REGISTRY.items() if is_row)

# Largest suite the runner accepts; a suite is configuration, not data.
MAX_RULES = 10_000


class UnknownRuleError(ValueError):
    """A suite names an expectation type that the registry does not know."""


class ContractNotFoundError(FileNotFoundError):
    """The contract file or suite does not exist."""


@dataclass(frozen=True)
class Rule:
    """One rule of a suite."""

    rule_index: int
    expectation_type: str
    column_name: str
    value_set: tuple[str, ...] | None = None
    regex: str | None = None
    type_list: tuple[str, ...] | None = None
    suite_name: str = ""

    @property
    def is_row_rule(self) -> bool:
        return self.expectation_type in ROW_RULE_TYPES


def check_known(rules: list[Rule]) -> list[Rule]:
    """Raise :class:`UnknownRuleError` for a rule whose type the registry does not know."""
    for r in rules:
        if r.expectation_type not in RULE_REGISTRY:
            raise UnknownRuleError(
                f"rule {r.rule_index} of suite {r.suite_name!r}: unknown type {r.expectation_type!r}"
            )
    return rules


def suite_from_table(rules_df: DataFrame, suite_name: str) -> list[Rule]:
    """Read one suite from a rule table, in ``rule_index`` order.

    Rows equal in (suite_name, rule_index) are copies of one rule and count once.
    """
    rows = (
        rules_df.where(F.col("suite_name") == suite_name)
        .dropDuplicates(["suite_name", "rule_index"])
        .orderBy("rule_index")
        .limit(MAX_RULES + 1)
        .collect()
    )
    if len(rows) > MAX_RULES:
        raise ValueError(f"suite {suite_name!r} has more than {MAX_RULES} rules")
    return [
        Rule(
            rule_index=int(r["rule_index"]),
            expectation_type=r["expectation_type"],
            column_name=r["column_name"],
            value_set=tuple(r["value_set"]) if r["value_set"] is not None else None,
            regex=r["regex"],
            type_list=tuple(r["type_list"]) if r["type_list"] is not None else None,
            suite_name=suite_name,
        )
        for r in rows
    ]


def suite_names(rules_df: DataFrame) -> list[str]:
    """Names of all suites in a rule table, sorted."""
    rows = rules_df.select("suite_name").distinct().orderBy("suite_name").limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"the rule table has more than {MAX_RULES} suites")
    return [r["suite_name"] for r in rows]


def suite_from_json(path: str) -> tuple[str, list[Rule]]:
    """Read a JSON contract: ``{"expectation_suite_name": ..., "expectations": [...]}``.

    Each expectation has ``expectation_type`` and ``kwargs`` with ``column`` and, where needed,
    ``value_set``, ``regex`` or ``type_list``. Rule indexes are positions from 1. A missing file
    raises :class:`ContractNotFoundError`.
    """
    try:
        with open(path, encoding="utf-8") as fh:
            doc = json.load(fh)
    except FileNotFoundError as exc:
        raise ContractNotFoundError(path) from exc
    name = doc.get("expectation_suite_name", "")
    rules = []
    for i, exp in enumerate(doc.get("expectations", []), start=1):
        kw = exp.get("kwargs", {})
        rules.append(
            Rule(
                rule_index=i,
                expectation_type=exp["expectation_type"],
                column_name=kw.get("column"),
                value_set=tuple(kw["value_set"]) if "value_set" in kw else None,
                regex=kw.get("regex"),
                type_list=tuple(kw["type_list"]) if "type_list" in kw else None,
                suite_name=name,
            )
        )
    return name, rules
