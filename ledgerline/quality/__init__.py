"""Data contracts: the rule registry, suite loading and the single-pass contract runner."""

from ledgerline.quality.contract import (
    RESULT_COLUMNS,
    failed_rules,
    quality_report,
    type_name,
    unexpected_predicate,
    unexpected_value_rows,
    unexpected_values,
    validate,
    validate_by,
    verdict,
)
from ledgerline.quality.rules import (
    EXISTS,
    IN_SET,
    NOT_NULL,
    REGEX,
    RULE_REGISTRY,
    TYPE_LIST,
    ContractNotFoundError,
    Rule,
    UnknownRuleError,
    suite_from_json,
    suite_from_table,
    suite_names,
)

__all__ = [
    "EXISTS",
    "IN_SET",
    "NOT_NULL",
    "REGEX",
    "RESULT_COLUMNS",
    "RULE_REGISTRY",
    "TYPE_LIST",
    "ContractNotFoundError",
    "Rule",
    "UnknownRuleError",
    "failed_rules",
    "quality_report",
    "suite_from_json",
    "suite_from_table",
    "suite_names",
    "type_name",
    "unexpected_predicate",
    "unexpected_value_rows",
    "unexpected_values",
    "validate",
    "validate_by",
    "verdict",
]
