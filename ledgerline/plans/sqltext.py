"""DuckDB SQL fragments shared by the reference queries that test the jobs.

Each job that can be stated in SQL carries its reference query as a module constant beside its
code; tests run the constant in DuckDB over the same tables and compare. These helpers spell
the cleaning and rounding rules once, so every reference query agrees on them.
"""

from __future__ import annotations

# Characters that Spark's text-to-decimal cast trims from both ends.
_TRIM = "' \t\n\r'"

_PLAIN = r"'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'"
_EXPONENT = r"'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)[eE][+-]?[0-9]+'"


def clean_measure(col: str) -> str:
    """Cleaned value of a measure text: missing gives 0, numbers parse, anything else is null."""
    t = f"trim({col}, {_TRIM})"
    return (
        f"(CASE WHEN {col} IS NULL OR lower({col}) = 'none' THEN CAST(0 AS DECIMAL(38,4)) "
        f"WHEN regexp_full_match({t}, {_PLAIN}) THEN TRY_CAST({t} AS DECIMAL(38,4)) "
        f"WHEN regexp_full_match({t}, {_EXPONENT}) THEN TRY_CAST(TRY_CAST({t} AS DOUBLE) AS DECIMAL(38,4)) "
        f"ELSE NULL END)"
    )


def mean8(x: str) -> str:
    """Mean of a decimal(38,4) expression rounded half-up to 8 places, as decimal(38,8)."""
    s = f"(CAST(sum({x}) * 10000 AS HUGEINT) * 10000)"
    n = f"count({x})"
    return (
        f"(CASE WHEN {n} = 0 THEN NULL ELSE "
        f"CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS DECIMAL(30,0)) * 0.00000001 END)"
    )


def mean4(x: str) -> str:
    """The 8-place mean rounded half-up again to 4 places, as decimal(38,4)."""
    return f"CAST({mean8(x)} AS DECIMAL(38,4))"


def valid_epoch(col: str) -> str:
    """The epoch when it lies within years 1 to 9999, else null."""
    return f"(CASE WHEN {col} BETWEEN -62135596800 AND 253402300799 THEN {col} END)"


def utc_date(col: str) -> str:
    return f"CAST(make_timestamp({valid_epoch(col)} * 1000000) AS DATE)"


def utc_time(col: str) -> str:
    return f"strftime(make_timestamp({valid_epoch(col)} * 1000000), '%H:%M:%S')"


def utc_hour(col: str) -> str:
    return f"CAST(hour(make_timestamp({valid_epoch(col)} * 1000000)) AS INTEGER)"
