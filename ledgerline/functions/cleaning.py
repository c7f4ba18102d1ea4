"""Value cleaning as Column expressions.

All functions return built-in Spark expressions, so they stay inside whole-stage codegen and
never depend on the session's ANSI setting: parsing uses ``try_cast`` and comparisons cast to
text first.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text tokens that mean "no value" and are filled with zero before parsing; compared in any
# letter case, untrimmed.
MISSING_TOKENS = ("none",)

# Exact decimal type of cleaned amounts and risk scores.
MEASURE_TYPE = "decimal(38,4)"

# A zero written with an exponent, such as 0E+39: its value is zero whatever the exponent, but
# Spark's text-to-decimal cast gives null once the exponent alone exceeds the precision.
ZERO_WITH_EXPONENT = r"^[ \t\n\r]*[+-]?(0+\.?0*|\.0+)[eE][+-]?[0-9]+[ \t\n\r]*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_separator(c: str | Column, old: str = ",", new: str = ".") -> Column:
    """Replace every ``old`` with ``new`` in a text column (e.g. ``192,168`` -> ``192.168``)."""
    return F.replace(_col(c).cast("string"), F.lit(old), F.lit(new))


def fold_case(c: str | Column) -> Column:
    """Lower-case text for case-insensitive comparison."""
    return F.lower(_col(c).cast("string"))


def is_missing(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True for null, or for text equal to one of ``tokens`` in any letter case (no trimming)."""
    text = _col(c).cast("string")
    return text.isNull() | fold_case(text).isin(*[t.lower() for t in tokens])


def fill_missing(c: str | Column, fill: str = "0", tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Replace missing values (see :func:`is_missing`) with the text ``fill``; others kept as text."""
    text = _col(c).cast("string")
    return F.when(is_missing(text, tokens), F.lit(fill)).otherwise(text)


def parse_decimal(c: str | Column, decimal_type: str = MEASURE_TYPE) -> Column:
    """Parse text as an exact decimal, rounding half-up to the type's scale.

    Surrounding ASCII white space is ignored and exponent forms are accepted. Anything else
    (empty text, thousands commas, currency signs, ``NaN``, too many integer digits) gives null.
    """
    text = _col(c).cast("string")
    parsed = text.try_cast(decimal_type)
    # The pattern is only tested for the few texts the cast rejects.
    zero = parsed.isNull() & text.rlike(ZERO_WITH_EXPONENT)
    return F.when(zero, F.lit(0).cast(decimal_type)).otherwise(parsed)


def clean_measure(
    c: str | Column,
    decimal_type: str = MEASURE_TYPE,
    fill: str = "0",
    tokens: Iterable[str] = MISSING_TOKENS,
) -> Column:
    """Clean a measure column: missing becomes ``fill`` (zero), then text is parsed as a decimal."""
    return parse_decimal(fill_missing(c, fill, tokens), decimal_type)


def cleaning_outcome(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Classify how :func:`clean_measure` treats a value: filled_zero, parsed or unparseable."""
    return (
        F.when(is_missing(c, tokens), F.lit("filled_zero"))
        .when(parse_decimal(c).isNotNull(), F.lit("parsed"))
        .otherwise(F.lit("unparseable"))
    )
