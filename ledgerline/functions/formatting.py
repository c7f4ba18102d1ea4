"""Display formatting, applied only as the last step of a job (sorting happens on numbers)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rescale_decimal(c: str | Column, scale: int = 4) -> Column:
    """Round a decimal half-up to ``scale`` places (for example an 8-place mean to 4 places)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(f"decimal(38,{scale})")


def format_decimal_comma(c: str | Column, scale: int = 4) -> Column:
    """Print a number with exactly ``scale`` decimals, a comma as separator and no grouping.

    ``1234.5`` becomes ``1234,5000`` and ``-0.5`` becomes ``-0,5000``. ``format_number`` is not
    used because it groups thousands.
    """
    text = rescale_decimal(c, scale).cast("string")
    return F.replace(text, F.lit("."), F.lit(","))
