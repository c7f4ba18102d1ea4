"""Column expressions: value cleaning, epoch rendering and display formatting."""

from ledgerline.functions.cleaning import (
    MEASURE_TYPE,
    MISSING_TOKENS,
    clean_measure,
    cleaning_outcome,
    fill_missing,
    fold_case,
    is_missing,
    normalize_separator,
    parse_decimal,
)
from ledgerline.functions.formatting import format_decimal_comma, rescale_decimal
from ledgerline.functions.timecols import (
    epoch_to_date,
    epoch_to_datetime,
    epoch_to_event_time,
    epoch_to_hour,
    epoch_to_local_ntz,
    epoch_to_time,
    epoch_to_utc_ntz,
    valid_epoch,
)

__all__ = [
    "MEASURE_TYPE",
    "MISSING_TOKENS",
    "clean_measure",
    "cleaning_outcome",
    "epoch_to_date",
    "epoch_to_datetime",
    "epoch_to_event_time",
    "epoch_to_hour",
    "epoch_to_local_ntz",
    "epoch_to_time",
    "epoch_to_utc_ntz",
    "fill_missing",
    "fold_case",
    "format_decimal_comma",
    "is_missing",
    "normalize_separator",
    "parse_decimal",
    "rescale_decimal",
    "valid_epoch",
]
