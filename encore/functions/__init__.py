"""Column expressions shared by the operators."""

from encore.functions.parsing import (
    csv_fields,
    hand_fields,
    md5_bucket,
    strict_int,
    strip_whitespace,
    unquote,
)
from encore.functions.time import batch_date_of, day_start_micros, hours_between_micros

__all__ = [
    "batch_date_of",
    "csv_fields",
    "day_start_micros",
    "hand_fields",
    "hours_between_micros",
    "md5_bucket",
    "strict_int",
    "strip_whitespace",
    "unquote",
]
