"""Date arithmetic on landed files, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def batch_date_of(file_name: Column | str) -> Column:
    """The DATE in the 'dt=YYYY-MM-DD' folder of a landed file name (NULL if absent)."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    text = F.regexp_extract(c, r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def day_start_micros(date: Column, plus_days: int = 0) -> Column:
    """Microseconds since the epoch of 00:00 UTC on ``date`` plus ``plus_days``."""
    return (F.unix_date(date) + F.lit(plus_days)).cast("bigint") * F.lit(MICROS_PER_DAY)


def hours_between_micros(later: Column, earlier_micros: Column) -> Column:
    """(later - earlier) in hours as a double; ``later`` is a TIMESTAMP column."""
    return (F.unix_micros(later) - earlier_micros).cast("double") / F.lit(float(MICROS_PER_HOUR))
