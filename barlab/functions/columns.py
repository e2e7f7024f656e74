"""Small, JVM-side column expressions used across the library.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
Timestamps are ``timestamp_ntz`` (exchange wall-clock time), so nothing here depends on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_symbol(c) -> Column:
    """Ticker as a clean key: surrounding spaces removed, upper case."""
    return F.upper(F.trim(_col(c)))


def week_start_date(c) -> Column:
    """Monday of the week containing a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "week")


def week_start(c) -> Column:
    """Monday 00:00 of the week containing ``c``, as ``timestamp_ntz``."""
    return week_start_date(c).cast("timestamp_ntz")


def quarter_hour_start(c) -> Column:
    """Start of the 15-minute clock interval (:00, :15, :30, :45) containing ``c``."""
    return F.window(_col(c), "15 minutes").start


def safe_div(num, den, zero: float = 0.0) -> Column:
    """``num / den``, or ``zero`` when the denominator is 0 (NULL stays NULL)."""
    num, den = _col(num), _col(den)
    return F.when(den == 0, F.lit(zero)).otherwise(F.try_divide(num, den))
