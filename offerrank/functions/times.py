"""Arithmetic on local timestamps, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    pmod,
    substring_index,
    unix_date,
)

# Durations in microseconds, the unit of `epoch_micros`.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Sentinel for open-ended intervals: the last microsecond that a nanosecond timestamp can represent.
OPEN_END_TIMESTAMP = datetime(2262, 4, 11, 23, 47, 16, 854775)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, treating a date as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp_col: str) -> Column:
    """Return microseconds since 1970-01-01, without time zone conversion."""
    seconds = f"CAST({timestamp_col} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(18, 6))"
    return expr(f"CAST({seconds} * {SECOND} AS BIGINT)")


def datetime_to_micros(value: datetime) -> int:
    """Convert a naive Python datetime to epoch microseconds, matching `epoch_micros`."""
    return (value - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def floor_div(value: Column, divisor: int) -> Column:
    """Apply exact integer floor division, so time buckets before 1970 have the same width as later ones."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def elapsed_units(start_col: str, end_col: str, unit: int) -> Column:
    """Return whole units from `start_col` to `end_col`, truncated toward zero (36 hours is one `DAY`)."""
    return call_function(
        "div", epoch_micros(end_col) - epoch_micros(start_col), lit(unit)
    )


def epoch_days(timestamp_col: str) -> Column:
    """Return calendar days since 1970-01-01."""
    return unix_date(col(timestamp_col).cast("date"))


def month_label(timestamp_col: str) -> Column:
    """Format the month as yyyy-MM."""
    return substring_index(col(timestamp_col).cast("date").cast("string"), "-", 2)
