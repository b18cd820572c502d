"""UTC buckets computed from the instant itself, so results do not depend on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_bucket(ts: Column, bucket_micros: int) -> Column:
    """Start of the half-open bucket of `bucket_micros` that holds `ts`, aligned to the epoch."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(bucket_micros)))


def utc_hour(ts: Column) -> Column:
    """`ts` truncated to its UTC hour."""
    return utc_bucket(ts, MICROS_PER_HOUR)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of `ts`."""
    micros = F.unix_micros(ts)
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def seconds_between(later: Column, earlier: Column) -> Column:
    """`later - earlier` in seconds, microseconds kept, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
