"""Arithmetic on UTC timestamps stored as timestamp_ntz, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
# Day partitions wrap around at this count, so outlier timestamps cannot create unbounded partitions.
NUM_DAY_PARTITIONS = 1024

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def midnight_ms(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def epoch_us(time: Column) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return F.call_function("div", time - F.expr(_EPOCH), F.expr(_MICROSECOND))


def period_number(time: Column, period_length: int) -> Column:
    """Floor-divide an integer epoch time by `period_length`. Exact for any bigint."""
    return F.call_function("div", time, F.lit(period_length)) - (
        time % period_length < 0
    ).cast("bigint")


def day_partition(time_ms: Column) -> Column:
    """Return the state partition for an epoch-ms time: day mod `NUM_DAY_PARTITIONS`, -1 if null."""
    return F.coalesce(
        F.pmod(period_number(time_ms, DAY_MS), F.lit(NUM_DAY_PARTITIONS)), F.lit(-1)
    )


def epoch_ms(time: Column) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return period_number(epoch_us(time), 1000)


def utc_time(instant: Column) -> Column:
    """Convert a time-zone-aware timestamp to a timestamp_ntz in UTC."""
    return F.expr(_EPOCH) + F.unix_micros(instant) * F.expr(_MICROSECOND)


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(time)
    )


def period_start_ms(time_ms: Column, period_ms: int) -> Column:
    """Round an epoch-ms time down to the start of its epoch-aligned period."""
    return F.try_subtract(time_ms, F.pmod(time_ms, F.lit(period_ms)))


def lag_ms(arrival_time: Column, source_ms: Column) -> Column:
    """Return the latency from source commit to broker arrival. Clock skew can make it negative."""
    return F.try_subtract(epoch_ms(arrival_time), source_ms)
