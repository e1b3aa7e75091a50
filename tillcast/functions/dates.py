"""Date arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    date_add,
    date_sub,
    expr,
    lit,
    pmod,
    trunc,
    when,
)

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal. A date maps to the start of that day."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def is_midnight(ts: Column) -> Column:
    return ts == ts.cast("date").cast("timestamp_ntz")


def ceil_to_date(ts: Column) -> Column:
    """Return the first date that starts at or after the timestamp."""
    return date_add(ts.cast("date"), (~is_midnight(ts)).cast("int"))


def within_days(ts: Column, first: date, last: date, closed: bool = False) -> Column:
    """Check whether `ts` falls on `first` through `last`. `closed` also includes the next midnight."""
    end = date_add(lit(last), 1).cast("timestamp_ntz")
    return (ts >= timestamp_literal(first)) & ((ts <= end) if closed else (ts < end))


def closed_window_dates(ts: Column) -> Column:
    """Return the one or two dates whose window, including both midnights, contains the timestamp."""
    day = ts.cast("date")
    return when(is_midnight(ts), array(date_sub(day, 1), day)).when(
        ts.isNotNull(), array(day)
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before the date."""
    return trunc(day, "week")


def epoch_micros(ts: Column) -> Column:
    """Return microseconds since 1970-01-01, without time zone conversion."""
    elapsed = ts - timestamp_literal(_EPOCH)
    return call_function("div", elapsed, expr("INTERVAL '0.000001' SECOND"))


def floor_to(micros: Column, bucket_micros: int) -> Column:
    """Round `micros` down to the start of its time bucket."""
    return micros - pmod(micros, lit(bucket_micros))
