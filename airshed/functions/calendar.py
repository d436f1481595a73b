"""Calendar parts and time conversions for naive (wall-clock) timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a naive timestamp, independent of the session zone."""
    return F.timestamp_diff("SECOND", _epoch(), ts)


def epoch_microseconds(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a naive timestamp, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ts)


def from_epoch_seconds(seconds: Column) -> Column:
    """Epoch seconds (integral or fractional) as UTC wall-clock ``timestamp_ntz``."""
    micros = F.round(seconds.cast("decimal(30,6)") * F.lit(1_000_000)).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def hour_start(ts: Column) -> Column:
    """The start of a naive timestamp's clock hour, independent of the session zone."""
    into = F.pmod(epoch_microseconds(ts), F.lit(3_600_000_000))
    return F.timestamp_add("MICROSECOND", -into, ts)


def day_of_week(ts: Column) -> Column:
    """Monday 0 through Sunday 6."""
    return F.weekday(ts)


def is_weekend(dow: Column) -> Column:
    return dow.isin(5, 6).cast("int")


def calendar_columns(ts: Column) -> dict[str, Column]:
    """hour, day, month, day_of_week (Monday 0) and is_weekend of a timestamp."""
    dow = day_of_week(ts)
    return {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "month": F.month(ts),
        "day_of_week": dow,
        "is_weekend": is_weekend(dow),
    }


def utc_to_local(ts: Column, zone: Column) -> Column:
    """UTC wall-clock time to the wall-clock time of an IANA zone (DST included)."""
    return F.when(zone.isNotNull(), F.convert_timezone(F.lit("UTC"), zone, ts))


def parse_minute_time(text: Column) -> Column:
    """Text of the form YYYY-MM-DDTHH:MM as naive time; anything else gives NULL."""
    pattern = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})$"

    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i).cast("int")

    return F.when(
        text.rlike(pattern),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), F.lit(0)),
    )
