"""Helpers for timezone-naive hourly timestamps, independent of the session time zone."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, timestamp_add, try_make_timestamp_ntz, when

from gustline.errors import require
from gustline.names import TIME


def parse_hour(code: Column) -> Column:
    """Parse a yyyyMMddHH integer into a timestamp. Invalid values return null instead of rolling over."""
    year, month, day = (
        (code / divisor).cast("int") for divisor in (1_000_000, 10_000, 100)
    )
    zero = lit(0)
    parsed = try_make_timestamp_ntz(
        year, month % 100, day % 100, (code % 100).cast("int"), zero, zero
    )
    return when(code.between(1_000_000_000, 9_999_999_999), parsed)


def is_valid_hour_code(code: Column) -> Column:
    """Check whether a yyyyMMddHH integer is a valid hour. Only days after the 28th need a calendar check."""
    in_range = code.between(1_000_000_000, 9_999_999_999) & (code % 1_000_000).between(
        1_01_00, 12_31_23
    )
    valid_in_every_month = (code % 10_000).between(1_00, 28_23) & (code % 100 < 24)
    return in_range & (valid_in_every_month | parse_hour(code).isNotNull())


def to_hour_code(dt: datetime) -> int:
    """Convert a datetime to a yyyyMMddHH integer."""
    return int(dt.strftime("%Y%m%d%H"))


def add_hours(ts: Column, hours: Column) -> Column:
    """Add a number of hours to a timestamp."""
    return timestamp_add("HOUR", hours, ts)


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole hours from `start` to `end`."""
    return (end - start).cast("interval hour").cast("bigint")


def timestamp(dt: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class Period:
    """A time range with inclusive bounds."""

    first: datetime
    last: datetime

    def __post_init__(self) -> None:
        require(
            self.first.tzinfo is None and self.last.tzinfo is None,
            "a period has no time zone",
        )
        require(
            self.first <= self.last,
            f"the period from {self.first} to {self.last} ends before it starts",
        )

    @property
    def hours(self) -> int:
        """The maximum number of hourly timestamps in the period."""
        return (self.last - self.first) // timedelta(hours=1) + 1

    def contains(self, column: str = TIME) -> Column:
        """Check whether a timestamp column falls within the period."""
        return col(column).between(timestamp(self.first), timestamp(self.last))


# From the first hour with all four forecasts available to the end of the historical data.
MODELLED_PERIOD = Period(datetime(2009, 7, 2, 13), datetime(2012, 6, 25))

# The range in which power measurements are held out for 48 of every 84 hours.
BLIND_PERIOD = Period(datetime(2011, 1, 1, 1), datetime(2012, 6, 25))
