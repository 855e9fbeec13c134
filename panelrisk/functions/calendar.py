"""Calendar arithmetic on timezone-naive timestamps. Weeks run Monday to Sunday.

No expression converts to a timezone-aware timestamp, so results are independent of the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25
EPOCH = date(1970, 1, 1)
WEEKDAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def timestamp_ntz_literal(value: date) -> Column:
    """A Python date or naive datetime as a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def day(time: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return F.to_date(time)


def week_start(time: Column | str) -> Column:
    """Truncate a timestamp or date to the Monday of its week."""
    return F.trunc(day(time), "week")


def week_end(monday: Column | str) -> Column:
    """Return the Sunday of the week that starts on ``monday``."""
    return F.date_add(monday, 6)


def next_week(monday: Column | str) -> Column:
    """Return the Monday after ``monday``."""
    return F.date_add(monday, 7)


def month_start(time: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(day(time), "month")


def weekday_name(weekday: Column) -> Column:
    """Return the English name of weekday 0 (Monday) to 6 (Sunday)."""
    return F.get(F.lit(WEEKDAY_NAMES), weekday)


def elapsed_days(start: Column, end: Column) -> Column:
    """Count 24-hour periods from ``start`` to ``end``, rounding down: a difference of -2 hours gives -1."""
    calendar_days = F.datediff(day(end), day(start))
    is_last_day_partial = start + F.make_dt_interval(calendar_days) > end
    return calendar_days.cast("bigint") - is_last_day_partial.cast("bigint")


def elapsed_years(start: Column, end: Column) -> Column:
    """Return the whole days from ``start`` to ``end`` as fractional years."""
    return elapsed_days(start, end) / DAYS_PER_YEAR


def epoch_micros(time: Column) -> Column:
    """Convert a naive timestamp to microseconds since the Unix epoch."""
    seconds = (time - timestamp_ntz_literal(EPOCH)).cast("decimal(19, 6)")
    return (seconds * 1_000_000).cast("bigint")


@dataclass(frozen=True)
class Period:
    """A range of weeks whose Mondays fall between ``start`` and ``end``, inclusive."""

    start: date
    end: date

    @classmethod
    def week_of(cls, any_day: date) -> Period:
        """Return the one-week period containing ``any_day``."""
        monday = any_day - timedelta(days=any_day.weekday())
        return cls(monday, monday)

    @property
    def first_monday(self) -> date:
        return self.start + timedelta(days=-self.start.weekday() % 7)

    @property
    def last_monday(self) -> date:
        return self.end - timedelta(days=self.end.weekday())

    def covers(self, time_column: str) -> Column:
        """Check whether a timestamp is in the period, using plain comparisons to allow predicate pushdown."""
        time = F.col(time_column)
        end_exclusive = self.last_monday + timedelta(days=7)
        return (time >= timestamp_ntz_literal(self.first_monday)) & (
            time < timestamp_ntz_literal(end_exclusive)
        )
