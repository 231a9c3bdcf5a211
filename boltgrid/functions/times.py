"""Date part and time range helpers, all independent of the session time zone."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta, tzinfo
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from boltgrid.functions.numbers import floor_div

# Durations in microseconds, the unit of Spark timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal for a timezone-aware datetime."""
    return F.timestamp_micros(F.lit(to_micros(dt - _EPOCH)))


def time_slot(ts: Column | str, slot_micros: int) -> Column:
    """Bucket a timestamp into slots of ``slot_micros`` microseconds and return its slot index since the Unix epoch."""
    return floor_div(F.unix_micros(ts), slot_micros)


def slot_start(slot: Column, slot_micros: int) -> Column:
    """Return the start timestamp for a slot index from :func:`time_slot`."""
    return F.timestamp_micros(slot * slot_micros)


def local_date(ts: Column | str, tz: str = "UTC") -> Column:
    """Return the date of a timestamp in a time zone, given as a name or an offset such as ``+05:30``."""
    return F.date_from_unix_date(time_slot(_to_local_time(ts, tz), DAY).cast("int"))


def hour_in(ts: Column | str, tz: str = "UTC") -> Column:
    """Return the hour of day (0 to 23) of a timestamp in a time zone."""
    return F.pmod(time_slot(_to_local_time(ts, tz), HOUR), F.lit(24)).cast("int")


def utc_year(ts: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(local_date(ts))


def month_key(date: Column | str) -> Column:
    """Return a date's year and month as a YYYYMM integer, such as 202307."""
    return F.year(date) * 100 + F.month(date)


def months_of(years: Iterable[int]) -> list[int]:
    """Return the :func:`month_key` of every month in the given years."""
    return [year * 100 + month for year in years for month in range(1, 13)]


def _to_local_time(ts: Column | str, tz: str) -> Column | str:
    return ts if tz == "UTC" else F.from_utc_timestamp(ts, tz)


def _zone_info(tz: str) -> tzinfo:
    return datetime.strptime(tz, "%z").tzinfo if tz[0] in "+-" else ZoneInfo(tz)


@dataclass(frozen=True)
class TimeRange:
    """A UTC time range with inclusive start and end."""

    start: datetime
    end: datetime

    @classmethod
    def of(cls, start: str, end: str, tz: str = "UTC") -> "TimeRange":
        """Parse ISO bounds, interpreting them in ``tz`` unless they include an offset.

        A date-only bound means midnight at the start of that day, so a date-only ``end`` excludes the rest of the day.
        """
        bounds = (datetime.fromisoformat(text) for text in (start, end))
        return cls(
            *(
                bound.replace(tzinfo=bound.tzinfo or _zone_info(tz)).astimezone(UTC)
                for bound in bounds
            )
        )

    def holds(self, col_name: str) -> Column:
        """Return a predicate that checks whether the timestamp column is within the range."""
        start, end = (
            f"timestamp_micros({to_micros(bound - _EPOCH)})"
            for bound in (self.start, self.end)
        )
        return F.expr(f"{col_name} >= {start} AND {col_name} <= {end}")
