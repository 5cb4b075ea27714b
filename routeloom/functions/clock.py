"""Date and time helpers for epoch seconds, ISO strings, compact dates and timetable clock times."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeloom.functions.basics import ColumnOrName, column, first_match, or_else

MINUTE = 60
HOUR = 3_600
DAY = 86_400

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?\z"
)
_CLOCK_TIME_PATTERN = r"\A\d\d?:[0-5]?\d(:[0-5]?\d)?\z"
_COMPACT_DATE_PATTERN = r"\A(?!0000)\d{8}\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_HOUR_PARTITION_PATTERN = (
    r"(?:\A|/)year=(\d{4})/month=(\d\d?)/day=(\d\d?)/hour=(\d\d?)/"
)
# Largest absolute epoch value, in seconds, that fits a Spark timestamp when converted to microseconds.
_MAX_EPOCH = (2**63 - 1) // 1_000_000


def utc_date(timestamp: datetime) -> date:
    return timestamp.astimezone(UTC).date()


def midnight_before(today: date, days: int) -> datetime:
    """Return UTC midnight at the start of the date `days` before `today`."""
    return datetime.combine(today - timedelta(days), time(), UTC)


def epoch_timestamp(epoch: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    return F.timestamp_seconds(
        F.when(column(epoch).between(-_MAX_EPOCH, _MAX_EPOCH), column(epoch))
    )


def epoch_date(epoch: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date using only arithmetic."""
    return F.date_from_unix_date(F.floor(column(epoch) / DAY).try_cast("int"))


def epoch_hour(epoch: ColumnOrName) -> Column:
    """Extract the UTC hour of day from epoch seconds."""
    return (F.pmod(epoch, F.lit(DAY)) / HOUR).cast("int")


def day_of_week(day: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def iso_timestamp(text: ColumnOrName) -> Column:
    """Parse a full ISO timestamp, or return null if invalid. A plain cast would also accept 'now' or '2025'."""
    return F.when(
        column(text).rlike(_ISO_TIMESTAMP_PATTERN), column(text).try_cast("timestamp")
    )


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    return F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def format_timestamp_millis(timestamp: ColumnOrName) -> Column:
    """Format a timestamp with millisecond precision for use in hashed keys."""
    return F.date_format(timestamp, "yyyy-MM-dd HH:mm:ss.SSS")


def compact_date(text: ColumnOrName) -> Column:
    """Parse a yyyyMMdd date, or return null if invalid."""
    iso_text = F.regexp_replace(text, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3")
    return F.when(column(text).rlike(_COMPACT_DATE_PATTERN), iso_text.try_cast("date"))


def dashed_date(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd date, or return null if invalid."""
    return F.when(column(text).rlike(_ISO_DATE_PATTERN), column(text).try_cast("date"))


def clock_seconds(text: ColumnOrName, below_hours: int = 48) -> Column:
    """Parse H:M or H:M:S as seconds since service-day midnight; null if invalid or the hour is >= `below_hours`.

    Timetables represent times after the following midnight as 24:10, 25:10 and so on.
    """
    trimmed = F.trim(text)
    hours, minutes, seconds = (
        F.split_part(trimmed, F.lit(":"), F.lit(position)).try_cast("int")
        for position in (1, 2, 3)
    )
    is_valid = trimmed.rlike(_CLOCK_TIME_PATTERN) & (hours < below_hours)
    return F.when(is_valid, hours * HOUR + minutes * MINUTE + or_else(seconds, 0))


def folder_hour(path: ColumnOrName) -> Column:
    """Parse a path's year=/month=/day=/hour= partitions as a timestamp, or return null if missing or invalid."""
    parts = [
        F.regexp_extract(path, _HOUR_PARTITION_PATTERN, group).try_cast("int")
        for group in (1, 2, 3, 4)
    ]
    return F.try_make_timestamp(*parts, F.lit(0), F.lit(0))


def age_seconds(timestamp: ColumnOrName, now: datetime) -> Column:
    """Return the fractional seconds elapsed from `timestamp` to `now`, or 0 for future and null timestamps."""
    return F.greatest(
        (F.unix_micros(F.lit(now)) - F.unix_micros(timestamp)) / 1e6, F.lit(0.0)
    )


def age_text(whole_seconds: ColumnOrName) -> Column:
    """Format an age as a human-readable string: '42s ago', '5m 0s ago', '3h 20m ago', '2d ago'."""
    age = column(whole_seconds)
    return first_match(
        [
            (age < MINUTE, F.format_string("%ds ago", age)),
            (
                age < HOUR,
                F.format_string("%dm %ds ago", F.floor(age / MINUTE), age % MINUTE),
            ),
            (
                age <= DAY,
                F.format_string(
                    "%dh %dm ago", F.floor(age / HOUR), F.floor(age % HOUR / MINUTE)
                ),
            ),
        ],
        otherwise=F.format_string("%dd ago", F.floor(age / DAY)),
    )


def hour_sequence(start: datetime, count: int) -> Column:
    """Return an array of `count` timestamps at hourly intervals."""
    end = start + timedelta(hours=count - 1)
    return F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 HOUR"))


def date_sequence(start: Column | date, count: int) -> Column:
    """Return an array of `count` consecutive dates."""
    return F.sequence(
        F.lit(start), F.date_add(F.lit(start), count - 1), F.expr("INTERVAL 1 DAY")
    )
