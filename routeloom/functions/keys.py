"""Row keys built by concatenating or hashing columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeloom.functions.basics import ColumnOrName, column, or_else

# Null placeholders used in keys. Stored ids depend on these strings, so they must not change.
NULL_IN_EVENT_KEY = "None"
NULL_IN_SURROGATE_KEY = "_dbt_utils_surrogate_key_null_"


def concat_null_safe(separator: str, *cols: ColumnOrName, null_as: str = "") -> Column:
    """Concatenate values as strings, replacing nulls with `null_as` instead of skipping them like `concat_ws`."""
    return F.concat_ws(
        separator, *(or_else(column(col).cast("string"), null_as) for col in cols)
    )


def event_key(*cols: ColumnOrName) -> Column:
    """Build the human-readable key for a departure or message."""
    return concat_null_safe("_", *cols, null_as=NULL_IN_EVENT_KEY)


def event_id(*cols: ColumnOrName) -> Column:
    """Build the hashed id for a report in the landing layer."""
    return F.md5(event_key(*cols))


def staging_key(*cols: ColumnOrName) -> Column:
    """Build the hashed key for a row flattened from a polled document."""
    return F.md5(concat_null_safe("|", *cols))


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Build the surrogate key for a mart row."""
    return F.md5(concat_null_safe("-", *cols, null_as=NULL_IN_SURROGATE_KEY))


def feed_id(agency: ColumnOrName, fetched_at: ColumnOrName) -> Column:
    """Build the id for a daily version of an agency's timetable."""
    return F.concat(agency, F.lit("_"), F.date_format(fetched_at, "yyyyMMdd"))
