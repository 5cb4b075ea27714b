"""Business rules for service metrics: delay thresholds, peak periods and vehicle occupancy.

Different consumers rely on three definitions of "on time": `is_late` (the marts
and delay reports count any positive delay), `is_punctual` (within five minutes of schedule) and
`delay_status` (from one minute early to five minutes late).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeloom.functions.basics import ColumnOrName, column, first_match

AVERAGE_FARE = 2.5

# Delay thresholds, in seconds.
EARLY_DELAY = -60
MAJOR_DELAY = 300
SEVERE_DELAY = 600
MAX_TYPICAL_DELAY = 1_800

# Inclusive hour range for each period of the service day. All other hours are overnight.
DAY_PERIODS = {
    "am_peak": (7, 9),
    "midday": (10, 15),
    "pm_peak": (16, 19),
    "evening": (20, 23),
}
# Inclusive rush-hour ranges. The evening rush starts one hour after the PM peak begins.
MORNING_RUSH = (7, 9)
EVENING_RUSH = (17, 19)


def compute_delay(actual: ColumnOrName, scheduled: ColumnOrName) -> Column:
    """Return actual minus scheduled epoch seconds, or null if either is null or 0 (feeds send 0 for "unknown")."""
    return F.try_subtract(F.nullifzero(actual), F.nullifzero(scheduled))


def is_late(delay: ColumnOrName = "delay_seconds") -> Column:
    return column(delay) > 0


def is_punctual(delay: ColumnOrName = "delay_seconds") -> Column:
    return column(delay).between(-MAJOR_DELAY, MAJOR_DELAY)


def mean_lateness(delay: ColumnOrName = "delay_seconds") -> Column:
    """Aggregate positive delays to their mean, or null if there are none."""
    return F.avg(F.when(is_late(delay), column(delay)))


def delay_status(delay: ColumnOrName) -> Column:
    delay_seconds = column(delay)
    return first_match(
        [
            (delay_seconds < EARLY_DELAY, "EARLY"),
            (delay_seconds <= MAJOR_DELAY, "ON_TIME"),
            (delay_seconds <= SEVERE_DELAY, "LATE"),
            (delay_seconds > SEVERE_DELAY, "VERY_LATE"),
        ],
        otherwise="UNKNOWN",
    )


def day_period(hour: ColumnOrName) -> Column:
    hour_col = column(hour)
    return first_match(
        ((hour_col.between(*bounds), name) for name, bounds in DAY_PERIODS.items()),
        "overnight",
    )


def is_rush_hour(hour: ColumnOrName) -> Column:
    return column(hour).between(*MORNING_RUSH) | column(hour).between(*EVENING_RUSH)


def estimated_occupancy(hour: ColumnOrName, delay: ColumnOrName) -> Column:
    """Estimate occupancy as a fraction of vehicle capacity. Feeds have no passenger counts, so this is a proxy."""
    return first_match(
        [
            (column(hour).between(*MORNING_RUSH), 0.75),
            (column(hour).between(*EVENING_RUSH), 0.80),
            (column(delay) > MAJOR_DELAY, 0.85),
        ],
        otherwise=0.50,
    )


def score_band(score: ColumnOrName, best: str = "good") -> Column:
    """Classify a percentage or score: `best` if at least 90, "warning" if at least 75, otherwise "critical"."""
    return first_match(
        [(column(score) >= 90, best), (column(score) >= 75, "warning")], "critical"
    )


def delay_band(delay: ColumnOrName) -> Column:
    delay_seconds = column(delay)
    return first_match(
        [
            (delay_seconds > SEVERE_DELAY, "critical"),
            (delay_seconds > MAJOR_DELAY, "warning"),
        ],
        "good",
    )
