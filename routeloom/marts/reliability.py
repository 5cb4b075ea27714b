"""Punctuality and headway regularity metrics per route and hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.basics import first_match, or_else, percent
from routeloom.functions.clock import HOUR, MINUTE
from routeloom.functions.keys import surrogate_key
from routeloom.functions.service import MAJOR_DELAY
from routeloom.marts.grain import (
    ROUTE_HOUR_KEY,
    name_and_last_update_aggs,
    with_route_hour,
)
from routeloom.operators.sequences import compute_positive_gaps

# Shorter gaps are repeated predictions for the same vehicle; longer ones are breaks in service.
MIN_HEADWAY = MINUTE
MAX_HEADWAY = 2 * HOUR

MIN_SCORED_DEPARTURES = 3
# Regularity points, keyed by the exclusive upper bound on the headway coefficient of variation.
REGULARITY_POINTS = {0.3: 20, 0.5: 15, 0.7: 10}
IRREGULAR_POINTS = 5
UNKNOWN_REGULARITY_POINTS = 10


def compute_headways(departures: DataFrame) -> DataFrame:
    """Compute the time between consecutive departures of the same route at the same stop."""
    time_cols = ["scheduled_departure_time", "actual_departure_time"]
    valid_departures = departures.select(
        "id", "stop_id", "route_id", *time_cols
    ).dropna(subset=time_cols)
    gaps = compute_positive_gaps(
        valid_departures,
        ["stop_id", "route_id"],
        "actual_departure_time",
        "id",
        MAX_HEADWAY,
        "headway_seconds",
    )
    return with_route_hour(gaps.filter(F.col("headway_seconds") >= MIN_HEADWAY))


def reliability_mart(
    departures: DataFrame, with_predecessors: DataFrame | None = None
) -> DataFrame:
    """Compute delay counts and statistics, headway regularity and a reliability score per route and hour.

    If `departures` covers only some days, also pass `with_predecessors`: the same departures plus
    those that precede them, which are needed to compute headways.

    The medians are exact. Spark counts each distinct value on the map side, and the values are whole
    seconds, so even the busiest hour reduces to a few thousand counters.
    """
    is_valid = "route_id IS NOT NULL AND scheduled_departure_time IS NOT NULL"
    headways = compute_headways(
        (departures if with_predecessors is None else with_predecessors).filter(
            is_valid
        )
    )
    hourly_metrics = _aggregate_punctuality(
        with_route_hour(departures.filter(is_valid))
    ).join(_aggregate_regularity(headways), list(ROUTE_HOUR_KEY), "left")
    return hourly_metrics.withColumn(
        "on_time_pct", percent("on_time_departures", "total_departures")
    ).select(
        surrogate_key(*ROUTE_HOUR_KEY).alias("id"),
        "route_global_id",
        "route_short_name",
        "departure_date",
        "departure_hour",
        "total_departures",
        "on_time_departures",
        # Early departures count as on time in this mart.
        F.lit(0).cast("long").alias("early_departures"),
        "late_departures",
        "very_late_departures",
        "on_time_pct",
        "avg_delay_seconds",
        "median_delay_seconds",
        "stddev_delay_seconds",
        or_else("headway_count", 0).alias("headway_count"),
        "avg_headway_minutes",
        "median_headway_minutes",
        "headway_cv",
        reliability_score().alias("reliability_score"),
        "last_update",
    )


def reliability_score() -> Column:
    """Sum up to 50 points for punctuality, 30 minus 3 per minute of mean delay, and up to 20 for regularity.

    A negative mean delay can push the score above 100.
    """
    headway_cv = F.col("headway_cv")
    regularity_score = first_match(
        [
            (headway_cv.isNull(), UNKNOWN_REGULARITY_POINTS),
            *(
                (headway_cv < bound, points)
                for bound, points in REGULARITY_POINTS.items()
            ),
        ],
        IRREGULAR_POINTS,
    )
    delay_score = F.greatest(
        F.lit(0.0), 30 - 3 * (or_else("avg_delay_seconds", 0.0) / MINUTE)
    )
    score = F.col("on_time_pct") / 2 + delay_score + regularity_score
    return F.when(F.col("total_departures") >= MIN_SCORED_DEPARTURES, score)


def _aggregate_punctuality(departures: DataFrame) -> DataFrame:
    delay = F.col("delay_seconds")
    return departures.groupBy(*ROUTE_HOUR_KEY).agg(
        *name_and_last_update_aggs(),
        F.count("*").alias("total_departures"),
        F.count_if(delay <= 0).alias("on_time_departures"),
        F.count_if(delay.between(1, MAJOR_DELAY)).alias("late_departures"),
        F.count_if(delay > MAJOR_DELAY).alias("very_late_departures"),
        F.avg(delay).alias("avg_delay_seconds"),
        F.median(delay).alias("median_delay_seconds"),
        F.stddev_samp(delay).alias("stddev_delay_seconds"),
    )


def _aggregate_regularity(headways: DataFrame) -> DataFrame:
    # Compute the variance from exact integer sums. A running standard deviation has rounding error that
    # depends on row order, which could push headways like 10, 20 and 30 minutes across a score threshold.
    headway = F.col("headway_seconds")
    count, total, sum_sq = (
        agg.cast("double")
        for agg in (F.count("*"), F.sum(headway), F.sum(headway * headway))
    )
    variance = F.try_divide(
        F.greatest(count * sum_sq - total * total, F.lit(0.0)), count * (count - 1)
    )
    return headways.groupBy(*ROUTE_HOUR_KEY).agg(
        F.count("*").alias("headway_count"),
        (total / count / MINUTE).alias("avg_headway_minutes"),
        (F.median(headway) / MINUTE).alias("median_headway_minutes"),
        (F.sqrt(variance) / (total / count)).alias("headway_cv"),
    )
