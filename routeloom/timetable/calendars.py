"""Expand weekly service patterns and their exceptions into service dates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.functions.basics import or_else
from routeloom.functions.clock import compact_date
from routeloom.schemas import WEEKDAYS
from routeloom.session import get_shuffle_partitions

SERVICE_KEY = ("agency", "feed_id", "service_id")

# GTFS exception_type codes.
_ADDED, _REMOVED = "1", "2"


def expand_service_dates(
    calendar: DataFrame,
    exceptions: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Return one row per service and active `service_date`, optionally from `start_date` through `end_date`.

    Removal takes precedence when a date is both added and removed. Rows with unparseable dates are ignored.
    """
    lower_bound = F.lit(start_date).cast("date")
    upper_bound = F.lit(end_date).cast("date")
    patterns = (
        calendar.select(
            *SERVICE_KEY,
            compact_date("start_date").alias("start_date"),
            compact_date("end_date").alias("end_date"),
            F.array(*WEEKDAYS).alias("flags"),
        )
        .dropna()
        .withColumns(
            {
                "start_date": F.greatest("start_date", lower_bound),
                "end_date": F.least("end_date", upper_bound),
            }
        )
        .filter("start_date <= end_date")
    )
    # Each pattern explodes into hundreds of rows, so repartition first to parallelize even a single input file.
    regular_dates = (
        patterns.repartition(get_shuffle_partitions(calendar.sparkSession))
        .withColumn("service_date", F.explode(F.sequence("start_date", "end_date")))
        .filter("flags[weekday(service_date)] = '1'")
        .select(*SERVICE_KEY, "service_date", F.lit(True).alias("runs"))
    )
    exception_type = or_else("exception_type", _ADDED)
    exception_date = compact_date("exception_date")
    overrides = (
        exceptions.filter(exception_type.isin(_ADDED, _REMOVED))
        .filter(
            exception_date.between(
                F.coalesce(lower_bound, exception_date),
                F.coalesce(upper_bound, exception_date),
            )
        )
        .select(
            *SERVICE_KEY,
            exception_date.alias("service_date"),
            (exception_type == _ADDED).alias("runs"),
        )
        .dropna()
    )
    service_status = (
        regular_dates.union(overrides)
        .groupBy(*SERVICE_KEY, "service_date")
        .agg(F.bool_and("runs").alias("runs"))
    )
    return service_status.filter("runs").drop("runs")


def operating_days(service_dates: DataFrame) -> DataFrame:
    """Count active services per feed and date. Dates without service are omitted."""
    return service_dates.groupBy("agency", "feed_id", "service_date").agg(
        F.count("*").alias("services")
    )


def compute_service_date_ranges(service_dates: DataFrame) -> DataFrame:
    """Return each feed's first and last service date and its number of operating days."""
    days_by_feed = operating_days(service_dates).groupBy("agency", "feed_id")
    return days_by_feed.agg(
        F.min("service_date").alias("first_date"),
        F.max("service_date").alias("last_date"),
        F.count("*").alias("operating_days"),
    )
