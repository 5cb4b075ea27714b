"""Route health metrics based on scheduled service volume and live delays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.basics import first_match, first_non_empty, or_else, percent
from routeloom.functions.service import is_late
from routeloom.operators.joins import lookup_join
from routeloom.operators.ranking import scalar_aggregate
from routeloom.reports.network import ROUTE_NAME_COLUMNS, Network
from routeloom.reports.routes import display_name, stop_coverage
from routeloom.storage.scratch import materialize

# Default when no delay measurements are available.
ASSUMED_ON_TIME_PCT = 95.0
STATUSES = ("healthy", "warning", "critical")


def rate_routes(network: Network, reports: DataFrame) -> DataFrame:
    """Score every served route, joining landed `reports` on short name with a fallback to long name."""
    served_routes = materialize(
        network.route_service().select(
            "route_id", *ROUTE_NAME_COLUMNS, "departures", "stops", "trips"
        )
    )
    route_name = F.coalesce(first_non_empty("route_short_name"), "route_long_name")
    on_time_rates = (
        reports.filter("delay_seconds IS NOT NULL")
        .groupBy("agency", route_name)
        .agg(percent(F.count_if(~is_late()), F.count("*")))
    )
    joined = served_routes
    for name_col in ("route_short_name", "route_long_name"):
        joined = lookup_join(
            joined,
            on_time_rates.toDF("agency", name_col, f"by_{name_col}"),
            ["agency", name_col],
        )

    def score_size(metric: str) -> Column:
        """Score an average-sized route as 50, scaling linearly to a cap of 100 at twice the average."""
        return F.least(
            F.lit(100.0),
            or_else(
                F.try_divide(
                    50 * F.col(metric), scalar_aggregate(served_routes, F.avg(metric))
                ),
                50.0,
            ),
        )

    scored_routes = joined.select(
        "route_id",
        "agency",
        display_name(F.col("route_id")),
        "departures",
        "stops",
        "trips",
        stop_coverage(served_routes),
        ((score_size("departures") + score_size("stops")) / 2).alias("reliability"),
        F.coalesce(
            "by_route_short_name", "by_route_long_name", F.lit(ASSUMED_ON_TIME_PCT)
        ).alias("on_time"),
    )
    return scored_routes.withColumn(
        "status", health_status(F.col("on_time"), F.col("reliability"))
    )


def health_status(on_time: Column, reliability: Column) -> Column:
    healthy, warning, critical = STATUSES
    return first_match(
        [((on_time >= 90) & (reliability >= 80), healthy), (on_time >= 75, warning)],
        critical,
    )


def sort_by_punctuality(route_health: DataFrame) -> DataFrame:
    return route_health.orderBy("on_time", "agency", "route_id")


def export_report(route_health: DataFrame, output_dir: str) -> None:
    """Write route health as CSV with a header, lowest on-time percentage first. `output_dir` must not exist."""
    report = sort_by_punctuality(route_health).select(
        "agency", "route_name", "on_time", "reliability", "utilization"
    )
    report.toDF("agency", "route", "on-time", "reliability", "utilization").write.csv(
        output_dir,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def compare_agencies(route_health: DataFrame) -> DataFrame:
    """Return route status counts and unweighted means per agency, plus the network's mean on-time percentage."""
    agency_stats = route_health.groupBy("agency").agg(
        F.count("*").alias("route_count"),
        *(
            F.count_if(F.col("status") == status).alias(f"{status}_routes")
            for status in STATUSES
        ),
        *(
            F.avg(metric).alias(f"avg_{metric}")
            for metric in ("utilization", "reliability", "on_time")
        ),
        F.sum("departures").alias("total_departures"),
    )
    return agency_stats.withColumn(
        "network_on_time", scalar_aggregate(route_health, F.avg("on_time"))
    )
