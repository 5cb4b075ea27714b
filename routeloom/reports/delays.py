"""Delay reports by route and agency."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.functions.basics import percent
from routeloom.functions.clock import MINUTE, epoch_hour
from routeloom.functions.service import delay_band, is_late, mean_lateness, score_band
from routeloom.operators.ranking import top
from routeloom.reports.live import LOOK_BACK
from routeloom.reports.network import ROUTE_NAME_KEY, ROUTE_NAME_COLUMNS
from routeloom.reports.routes import display_name


def most_delayed_routes(
    landed: DataFrame, limit: int = 15, min_reports: int = 6
) -> DataFrame:
    """Return the routes with the most delayed reports, grouped by route name and agency."""
    eligible_routes = _delay_stats_by_named_route(landed).filter(
        F.col("total_departures") >= min_reports
    )
    routes = eligible_routes.select(
        *ROUTE_NAME_COLUMNS,
        display_name(F.lit("Unknown")),
        "total_departures",
        "delayed_count",
        "on_time_count",
        percent("delayed_count", "total_departures").alias("delay_pct"),
        "on_time_pct",
        (F.zeroifnull("mean_lateness") / MINUTE).alias("avg_delay_minutes"),
        (F.col("max_delay") / MINUTE).alias("max_delay_minutes"),
    )
    return top(
        routes,
        [F.desc("delayed_count"), F.desc("avg_delay_minutes"), *ROUTE_NAME_KEY],
        limit,
        "report_rank",
    )


def longest_mean_delays(landed: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top named routes by mean delay, ranked separately over late reports and all reports."""
    route_stats = _delay_stats_by_named_route(landed)

    def rank_routes(report_name: str, count_col: str, mean_col: str) -> DataFrame:
        eligible_routes = route_stats.filter(F.col(count_col) > 0).selectExpr(
            *ROUTE_NAME_COLUMNS,
            f"{count_col} AS departures",
            f"{mean_col} AS avg_delay_seconds",
        )
        ranked = top(
            eligible_routes,
            [F.desc("avg_delay_seconds"), *ROUTE_NAME_KEY],
            limit,
            "report_rank",
        )
        return ranked.select(F.lit(report_name).alias("report"), "*")

    late_only = rank_routes("late_only", "delayed_count", "mean_lateness")
    return late_only.union(rank_routes("all_reports", "total_departures", "mean_delay"))


def on_time_by_route(landed: DataFrame) -> DataFrame:
    """Return on-time performance and severity bands per named route, lowest on-time percentage first."""
    routes = _delay_stats_by_named_route(landed).select(
        *ROUTE_NAME_COLUMNS,
        "total_departures",
        "on_time_count",
        "on_time_pct",
        F.col("mean_lateness").alias("avg_delay_seconds"),
        score_band("on_time_pct").alias("on_time_band"),
        delay_band("mean_lateness").alias("delay_band"),
    )
    return routes.orderBy("on_time_pct", *ROUTE_NAME_KEY)


def weekly_delays_by_agency(landed: DataFrame, now: datetime) -> DataFrame:
    """Aggregate delays by agency for reports landed in the last seven days."""
    return (
        landed.filter(F.col("consumed_at") >= now - LOOK_BACK)
        .groupBy("agency")
        .agg(
            F.count("*").alias("total_departures"),
            F.count_if(is_late()).alias("delayed_count"),
            percent(F.count_if(is_late()), F.count("*")).alias("delayed_pct"),
            (F.zeroifnull(mean_lateness()) / MINUTE).alias("avg_delay_minutes"),
        )
    )


def approx_median_delays(departures: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median delay per route and hour of day across all dates, using bounded-size sketches."""
    median = F.percentile_approx("delay_seconds", 0.5, round(1 / rank_error))
    return (
        departures.filter(
            "route_id IS NOT NULL AND scheduled_departure_time IS NOT NULL AND delay_seconds IS NOT NULL"
        )
        .groupBy(
            "route_id", epoch_hour("scheduled_departure_time").alias("hour_of_day")
        )
        .agg(
            F.count("*").alias("delay_count"),
            median.cast("double").alias("median_delay_seconds"),
        )
    )


def _delay_stats_by_named_route(landed: DataFrame) -> DataFrame:
    """Aggregate non-null delays by route name and agency, without deduplicating the landed reports."""
    route_stats = (
        landed.filter("delay_seconds IS NOT NULL")
        .groupBy(*ROUTE_NAME_COLUMNS)
        .agg(
            F.count("*").alias("total_departures"),
            F.count_if(is_late()).alias("delayed_count"),
            F.count_if(~is_late()).alias("on_time_count"),
            mean_lateness().alias("mean_lateness"),
            F.avg("delay_seconds").alias("mean_delay"),
            F.max("delay_seconds").alias("max_delay"),
        )
    )
    return route_stats.withColumn(
        "on_time_pct", percent("on_time_count", "total_departures")
    )
