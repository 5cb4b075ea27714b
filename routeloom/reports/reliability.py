"""Reports that read the reliability and revenue marts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom import tables
from routeloom.functions.agencies import is_all_agencies, matches_agency
from routeloom.functions.clock import MINUTE, utc_date
from routeloom.functions.service import score_band
from routeloom.operators.joins import lookup_join, semi_join
from routeloom.operators.ranking import scalar_aggregate
from routeloom.reports.live import LOOK_BACK
from routeloom.storage.scratch import materialize
from routeloom.storage.warehouse import TableSource


def filter_by_agency_routes(
    mart_df: DataFrame, source: TableSource, agency: str | None
) -> DataFrame:
    """Filter a mart by semi-joining to the agency's timetable routes, since the mart has no agency column."""
    if is_all_agencies(agency):
        return mart_df
    routes_df = source.read(tables.RAW_ROUTES).filter(matches_agency(agency))
    return semi_join(mart_df, routes_df.selectExpr("route_id AS route_global_id"))


def weekly_heatmap(reliability_df: DataFrame, now: datetime) -> DataFrame:
    """Average punctuality and delay by date and hour over the last week, weighting routes equally."""
    last_week_df = reliability_df.filter(
        F.col("departure_date") >= utc_date(now - LOOK_BACK)
    )
    return last_week_df.groupBy("departure_date", "departure_hour").agg(
        F.count("*").alias("route_count"),
        F.zeroifnull(F.avg("on_time_pct")).alias("avg_on_time_pct"),
        F.zeroifnull(F.avg("avg_delay_seconds")).alias("avg_delay_seconds"),
    )


def reliability_by_route(
    routes_df: DataFrame, reliability_df: DataFrame, bottom_n: int = 50
) -> DataFrame:
    """Return each route's mean reliability and severity, flagging the `bottom_n`. Unmeasured routes score 0."""
    averages_df = reliability_df.groupBy(
        F.col("route_global_id").alias("route_id")
    ).agg(
        F.avg("reliability_score").alias("reliability_score"),
        F.avg("on_time_pct").alias("on_time_pct"),
        (F.avg("avg_delay_seconds") / MINUTE).alias("avg_delay_minutes"),
    )
    route_names_df = routes_df.select(
        "route_id", "agency", "route_short_name", "route_long_name"
    )
    scored_df = materialize(
        lookup_join(route_names_df, averages_df, ["route_id"]).fillna(0.0)
    )
    score = F.round("reliability_score", 6)
    route_key = F.struct("route_id", "agency")
    bottom_df = scored_df.orderBy(
        score, *map(F.asc_nulls_last, ("route_short_name", "agency", "route_id"))
    ).limit(bottom_n)
    is_in_bottom_n = F.array_contains(
        scalar_aggregate(bottom_df, F.collect_list(route_key)), route_key
    )
    return scored_df.select(
        "*",
        score_band(score).alias("severity"),
        is_in_bottom_n.alias(f"in_lowest_{bottom_n}"),
    )


def with_measured_service(routes_df: DataFrame, reliability_df: DataFrame) -> DataFrame:
    """Add each route's measured departures, mean punctuality and mean reliability. Missing means default to 100."""
    metrics_df = reliability_df.groupBy(F.col("route_global_id").alias("route_id")).agg(
        F.sum("total_departures").alias("measured_departures"),
        F.avg("on_time_pct").alias("on_time_pct"),
        F.avg("reliability_score").alias("reliability_score"),
    )
    defaults = {
        "measured_departures": 0,
        "on_time_pct": 100.0,
        "reliability_score": 100.0,
    }
    return lookup_join(routes_df, metrics_df, ["route_id"]).fillna(defaults)


def mart_kpis(reliability_df: DataFrame, revenue_df: DataFrame) -> DataFrame:
    """Return a single row with mean hourly punctuality, total revenue and the number of measured routes."""
    metrics_df = reliability_df.agg(
        F.avg("on_time_pct").alias("on_time_pct"),
        F.count_distinct("route_global_id").alias("route_count"),
    )
    total_revenue = scalar_aggregate(revenue_df, F.sum("estimated_revenue")).alias(
        "total_revenue"
    )
    return metrics_df.select("on_time_pct", total_revenue, "route_count").fillna(0.0)
