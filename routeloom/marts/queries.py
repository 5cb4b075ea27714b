"""Named jobs that maintain the marts, and named reports that combine them."""

from pyspark.sql import DataFrame, SparkSession

from routeloom import tables
from routeloom.marts import performance, refresh
from routeloom.marts.building import update_marts
from routeloom.marts.recommendations import (
    sort_by_priority,
    with_recommendations,
    build_recommendation_mart,
)
from routeloom.marts.reliability import compute_headways
from routeloom.marts.summary import (
    LiveMarts,
    summarize_weighted_by_activity,
    summarize_weighted_by_day,
)
from routeloom.raw.current import Timetable
from routeloom.storage.warehouse import Warehouse
from routeloom.timetable.facts import departures_by_trip
from routeloom.views import open_tables


def headway_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between consecutive departures of a route at a stop.

    Gaps under a minute (repeated predictions) and gaps over two hours (breaks in service) are
    excluded.
    """
    headways = compute_headways(
        open_tables(spark, data_dir).read(tables.RAW_DEPARTURES)
    )
    return headways.select(
        "id",
        "stop_id",
        "route_id",
        "departure_date",
        "departure_hour",
        "headway_seconds",
    )


def reliability_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the reliability mart: punctuality, delay statistics, headway regularity and a score per route and hour.

    Any positive delay counts as late. An hour needs at least three departures to be scored.
    """
    return _update_and_read_mart(refresh.RELIABILITY, spark, data_dir, warehouse_dir)


def demand_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the demand mart: daily departures per stop and route, by time of day, with an intensity score.

    Stop and route attributes are joined from the current timetable where the IDs match.
    """
    return _update_and_read_mart(refresh.DEMAND, spark, data_dir, warehouse_dir).drop(
        "id"
    )


def crowding_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the crowding mart: estimated occupancy, capacity utilization and real-time coverage per route and hour.

    Feeds contain no passenger counts, so occupancy is inferred from peak hours and long delays.
    """
    return _update_and_read_mart(refresh.CROWDING, spark, data_dir, warehouse_dir).drop(
        "id"
    )


def revenue_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the revenue mart: estimated revenue, delay losses and potential on-time gains per route and day.

    Depends on the reliability mart, which is updated first when the warehouse is persistent.
    """
    return _update_and_read_mart(refresh.REVENUE, spark, data_dir, warehouse_dir).drop(
        "id"
    )


def route_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the performance mart: real-time punctuality per route, with agency-level scheduled totals.

    The totals match `route_departures`. A departure up to five minutes early or late counts as on time.
    """
    source = open_tables(spark, data_dir)
    service = performance.service_by_agency(Timetable(source))
    mart = performance.build_performance_mart(
        service, source.read(tables.RAW_DEPARTURES)
    )
    return Warehouse.at(spark, warehouse_dir).rebuild(tables.ROUTE_PERFORMANCE, mart)


def route_performance_by_trip(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the by-trip performance mart: real-time punctuality per route, with route-level scheduled totals."""
    source = open_tables(spark, data_dir)
    timetable = Timetable(source)
    service = performance.service_by_trip(
        timetable.routes, departures_by_trip(timetable)
    )
    mart = performance.build_performance_mart(
        service, source.read(tables.RAW_DEPARTURES)
    )
    return Warehouse.at(spark, warehouse_dir).rebuild(
        tables.ROUTE_PERFORMANCE_BY_TRIP, mart
    )


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the four live marts into the per-route metrics used by `decision_support`.

    Each day is weighted by its number of hour and stop combinations, and its revenue is counted once per combination.
    """
    return summarize_weighted_by_activity(_load_live_marts(spark, data_dir))


def decision_support(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the recommendation mart, with one action per route, and return it in descending priority order.

    Actions range from adding buses to monitoring only. See `marts.recommendations` for the rules.
    """
    recommendations = build_recommendation_mart(_load_live_marts(spark, data_dir))
    return sort_by_priority(
        Warehouse.at(spark, warehouse_dir).rebuild(
            tables.DECISION_SUPPORT, recommendations
        )
    )


def decision_support_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an action per route, weighting days equally and counting each day's revenue once.

    Unlike in `decision_support`, the revenue totals are unweighted sums.
    """
    return with_recommendations(
        summarize_weighted_by_day(_load_live_marts(spark, data_dir))
    )


def recommendation_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operator-facing description of each route's recommendation, in descending priority order."""
    recommendations = open_tables(spark, data_dir).read(tables.DECISION_SUPPORT)
    return sort_by_priority(recommendations).select(
        "route_global_id",
        "route_short_name",
        "recommendation_type",
        "priority_score",
        "recommendation_description",
    )


def _update_and_read_mart(
    mart: refresh.Mart, spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    """Update and return a mart. Its inputs are stored only for later runs, so a temporary warehouse omits them."""
    source = open_tables(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    if warehouse_dir is None:
        refresh.refresh_marts(warehouse, [mart], source)
    else:
        update_marts(warehouse, source, [mart])
    return warehouse.read(mart.table)


def _load_live_marts(spark: SparkSession, data_dir: str) -> LiveMarts:
    return LiveMarts.of(open_tables(spark, data_dir))
