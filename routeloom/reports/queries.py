"""Named reports for the dashboard. `data_dir` is a warehouse or an input directory."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom import tables
from routeloom.functions.agencies import ALL_AGENCIES, matches_agency
from routeloom.functions.clock import utc_date
from routeloom.raw.current import Timetable
from routeloom.reports import delays, health, overview, reliability, routes, stops
from routeloom.reports.network import Network
from routeloom.sources.inputs import DEFAULT_NOW
from routeloom.storage.scratch import Scratch, materialize
from routeloom.views import open_tables


def network_kpis(
    spark: SparkSession, data_dir: str, agency: str = ALL_AGENCIES
) -> DataFrame:
    """Return the timetable KPIs: served routes and scheduled departures."""
    return overview.headline_figures(_load_network(spark, data_dir, agency))


def network_status(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Summarize timetable data volume and live data freshness for the admin page."""
    return overview.data_status_summary(
        Timetable(open_tables(spark, data_dir)),
        _read_landed_departures(spark, data_dir),
        now,
    )


def routes_list(
    spark: SparkSession, data_dir: str, agency: str = ALL_AGENCIES
) -> DataFrame:
    """List every route with its display name, colour, stop utilization and estimated revenue."""
    return routes.route_listing(_load_network(spark, data_dir, agency)).drop(
        "route_short_name"
    )


def route_scorecard(
    spark: SparkSession, data_dir: str, agencies: Sequence[str] = (ALL_AGENCIES,)
) -> DataFrame:
    """Return the routes page's timetable, punctuality and reliability metrics for the given agencies."""
    source = open_tables(spark, data_dir)
    routes_df = routes.route_listing(Network(Timetable(source), agencies))
    scorecard_df = reliability.with_measured_service(
        routes_df, source.read(tables.RELIABILITY_METRICS)
    )
    return scorecard_df.orderBy(
        "agency", F.asc_nulls_last("route_short_name"), "route_id"
    )


def route_health(
    spark: SparkSession,
    data_dir: str,
    agency: str = ALL_AGENCIES,
    report_folder: str | None = None,
) -> DataFrame:
    """Rate every served route by scheduled service volume and live delays, least punctual first.

    The ratings are also exported as CSV to `report_folder`, which must not exist yet. It defaults to scratch space.
    """
    scratch = Scratch(spark)
    ratings_df = scratch.keep(
        health.rate_routes(
            _load_network(spark, data_dir, agency),
            _read_landed_departures(spark, data_dir, agency),
        )
    )
    health.export_report(
        ratings_df, report_folder or (scratch.location / "route_health").uri
    )
    return health.sort_by_punctuality(ratings_df)


def route_comparison(
    spark: SparkSession, data_dir: str, agency: str = ALL_AGENCIES
) -> DataFrame:
    """Return the top ten and bottom ten routes by scheduled departures."""
    return routes.busiest_and_quietest(_load_network(spark, data_dir, agency))


def utilization_distribution(
    spark: SparkSession, data_dir: str, agency: str = ALL_AGENCIES
) -> DataFrame:
    """Return each named route's stop coverage, relative to the route with the most stops."""
    return routes.coverage_by_name(_load_network(spark, data_dir, agency))


def route_service_rankings(
    spark: SparkSession, data_dir: str, agency: str = ALL_AGENCIES
) -> DataFrame:
    """Return the top routes by stop count, departures and estimated revenue."""
    return routes.service_rankings(_load_network(spark, data_dir, agency))


def scheduled_hourly_demand(
    spark: SparkSession, data_dir: str, agency: str = ALL_AGENCIES
) -> DataFrame:
    """Count scheduled departures and active routes by hour of day."""
    return overview.hourly_service(_load_network(spark, data_dir, agency))


def stop_map(
    spark: SparkSession, data_dir: str, agency: str = ALL_AGENCIES
) -> DataFrame:
    """List every served stop with its routes, departures and map marker."""
    return overview.stop_markers(_load_network(spark, data_dir, agency))


def stop_punctuality(
    spark: SparkSession, data_dir: str, agency: str = ALL_AGENCIES
) -> DataFrame:
    """Return punctuality, mean delay and the map's performance band for every stop with live departures."""
    source = open_tables(spark, data_dir)
    departures_df = source.read(tables.RAW_DEPARTURES).filter(matches_agency(agency))
    return stops.punctuality_by_stop(departures_df, source.read(tables.RAW_STOPS))


def agency_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each agency's routes, served stops, departures and map centre."""
    return overview.agency_totals(_load_network(spark, data_dir))


def agency_modes(
    spark: SparkSession, data_dir: str, agency: str = ALL_AGENCIES
) -> DataFrame:
    """Break down each agency's routes and scheduled departures by transit mode (bus, tram, ferry, etc.)."""
    return overview.service_by_mode(_load_network(spark, data_dir, agency))


def agency_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare agencies by route health."""
    return health.compare_agencies(
        materialize(
            health.rate_routes(
                _load_network(spark, data_dir), _read_landed_departures(spark, data_dir)
            )
        )
    )


def agency_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five routes, stops and stop times per agency for the admin page."""
    return overview.sample_timetable_rows(Timetable(open_tables(spark, data_dir)))


def approx_network_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stop and trip counts per agency and overall, directly from all landed feeds.

    Runs in a single pass with minimal shuffle, and is accurate to about 1%.
    """
    return overview.approx_distinct_stops_and_trips(
        open_tables(spark, data_dir).read(tables.LANDING_STOP_TIMES)
    )


def delay_analysis(
    spark: SparkSession, data_dir: str, agency: str = ALL_AGENCIES
) -> DataFrame:
    """Return the fifteen routes with the most reports of delayed departures."""
    return delays.most_delayed_routes(_read_landed_departures(spark, data_dir, agency))


def route_delay_rankings(
    spark: SparkSession, data_dir: str, agency: str = ALL_AGENCIES
) -> DataFrame:
    """Return the top ten routes by mean delay, over late reports only and over all reports."""
    return delays.longest_mean_delays(_read_landed_departures(spark, data_dir, agency))


def route_on_time_report(
    spark: SparkSession, data_dir: str, agency: str = ALL_AGENCIES
) -> DataFrame:
    """Return every named route's on-time performance and severity band, least punctual first."""
    return delays.on_time_by_route(_read_landed_departures(spark, data_dir, agency))


def approx_delay_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median delay per route and hour of day over the full history, with at most 0.1% rank error."""
    return delays.approx_median_delays(
        open_tables(spark, data_dir).read(tables.RAW_DEPARTURES)
    )


def route_reliability_report(
    spark: SparkSession, data_dir: str, agency: str = ALL_AGENCIES
) -> DataFrame:
    """Return every timetable route's measured reliability and severity band, flagging the bottom fifty.

    Routes without live data score 0, so they are flagged first.
    """
    source = open_tables(spark, data_dir)
    routes_df = source.read(tables.RAW_ROUTES).filter(matches_agency(agency))
    return reliability.reliability_by_route(
        routes_df, source.read(tables.RELIABILITY_METRICS)
    )


def quick_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three KPIs from the marts: punctuality, revenue and the number of measured routes."""
    source = open_tables(spark, data_dir)
    return reliability.mart_kpis(
        source.read(tables.RELIABILITY_METRICS), source.read(tables.REVENUE_METRICS)
    )


def _load_network(
    spark: SparkSession, data_dir: str, agency: str = ALL_AGENCIES
) -> Network:
    return Network(Timetable(open_tables(spark, data_dir)), agency)


def _read_landed_departures(
    spark: SparkSession, data_dir: str, agency: str = ALL_AGENCIES
) -> DataFrame:
    return (
        open_tables(spark, data_dir)
        .read(tables.LANDING_DEPARTURES)
        .filter(matches_agency(agency))
    )
