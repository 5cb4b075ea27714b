"""Test the timetable reports against hand-calculated results for a small network."""

from datetime import date

import pytest

from routeloom.forecasting.queries import demand_baseline_forecast
from routeloom.ingest.queries import feed_load_plan
from routeloom.marts.queries import route_performance, route_performance_by_trip
from routeloom.plans.queries import warehouse_inventory
from routeloom.quality.queries import quality_schedule_checks
from routeloom.reports import queries
from routeloom.timetable.queries import feed_operating_days
from tests.support.building import InputFolder, make_download, landed, reports
from tests.support.comparing import rounded, collect_sorted_tuples, collect_column


@pytest.fixture(scope="module")
def network(tmp_path_factory) -> str:
    """Agency A has two routes with the same name and one with no trips. Agency B reuses A's route ID r1."""
    coast_names = {"route_short_name": "1", "route_long_name": "Coast"}
    stop_times = [
        ("t1", "a", "07:00:00"),
        ("t1", "b", " 7:59 "),
        ("t2", "a", "25:10:00"),
        ("t2", None, "12:75:00"),
    ]
    stops = [("a", "", 90, 180), ("b", "Bay", 10, 20), ("c", "Cove", 91, 0)]
    trips = {"t1": "r1", "t2": "r1", "t3": "r2"}
    return InputFolder(tmp_path_factory.mktemp("network")).add(
        landing_routes=[
            landed(route_id="r1", **coast_names),
            landed(route_id="r2", **coast_names),
            landed(route_id="idle"),
            landed("B", route_id="r1", route_short_name="X", route_long_name=""),
        ],
        landing_trips=[
            landed(trip_id=trip, route_id=route) for trip, route in trips.items()
        ],
        landing_stop_times=[
            *(
                landed(day="09-02", trip_id=trip, stop_id=stop, departure_time=time)
                for trip, stop, time in stop_times
            ),
            landed(day="09-01", trip_id="t3", stop_id="c", departure_time="23:59:59"),
        ],
        landing_stops=[
            landed(**dict(zip(("stop_id", "stop_name", "stop_lat", "stop_lon"), stop)))
            for stop in stops
        ],
        landing_departures=reports(
            "12-01 17:00",
            -300,
            420,
            agency="B",
            global_route_id="r1",
            route_short_name="X",
        ),
        load_history=[{"feed_id": "A_1", "agency": "A"}],
    )


def test_short_ranking_appears_in_top_and_bottom_with_ties_broken_by_id_and_agency(
    spark, network
):
    ranking = [
        (1, "r1", "A", "Coast", 4, 2, 2, 100),
        (2, "r1", "B", "X", 4, 2, 2, 100),
        (3, "r2", "A", "Coast", 1, 1, 1, 50),
    ]
    expected = [
        (category, *route) for category in ("bottom", "top") for route in ranking
    ]
    assert collect_sorted_tuples(queries.route_comparison(spark, network)) == expected


def test_groups_routes_by_name_and_excludes_null_stop_ids(spark, network):
    coverage_df = queries.utilization_distribution(spark, network).drop(
        "route_long_name", "route_short_name"
    )
    assert rounded(coverage_df) == [("A", "Coast", 3, 4, 100), ("B", "X", 2, 3, 66.67)]
    revenue_df = queries.route_service_rankings(spark, network).filter(
        "report = 'most_revenue'"
    )
    assert collect_sorted_tuples(
        revenue_df, "report_rank", "agency", "estimated_revenue"
    ) == [(1, "A", 200), (2, "B", 150)]


def test_hourly_demand_counts_only_valid_same_day_times(spark, network):
    hourly_df = queries.scheduled_hourly_demand(spark, network)
    assert hourly_df.count() == 24
    assert collect_sorted_tuples(hourly_df.filter("departures > 0")) == [
        (7, "07:00", 4, 1, 0),
        (23, "23:00", 1, 1, 0),
    ]


def test_demand_bands_marker_sizes_and_hourly_estimates_for_busy_route(spark, inputs):
    counts = {"a": 1, "b": 10, "c": 11, "d": 50, "e": 51, "f": 1_000}
    inputs.add(
        landing_routes=[landed(route_id="r")],
        landing_trips=[landed(trip_id="t", route_id="r")],
        landing_stops=[landed(stop_id=stop) for stop in counts],
        landing_stop_times=[
            landed(trip_id="t", stop_id=stop, stop_sequence=seq)
            for stop in counts
            for seq in range(counts[stop])
        ],
    )
    markers_df = queries.stop_map(spark, inputs.path).orderBy("departures")
    assert collect_column(markers_df, "demand_band") == [
        "1",
        "2-10",
        "11-50",
        "11-50",
        "51+",
        "51+",
    ]
    assert collect_column(markers_df, "marker_size") == [8, 8, 8, 8, 8, 10]
    # 1,123 departures average 46 per hour, rounded down.
    hourly_df = queries.scheduled_hourly_demand(spark, inputs.path)
    estimates = dict(
        collect_sorted_tuples(hourly_df, "hour_of_day", "estimated_departures")
    )
    assert [estimates[hour] for hour in (6, 7, 9, 10, 16, 17, 19, 20)] == [
        27,
        82,
        82,
        27,
        27,
        82,
        82,
        27,
    ]


def test_agency_centroid_excludes_out_of_range_coordinates(spark, network):
    overview_df = queries.agency_overview(spark, network).drop("last_loaded_at")
    assert collect_sorted_tuples(overview_df) == [
        ("A", 3, 3, 5, 50, 100),
        ("B", 1, 2, 4, 50, 100),
    ]


def test_agency_comparison_uses_unweighted_route_means(spark, network):
    assert rounded(queries.agency_comparison(spark, network)) == [
        ("A", 2, 0, 2, 0, 75, 43.33, 95, 5, 80),
        ("B", 1, 0, 0, 1, 100, 63.33, 50, 4, 80),
    ]


def test_unmapped_route_types_fall_back_to_numeric_code(spark, inputs):
    inputs.add(
        landing_routes=[
            landed(route_id=str(n), route_type=code)
            for n, code in enumerate((3, 3, 700, None))
        ]
    )
    modes = collect_sorted_tuples(queries.agency_modes(spark, inputs.path))
    assert modes == [
        ("A", "Bus", 2, 0),
        ("A", "Type 700", 1, 0),
        ("A", "Unknown", 1, 0),
    ]


def test_samples_sort_null_ids_last(spark, network):
    samples_df = (
        queries.agency_samples(spark, network)
        .filter("kind = 'stop_time'")
        .orderBy("sample_no")
    )
    assert collect_column(samples_df, "detail") == [
        "07:00:00",
        " 7:59 ",
        "25:10:00",
        "12:75:00",
        "23:59:59",
    ]


def test_stream_is_active_when_latest_report_is_exactly_one_hour_old(spark, network):
    assert collect_sorted_tuples(
        queries.network_status(spark, network).drop("last_landed_at")
    ) == [(2, 4, 3, 5, 2, 2, "active")]


def test_performance_marts_aggregate_totals_by_agency_or_route(spark, network):
    columns = (
        "agency",
        "route_id",
        "total_trips",
        "total_stops",
        "total_departures",
        "avg_delay_seconds",
    )
    by_agency_df, by_trip_df = (
        mart(spark, network) for mart in (route_performance, route_performance_by_trip)
    )
    agency_b_row = ("B", "r1", 0, 0, 0, 420)
    assert collect_sorted_tuples(by_agency_df, *columns) == [
        *(("A", route_id, 3, 3, 5, 0) for route_id in ("idle", "r1", "r2")),
        agency_b_row,
    ]
    assert collect_sorted_tuples(by_trip_df, *columns)[1:] == [
        ("A", "r1", 2, 2, 4, 0),
        ("A", "r2", 1, 1, 1, 0),
        agency_b_row,
    ]
    assert collect_sorted_tuples(
        by_trip_df, "streaming_departures", "on_time_performance"
    ) == [(0, 100)] * 3 + [(2, 50)]


def test_scorecard_joins_measurements_on_route_id_only_and_filters_by_agency_list(
    spark, network
):
    columns = (
        "agency",
        "route_id",
        "departures",
        "measured_departures",
        "on_time_pct",
        "reliability_score",
    )
    all_rows = [
        tuple(row)
        for row in queries.route_scorecard(spark, network).select(*columns).collect()
    ]
    assert all_rows == [
        ("A", "r1", 4, 2, 50, 100),
        ("A", "r2", 1, 0, 100, 100),
        ("A", "idle", 0, 0, 100, 100),
        ("B", "r1", 4, 2, 50, 100),
    ]
    assert (
        collect_sorted_tuples(
            queries.route_scorecard(spark, network, ["nobody", "B", "B"]), *columns
        )
        == all_rows[3:]
    )
    assert queries.route_scorecard(spark, network, []).isEmpty()


def test_demand_baseline_uses_ninety_day_lookback(spark, network):
    day = date(2025, 9, 2)
    assert collect_sorted_tuples(demand_baseline_forecast(spark, network)) == [
        ("r1", "1", "A", day, 4),
        ("r1", "X", "B", day, 4),
    ]


def test_schedule_quality_checks_report_expected_failures(spark, network):
    failed_df = quality_schedule_checks(spark, network).filter("NOT passed")
    assert collect_sorted_tuples(
        failed_df, "table_name", "column_name", "check_name"
    ) == [
        ("raw_routes", "agency", "accepted"),
        ("raw_routes", "route_id", "unique"),
        ("raw_stop_times", "stop_id", "not_null"),
        ("raw_stops", "stop_lat", "range"),
    ]


def test_inventory_reports_row_counts_for_every_layer(spark, network):
    counts = dict(
        collect_sorted_tuples(
            warehouse_inventory(spark, network), "table_name", "row_count"
        )
    )
    expected = {
        "landing_routes": 4,
        "route_departures": 15,
        "reliability_metrics": 1,
        "demand_baseline_forecast": 2,
    }
    assert len(counts) == 20
    assert expected.items() <= counts.items()


def test_load_resumes_day_after_valid_last_load_date(spark, inputs):
    last_load_dates = {
        "OLD": "2025-09-01",
        "RESUMED": "2025-08-01",
        "EARLY": "2025-07-30",
        "GARBLED": "2025-09-31",
    }
    inputs.add(
        landing_stops=[landed("OLD")] * 2,
        load_history=[
            {"feed_id": f"{agency}_20251101", "last_load_date": day}
            for agency, day in last_load_dates.items()
        ],
        feed_archives=[
            make_download(agency, "11-01 23:59", b"never opened")
            for agency in (*last_load_dates, "old")
        ],
    )
    assert collect_sorted_tuples(
        feed_load_plan(spark, inputs.path),
        "agency",
        "landed_stops",
        "load_action",
        "start_date",
    ) == [
        ("EARLY", 0, "load", date(2025, 8, 1)),
        ("GARBLED", 0, "load", date(2025, 8, 1)),
        ("OLD", 2, "skip", None),
        ("RESUMED", 0, "load", date(2025, 8, 2)),
        ("old", 0, "load", date(2025, 8, 1)),
    ]


def test_operating_days_count_distinct_services(spark, inputs):
    monday_service = landed(
        service_id="weekly", monday="1", start_date="20251103", end_date="20251110"
    )
    added_service = landed(
        service_id="extra", exception_date="20251110", exception_type="1"
    )
    days_df = feed_operating_days(
        spark,
        inputs.add(
            feed_calendar=[monday_service] * 2, feed_calendar_dates=[added_service]
        ),
    )
    assert [row[-2:] for row in collect_sorted_tuples(days_df)] == [
        (date(2025, 11, 3), 1),
        (date(2025, 11, 10), 2),
    ]
