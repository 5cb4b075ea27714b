"""Test mart formulas against hand-computed values and cover every recommendation type."""

import pytest
from pyspark.sql import functions as F
from routeloom.marts.demand import demand_mart
from routeloom.marts.recommendations import with_descriptions, with_recommendations
from routeloom.marts.reliability import compute_headways, reliability_mart
from routeloom.marts.revenue import revenue_mart
from routeloom.raw.current import current_departures
from tests.support.building import make_input_df, report
from tests.support.comparing import collect_sorted_tuples

BASELINE_ROUTE_METRICS = {
    "route_global_id": "A:r",
    "route_short_name": "7",
    "on_time_pct": 95.0,
    "avg_delay_seconds": 30.0,
    "reliability_score": 91.25,
    "avg_headway_minutes": 10.0,
    "demand_intensity": 40.0,
    "capacity_utilization": 60.0,
    "crowded_pct": 0.0,
    "total_revenue": 1e8,
    "revenue_loss": 0.0,
    "revenue_opportunity": 10.5,
}


@pytest.fixture
def departures(spark):
    return lambda *reports: current_departures(
        make_input_df(spark, "landing_departures", reports)
    )


def test_headways_range_from_one_minute_to_two_hours_and_span_midnight(departures):
    times = [
        "20 21:59:01",
        "20 22:00",
        "20 22:01",
        "21 00:01",
        "21 00:01",
        "21 02:01:01",
        "21 02:11:01",
    ]
    headways_df = compute_headways(
        departures(
            *(report(str(index), f"11-{time}") for index, time in enumerate(times))
        )
    )
    assert collect_sorted_tuples(headways_df, "id", "headway_seconds") == [
        ("2", 60),
        ("3", 7_200),
        ("6", 600),
    ]


def test_hourly_reliability_metrics(departures):
    # Actual departures are 08:00, 08:10, 08:30 and 09:00, so the headway coefficient of variation is exactly 0.5.
    delays = {"08:01": -60, "08:10": 0, "08:25": 300, "08:54": 360}
    mart_df = reliability_mart(
        departures(
            *(report(time, f"11-20 {time}", delay) for time, delay in delays.items())
        )
    )
    row = mart_df.first()
    assert (
        row.on_time_departures,
        row.early_departures,
        row.late_departures,
        row.very_late_departures,
    ) == (2, 0, 1, 1)
    assert (row.avg_delay_seconds, row.median_delay_seconds) == (150, 150)
    assert (row.headway_count, row.median_headway_minutes, row.headway_cv) == (
        3,
        20,
        0.5,
    )
    assert row.reliability_score == 25 + 22.5 + 10


def test_reliability_score_exceeds_100_when_early_and_is_null_for_two_departures(
    departures,
):
    early_reports = [
        report(str(minute), f"11-20 08:{minute}", delay=-120) for minute in (10, 20, 30)
    ]
    mart_df = reliability_mart(
        departures(
            *early_reports, report("x", "11-20 12:00"), report("y", "11-20 12:10")
        )
    )
    assert dict(
        collect_sorted_tuples(mart_df, "departure_hour", "reliability_score")
    ) == {8: 106, 12: None}


def test_revenue_mart_caps_loss_and_includes_null_routes(departures):
    df = departures(
        report("a", delay=9_000),
        report("b", delay=9_000),
        report("c", global_route_id=None),
    )
    mart_df = revenue_mart(df, reliability_mart(df))
    metrics = collect_sorted_tuples(
        mart_df,
        "route_global_id",
        "estimated_revenue",
        "revenue_loss_delays",
        "revenue_opportunity",
    )
    assert metrics == [(None, 62.5, 0, 0), ("A:r", 125, 25, pytest.approx(9.5))]


def test_demand_mart_requires_stop_and_route_but_allows_null_time(spark, departures):
    df = departures(
        report("untimed", scheduled_departure_time=None),
        report("no stop", global_stop_id=None),
        report("no route", global_route_id=None),
    )
    mart_df = demand_mart(
        df,
        make_input_df(spark, "landing_stops", []),
        make_input_df(spark, "landing_routes", []),
    )
    assert collect_sorted_tuples(
        mart_df, "departure_date", "total_departures", "overnight_departures"
    ) == [(None, 1, 1)]


@pytest.mark.parametrize(
    ("measures", "verdict", "wording"),
    [
        (
            {},
            ("MONITOR", 30, 20),
            "Route 7 is performing within normal parameters. Reliability: 91.3/100.",
        ),
        (
            {"route_short_name": "", "reliability_score": None},
            ("MONITOR", 30, 20),
            "Route A:r is performing",
        ),
        (
            {"crowded_pct": 21.0, "capacity_utilization": 71.0},
            ("ADD_BUSES", 95, 42),
            "21.0% crowded",
        ),
        (
            {"on_time_pct": 84.0, "avg_delay_seconds": 186.0},
            ("IMPROVE_RELIABILITY", 90, 32),
            "Avg delay: 3.1 min",
        ),
        (
            {"on_time_pct": 85.0 - 1e-13, "avg_delay_seconds": 186.0},
            ("MONITOR", 30, 20),
            "MONITOR",
        ),
        (
            {"capacity_utilization": 29.0, "demand_intensity": 29.0},
            ("REDUCE_FREQUENCY", 50, 21),
            "29.0% capacity",
        ),
        ({"capacity_utilization": 29.0}, ("MONITOR", 50, 21), "MONITOR"),
        (
            {"reliability_score": 69.0, "demand_intensity": 61.0},
            ("FLEET_REALLOCATION", 85, 20),
            "reliability (69.0)",
        ),
        (
            {"revenue_loss": 12_345_678.0},
            ("REVENUE_RECOVERY", 80, 20),
            "~$12345678 due to delays",
        ),
        ({"revenue_loss": 5e6}, ("MONITOR", 30, 20), "could recover $11."),
        (
            {"avg_headway_minutes": 16.0, "demand_intensity": 51.0},
            ("INCREASE_FREQUENCY", 75, 20),
            "16.0 min headway",
        ),
    ],
)
def test_recommendation(spark, measures, verdict, wording):
    summary_df = spark.range(1).select(
        *(
            F.lit(value).alias(name)
            for name, value in (BASELINE_ROUTE_METRICS | measures).items()
        )
    )
    row = with_descriptions(with_recommendations(summary_df)).first()
    assert (row.recommendation_type, row.priority_score, row.impact_score) == verdict
    assert wording in row.recommendation_description
