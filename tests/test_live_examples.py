"""Hand-computed boundary and tie cases for live departure marts, reports and forecasts."""

from datetime import date

from routeloom.forecasting import queries as forecasts
from routeloom.marts import queries as marts
from routeloom.plans.queries import incremental_marts_run
from routeloom.quality.queries import quality_mart_checks
from routeloom.reports import queries
from routeloom.streaming.queries import stream_demand_refresh, stream_departures_dedup
from tests.support.building import at, landed, report, reports
from tests.support.comparing import rounded, collect_sorted_tuples, collect_column


def test_occupancy_prioritizes_rush_hour_over_delay(spark, inputs):
    rows = [
        *reports("11-20 09:59", 900),
        *reports("11-20 16:59", 300, 301, None, 999),
        *reports("11-20 17:00", 0),
    ]
    columns = (
        "avg_occupancy_ratio",
        "median_occupancy_ratio",
        "near_capacity_pct",
        "crowded_count",
    )
    mart_df = marts.crowding_metrics(spark, inputs.add(landing_departures=rows))
    assert rounded(
        mart_df.selectExpr(
            "departure_hour", *(f"100 * {name}" for name in columns[:2]), *columns[2:]
        )
    ) == [
        (9, 75, 75, 100, 0),
        (16, 67.5, 67.5, 50, 0),
        (17, 80, 80, 100, 0),
    ]


def test_days_are_weighted_by_activity_in_summary_and_equally_in_decision_support(
    spark, inputs
):
    on_time_reports = [*reports("11-20 10:00", 0), *reports("11-20 14:00", 0)]
    inputs.add(landing_departures=[*on_time_reports, *reports("11-21 10:00", 600)])
    columns = ("on_time_pct", "avg_delay_seconds", "total_revenue", "revenue_loss")
    # The first day has two rows in each of two marts, so the join fans out to four rows.
    assert rounded(marts.route_summary(spark, inputs.path), *columns) == [
        (80, 120, 4 * 125 + 62.5, 3.75)
    ]
    daily_df = marts.decision_support_daily(spark, inputs.path)
    recommendation_columns = ("recommendation_type", "priority_score", "impact_score")
    assert rounded(daily_df, *columns, *recommendation_columns) == [
        (50, 300, 187.5, 3.75, "IMPROVE_RELIABILITY", 90, 100)
    ]


def test_rescheduled_departure_counts_toward_revenue_only_on_new_date(spark, inputs):
    rescheduled = [
        report("moved", "10-31 23:59"),
        report("moved", "11-02 08:00", 600, landed="11-01"),
    ]
    inputs.add(
        landing_departures=[
            *rescheduled,
            report("last", "11-02 09:00", landed="11-30 08:00"),
        ]
    )
    columns = (
        "departure_date",
        "estimated_revenue",
        "revenue_loss_delays",
        "revenue_opportunity",
    )
    assert rounded(incremental_marts_run(spark, inputs.path), *columns) == [
        (date(2025, 11, 2), 125, 3.75, 4.5)
    ]


def test_streaming_demand_uses_latest_report_and_dedup_keeps_first(spark, inputs):
    inputs.add(
        landing_departures=[
            report("a", "11-20 06:59", landed="11-21"),
            report("b", "11-20 16:00"),
        ]
    )
    inputs.add(
        landing_departures=[
            report("a", "11-20 07:00", landed="11-22", global_stop_id="A:new")
        ]
    )
    inputs.add(
        landing_departures=[
            report("a", "11-19", landed="11-20", global_stop_id=stop)
            for stop in ("", None)
        ]
    )
    mart_df = stream_demand_refresh(spark, inputs.path, files_per_batch=1)
    columns = (
        "stop_global_id",
        "total_departures",
        "am_peak_departures",
        "pm_peak_departures",
    )
    assert collect_sorted_tuples(mart_df, *columns) == [
        ("A:new", 1, 1, 0),
        ("A:s", 1, 0, 1),
    ]
    deduplicated_df = stream_departures_dedup(spark, inputs.path, files_per_batch=1)
    assert collect_sorted_tuples(deduplicated_df, "id", "global_stop_id") == [
        ("a", None),
        ("b", "A:s"),
    ]


def test_delay_baseline_and_training_series_use_90_day_lookback(spark, inputs):
    rows = [
        *reports("09-01 23:59", *[7] * 5),
        *reports("09-02", -10, 0, 5, 1_005, None),
        *reports("09-03", *range(5)),
    ]
    baseline_df = forecasts.delay_baseline_forecast(
        spark, inputs.add(landing_departures=rows)
    )
    assert [row[3:] for row in collect_sorted_tuples(baseline_df)] == [
        (date(2025, 9, 2), 250, 2.5),
        (date(2025, 9, 3), 2, 2),
    ]
    assert collect_sorted_tuples(
        forecasts.delay_training_series(spark, inputs.path)
    ) == [("A:r", date(2025, 9, 3), 5, 2)]


def test_demand_profile_sums_by_hour_of_week_and_rounds_down(spark, inputs):
    mondays = [
        *reports("10-27 19:00", 0),
        *reports("11-03 19:00", 0, 0),
        *reports("11-24 19:59", 0),
    ]
    inputs.add(
        landing_departures=[
            *mondays,
            *reports("11-24 20:00", 0),
            *reports("11-25 19:00", 0),
        ]
    )
    assert collect_sorted_tuples(forecasts.demand_profile_forecast(spark, inputs.path))[
        :4
    ] == [
        (at("12-01 18:00"), 0, 65),
        (at("12-01 19:00"), 3, 3),
        (at("12-01 20:00"), 1, 0),
        (at("12-01 21:00"), 0, 40),
    ]


def test_delay_profile_uses_last_month_of_positive_delays_excluding_outliers(
    spark, inputs
):
    recent_reports = reports("11-01 18:00", -60, 0, 600, 1_800, 1_801)
    inputs.add(
        landing_departures=[
            *recent_reports,
            *reports("11-01 17:59", 60, global_route_id="old"),
        ]
    )
    profile_df = forecasts.delay_profile_forecast(spark, inputs.path)
    assert profile_df.count() == 48
    assert collect_sorted_tuples(profile_df.filter("predicted_delay_minutes != 0")) == [
        ("A:r", at("12-01 18:00"), 20)
    ]


def test_weekly_demand_pattern_averages_over_observed_dates(spark, inputs):
    saturdays = [
        *reports("11-01 17:59", 0),
        *reports("11-01 18:00", 0),
        *reports("11-15 18:59", 0, 0),
    ]
    inputs.add(landing_departures=[*saturdays, *reports("11-02", 0, agency=None)])
    pattern_df = forecasts.weekly_demand_pattern(spark, inputs.path)
    assert collect_sorted_tuples(pattern_df) == [
        (None, 0, 0, 1, 1, 1),
        ("A", 6, 18, 3, 2, 1.5),
    ]
    assert forecasts.weekly_demand_pattern(spark, inputs.path, agency="A").count() == 1


def test_stop_performance_band_uses_measured_departures(spark, inputs):
    counts_by_stop = {
        "excellent": (9, 1),
        "good": (3, 1),
        "poor": (3, 2),
        "very_poor": (0, 1),
        "": (0, 0),
    }
    for stop, (on_time_count, late_count) in counts_by_stop.items():
        delays = [-300] * on_time_count + [301] * late_count + [None]
        inputs.add(
            landing_departures=reports(
                "11-20", *delays, global_stop_id=stop, stop_name=stop[:1]
            )
        )
    inputs.add(landing_stops=[landed(stop_id="good", stop_name="Quay", stop_lat=1)])
    inputs.add(landing_stops=[landed(stop_id="poor", stop_name="")])
    columns = (
        "stop_id",
        "stop_name",
        "stop_lat",
        "measured_departures",
        "on_time_pct",
        "performance_band",
    )
    assert collect_sorted_tuples(
        queries.stop_punctuality(spark, inputs.path), *columns
    ) == [
        ("", "Unknown Stop", None, 0, 100, "excellent"),
        ("excellent", "e", None, 10, 90, "excellent"),
        ("good", "Quay", 1, 4, 75, "good"),
        ("poor", "p", None, 5, 60, "poor"),
        ("very_poor", "v", None, 1, 0, "very_poor"),
    ]
    assert queries.stop_punctuality(spark, inputs.path, "B").isEmpty()


def test_delay_rankings_require_min_sample_size_and_break_ties_by_name(spark, inputs):
    delays = {
        "b": (60, 180, 0, 0, 0, 0),
        None: (120, 120, 0, 0, 0, -240),
        "early": (-60,) * 6,
        "few": (600,) * 5,
    }
    for name, route_delays in delays.items():
        inputs.add(
            landing_departures=reports(
                "11-20", *route_delays, None, route_short_name=name
            )
        )
    columns = (
        "report_rank",
        "route_name",
        "delayed_count",
        "delay_pct",
        "avg_delay_minutes",
        "max_delay_minutes",
    )
    assert rounded(queries.delay_analysis(spark, inputs.path), *columns) == [
        (1, "Unknown", 2, 33.33, 2, 2),
        (2, "b", 2, 33.33, 2, 3),
        (3, "early", 0, 0, 0, -1),
    ]
    rankings_df = queries.route_delay_rankings(spark, inputs.path).orderBy(
        "report", "report_rank"
    )
    assert collect_column(rankings_df, "route_short_name") == [
        "few",
        "b",
        None,
        "early",
        "few",
        None,
        "b",
    ]
    assert collect_column(rankings_df, "avg_delay_seconds") == [
        600,
        40,
        0,
        -60,
        600,
        120,
        120,
    ]


def test_reliability_score_above_100_fails_quality_check(spark, inputs):
    # The score is 60 + 30 + 3 per minute early: exactly 100 on the first day and 100.05 on the second.
    inputs.add(
        landing_departures=[
            *reports("11-20", *[-200] * 3),
            *reports("11-21", *[-201] * 3),
        ]
    )
    failed_df = quality_mart_checks(spark, inputs.path).filter("NOT passed")
    assert collect_sorted_tuples(
        failed_df, "column_name", "checked_rows", "failed_rows"
    ) == [("reliability_score", 2, 1)]
