"""Tests for forecast correctness on synthetic series and accuracy on held-out sample data."""

from datetime import date, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from routeloom.forecasting import delay, hourly, queries
from routeloom.forecasting.trend_model import TrendModel, predict
from routeloom.functions.clock import date_sequence
from routeloom.marts.queries import route_performance
from routeloom.plans.queries import schedule_batch_run
from routeloom.sources.inputs import DEFAULT_NOW
from tests.support.building import at, make_input_df, landed, report
from tests.support.comparing import (
    assert_same_rows,
    collect_sorted_tuples,
    collect_column,
)

TODAY = DEFAULT_NOW.date()


@pytest.fixture
def delay_series(spark):
    """Return a factory that builds training series from each route's daily values, ending today."""

    def make_series(**values_by_route):
        rows = [
            {
                "route_id": route_id,
                "load_date": TODAY - timedelta(days_ago),
                "avg_delay_seconds": float(value),
            }
            for route_id, values in values_by_route.items()
            for days_ago, value in enumerate(reversed(values))
            if value is not None
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows))

    return make_series


def compute_accuracy_metrics(df, actual_col, predicted_col, baseline_col):
    return df.selectExpr(
        "count(*) AS rows",
        f"avg(abs({predicted_col} - {actual_col})) AS error",
        f"avg(abs({baseline_col} - {actual_col})) AS baseline_error",
        f"avg(int({actual_col} BETWEEN lower_bound AND upper_bound)) AS covered",
        "avg(upper_bound - lower_bound) AS width",
        f"bool_and({predicted_col} BETWEEN lower_bound AND upper_bound) AS ordered",
    ).first()


def test_model_recovers_trend_with_weekend_dip(spark):
    truth_expr = (
        "1000 + 2 * datediff({0}, DATE '2025-12-01') - if(weekday({0}) > 4, 200, 0)"
    )
    dates_df = spark.tvf.explode(date_sequence(TODAY - timedelta(84), 84))
    history_df = dates_df.selectExpr(
        "'r' AS route_id", "col AS day", f"{truth_expr.format('col')} AS value"
    )
    forecast_df = predict(
        TrendModel().fit(history_df, ["route_id"], TODAY), date_sequence(TODAY, 7)
    )
    for predicted, expected in collect_sorted_tuples(
        forecast_df.selectExpr("predicted", truth_expr.format("forecast_date"))
    ):
        assert predicted == pytest.approx(expected, rel=0.025)


def test_delay_forecast_invariants_hold_for_edge_case_series(spark, delay_series):
    series = {
        "flat": [-100 / 3] * 20,
        "two_days": [0, 900],
        "spike": [10] * 30 + [50_000],
        "steep": [2**power for power in range(20)],
        "stale": [5, 6, None, None, None, None, None],
        "one_day": [7],
    }
    routes_df = make_input_df(
        spark,
        "landing_routes",
        [landed(name, route_id="flat", route_short_name=name) for name in "BA"],
    )
    forecast_rows = delay.forecast_delays(
        delay_series(**series), routes_df, TODAY
    ).collect()
    dates = {
        name: sorted(row.forecast_date for row in forecast_rows if row.route_id == name)
        for name in series
    }
    assert (
        dates["flat"]
        == dates["two_days"]
        == [TODAY + timedelta(days_ahead) for days_ahead in range(1, 8)]
    )
    assert dates["stale"] == [TODAY + timedelta(days_ahead) for days_ahead in range(3)]
    assert dates["one_day"] == []
    for row in forecast_rows:
        observed = [value for value in series[row.route_id] if value is not None]
        spread = max(observed) - min(observed)
        assert (
            min(observed) - spread
            <= row.predicted_avg_delay
            == row.predicted_median_delay
            <= max(observed) + spread
        )
        assert row.lower_bound <= row.predicted_avg_delay <= row.upper_bound
        expected_labels = (
            ("A", "A") if row.route_id == "flat" else (row.route_id, "UNKNOWN")
        )
        assert (row.route_short_name, row.agency) == expected_labels


def test_delay_forecast_is_empty_with_too_few_training_days(
    spark, delay_series, caplog
):
    assert delay.forecast_delays(
        delay_series(r=[1] * 9), make_input_df(spark, "landing_routes", []), TODAY
    ).isEmpty()
    assert "Too few delay reports" in caplog.text


def test_delay_model_beats_mean_baseline_on_holdout_week(spark, sample_data):
    backtest_df = queries.delay_forecast_backtest(spark, str(sample_data / "sf0.1"))
    metrics = compute_accuracy_metrics(
        backtest_df, "actual_delay", "predicted_delay", "baseline_delay"
    )
    assert metrics.rows >= 200 and metrics.ordered
    assert metrics.error < metrics.baseline_error
    assert metrics.covered >= 0.85 and metrics.width < 12 * metrics.baseline_error


def test_demand_model_beats_mean_baseline_on_holdout_week(spark, sample_data):
    results_df = queries.live_demand_forecast_7d(spark, str(sample_data / "sf0.1"))
    backtest_df = results_df.filter("phase = 'backtest'")
    metrics = compute_accuracy_metrics(
        backtest_df, "actual_departures", "predicted_departures", "baseline_departures"
    )
    assert metrics.rows >= 200 and metrics.ordered
    assert metrics.error < metrics.baseline_error
    assert metrics.covered >= 0.75 and metrics.width < 8 * metrics.baseline_error
    assert (
        results_df.filter(
            "phase = 'forecast' AND actual_departures IS NULL AND lower_bound >= 0"
        ).count()
        == metrics.rows
    )


def test_delay_backtest_does_not_leak_holdout_data(delay_series):
    history = [day % 5 * 10 for day in range(14)]
    backtest_df = delay.backtest_delays(
        delay_series(a=history + [0] * 8, b=history + [9_999] * 8, short=[1] * 21),
        TODAY,
    )
    a_df, b_df = (
        backtest_df.filter(F.col("route_id") == name).drop("route_id", "actual_delay")
        for name in "ab"
    )
    assert_same_rows(a_df, b_df)
    assert collect_column(backtest_df, "baseline_delay") == pytest.approx(
        [sum(history) / 14] * 14
    )


def test_observed_demand_counts_days_without_reports_as_zero(spark, inputs):
    enough_history = [report(f"r{day}", f"11-{day:02}") for day in (*range(1, 15), 25)]
    short_history = [
        report(f"q{day}", f"11-{day:02}", global_route_id="A:q")
        for day in range(11, 31)
    ]
    forecast_df = queries.live_demand_forecast_7d(
        spark, inputs.add(landing_departures=enough_history + short_history)
    )
    rows = collect_sorted_tuples(
        forecast_df,
        "forecast_date",
        "route_id",
        "actual_departures",
        "baseline_departures",
    )
    expected_backtest = [
        (date(2025, 11, day), "A:r", int(day == 25), 14 / 83) for day in range(24, 31)
    ]
    assert rows == expected_backtest + [
        (date(2025, 12, day), "A:r", None, 15 / 90) for day in range(1, 8)
    ]


def test_demand_forecast_records_basis_regardless_of_last_built_mart(
    spark, inputs, warehouse_dir
):
    inputs.add(
        landing_routes=[landed(route_id="served"), landed(route_id="idle")],
        landing_trips=[landed(trip_id="t", route_id="served")],
        landing_stop_times=[landed(trip_id="t", stop_id=stop_id) for stop_id in "ab"],
    )
    by_agency = [("idle", 2, "route_performance"), ("served", 2, "route_performance")]
    for build_mart in (schedule_batch_run, route_performance):
        build_mart(spark, inputs.path, warehouse_dir)
        for by_trip, expected in {
            False: by_agency,
            True: [("served", 2, "route_performance_by_trip")],
        }.items():
            queries.demand_forecast_7d(
                spark, warehouse_dir, warehouse_dir, by_trip=by_trip
            )
            today_df = queries.demand_outlook(spark, warehouse_dir).filter(
                F.col("forecast_date") == TODAY
            )
            assert (
                collect_sorted_tuples(
                    today_df, "route_id", "predicted_departures", "basis"
                )
                == expected
            )


def test_delay_outlook_is_empty_without_forecast(spark, inputs):
    inputs.add(
        landing_routes=[landed(route_id="r", route_long_name="Harbour line")],
        landing_trips=[landed(trip_id="t", route_id="r")],
        landing_stop_times=[landed(trip_id="t", stop_id="s")],
    )
    assert queries.delay_outlook(spark, inputs.path).isEmpty()


def test_hourly_forecast_matches_steady_demand_from_one_week_of_history(spark, inputs):
    days = [f"{DEFAULT_NOW - timedelta(days_ago):%m-%d}" for days_ago in range(7)]
    inputs.add(
        landing_departures=[
            report(f"{day} {n}", f"{day} 08:0{n}") for day in days for n in range(10)
        ]
    )
    demand_df = queries.hourly_forecast_models(spark, inputs.path).filter(
        "measure = 'demand'"
    )
    predicted = dict(collect_sorted_tuples(demand_df, "forecast_time", "predicted"))
    assert predicted.pop(at("12-02 08:00")) == pytest.approx(10)
    assert list(predicted.values()) == pytest.approx([0] * 23, abs=1e-6)


def test_every_observed_series_has_hourly_forecast(spark, inputs):
    times = {"ancient": "01-05 08:00", "recent": "12-01 17:00", "coming": "12-01 19:00"}
    inputs.add(
        landing_departures=[
            report(name, time, global_stop_id=name) for name, time in times.items()
        ]
    )
    demand_df = queries.hourly_forecast_models(spark, inputs.path).filter(
        "measure = 'demand'"
    )
    in_range_df = demand_df.filter("predicted BETWEEN 0 AND 1")
    assert dict(
        collect_sorted_tuples(in_range_df.groupBy("stop_id").count())
    ) == dict.fromkeys(times, 24)


def test_hourly_models_learn_daily_seasonality(spark, inputs):
    days = [f"{DEFAULT_NOW - timedelta(days_ago):%m-%d}" for days_ago in range(56)]
    morning_reports = [
        report(f"{day} {minute}", f"{day} 08:{minute}", delay=120)
        for day in days
        for minute in (10, 40)
    ]
    noon_reports = [report(day, f"{day} 12:00") for day in days]
    forecast_df = queries.hourly_forecast_models(
        spark, inputs.add(landing_departures=morning_reports + noon_reports)
    )
    assert dict(collect_sorted_tuples(forecast_df.groupBy("measure").count())) == {
        "demand": 24,
        "delay": 48,
        "crowding": 24,
    }
    predicted = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            forecast_df, "measure", "forecast_time", "predicted"
        )
    }
    morning = at("12-02 08:00")
    noon = at("12-02 12:00")
    night = at("12-02 03:00")
    assert [
        predicted["demand", hour] for hour in (morning, noon, night)
    ] == pytest.approx([2, 1, 0], abs=0.15)
    assert [predicted["delay", hour] for hour in (morning, noon)] == pytest.approx(
        [120, 0], abs=5
    )
    assert [predicted["crowding", hour] for hour in (morning, noon)] == pytest.approx(
        [0.75, 0.5], abs=0.01
    )


def test_hourly_models_are_retrained_weekly(spark, inputs, warehouse_dir):
    inputs.add(landing_departures=[report("a", "11-01 08:00")])
    for run_date, training_date in {
        "11-02": "11-02",
        "11-08": "11-02",
        "11-09": "11-09",
    }.items():
        forecast_df = queries.hourly_forecast_models(
            spark, inputs.path, warehouse_dir, now=at(run_date)
        )
        assert set(collect_column(forecast_df, "trained_at")) == {at(training_date)}


def test_hourly_models_beat_series_mean_baseline_on_holdout_hours(spark, sample_data):
    model_metrics = queries.hourly_forecast_backtest(
        spark, str(sample_data / "sf0.1")
    ).collect()
    assert len(model_metrics) == len(hourly.MODELS)
    for metrics in model_metrics:
        assert metrics.model_rmse < metrics.baseline_rmse
        assert metrics.covered_pct >= 85
