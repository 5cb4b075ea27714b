"""Tests for service calendars, the departure backfill, schedule fact tables and station rollups."""

from datetime import date
from unittest.mock import patch

import pytest

from routeloom import tables
from routeloom.schemas import WEEKDAYS
from routeloom.storage.warehouse import Table
from routeloom.timetable import history, queries
from tests.support.building import at, epoch, landed
from tests.support.comparing import assert_same_rows, collect_sorted_tuples

EVERY_DAY = dict.fromkeys(WEEKDAYS, "1")


def exception(service_id, exception_date, exception_type):
    return landed(
        service_id=service_id,
        exception_date=exception_date,
        exception_type=exception_type,
    )


@pytest.fixture
def nightly_line(inputs):
    """Return an input path with two agencies, each running one daily trip all year that stops at 01:00 and 25:00."""
    for agency in ("A", "B"):
        departure_times = ("01:00:00", "01:00", "25:00:00", "tba")
        inputs.add(
            landing_trips=[landed(agency, trip_id="t", route_id="r", service_id="all")]
            * 2,
            landing_stop_times=[
                landed(agency, trip_id="t", stop_id="A:s", departure_time=time)
                for time in departure_times
            ],
            feed_calendar=[
                landed(
                    agency,
                    service_id="all",
                    start_date="20250101",
                    end_date="20251231",
                    **EVERY_DAY,
                )
            ],
        )
    return inputs.path


def test_service_removal_takes_precedence_and_invalid_dates_are_ignored(spark, inputs):
    inputs.add(
        feed_calendar=[
            landed(
                service_id="mondays",
                monday="1",
                tuesday=" 1",
                start_date="20251101",
                end_date="20251117",
            ),
            landed(
                service_id="backwards",
                start_date="20251102",
                end_date="20251101",
                **EVERY_DAY,
            ),
            landed(
                service_id="impossible",
                start_date="20251101",
                end_date="20251131",
                **EVERY_DAY,
            ),
        ],
        feed_calendar_dates=[
            exception("mondays", "20251110", "1"),
            exception("mondays", "20251110", "2"),
            exception("extra", "20251225", None),
            exception("extra", "20251226", "3"),
            exception(None, "20251225", "1"),
        ],
    )
    assert collect_sorted_tuples(
        queries.service_dates(spark, inputs.path), "service_id", "service_date"
    ) == [
        ("extra", date(2025, 12, 25)),
        ("mondays", date(2025, 11, 3)),
        ("mondays", date(2025, 11, 17)),
    ]


@pytest.mark.parametrize("months_back", [1, 5])
def test_backfill_generates_each_departure_once_for_any_lookback(
    spark, nightly_line, months_back
):
    backfilled_df = queries.historical_departures(
        spark, nightly_line, months_back=months_back, agency="B"
    )
    timestamps = range(
        epoch("12-01 01:00") - months_back * 30 * 86_400, epoch("12-01 02:00"), 86_400
    )
    assert collect_sorted_tuples(backfilled_df, "departure_id") == [
        (f"B:r_B:A:s_t_{ts}",) for ts in timestamps
    ]


def test_incremental_backfill_adds_only_new_days(spark, nightly_line, warehouse_dir):
    first_run_df = queries.historical_departures(
        spark, nightly_line, warehouse_dir, agency="A"
    )
    assert_same_rows(
        queries.historical_departures(spark, nightly_line, warehouse_dir, agency="A"),
        first_run_df,
    )
    later_run_df = queries.historical_departures(
        spark, nightly_line, warehouse_dir, now=at("12-02"), agency="A"
    )
    assert collect_sorted_tuples(
        later_run_df.exceptAll(first_run_df), "departure_id"
    ) == [(f"A:r_A:s_t_{epoch('12-02 01:00')}",)]


def test_daily_cap_keeps_earliest_departures_per_agency(spark, inputs, nightly_line):
    uncapped_df = queries.historical_departures(spark, nightly_line)
    inputs.add(
        landing_stop_times=[landed(trip_id="t", stop_id="later", departure_time="9:00")]
    )
    assert_same_rows(
        queries.historical_departures(spark, nightly_line, daily_cap=1), uncapped_df
    )


def test_existing_departures_count_towards_daily_cap(
    spark, inputs, nightly_line, warehouse_dir
):
    inputs.add(
        landing_stop_times=[landed(trip_id="t", stop_id="later", departure_time="9:00")]
    )
    first_run_df = queries.historical_departures(
        spark, nightly_line, warehouse_dir, daily_cap=1
    )
    assert_same_rows(
        queries.historical_departures(spark, nightly_line, warehouse_dir, daily_cap=1),
        first_run_df,
    )


def test_backfill_skips_only_existing_ids_without_shuffling_departures(
    spark, nightly_line, warehouse, capsys
):
    timestamps = range(epoch("10-02 01:00"), epoch("12-01 02:00"), 86_400)
    id_suffixes = (
        timestamps[0],
        timestamps[-1],
        f"0{timestamps[1]}",
        f"+{timestamps[2]}",
        f"{timestamps[3]} ",
        "None",
        -(2**63),
        2**63 - 1,
    )
    existing_ids = [
        *(f"A:r_A:s_t_{suffix}" for suffix in id_suffixes),
        str(timestamps[4]),
        None,
    ]
    schema = "departure_id string, origin string, scheduled_departure_time long"
    existing_df = spark.createDataFrame(
        [(departure_id, tables.POLLED, timestamps[0]) for departure_id in existing_ids],
        schema,
    )
    warehouse.table(tables.ARCHIVE_DEPARTURES).append(existing_df)

    with patch.object(
        Table, "append", autospec=True, side_effect=Table.append
    ) as mock_append:
        inserted_df = queries.historical_departures(
            spark, nightly_line, warehouse.root.uri, agency="A"
        )
    assert collect_sorted_tuples(inserted_df, "departure_id") == [
        (f"A:r_A:s_t_{ts}",) for ts in timestamps[1:-1]
    ]
    mock_append.call_args.args[1].explain()
    plan_after_explode = capsys.readouterr().out.partition("Generate")[0]
    assert "Join" not in plan_after_explode and "Exchange" not in plan_after_explode


def test_backfill_task_count_scales_with_departure_count(spark):
    stop_times_df = spark.range(history.DEPARTURES_PER_TASK).selectExpr("1023L AS days")
    assert [
        history._estimate_task_count(df)
        for df in (stop_times_df, stop_times_df.union(stop_times_df))
    ] == [10, 20]


def test_fact_tables_join_stop_times_to_routes_by_agency_or_by_trip(spark, inputs):
    inputs.add(
        landing_routes=[landed(route_id="own"), landed(route_id="other")],
        landing_trips=[landed(trip_id="t", route_id="own")],
        landing_stop_times=[
            landed(trip_id="t", stop_id="s"),
            landed("ROUTELESS", trip_id="t", stop_id="x"),
        ],
    )
    query_by_agency = queries.route_departures
    query_by_trip = queries.route_departures_by_trip
    assert collect_sorted_tuples(
        query_by_agency(spark, inputs.path), "stop_id", "route_id", "agency"
    ) == [
        ("s", "other", "A"),
        ("s", "own", "A"),
        ("x", None, None),
    ]
    assert collect_sorted_tuples(
        query_by_trip(spark, inputs.path), "stop_id", "route_id"
    ) == [("s", "own")]


def test_stops_roll_up_to_root_station_unless_hierarchy_has_cycle(spark, inputs):
    parent_by_stop = {
        "area": "platform",
        "platform": "station",
        "station": "",
        "orphan": "gone",
        "loop": "loop",
    }
    inputs.add(
        landing_stops=[
            landed(stop_id=stop, parent_station=parent)
            for stop, parent in parent_by_stop.items()
        ],
        landing_stop_times=[
            landed(trip_id="t", stop_id=stop) for stop in ("area", "platform", "loop")
        ],
    )
    assert collect_sorted_tuples(
        queries.station_rollup(spark, inputs.path).drop("root_stop_name")
    ) == [
        ("area", "station", 2, 1, 2),
        ("loop", None, None, 1, None),
        ("orphan", "orphan", 0, 0, 0),
        ("platform", "station", 1, 1, 2),
        ("station", "station", 0, 0, 2),
    ]
