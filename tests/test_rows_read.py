"""Tests that warehouse jobs avoid unnecessary scans of large tables. All rows are synthetic."""

from unittest.mock import patch

import pytest

from routeloom import tables
from routeloom.ingest.feed_loading import load_feeds
from routeloom.marts.changes import get_headway_refresh_scope
from routeloom.marts.refresh import refresh_marts
from routeloom.operators.joins import MAX_IN_LIST_VALUES, build_pushdown_filter
from routeloom.plans import batch, chain
from routeloom.plans.queries import warehouse_chain_run
from routeloom.raw.merges import merge_departures
from routeloom.sources.inputs import Inputs
from routeloom.storage.scratch import Scratch
from routeloom.streaming.consumers import land_reports
from routeloom.streaming.running import run_available
from tests.support.building import (
    make_download,
    entry,
    feed,
    make_input_df,
    item,
    landed,
    message,
    polled,
    report,
    reports,
    route,
)
from tests.support.comparing import collect_sorted_tuples, collect_column
from tests.support.measuring import count_rows_read

# Large enough that rows read from the small tables do not add up to an extra full scan.
LARGE_ROW_COUNT = 1_000


def merge(warehouse, rows):
    merge_departures(
        warehouse, make_input_df(warehouse.spark, "landing_departures", rows)
    )


def test_updating_one_report_does_not_compare_entire_batch(spark, warehouse):
    merge(warehouse, [report("replaced")])
    incoming_rows = [
        report("replaced", landed="11-21"),
        *reports("11-20 09:00", *range(LARGE_ROW_COUNT)),
    ]
    assert (
        count_rows_read(spark, lambda: merge(warehouse, incoming_rows))
        // LARGE_ROW_COUNT
        <= 6
    )
    assert warehouse.read(tables.RAW_DEPARTURES).count() == LARGE_ROW_COUNT + 1


def test_marts_share_departure_scans(spark, warehouse):
    merge(
        warehouse,
        [
            report("unrouted", global_route_id=None),
            *reports("11-20 09:00", *range(LARGE_ROW_COUNT)),
        ],
    )
    # One scan each for punctuality, headways, demand and crowding.
    assert (
        count_rows_read(spark, lambda: refresh_marts(warehouse)) // LARGE_ROW_COUNT <= 4
    )
    merge(warehouse, [report("late")])
    # The same four scans, plus the lookups for the next and previous departures.
    assert (
        count_rows_read(spark, lambda: refresh_marts(warehouse)) // LARGE_ROW_COUNT <= 6
    )


def test_headway_refresh_skips_other_routes_and_old_dates_despite_untimed_reports(
    spark, warehouse
):
    unscheduled_fields = {"scheduled_departure_time": None}
    old_reports = [
        report("old", "10-01 12:00"),
        report("old placeholder", "10-01 12:00", departure_time=0),
    ]
    recent_reports = [
        report("before", "11-19 23:50"),
        report("other route", "11-19 23:55", global_route_id="A:q"),
    ]
    merge(
        warehouse,
        [
            *old_reports,
            *recent_reports,
            report("old unscheduled", "10-01 12:10", **unscheduled_fields),
        ],
    )
    untimed_reports = [
        report("placeholder", departure_time=0),
        report("unscheduled", **unscheduled_fields),
    ]
    merge(warehouse, [report("new", "11-20 00:10"), *untimed_reports])
    with Scratch(spark) as scratch:
        changes_df = warehouse.read(tables.DEPARTURE_CHANGES)
        raw_table = warehouse.table(tables.RAW_DEPARTURES)
        _, required_df = get_headway_refresh_scope(changes_df, raw_table, scratch)
        assert sorted(collect_column(required_df, "id")) == [
            "before",
            "new",
            "unscheduled",
        ]


def test_feed_load_skips_landing_rows_of_other_feeds(spark, warehouse):
    stop_times = [
        landed(agency, trip_id=str(i))
        for i in range(LARGE_ROW_COUNT)
        for agency in ("A", "Z")
    ]
    warehouse.table(tables.LANDING_STOP_TIMES).append(
        make_input_df(spark, "landing_stop_times", stop_times)
    )
    archives_df = make_input_df(
        spark, "feed_archives", [make_download("NEW", "11-01", feed())]
    )
    assert (
        count_rows_read(spark, lambda: load_feeds(warehouse, archives_df))
        < LARGE_ROW_COUNT
    )
    assert warehouse.read(tables.LANDING_STOP_TIMES).count() == len(stop_times) + 1


@pytest.mark.parametrize(
    ("listed", "passing"),
    [
        ([], []),
        (["a", "a"], ["a"]),
        ([None, ""], [None, ""]),
        ([str(i) for i in range(MAX_IN_LIST_VALUES + 1)], [None, "", "a"]),
    ],
)
def test_pushdown_filter_keeps_all_matching_feeds(spark, listed, passing):
    def make_stops_df(feed_ids):
        return make_input_df(
            spark, "landing_stops", [landed(feed_id=feed_id) for feed_id in feed_ids]
        )

    filtered_df = make_stops_df([None, "", "a"]).filter(
        build_pushdown_filter(make_stops_df(listed), "feed_id")
    )
    assert collect_sorted_tuples(filtered_df, "feed_id") == [
        (feed_id,) for feed_id in passing
    ]


def test_later_cycles_retrain_forecasts_only_when_reports_or_timetables_arrive(
    spark, inputs, warehouse_dir
):
    pending_inputs = [
        {"departure_files": [polled(1, entry(route(item())))]},
        {"landing_stop_times": [landed(trip_id="t", stop_id="s")]},
        {"landing_routes": [landed(route_id="A:r")]},
    ]

    def add_next_input(*_):
        if pending_inputs:
            inputs.add(**pending_inputs.pop())

    forecasts_patch = patch.object(chain, "run_forecasts", side_effect=add_next_input)
    with forecasts_patch as mock_run_forecasts, patch.object(
        batch, "refresh_recommendations"
    ), patch.object(chain, "route_overview"):
        warehouse_chain_run(spark, inputs.path, warehouse_dir, cycles=5)
    assert mock_run_forecasts.call_count == 4


def test_consumer_deduplicates_without_scanning_imported_reports(
    spark, inputs, warehouse
):
    imported_df = make_input_df(
        spark, "landing_departures", reports("12-01 09:00", *range(LARGE_ROW_COUNT))
    )
    warehouse.table(tables.LANDING_DEPARTURES).append(imported_df)
    for _ in range(2):
        stream = Inputs(
            spark, inputs.add(queue_messages=[message(1, {"agency": "A"})])
        ).stream("queue_messages")
        assert (
            count_rows_read(
                spark, lambda: run_available(land_reports, [stream], warehouse)
            )
            < LARGE_ROW_COUNT
        )
        assert warehouse.read(tables.LANDING_DEPARTURES).count() == LARGE_ROW_COUNT + 1
