"""Tests that jobs sharing tables in one warehouse produce their expected results regardless of run order."""

import pytest

from routeloom import tables
from routeloom.catalog import discover_queries
from routeloom.plans.queries import warehouse_chain_run
from tests.support.building import (
    make_download,
    entry,
    epoch,
    feed,
    item,
    landed,
    polled,
    reports,
    route,
)
from tests.support.comparing import assert_same_rows, rounded
from tests.support.failing import crashing_at

QUERIES = discover_queries()
SHARED_WAREHOUSE_JOBS = [
    "stream_prediction_changes",
    "stream_messages_to_landing",
    "stream_rejected_messages",
    "stream_topic_run",
    "stream_departure_messages",
    "live_stream_run",
    "archive_departures_load",
    "archive_routes_load",
    "stream_recent_merge",
    "archive_stop_activity",
    "historical_departures",
    "route_performance",
    "route_performance_by_trip",
]


def test_chain_run_recovers_from_crashes_and_is_idempotent(spark, inputs, warehouse):
    old_departure_time = epoch("08-01 08:00")
    inputs.add(
        feed_archives=[make_download("NEW", "11-01", feed())],
        landing_routes=[landed(route_id="A:r"), landed(route_id=None)],
        landing_departures=[
            row
            for day in ("11-29", "11-30")
            for row in reports(f"{day} 12:00", *[0] * 5)
        ],
        departure_files=[
            polled(
                1,
                entry(
                    route(
                        item(
                            old_departure_time + 900,
                            old_departure_time,
                            is_real_time=True,
                        )
                    )
                ),
                "08-01",
            )
        ],
    )
    for crash_point in ("raw_routes", "decision_support", "delay_forecast"):
        with crashing_at(crash_point):
            warehouse_chain_run(spark, inputs.path, warehouse.root.uri)
    overview_df = warehouse_chain_run(spark, inputs.path, warehouse.root.uri, cycles=1)
    assert rounded(overview_df) == [
        (None, "A", 0, 0, 100, 0, 0, 0, None, None),
        ("A:r", "A", 0, 11, 90.91, 11, 11 * 62.5, 0, "IMPROVE_RELIABILITY", None),
        ("r", "NEW", 1, 0, 100, 0, 0, 0, None, 1),
    ]
    snapshots = [table.read() for table in warehouse.tables()]
    warehouse_chain_run(spark, inputs.path, warehouse.root.uri, cycles=1)
    for table, snapshot_df in zip(warehouse.tables(), snapshots, strict=True):
        assert_same_rows(table.read(), snapshot_df)
