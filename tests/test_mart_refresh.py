"""After any merge and refresh, the stored marts match a full rebuild."""

import random

import pytest

from routeloom import tables
from routeloom.marts import queries
from routeloom.marts.refresh import ALL_MARTS, RELIABILITY, refresh_marts
from routeloom.raw.merges import merge_departures
from tests.support.building import at, make_input_df, landed, report
from tests.support.comparing import (
    assert_same_rows,
    run_sql_definition,
    connect_duckdb,
    collect_sorted_tuples,
)


@pytest.fixture
def deliver(spark, inputs, warehouse):
    """Return a function that merges a batch of reports, refreshes marts and compares them to a full rebuild."""

    def merge_and_verify(reports, marts=ALL_MARTS):
        merge_departures(warehouse, make_input_df(spark, "landing_departures", reports))
        refresh_marts(warehouse, marts)
        connection = connect_duckdb(inputs.add(landing_departures=reports))
        for mart in marts:
            expected = run_sql_definition(connection, mart.table.name)
            assert_same_rows(
                warehouse.read(mart.table).select(*expected.column_names), expected
            )

    return merge_and_verify


def test_stored_demand_mart_reflects_timetable_updates(spark, inputs, warehouse_dir):
    inputs.add(
        landing_departures=[report("a", "11-03")],
        landing_stops=[landed(stop_id="A:s", stop_lat=1.0)],
    )
    queries.demand_metrics(spark, inputs.path, warehouse_dir)
    inputs.add(
        landing_departures=[report("b", "11-20")],
        landing_stops=[landed(day="11-15", stop_id="A:s", stop_lat=2.0)],
        landing_routes=[landed(day="11-15", route_id="A:r", route_type=3)],
    )
    mart_df = queries.demand_metrics(spark, inputs.path, warehouse_dir)
    assert collect_sorted_tuples(mart_df, "stop_lat", "route_type") == [
        (2.0, 3),
        (2.0, 3),
    ]
