"""Tests for merging landing data into the raw tables."""

import pytest

from routeloom import tables
from routeloom.raw import queries
from routeloom.schemas import get_ingestion_time_column
from tests.support.building import landed, report
from tests.support.comparing import collect_sorted_tuples
from tests.support.failing import crashing_at


def test_incremental_merge_reads_only_rows_after_watermark(
    spark, inputs, warehouse_dir
):
    queries.raw_departures_merge(
        spark,
        inputs.add(landing_departures=[report("a", "11-20 08:00")]),
        warehouse_dir,
    )
    inputs.add(
        landing_departures=[
            report("older", "11-20 07:59"),
            report("newer", "11-20 08:00:00.000001"),
        ]
    )
    assert collect_sorted_tuples(
        queries.raw_departures_merge(spark, inputs.path, warehouse_dir), "id"
    ) == [("a",), ("newer",)]


def test_merge_breaks_ties_by_highest_code_point_and_allows_null_keys(spark, inputs):
    names = [None, "", "Z", "\uffee", "\U0001f68c"]
    stops = [
        landed(stop_id=stop_id, stop_name=name)
        for stop_id in ("s", None)
        for name in names
    ]
    merged_df = queries.raw_stops_merge(
        spark, inputs.add(landing_stops=[*stops, landed(stop_id="s ")])
    )
    assert dict(collect_sorted_tuples(merged_df, "stop_id", "stop_name")) == {
        "s": names[-1],
        None: names[-1],
        "s ": None,
    }


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
    spark, inputs, warehouse
):
    queries.raw_departures_merge(
        spark, inputs.add(landing_departures=[report("a", "11-01")]), warehouse.root.uri
    )
    inputs.add(landing_departures=[report("a", "11-20", delay=60)])
    with crashing_at("raw_departures"):
        queries.raw_departures_merge(spark, inputs.path, warehouse.root.uri)
    assert collect_sorted_tuples(
        warehouse.read(tables.RAW_DEPARTURES), "delay_seconds"
    ) == [(0,)]
    assert collect_sorted_tuples(
        queries.raw_departures_merge(spark, inputs.path, warehouse.root.uri),
        "delay_seconds",
    ) == [(60,)]
