"""Incremental runs lose no data and process only what changed. Malformed payloads are synthetic."""

import json
import os
import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from routeloom import tables
from routeloom.catalog import discover_queries
from routeloom.marts import changes
from routeloom.plans.forecasts import departures_as_of
from routeloom.raw.merges import merge_departures
from routeloom.sources.inputs import DEFAULT_NOW
from routeloom.streaming.topics import open_topic
from tests.support.building import (
    InputFolder,
    make_arrow_table,
    at,
    entry,
    make_input_df,
    item,
    landed,
    message,
    polled,
    report,
    route,
)
from tests.support.comparing import (
    assert_same_rows,
    collect_sorted_tuples,
    collect_column,
)

QUERIES = discover_queries()
MARTS = [mart.name for mart in tables.LIVE_MARTS]
# One departure report every three days for three months.
HISTORY = [
    report(str(days_ago), f"{DEFAULT_NOW - timedelta(days_ago):%m-%d} 12:00")
    for days_ago in range(0, 90, 3)
]


@pytest.fixture
def run(spark, inputs, warehouse_dir):
    """Return a function that appends input rows and runs a job against the persistent warehouse."""
    return lambda name, **new_rows: QUERIES[name](
        spark, inputs.add(**new_rows), warehouse_dir
    )


def versions(warehouse) -> list[int]:
    return [table.version() for table in warehouse.tables()]


def get_scanned_partitions(df) -> list[str]:
    return sorted(
        {re.search(r"part=2025-([\d-]+)", path)[1] for path in df.inputFiles()}
    )


@pytest.mark.parametrize("name", [*MARTS, "incremental_marts_run", "live_stream_run"])
def test_incremental_run_with_tied_and_late_rows_matches_full_run(
    spark, inputs, run, name
):
    run(
        name,
        landing_departures=[report("first", landed="11-25")],
        landing_stops=[landed(stop_id="other")],
    )
    next_batch = [
        report("tied", "11-20 08:10", landed="11-25"),
        report("late", "11-20 08:20", landed="10-26"),
    ]
    result_df = run(
        name,
        landing_departures=next_batch,
        landing_stops=[landed(day="10-01", stop_id="A:s", stop_lat=1.0)],
    )
    assert_same_rows(result_df, QUERIES[name](spark, inputs.path))


def test_single_file_table_is_reloaded_after_overwrite(spark, tmp_path, warehouse_dir):
    for count in (1, 3):
        pq.write_table(
            make_arrow_table("landing_departures", HISTORY[:count]),
            tmp_path / "landing_departures.parquet",
        )
        assert (
            QUERIES["crowding_metrics"](spark, str(tmp_path), warehouse_dir).count()
            == count
        )


def test_partitioned_inputs_keep_their_partition_column(spark, tmp_path, warehouse_dir):
    df = make_input_df(spark, "landing_departures", [report("a", agency="[A] b:c")])
    df.write.partitionBy("agency").parquet(str(tmp_path / "landing_departures.parquet"))
    QUERIES["crowding_metrics"](spark, str(tmp_path), warehouse_dir)
    assert collect_column(
        QUERIES["weekly_demand_pattern"](spark, warehouse_dir), "agency"
    ) == ["[A] b:c"]


def test_stream_ingests_file_with_old_modification_time(inputs, run):
    run("stream_departure_messages", departure_files=[polled(1, entry(route(item())))])
    inputs.add(departure_files=[polled(2, entry(route(item())))])
    os.utime(inputs.folder / "departure_files.parquet" / "1.parquet", (1, 1))
    assert run("stream_departure_messages").count() == 2


def test_merge_rewrites_only_partitions_with_updated_rows(spark, warehouse):
    def merge_and_get_rewritten_days(batch) -> list[str]:
        before = set(warehouse.table(tables.RAW_DEPARTURES).folders())
        merge_departures(warehouse, make_input_df(spark, "landing_departures", batch))
        return sorted(
            {
                folder[-5:]
                for folder in before
                - set(warehouse.table(tables.RAW_DEPARTURES).folders())
            }
        )

    merge_and_get_rewritten_days(HISTORY)
    assert merge_and_get_rewritten_days([report("new", "11-28 12:05")]) == []
    versions_before = versions(warehouse)
    assert (
        merge_and_get_rewritten_days(
            [*HISTORY, report("3", "11-28 12:00", landed="11-27")]
        )
        == []
    )
    assert versions(warehouse) == versions_before
    assert merge_and_get_rewritten_days(
        [report("3", "11-25 12:30", landed="11-29")]
    ) == ["11-28"]
    assert warehouse.read(tables.RAW_DEPARTURES).count() == len(HISTORY) + 1


def test_single_day_change_reaggregates_only_surrounding_days(
    spark, inputs, run, monkeypatch
):
    run(
        "reliability_metrics",
        landing_departures=[*HISTORY, report("night before", "11-15 23:50")],
    )
    aggregated_ids = set()
    original_involved = changes._involved

    def involved_spy(changed, departures):
        aggregated_ids.update(collect_column(departures, "id"))
        return original_involved(changed, departures)

    monkeypatch.setattr(changes, "_involved", involved_spy)
    mart_df = run(
        "reliability_metrics", landing_departures=[report("new", "11-16 00:10")]
    )
    assert aggregated_ids == {"night before", "new", "15"}
    assert_same_rows(mart_df, QUERIES["reliability_metrics"](spark, inputs.path))


def test_stop_update_rewrites_only_affected_weekly_partitions(run, warehouse):
    run(
        "demand_metrics",
        landing_departures=[
            *HISTORY,
            report("once", "11-04", global_stop_id="A:moved"),
        ],
    )
    before = set(warehouse.table(tables.DEMAND_METRICS).folders())
    mart_df = run(
        "demand_metrics", landing_stops=[landed(stop_id="A:moved", stop_lat=2.0)]
    )
    assert collect_sorted_tuples(mart_df.filter("stop_lat = 2"), "stop_global_id") == [
        ("A:moved",)
    ]
    assert [
        folder[-5:]
        for folder in before - set(warehouse.table(tables.DEMAND_METRICS).folders())
    ] == ["11-03"]


@pytest.mark.parametrize(
    "name",
    [
        "polled_files_run",
        "schedule_batch_run",
        "stream_reliability_refresh",
        "stream_demand_refresh",
    ],
)
def test_rerun_skips_processed_inputs_and_writes_nothing(inputs, run, warehouse, name):
    files = [polled(1, entry(route(item()))), polled(2, "broken")]
    first_result = run(
        name, landing_departures=HISTORY[:2], departure_files=files
    ).toArrow()
    versions_before = versions(warehouse)
    for file in inputs.folder.glob("*/*.parquet"):
        stat = file.stat()
        file.write_bytes(bytes(stat.st_size))
        os.utime(file, ns=(stat.st_atime_ns, stat.st_mtime_ns))
    assert_same_rows(run(name), first_result)
    assert versions(warehouse) == versions_before


def test_late_file_in_directory_source_is_staged_and_archived(
    spark, tmp_path, warehouse_dir
):
    (folder := tmp_path / "polls" / "departure_files").mkdir(parents=True)
    for number, modified_at in enumerate((at("11-28"), at("10-01")), 1):
        file = folder / f"departures_[{number}] 10:52.json"
        file.write_text(json.dumps(entry(route(item(number, number)))))
        os.utime(file, (modified_at.timestamp(),) * 2)
        inventory_df = QUERIES["polled_files_run"](
            spark, str(folder.parent), warehouse_dir
        )
        counts = dict(collect_sorted_tuples(inventory_df, "table_name", "row_count"))
        assert (
            counts["raw_departure_documents"]
            == counts["stg_departures"]
            == counts["archive_departures"]
            == number
        )


def test_departures_as_of_reads_landing_table_only_for_past_times(run, warehouse):
    run(
        "live_stream_run",
        landing_departures=[report("a", delay=5), report("a", delay=9, landed="11-30")],
    )
    for as_of, table, delay in (
        (DEFAULT_NOW, "raw_departures", 9),
        (at("11-29"), "landing_departures", 5),
    ):
        departures_df = departures_as_of(warehouse, as_of)
        assert all(f"/{table}/" in path for path in departures_df.inputFiles())
        assert collect_column(departures_df, "delay_seconds") == [delay]


def test_standalone_consumer_reads_topic_with_multiple_producers(
    spark, tmp_path, warehouse_dir
):
    for number in (1, 2):
        folder = InputFolder(tmp_path / f"site{number}").add(
            departure_files=[polled(number, entry(route(item())))]
        )
        QUERIES["stream_departure_messages"](
            spark, folder, warehouse_dir, topic="north"
        )
        consumed_df = QUERIES["stream_messages_to_landing"](
            spark, warehouse_dir, warehouse_dir, topic="north"
        )
        assert consumed_df.count() == number


def test_kafka_reader_starts_at_earliest_offset_with_bounded_batches(warehouse):
    assert open_topic(
        warehouse, "north", "broker.example:9092", messages_per_batch=100
    ).reader_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "north",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "100",
    }


def test_json_with_trailing_content_is_rejected(run):
    suffixes = (',"x":1', ',"end"', ",{}", ",null", '],"x":[{}', ',"is_whole":true}')
    payloads = ['{"agency": "A"}' + suffix for suffix in suffixes]
    assert run(
        "stream_messages_to_landing", queue_messages=map(message, range(9), payloads)
    ).isEmpty()
    assert collect_column(run("stream_rejected_messages"), "problem") == [
        "not a JSON object"
    ] * len(payloads)
    assert run(
        "departure_files_load", departure_files=map(polled, range(9), payloads)
    ).isEmpty()
