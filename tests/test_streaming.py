"""Tests that streaming results are independent of batch size and restarts. The malformed messages are synthetic."""

import hashlib
import json

import pytest

from routeloom.plans.queries import live_stream_run
from routeloom.schemas import get_ingestion_time_column
from routeloom.streaming import queries
from routeloom.streaming.messages import parse_reports
from routeloom.streaming.topics import (
    DEPARTURES_TOPIC,
    from_kafka_records,
    select_topic_messages,
)
from tests.support.building import (
    at,
    entry,
    make_input_df,
    item,
    message,
    polled,
    report,
    route,
    read_sample_rows,
)
from tests.support.comparing import (
    assert_same_rows,
    run_sql_definition,
    connect_duckdb,
    collect_sorted_tuples,
)
from tests.support.failing import crashing_at

# Job name -> (input table, crash point). The crash is injected once, after a batch is written but before it is acknowledged.
JOBS = {
    "stream_departure_messages": ("departure_files", None),
    "stream_messages_to_landing": ("queue_messages", "landing_departures"),
    "stream_prediction_changes": ("departure_files", "_commits"),
    "stream_departures_dedup": ("landing_departures", "first_reports"),
    "stream_hourly_counts": ("landing_departures", "hourly_counts"),
    "stream_freshness": ("landing_departures", "stream_activity"),
    "stream_stop_discovery": ("stop_files", "watched_stops"),
    "stream_storage_events": ("queue_messages", "stored_objects"),
}


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_batching_and_crashes(
    spark, sample_data, inputs, warehouse_dir, name
):
    sample_dir, job, (source, crash_point) = (
        sample_data / "sf0.001",
        getattr(queries, name),
        JOBS[name],
    )
    rows = sorted(
        read_sample_rows(sample_dir, source),
        key=lambda row: (
            row[get_ingestion_time_column(source)],
            row.get("ingestion_id"),
        ),
    )
    job(spark, inputs.add(**{source: rows[: len(rows) // 2]}), warehouse_dir)
    inputs.add(**{source: rows[len(rows) // 2 :]})
    if crash_point:
        with crashing_at(crash_point, after=True):
            job(spark, inputs.path, warehouse_dir)
    assert_same_rows(
        job(spark, inputs.path, warehouse_dir),
        run_sql_definition(connect_duckdb(sample_dir), name),
    )


def test_consumer_distinguishes_missing_fields_from_null_and_rejects_invalid_types(
    spark, inputs, warehouse_dir
):
    valid_payloads = [
        {},
        {"global_stop_id": None, "is_real_time": None, "timestamp": "t", "extra": [1]},
    ]
    mistyped_payloads = [
        {"departure_time": "7"},
        {"departure_time": 7.0},
        {"delay_seconds": 2**31},
        {"is_real_time": [1]},
    ]
    malformed_payloads = [
        [{}],
        '{"agency": "A"',
        '{"agency": "A"}}',
        "{'agency': 'A'}",
        "null",
        "7",
        "",
        None,
    ]
    payloads = [*valid_payloads, *mistyped_payloads, *malformed_payloads]
    messages = [message(offset, payload) for offset, payload in enumerate(payloads)]
    queries.stream_messages_to_landing(
        spark, inputs.add(queue_messages=messages * 2), warehouse_dir
    )

    inputs.add(
        queue_messages=[
            *messages,
            message(20, {}),
            message(21, {}, topic="storage-events"),
        ]
    )
    landing_df = queries.stream_messages_to_landing(spark, inputs.path, warehouse_dir)
    assert collect_sorted_tuples(
        landing_df, "message_offset", "id", "is_real_time"
    ) == [
        (0, md5("___"), False),
        (1, md5("None___t"), None),
        (20, md5("___"), False),
    ]
    rejected_df = queries.stream_rejected_messages(spark, inputs.path, warehouse_dir)
    assert [
        problem
        for _, problem in collect_sorted_tuples(
            rejected_df, "message_offset", "problem"
        )
    ] == [
        *["mistyped departure_time"] * 2,
        "mistyped delay_seconds",
        "mistyped is_real_time",
        *["not a JSON object"] * len(malformed_payloads),
    ]


def test_consumer_validation_matches_reference_parser_on_mutated_json(spark):
    def is_valid_payload(payload: str) -> bool:
        try:
            body = json.loads(payload)
        except ValueError:
            return False
        field_types = {
            "departure_time": int,
            "is_real_time": bool,
            "delay_seconds": int,
        }
        return isinstance(body, dict) and all(
            type(body.get(name)) in (field_types[name], type(None))
            for name in field_types
        )

    valid_json = '{"agency": "A\\n", "departure_time": 17, "x": [{"y": 1}], "is_real_time": true, "delay_seconds": null}'
    replacements = ["", *'"{}[],:\\.e-0 \t']
    spans = (
        (position, position + length)
        for position in range(len(valid_json) + 1)
        for length in (0, 1)
    )
    payloads = [
        valid_json[:start] + replacement + valid_json[end:]
        for start, end in spans
        for replacement in replacements
    ]
    messages_df = make_input_df(
        spark,
        "queue_messages",
        (message(offset, payload) for offset, payload in enumerate(payloads)),
    )
    valid_df = parse_reports(
        select_topic_messages(messages_df, DEPARTURES_TOPIC)
    ).filter("problem IS NULL")
    assert {
        payloads[offset]
        for (offset,) in collect_sorted_tuples(valid_df, "message_offset")
    } == set(filter(is_valid_payload, payloads))


def test_trip_state_persists_across_stops_runs_and_weeks(spark, inputs, warehouse_dir):
    def make_poll(ingestion_id, departure_time, day="11-01", stop_id="A:s"):
        return polled(
            ingestion_id,
            entry(route(item(departure_time, trip_search_key="trip")), stop_id=stop_id),
            day,
        )

    inputs.add(
        departure_files=[make_poll(3, 100), make_poll(1, None), make_poll(2, 100)]
    )
    queries.stream_prediction_changes(spark, inputs.path, warehouse_dir)
    inputs.add(
        departure_files=[
            make_poll(4, 100, "11-30", "A:other"),
            make_poll(5, None, "11-30"),
            make_poll(6, 100, "11-30"),
        ]
    )
    changes_df = queries.stream_prediction_changes(spark, inputs.path, warehouse_dir)
    assert collect_sorted_tuples(changes_df, "ingestion_id", "departure_time") == [
        (2, 100),
        (5, None),
        (6, 100),
    ]


def test_merge_archives_only_recent_unseen_messages_with_departure_time(
    spark, inputs, warehouse_dir
):
    def make_departure_message(
        offset, stop_id, received_at="12-01 17:00", departure_time=5
    ):
        body = {
            "global_stop_id": stop_id,
            "scheduled_departure_time": 1,
            "departure_time": departure_time,
        }
        return message(offset, body, received_at)

    messages = [
        make_departure_message(1, "new", "12-01 17:10", departure_time=7),
        make_departure_message(2, "new"),
        make_departure_message(3, "known"),
        make_departure_message(4, "old", "12-01 16:59"),
        make_departure_message(5, "untimed", departure_time=None),
    ]
    inputs.add(
        queue_messages=messages, landing_departures=[report(md5("known___"))] * 2
    )
    inserted_df = queries.stream_recent_merge(spark, inputs.path, warehouse_dir)
    assert collect_sorted_tuples(
        inserted_df, "departure_id", "actual_departure_time"
    ) == [(f"STREAM_{md5('new___')}", 5)]
    assert queries.stream_recent_merge(
        spark, inputs.add(queue_messages=messages), warehouse_dir
    ).isEmpty()


def test_hourly_counts_include_arbitrarily_late_reports(spark, inputs, warehouse_dir):
    inputs.add(landing_departures=[report("a", "11-20"), report("b", "10-01")])
    queries.stream_hourly_counts(spark, inputs.path, warehouse_dir)
    inputs.add(
        landing_departures=[
            report("late", "11-14"),
            report("very late", "10-01 00:59", delay=5),
        ]
    )
    counts_df = queries.stream_hourly_counts(spark, inputs.path, warehouse_dir)
    expected = [(at("10-01"), 2, 1), (at("11-14"), 1, 0), (at("11-20"), 1, 0)]
    assert (
        collect_sorted_tuples(
            counts_df, "hour_start", "departures", "delayed_departures"
        )
        == expected
    )


def test_agency_becomes_inactive_without_recent_reports(spark, inputs, warehouse_dir):
    inputs.add(
        landing_departures=[report("a", "12-01 17:59:18"), report("b", "12-01 09:00")]
    )
    columns = ("total_rows", "recent_rows", "status", "freshness_band", "age_text")
    fresh_df = queries.stream_freshness(spark, inputs.path, warehouse_dir)
    assert collect_sorted_tuples(fresh_df, *columns) == [
        (2, 1, "active", "good", "42s ago")
    ]
    stale_df = queries.stream_freshness(
        spark, inputs.path, warehouse_dir, now=at("12-01 21:20")
    )
    assert collect_sorted_tuples(stale_df, *columns) == [
        (2, 0, "inactive", "bad", "3h 20m ago")
    ]


def test_monitors_incrementally_read_live_run_output(spark, inputs, warehouse_dir):
    for poll_number in (1, 2):
        delayed_item = item(1_060, is_real_time=True)
        live_stream_run(
            spark,
            inputs.add(
                departure_files=[
                    polled(poll_number, entry(route(item(), delayed_item)))
                ]
            ),
            warehouse_dir,
        )
        counts_df = queries.stream_hourly_counts(spark, warehouse_dir, warehouse_dir)
        assert collect_sorted_tuples(counts_df) == [
            ("A", at("11-28 08:00"), 2 * poll_number, poll_number, poll_number)
        ]


def test_producer_discovers_new_files_in_nested_folders(spark, tmp_path, warehouse_dir):
    for hour in (7, 8):
        folder = tmp_path / "polls" / "departure_files" / f"hour={hour}"
        folder.mkdir(parents=True)
        document = entry(route(item(trip_search_key=str(hour))))
        (folder / f"departures_{hour}:00.json").write_text(json.dumps(document))
        published_df = queries.stream_departure_messages(
            spark, str(tmp_path / "polls"), warehouse_dir
        )
    assert collect_sorted_tuples(published_df, "message_key") == [
        ("A:s_A:r_7",),
        ("A:s_A:r_8",),
    ]


def test_kafka_records_are_parsed_as_queue_messages(spark):
    kafka_df = spark.sql(
        """SELECT 'departures' AS topic, 2 AS partition, 9L AS offset, binary('k') AS key,
        binary('{"agency": "A"}') AS value, current_timestamp() AS timestamp"""
    )
    parsed_df = parse_reports(
        select_topic_messages(from_kafka_records(kafka_df), DEPARTURES_TOPIC)
    )
    assert collect_sorted_tuples(
        parsed_df, "partition_no", "message_offset", "agency", "problem"
    ) == [(2, 9, "A", None)]
