"""Test polled document and message processing against hand-computed results. All inputs are synthetic."""

from routeloom import tables
from routeloom.archive import queries as archive
from routeloom.plans.queries import departure_history_run, stream_topic_run
from routeloom.quality.queries import quality_staging_checks
from routeloom.staging.queries import stg_alerts, stg_stops
from routeloom.streaming.queries import stream_stop_discovery, stream_storage_events
from tests.support.building import (
    at,
    entry,
    epoch,
    item,
    landed,
    message,
    polled,
    route,
)
from tests.support.comparing import rounded, collect_sorted_tuples


def test_archive_kpis_and_route_health_filter_and_count_delays_differently(
    spark, inputs
):
    items = [
        item(9_000 + delay, 9_000, rt_trip_id=str(delay))
        for delay in (-301, 300, 1_800, 1_801)
    ]
    named_route = route(
        *items,
        item(0, 9_000),
        compact_display_short_name={"elements": ["", "7", None, "Bay "]},
    )
    inputs.add(
        departure_files=[
            polled(
                1,
                entry(
                    named_route,
                    route(item(1_030), route_id="A:q"),
                    route(route_id="idle"),
                ),
            )
        ]
    )
    assert rounded(archive.archive_kpis(spark, inputs.path)) == [
        ("A", 2, 6, 40, 11.83),
        ("UNKNOWN", 1, 0, 100, 0),
    ]
    assert collect_sorted_tuples(archive.archive_route_health(spark, inputs.path)) == [
        ("A:q", "A:q", "A", 1, 100, 90, 20, "healthy"),
        ("A:r", "7 Bay ", "A", 5, 20, 0, 100, "critical"),
        ("idle", "idle", "UNKNOWN", 0, 100, 100, 0, "healthy"),
    ]


def test_stop_discovery_keeps_first_record_and_archive_keeps_latest(spark, inputs):
    first = {
        "global_stop_id": "A:s",
        "city_name": "Old Town",
        "agencies": [{"name": "Velm"}],
        "route_type": 11,
    }
    latest = {
        "global_stop_id": "A:s",
        "stop_name": "Quay",
        "city_name": "Port",
        "stop_lat": 90,
        "stop_lon": -180,
    }
    minimal = {
        "global_stop_id": "bare",
        "route_type": 8,
        "stop_lat": 90.5,
        "stop_lon": 0,
    }
    documents = [
        {"location": {"name": "North"}, "stops": [first, None, first]},
        {"stops": [minimal, latest]},
    ]
    folder = inputs.add(
        stop_files=map(polled, (1, 2), documents),
        departure_files=[polled(1, entry(route(item())))],
    )

    discovered_df = stream_stop_discovery(spark, folder).drop("first_seen_at")
    assert collect_sorted_tuples(discovered_df) == [
        ("A:s", "A:s", "North", "A", 1),
        ("bare", "bare", "Unknown", "Unknown", 2),
    ]
    activity = collect_sorted_tuples(
        archive.archive_stop_activity(spark, folder),
        "stop_name",
        "route_type",
        "agency",
        "status",
    )
    assert activity == [("", 8, "UNKNOWN", "inactive"), ("Quay", -1, "A", "active")]
    assert collect_sorted_tuples(archive.archive_cities(spark, folder)) == [
        ("Port", 1, 1)
    ]
    assert collect_sorted_tuples(archive.stops_by_agency(spark, folder)) == [
        ("North", "Velm", "VELMAR", 2, 1),
        ("Unknown", "A", "VELMAR", 1, 1),
        ("Unknown", "UNKNOWN", "OTHER", 1, 1),
    ]
    assert collect_sorted_tuples(stg_stops(spark, folder), "route_type_name") == [
        ("Other",),
        ("Other",),
        ("Trolleybus",),
    ]
    failed_df = quality_staging_checks(spark, folder).filter("NOT passed")
    assert collect_sorted_tuples(failed_df, "column_name", "failed_rows") == [
        ("stop_lat", 2),
        ("stop_lon", 1),
    ]


def test_storage_events_preserve_record_index_when_records_are_skipped(spark, inputs):
    def make_record(key: str, source: str = "aws:s3") -> dict:
        return {
            "eventSource": source,
            "s3": {"bucket": {"name": "made-up"}, "object": {"key": key}},
        }

    notification = message(
        1,
        {
            "Records": [
                make_record("a", "other"),
                None,
                make_record(""),
                make_record("a%20b"),
            ]
        },
        topic="storage-events",
    )
    objects_df = stream_storage_events(
        spark, inputs.add(queue_messages=[notification] * 2)
    )
    assert collect_sorted_tuples(objects_df) == [(0, 1, 3, "made-up", "a%20b")]


def test_every_topic_message_is_ingested_or_rejected_regardless_of_batch_size(
    spark, inputs, warehouse_dir
):
    old = message(1, {"timestamp": "2025-11-28T08:00:00Z"}, "01-01 00:59")
    malformed = message(2, None, "11-28 08:59")
    inputs.add(
        queue_messages=[old, malformed],
        departure_files=[polled(1, entry(route(item(), item())))],
    )
    inputs.add(queue_messages=[old, message(3, {}, topic="storage-events")])
    inputs.add(departure_files=[polled(2, entry(route(item())))])
    expected = [(at("01-01"), 1, 0, 1, 0, 1), (at("11-28 08:00"), 1, 3, 3, 1, 2)]
    for files_per_batch in (1, None):
        assert (
            collect_sorted_tuples(
                stream_topic_run(spark, inputs.path, warehouse_dir, files_per_batch)
            )
            == expected
        )


def test_departure_history_keeps_record_from_first_source(spark, inputs, warehouse):
    def make_message(offset: int, city: str, delay: int | None) -> dict:
        times = {
            "scheduled_departure_time": 1,
            "departure_time": 1,
            "timestamp": str(offset),
        }
        return message(
            offset,
            {"global_route_id": "A:x", "city": city, "delay_seconds": delay} | times,
        )

    # The route and stop share an ID, so the polled departure and the first scheduled departure get the same ID.
    noon = epoch("11-03 12:00")
    days = ("20251103", "20251104")
    delayed_route = route(item(noon + 301, noon, rt_trip_id="t"), route_id="A:x")
    inputs.add(
        departure_files=[polled(1, entry(delayed_route, stop_id="A:x"))],
        landing_trips=[landed(trip_id="t", route_id="x", service_id="s")],
        landing_stop_times=[landed(trip_id="t", stop_id="x", departure_time="12:00")],
        feed_calendar_dates=[
            landed(service_id="s", exception_date=day, exception_type="1")
            for day in days
        ],
        queue_messages=[
            make_message(1, "", 0),
            make_message(2, "", 0),
            make_message(3, "b", -1),
            make_message(4, "Z", None),
            message(5, "{"),
        ],
    )
    assert collect_sorted_tuples(departure_history_run(spark, inputs.path)) == [
        ("A:x", "Z", 1, 1, 4, 75, 75, "warning")
    ]

    scheduled_df = departure_history_run(
        spark, inputs.path, warehouse.root.uri, origins=["scheduled"]
    )
    assert collect_sorted_tuples(scheduled_df) == [
        ("A:x", "Unknown", 0, 2, 0, 100, 0, "healthy")
    ]
    for _ in range(2):
        history_df = departure_history_run(spark, inputs.path, warehouse.root.uri)
        assert rounded(history_df) == [("A:x", "Z", 0, 2, 4, 100, -0.33, "healthy")]
    assert collect_sorted_tuples(
        warehouse.read(tables.REJECTED_MESSAGES), "message_offset"
    ) == [(5,)]
