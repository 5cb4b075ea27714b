"""Test loading, archiving, staging and backfilling polled JSON files. Malformed payloads are synthetic."""

import json
import os

import pytest

from routeloom import tables
from routeloom.archive import queries as archive
from routeloom.ingest import queries as ingest
from routeloom.ingest.poll_archive import DocumentArchive
from routeloom.staging import queries as staging
from tests.support.building import at, entry, item, polled, route, read_sample_rows
from tests.support.comparing import (
    assert_same_rows,
    run_sql_definition,
    connect_duckdb,
    collect_sorted_tuples,
)
from tests.support.failing import crashing_at

TRUNCATED_JSON = json.dumps(entry(route(item())))[:-5]


def test_departure_files_load_accepts_json_objects_and_rejects_other_payloads(
    spark, inputs, warehouse
):
    timestamped = entry() | {"timestamp": "2025-11-20T08:05:09Z"}
    inputs.add(
        departure_files=[
            polled(1, timestamped),
            polled(2, {"timestamp": None}),
            polled(3, [entry()]),
        ]
    )
    ingest.departure_files_load(
        spark, inputs.path, warehouse.root.uri, dry_run=True
    ).collect()
    assert not warehouse.root.exists()

    ingest.departure_files_load(spark, inputs.path, warehouse.root.uri)
    inputs.add(departure_files=[polled(4, {}), polled(5, TRUNCATED_JSON)])
    loaded_df = ingest.departure_files_load(spark, inputs.path, warehouse.root.uri)
    assert collect_sorted_tuples(
        loaded_df,
        "ingestion_id",
        "stop_global_id",
        "fetch_timestamp",
        "has_required_fields",
    ) == [
        (1, "A:s", at("11-20 08:05:09"), True),
        (2, "", None, False),
        (4, "", at("11-28 08:04"), False),
    ]
    rejected = collect_sorted_tuples(
        warehouse.read(tables.REJECTED_FILES), "source_file"
    )
    assert rejected == [("live/poll_3.json",), ("live/poll_5.json",)]


def test_stop_files_load_stores_stop_list_as_raw_json(spark, inputs, warehouse):
    stops = [{"global_stop_id": "A:1", "stop_name": None}, None]
    inputs.add(
        stop_files=[
            polled(1, {"location": {"lat": 1.5}, "stops": stops}),
            polled(2, {"stops": 7}),
        ]
    )
    loaded_df = ingest.stop_files_load(spark, inputs.path, warehouse.root.uri)
    assert collect_sorted_tuples(loaded_df.drop("source_file")) == [
        (1, 1.5, 0.0, 2),
        (2, 0.0, 0.0, 0),
    ]
    stored_rows = collect_sorted_tuples(
        warehouse.read(tables.RAW_STOP_DOCUMENTS), "ingestion_id", "raw_json"
    )
    assert [json.loads(payload) for _, payload in stored_rows] == [
        {"stops": stops},
        {"stops": []},
    ]


def test_loads_polled_files_from_partitioned_directory(spark, tmp_path):
    for source, filename in (
        ("departure_files", "departures_07:30:00.json"),
        ("stop_files", "stops_1.json"),
    ):
        partition_dir = (
            tmp_path / source / "year=2025" / "month=11" / "day=09" / "hour=07"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "notes.json").write_text("{}")
        (partition_dir / filename).write_text(
            json.dumps(entry() | {"stops": [{}]}, indent=2)
        )
        os.utime(partition_dir / filename, (0, at("11-09 07:30").timestamp()))
    loaded_df = ingest.departure_files_load(spark, str(tmp_path))
    assert collect_sorted_tuples(loaded_df, "folder_hour", "fetch_timestamp") == [
        (at("11-09 07:00"), at("11-09 07:30"))
    ]
    assert collect_sorted_tuples(
        ingest.stop_files_load(spark, str(tmp_path)), "stops_count"
    ) == [(1,)]


def test_input_table_takes_precedence_over_directory_with_same_name(spark, inputs):
    (inputs.folder / "stop_files").mkdir()
    assert (
        ingest.stop_files_load(spark, inputs.add(stop_files=[polled(1, {})])).count()
        == 1
    )


def test_documents_and_notifications_are_written_exactly_once_after_crash(
    spark, inputs, warehouse
):
    payloads = ['{\r\n "name": "Gare \\u00e9 é"\n}', TRUNCATED_JSON, ""]
    files = [
        polled(index, payload, "11-09 07:15:00.123456")
        for index, payload in enumerate(payloads)
    ]
    reingested_file = files[0] | {
        "ingestion_id": 9,
        "ingestion_timestamp": at("11-10 09:00"),
    }
    inputs.add(departure_files=[*files, reingested_file])
    with crashing_at("document_notices"):
        ingest.departure_files_archive(spark, inputs.path, warehouse.root.uri)
    for _ in range(2):
        folders_df = ingest.departure_files_archive(
            spark, inputs.path, warehouse.root.uri
        )
        assert collect_sorted_tuples(folders_df, "folder", "document_count") == [
            ("year=2025/month=11/day=09/hour=07", 3)
        ]

    stored_df = DocumentArchive(warehouse, "departures").read()
    assert [
        payload
        for _, payload in collect_sorted_tuples(stored_df, "source_file", "raw_json")
    ] == payloads
    notifications_df = warehouse.read(tables.DOCUMENT_NOTICES)
    assert collect_sorted_tuples(
        notifications_df, "document_id", "path"
    ) == collect_sorted_tuples(stored_df, "document_id", "path")
    assert set(collect_sorted_tuples(notifications_df, "type", "timestamp")) == {
        ("departures", at("11-09 07:15:00.123456"))
    }


def test_normalize_returns_same_counts_for_every_document_shape(spark, inputs):
    itineraries = [
        None,
        {"schedule_items": [item(), None, 7]},
        {"schedule_items": [item(), item()]},
        {},
    ]
    stop_entry = entry(route(itineraries=itineraries), None, route(itineraries=None))
    flat_entry = stop_entry | {
        "departures": stop_entry["departures"]["route_departures"]
    }
    documents = [
        stop_entry,
        {"departures": {"A:s": stop_entry}},
        {"departures": [stop_entry, None]},
        [flat_entry, entry(stop_id="")],
        TRUNCATED_JSON,
    ]
    inputs.add(
        departure_files=[
            polled(index, document) for index, document in enumerate(documents)
        ]
    )
    counts_df = archive.departure_files_normalize(spark, inputs.path).drop(
        "ingestion_id", "stop_name"
    )
    assert collect_sorted_tuples(counts_df) == [
        (shape, "A:s", 2, 3, 1) for shape in ("bare", "keyed", "listed", "single")
    ]


def test_archive_keeps_latest_prediction_regardless_of_load_order(
    spark, inputs, warehouse
):
    ordered_entries = {
        "z": entry(route(item(1_100))),
        "a": entry(route(item(1_200), item(1_300))),
    }
    inputs.add(
        departure_files=[
            polled(2, {"departures": ordered_entries}),
            polled(3, TRUNCATED_JSON),
        ]
    )
    archive.archive_departures_load(spark, inputs.path, warehouse.root.uri)
    inputs.add(
        departure_files=[
            polled(1, entry(route(item(1_900), item(0, None, rt_trip_id="t"))))
        ]
    )
    loaded_df = archive.archive_departures_load(spark, inputs.path, warehouse.root.uri)
    assert dict(collect_sorted_tuples(loaded_df, "departure_id", "delay_seconds")) == {
        "A:s_A:r__1000": 300,
        "A:s_A:r_t_None": None,
    }
    assert collect_sorted_tuples(
        warehouse.read(tables.REJECTED_FILES), "source_file"
    ) == [("live/poll_3.json",)]


@pytest.mark.parametrize(
    "job",
    [
        staging.stg_departures,
        staging.stg_routes,
        staging.stg_stops,
        staging.stg_alerts,
        archive.archive_routes_load,
    ],
)
def test_incremental_load_matches_full_load(
    spark, sample_data, inputs, warehouse_dir, job
):
    sample_dir = sample_data / "sf0.001"
    source = "stop_files" if job is staging.stg_stops else "departure_files"
    files = sorted(
        read_sample_rows(sample_dir, source),
        key=lambda file: file["ingestion_timestamp"],
    )
    for batch in (files[: len(files) // 2], files[len(files) // 2 :], []):
        stored_df = job(spark, inputs.add(**{source: batch}), warehouse_dir)
    assert_same_rows(
        stored_df, run_sql_definition(connect_duckdb(sample_dir), job.__name__)
    )


def test_incremental_staging_reads_only_files_at_or_after_watermark(
    spark, inputs, warehouse
):
    fares = [{"price_min": {"value": 2.5}}, {"price_min": {"value": 4}}]
    inputs.add(
        departure_files=[
            polled(5, entry(route(route_id="first", fares=fares)), "11-28 08:00")
        ]
    )
    staging.stg_routes(spark, inputs.path, warehouse.root.uri)
    file_at_watermark = polled(6, entry(route(route_id="tied")), "11-28 08:00")
    inputs.add(
        departure_files=[
            file_at_watermark,
            polled(1, entry(route(route_id="older")), "11-28 07:59"),
        ]
    )
    routes_df = staging.stg_routes(spark, inputs.path, warehouse.root.uri)
    assert collect_sorted_tuples(routes_df, "route_global_id", "min_fare") == [
        ("first", 2.5),
        ("tied", None),
    ]
    assert (
        json.loads(
            warehouse.read(tables.STG_ROUTES).filter("min_fare > 0").first().fares
        )
        == fares
    )


def test_staging_uses_fallback_fields_when_enabled(spark, inputs):
    inputs.add(
        departure_files=[
            polled(1, entry(route(item(rt_trip_id="live"), mode_name="Ferry")))
        ]
    )
    assert collect_sorted_tuples(
        staging.stg_routes(spark, inputs.path), "route_type"
    ) == [(99,)]
    assert collect_sorted_tuples(
        staging.stg_routes(spark, inputs.path, fall_back=True), "route_type"
    ) == [(4,)]
    assert collect_sorted_tuples(
        staging.stg_departures(spark, inputs.path, fall_back=True), "trip_id"
    ) == [("live",)]
