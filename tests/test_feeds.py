"""Tests for parsing, loading and syncing GTFS archives. The corrupt archives are synthetic."""

import csv
import io
import json
from datetime import date
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from routeloom import tables
from routeloom.ingest import queries
from routeloom.ingest.landing import import_landing
from routeloom.sources import feeds, zip_members
from routeloom.sources.inputs import Inputs
from routeloom.timetable.queries import historical_departures
from tests.support import plain_feeds
from tests.support.building import (
    at,
    make_download,
    feed,
    make_input_df,
    landed,
    read_sample_rows,
    make_zip,
)
from tests.support.comparing import (
    assert_has_rows,
    assert_same_rows,
    collect_sorted_tuples,
)
from tests.support.failing import crashing_at

LANDING_NAMES = [spec.name for spec in (*tables.LANDING_TIMETABLE, tables.LOAD_HISTORY)]
LATIN_1_STOPS = "stop_id\nGare Saint-Rémy\n".encode("latin-1")


def make_zip_with_bad_checksum(members: dict) -> bytes:
    return make_zip(members).replace(b"Quay", b"Quax")


@pytest.fixture(scope="module")
def sample(sample_data):
    return sample_data / "sf0.01"


@pytest.fixture(scope="module")
def sample_landing(sample):
    return {name: read_sample_rows(sample, name) for name in LANDING_NAMES}


@settings(max_examples=500, deadline=None, database=None)
@given(body=st.text(alphabet='a",\r\n ', max_size=60), size=st.integers(1, 20))
def test_splitting_csv_into_blocks_preserves_rows(body, size):
    csv_text = f"x,y\n{body}"
    expected = [
        (row["x"], row["y"])
        for row in csv.DictReader(io.StringIO(csv_text, newline=""))
    ]
    blocks = zip_members.iter_csv_blocks(
        zip_members.open_archive(make_zip({"m": csv_text})), "m", size
    )
    parsed = (
        zip_members.parse_csv_block(header, block, ["x", "y"])
        for header, block in blocks
    )
    assert [
        row for x, y in parsed for row in zip(x.to_pylist(), y.to_pylist(), strict=True)
    ] == expected


def test_large_member_is_parsed_in_multiple_blocks(spark):
    csv_body = "".join(f'{i},"line\nbreak, {i:0200}"\n' for i in range(15_000))
    archive = make_download(
        "A", "11-01", feed(stop_times=f"stop_sequence,stop_headsign\n{csv_body}")
    )
    unpacked_df = feeds.unpack_archives(
        make_input_df(spark, "feed_archives", [archive]), [feeds.STOP_TIMES]
    )
    assert unpacked_df.filter("block IS NOT NULL").count() > 2
    is_intact = F.col("stop_headsign") == F.format_string(
        "line\nbreak, %0200d", "stop_sequence"
    )
    counts_df = feeds.parse_landing_rows(unpacked_df, feeds.STOP_TIMES).agg(
        F.count("*"), F.count_if(is_intact)
    )
    assert collect_sorted_tuples(counts_df) == [(15_000, 15_000)]


def test_small_members_are_distributed_across_partitions_and_keep_source_agency(spark):
    agencies = [f"A{i}" for i in range(1_200)]
    archives_df = make_input_df(
        spark,
        "feed_archives",
        [make_download(name, "11-01", feed(name)) for name in agencies],
    )
    stops_df = feeds.parse_landing_rows(
        feeds.unpack_archives(archives_df, [feeds.STOPS]), feeds.STOPS
    )
    rows = collect_sorted_tuples(
        stops_df.select("agency", "stop_id", F.spark_partition_id())
    )
    assert [(agency, stop_id) for agency, stop_id, _ in rows] == [
        (name, name) for name in sorted(agencies)
    ]
    assert (
        len({partition_id for *_, partition_id in rows})
        == spark.sparkContext.defaultParallelism
    )


def test_parser_maps_columns_by_header_and_parses_numbers_strictly(spark, inputs):
    stop_times = (
        "\ufeff\r\nstop_sequence,note,trip_id,stop_headsign,timepoint\r\n"
        ' 7 ,x, t1,"Quay, ""north""\r\nside",0,surplus\r\n'
        "\r\n"
        "1.0,x,t2,,\r\n"
        "-3,x,t3"
    )
    unreadable = [
        feed(stops=LATIN_1_STOPS),
        make_zip_with_bad_checksum(feed()),
        make_zip(feed())[:-30],
        b"",
    ]
    archives = [
        make_download("B", f"11-0{day}", content)
        for day, content in enumerate(unreadable, start=1)
    ]
    inputs.add(
        feed_archives=[
            make_download("A", "11-01", feed(stop_times=stop_times, routes=None)),
            *archives,
        ]
    )
    parsed_df = queries.feed_stop_times_parse(spark, inputs.path)
    assert collect_sorted_tuples(
        parsed_df,
        "trip_id",
        "stop_sequence",
        "stop_headsign",
        "timepoint",
        "stop_id",
        "feed_id",
    ) == [
        (" t1", 7, 'Quay, "north"\r\nside', 0, None, "A_20251101"),
        ("t2", 0, "", 1, None, "A_20251101"),
        ("t3", -3, None, 1, None, "A_20251101"),
    ]


def test_sample_stop_times_match_reference(spark, sample):
    parsed_feeds = filter(
        None, map(plain_feeds.landing_rows, read_sample_rows(sample, "feed_archives"))
    )
    expected = [
        row for parsed_feed in parsed_feeds for row in parsed_feed["stop_times"]
    ]
    assert_has_rows(queries.feed_stop_times_parse(spark, str(sample)), expected)


def test_sample_load_matches_sequential_reference(
    spark, sample, sample_landing, warehouse
):
    expected = plain_feeds.load(
        read_sample_rows(sample, "feed_archives"), sample_landing, skip_landed=True
    )
    for _ in range(2):
        queries.feed_landing_load(spark, str(sample), warehouse.root.uri)
        for spec in (*tables.LANDING_TIMETABLE, tables.LOAD_HISTORY):
            assert_has_rows(warehouse.read(spec), expected[spec.name])


def test_all_agencies_option_loads_new_versions_of_existing_timetables(
    spark, sample, sample_landing, warehouse
):
    expected = plain_feeds.load(
        read_sample_rows(sample, "feed_archives"), sample_landing, skip_landed=False
    )
    queries.feed_landing_load(spark, str(sample), warehouse.root.uri, all_agencies=True)
    for spec in (*tables.LANDING_TIMETABLE, tables.LOAD_HISTORY):
        assert_has_rows(warehouse.read(spec), expected[spec.name])


def test_sample_reload_replaces_only_downloaded_feeds(
    spark, sample, sample_landing, warehouse_dir
):
    expected = plain_feeds.load(
        read_sample_rows(sample, "feed_archives"), sample_landing, skip_landed=False
    )
    for _ in range(2):
        assert_has_rows(
            queries.feed_stops_reload(spark, str(sample), warehouse_dir),
            expected["landing_stops"],
        )


def test_load_is_atomic_and_skips_agency_once_it_has_stops(spark, inputs, warehouse):
    inputs.add(
        landing_stops=[landed("OLD", stop_id="kept")],
        landing_routes=[landed("NEW", "11-03", route_id="replaced")],
        feed_archives=[
            make_download("OLD", "11-01", feed("skipped")),
            make_download("NEW", "11-01", b"<html>"),
            make_download("NEW", "11-02", feed("early", stops="stop_id\n\n")),
            make_download("NEW", "11-03 08:00", feed("same_day", stops=None)),
            make_download("NEW", "11-03 09:00", feed("first")),
            make_download("NEW", "11-03 10:00", feed("too_late")),
            make_download("BARE", "11-04", {"readme.md": ""}),
        ],
    )
    import_landing(warehouse, Inputs(spark, inputs.path))
    with crashing_at("_commits"):
        queries.feed_landing_load(spark, inputs.path, warehouse.root.uri)
    assert [warehouse.read(spec).count() for spec in tables.LANDING_TIMETABLE] == [
        1,
        1,
        0,
        0,
    ]

    history_df = queries.feed_landing_load(spark, inputs.path, warehouse.root.uri)
    records_loaded = dict(
        collect_sorted_tuples(history_df, "feed_id", "records_loaded")
    )
    assert records_loaded == {"NEW_20251102": 3, "NEW_20251103": 4, "BARE_20251104": 0}
    assert collect_sorted_tuples(warehouse.read(tables.LANDING_STOPS), "stop_id") == [
        ("first",),
        ("kept",),
    ]
    assert collect_sorted_tuples(warehouse.read(tables.LANDING_ROUTES), "route_id") == [
        ("r",),
        ("r",),
    ]
    assert collect_sorted_tuples(
        warehouse.read(tables.REJECTED_FILES), "source_file"
    ) == [("gtfs/NEW/raw/1101_0000.zip",)]


def test_reloading_feed_without_stops_deletes_its_existing_stops(spark, inputs):
    stops = [
        landed("A", "11-01", stop_id="gone"),
        landed("A", "10-01", stop_id="other feed"),
    ]
    inputs.add(
        landing_stops=stops,
        feed_archives=[make_download("A", "11-01", feed(stops=None))],
    )
    assert collect_sorted_tuples(
        queries.feed_stops_reload(spark, inputs.path), "stop_id"
    ) == [("other feed",)]


def test_reads_archives_from_zip_files_and_extracted_directories(spark, tmp_path):
    gtfs_dir = tmp_path / "feed_archives" / "gtfs"
    (gtfs_dir / "ZIPPED").mkdir(parents=True)
    (gtfs_dir / "ZIPPED" / "feed.zip").write_bytes(make_zip(feed("z")))
    (gtfs_dir / "LOOSE" / "v1").mkdir(parents=True)
    for name, content in feed("l").items():
        (gtfs_dir / "LOOSE" / "v1" / name).write_text(content)
    parsed_df = queries.feed_stop_times_parse(spark, str(tmp_path))
    assert collect_sorted_tuples(parsed_df, "agency", "stop_id") == [
        ("LOOSE", "l"),
        ("ZIPPED", "z"),
    ]


def test_extracted_directories_load_atomically_without_zipping(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(zip_members, "pack")
    for agency, members in {
        "SOUND": feed(),
        "GARBLED": feed(routes=LATIN_1_STOPS),
    }.items():
        (agency_dir := tmp_path / "feed_archives" / "gtfs" / agency).mkdir(parents=True)
        for name, content in members.items():
            (agency_dir / name).write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
    assert collect_sorted_tuples(
        queries.feed_landing_load(spark, str(tmp_path)), "agency", "records_loaded"
    ) == [("SOUND", 4)]


def test_stop_times_limit_can_be_disabled_and_total_count_is_always_recorded(
    spark, inputs, warehouse
):
    inputs.add(
        feed_archives=[
            make_download("A", "11-01", feed(stop_times="trip_id\n" + "t\n" * 1_200))
        ]
    )
    for limit, expected_count in {1_000: 1_000, 0: 1_200}.items():
        summary_df = queries.feed_documents_load(
            spark, inputs.path, warehouse.root.uri, stop_times=limit
        )
        assert collect_sorted_tuples(summary_df, "stop_time_count") == [
            (expected_count,)
        ]
        assert (
            warehouse.read(tables.RAW_FEEDS).first().row_counts["stop_times"] == 1_200
        )


def test_backfills_departures_from_downloaded_calendars(spark, inputs, warehouse_dir):
    calendars = {
        "calendar": "service_id,saturday,sunday,start_date,end_date\ndaily,1,1,20251122,20251130\n",
        "calendar_dates": "service_id,date,exception_type\ndaily,20251122,2\ndaily,20251224,1\n",
    }
    stale_rows = [
        landed("A", service_id="old", exception_date="20250101", exception_type="1")
    ]
    inputs.add(
        feed_archives=[make_download("A", "11-01", feed(**calendars))],
        feed_calendar_dates=stale_rows,
    )
    date_ranges_df = queries.feed_calendars_load(spark, inputs.path, warehouse_dir)
    assert collect_sorted_tuples(date_ranges_df) == [
        ("A", "A_20251101", date(2025, 11, 23), date(2025, 12, 24), 4)
    ]

    queries.feed_landing_load(spark, inputs.path, warehouse_dir)
    backfilled_df = historical_departures(spark, warehouse_dir, warehouse_dir)
    departure_times_df = backfilled_df.select(
        F.timestamp_seconds("scheduled_departure_time")
    )
    assert collect_sorted_tuples(departure_times_df) == [
        (at(f"11-{day} 08:00"),) for day in (23, 29, 30)
    ]


def test_nested_feed_documents_match_reference(spark, sample, inputs, warehouse):
    large_feed = feed(
        stop_times="trip_id\n" + "".join(f"t{i}\n" for i in range(1, 1_100))
    )
    synthetic = [
        make_download("A", "11-01", large_feed),
        make_download("B", "11-01", feed(stops=LATIN_1_STOPS)),
    ]
    archives = read_sample_rows(sample, "feed_archives") + synthetic

    def build_expected_summary(archive):
        members = plain_feeds.members(archive) or {}
        path_parts = archive["source_file"].split("/")
        member_names = ("routes", "stops", "trips", "stop_times", "calendar")
        rows = {
            name: plain_feeds.parse_csv_rows(members.get(f"{name}.txt", b"")) or []
            for name in member_names
        }
        rows["stop_times"] = rows["stop_times"][:1_000]
        return {
            "source_file": archive["source_file"],
            "path_agency": (
                path_parts[path_parts.index("gtfs") + 1]
                if "gtfs" in path_parts[:-1]
                else "UNKNOWN"
            ),
            "file_size_bytes": len(archive["zip_bytes"]),
            "last_trip_id": (
                rows["stop_times"][-1].get("trip_id") if rows["stop_times"] else None
            ),
        } | {
            f"{name.removesuffix('s')}_count": len(rows[name]) for name in member_names
        }

    inputs.add(feed_archives=archives)
    dry_run_df = queries.feed_documents_load(
        spark, inputs.path, warehouse.root.uri, dry_run=True
    )
    assert_has_rows(dry_run_df, map(build_expected_summary, archives))
    assert not warehouse.root.exists()
    for _ in range(2):
        assert_same_rows(
            queries.feed_documents_load(spark, inputs.path, warehouse.root.uri),
            dry_run_df,
        )
    stored_feed = warehouse.read(tables.RAW_FEEDS).filter("path_agency = 'A'").first()
    assert stored_feed.stops == [{"stop_id": "s", "stop_name": "Quay"}]


def test_sample_sync_matches_reference_including_edge_case_names(spark, sample, inputs):
    edge_cases = [
        make_download(agency, "11-01", feed() | {f"{'駅' * 200}.txt": ""})
        for agency in ("", "..", "線" * 90)
    ]
    archives = read_sample_rows(sample, "feed_archives") + edge_cases
    results_df = queries.feed_sync(spark, inputs.add(feed_archives=archives))
    assert_has_rows(
        results_df.drop("agency", "sync_date", "run_status"),
        map(plain_feeds.sync_outcome, archives),
    )


def test_sync_validates_all_archives_and_stores_valid_ones(
    spark, inputs, warehouse_dir, caplog
):
    valid_archive = make_download(
        "A",
        "11-01 08:00",
        feed(calendar_dates="date\n") | {"../up.txt": "x", "logo.png": ""},
    )
    inputs.add(
        feed_archives=[
            valid_archive,
            make_download("B", "11-02 08:00", make_zip_with_bad_checksum(feed())),
            make_download(
                "C",
                "11-02 09:00",
                feed(trips=None, routes=None) | {"Trips.txt": "", "sub/routes.txt": ""},
            ),
            make_download("D", "11-03 08:00", make_zip(feed())[:-30]),
            make_download("E", "11-03 09:00", b"PK"),
        ]
    )
    columns = (
        "agency",
        "status",
        "problem",
        "missing_members",
        "has_calendar",
        "extracted_files",
        "run_status",
    )
    for _ in range(2):
        assert collect_sorted_tuples(
            queries.feed_sync(spark, inputs.path, warehouse_dir), *columns
        ) == [
            ("A", "success", None, "", True, 6, "success"),
            ("B", "success", None, "", False, 4, "partial_success"),
            (
                "C",
                "error",
                "missing_members",
                "routes.txt,trips.txt",
                False,
                0,
                "partial_success",
            ),
            ("D", "error", "bad_zip", None, None, 0, "error"),
            ("E", "error", "not_zip", None, None, 0, "error"),
        ]
    assert "1 stored feeds have no calendar" in caplog.text

    gtfs_dir = Path(warehouse_dir, "files", "gtfs")
    assert sorted(agency_dir.name for agency_dir in gtfs_dir.iterdir()) == ["A", "B"]
    (zip_path,) = gtfs_dir.glob("A/raw/year=2025/month=11/day=01/*.zip")
    assert zip_path.read_bytes() == valid_archive["zip_bytes"]
    (extracted_dir,) = gtfs_dir.glob("A/extracted/year=2025/month=11/day=01/*")
    assert len(list(extracted_dir.iterdir())) == 6
    assert (extracted_dir / "stops.txt").read_text() == feed()["stops.txt"]
    (metadata_path,) = gtfs_dir.glob("B/metadata/year=2025/month=11/day=02/*.json")
    assert json.loads(metadata_path.read_text())["damaged"] == ["stops.txt"]
