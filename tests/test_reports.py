"""Tests for report features not covered by the SQL definitions: filters, ordering, exports and approximate counts."""

import csv
import inspect
import shutil

import pytest
from pyspark.sql import functions as F

from routeloom.reports import overview, queries
from routeloom.sql_definitions import definition_names
from tests.support.building import InputFolder, at, landed, report
from tests.support.comparing import (
    assert_same_rows,
    run_sql_definition,
    connect_duckdb,
    collect_sorted_tuples,
    collect_column,
)

AGENCY_FILTERED_QUERIES = [
    name
    for name in definition_names()
    if hasattr(queries, name)
    and "agency" in inspect.signature(getattr(queries, name)).parameters
]


def make_network(agency: str, route_count: int) -> dict[str, list[dict]]:
    """Build landing rows where route n has one trip with n stops and six departure reports, n of them late."""
    ids = {
        route_number: f"{agency}:{route_number}"
        for route_number in range(1, route_count + 1)
    }
    return {
        "landing_stops": [landed(agency, stop_id=stop_id) for stop_id in ids.values()],
        "landing_routes": [
            landed(agency, route_id=route_id, route_short_name=f' "{n}", via')
            for n, route_id in ids.items()
        ],
        "landing_trips": [
            landed(agency, trip_id=route_id, route_id=route_id)
            for route_id in ids.values()
        ],
        "landing_stop_times": [
            landed(
                agency,
                trip_id=trip_id,
                stop_id=ids[stop_number],
                departure_time=f"{stop_number}:00",
            )
            for route_number, trip_id in ids.items()
            for stop_number in range(1, route_number + 1)
        ],
        "landing_departures": [
            report(f"{route_id}/{i}", f"11-30 08:{i}0", 400 * (i < route_number))
            | {
                "agency": agency,
                "global_route_id": route_id,
                "route_short_name": f' "{route_number}", via',
            }
            for route_number, route_id in ids.items()
            for i in range(6)
        ],
    }


@pytest.fixture(scope="module")
def two_agencies(tmp_path_factory) -> str:
    folder = InputFolder(tmp_path_factory.mktemp("both"))
    folder.add(**make_network("A", 3))
    return folder.add(**make_network("B", 5))


@pytest.fixture(scope="module")
def first_agency_alone(tmp_path_factory):
    return connect_duckdb(
        InputFolder(tmp_path_factory.mktemp("alone")).add(**make_network("A", 3))
    )


def test_route_health_is_sorted_and_exported_least_punctual_first(
    spark, two_agencies, tmp_path
):
    health_df = queries.route_health(
        spark, two_agencies, "A", report_folder=str(tmp_path / "report")
    )
    assert collect_column(health_df, "route_id") == ["A:3", "A:2", "A:1"]
    files = sorted((tmp_path / "report").glob("*.csv"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert list(rows[0]) == ["agency", "route", "on-time", "reliability", "utilization"]
    assert [row["route"] for row in rows] == [
        f' "{route_number}", via' for route_number in (3, 2, 1)
    ]


def test_on_time_report_is_sorted_by_ascending_on_time_pct(spark, two_agencies):
    on_time_pcts = collect_column(
        queries.route_on_time_report(spark, two_agencies), "on_time_pct"
    )
    assert on_time_pcts == sorted(on_time_pcts)


def test_approx_network_reach_is_exact_on_sample_data(spark, sample_data):
    sample_dir = sample_data / "sf0.01"
    exact_counts = connect_duckdb(sample_dir).sql(
        """SELECT if(grouping(agency) = 1, 'network', 'agency') AS scope, agency, count(*) AS stop_time_rows,
            count(DISTINCT stop_id) AS approx_stops, count(DISTINCT trip_id) AS approx_trips
        FROM landing_stop_times GROUP BY ROLLUP (agency)"""
    )
    assert_same_rows(
        queries.approx_network_reach(spark, str(sample_dir)),
        exact_counts.to_arrow_table(),
    )


def test_high_cardinality_approx_counts_are_within_tolerance_and_ignore_order_and_duplicates(
    spark,
):
    stop_times_df = spark.range(300_000).selectExpr(
        "string(id % 2) AS agency",
        "string(id) AS trip_id",
        "if(id % 2 = 0, '', NULL) AS stop_id",
    )
    approx_counts = collect_sorted_tuples(
        overview.approx_distinct_stops_and_trips(stop_times_df),
        "agency",
        "approx_stops",
        "approx_trips",
    )
    agency_trips = pytest.approx(150_000, rel=0.05)
    total_trips = pytest.approx(300_000, rel=0.05)
    assert approx_counts == [
        (None, 1, total_trips),
        ("0", 1, agency_trips),
        ("1", 0, agency_trips),
    ]
    shuffled_df = stop_times_df.union(stop_times_df).repartition(7, F.hash("trip_id"))
    assert (
        collect_sorted_tuples(
            overview.approx_distinct_stops_and_trips(shuffled_df),
            "agency",
            "approx_stops",
            "approx_trips",
        )
        == approx_counts
    )


def test_approx_network_reach_is_zero_for_empty_input(spark, inputs):
    assert collect_sorted_tuples(queries.approx_network_reach(spark, inputs.path)) == [
        ("network", None, 0, 0, 0)
    ]


def test_missing_input_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        queries.network_kpis(spark, str(tmp_path / "mistyped"))


def test_report_requires_only_its_source_tables(spark, sample_data, tmp_path):
    sample_dir = sample_data / "sf0.001"
    for table_name in ("landing_routes", "landing_trips", "landing_stop_times"):
        shutil.copy(sample_dir / f"{table_name}.parquet", tmp_path)
    assert_same_rows(
        queries.routes_list(spark, str(tmp_path)),
        run_sql_definition(connect_duckdb(sample_dir), "routes_list"),
    )
