"""Guard the query plan properties that jobs need to scale against regressions from code changes or upgrades."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.catalog import discover_queries
from routeloom.operators.joins import lookup_join
from routeloom.raw.current import Timetable
from routeloom.reports.network import Network
from routeloom.session import configure
from routeloom.views import open_tables
from tests.support.building import landed
from tests.support.comparing import collect_column


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan(spark, sample_data, plan_of):
    return lambda name: plan_of(
        discover_queries()[name](spark, str(sample_data / "sf0.001"))
    )


def find_table_scan(plan: str, table: str) -> str:
    (scan,) = (
        section for section in plan.split("\n\n") if f"/{table}.parquet" in section
    )
    return scan


def test_ids_are_partially_deduplicated_before_shuffle(plan):
    assert re.search(
        r"Arguments: \[id#\d+\], .*, 1, Partial", plan("approx_delay_medians")
    )


def test_stop_times_count_prunes_scan_to_key_columns(plan):
    assert "struct<trip_id:string,stop_id:string,stop_sequence:int>" in find_table_scan(
        plan("network_kpis"), "landing_stop_times"
    )


def test_trips_are_filtered_by_agency_before_stop_times_join(spark, inputs):
    inputs.add(
        landing_routes=[landed("A", route_id="own"), landed("B", route_id="other")],
        landing_trips=[
            landed("B", trip_id=name, route_id=name) for name in ("own", "other")
        ],
        landing_stop_times=[landed("B", trip_id=name) for name in ("own", "other")],
    )
    assert collect_column(
        Network(Timetable(open_tables(spark, inputs.path)), "A").calls, "trip_id"
    ) == ["own"]


def test_feed_load_plan_does_not_read_archive_bytes(plan):
    assert "zip_bytes" not in find_table_scan(plan("feed_load_plan"), "feed_archives")


@pytest.mark.parametrize(
    ("name", "table", "column"),
    [
        ("delay_training_series", "landing_departures", "consumed_at"),
    ],
)
def test_time_filters_are_pushed_down_to_scan(plan, name, table, column):
    assert f"GreaterThanOrEqual({column}," in find_table_scan(plan(name), table)


def test_documents_are_parsed_once(plan):
    assert plan("departure_files_normalize").count("parseJson") == 1


@pytest.mark.parametrize(
    "name",
    ["decision_support_daily", "quality_schedule_checks", "stop_map", "quick_stats"],
)
def test_plan_has_no_cross_joins_or_python_udfs(plan, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan(name))


def test_aqe_splits_skewed_key_in_lookup_join_with_aggregated_dimension(spark, plan_of):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    facts_df = session.range(0, 100_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 999) AS key", "id"
    )
    dimension_df = (
        session.range(2_000).groupBy((F.col("id") % 1_000).alias("key")).count()
    )
    joined_df = lookup_join(facts_df, dimension_df, ["key"])
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in plan_of(joined_df)
