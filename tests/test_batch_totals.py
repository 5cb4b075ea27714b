"""Test that the batch job computes scheduled totals once per timetable, regardless of new reports."""

from unittest.mock import patch

from routeloom.plans import batch
from routeloom.plans.queries import schedule_batch_run
from tests.support.building import landed, report
from tests.support.comparing import collect_sorted_tuples


def test_recomputes_scheduled_totals_only_when_timetable_changes(
    spark, inputs, warehouse_dir
):
    def run(**rows) -> tuple[list[tuple], int]:
        service_patch = patch.object(
            batch, "service_by_trip", wraps=batch.service_by_trip
        )
        with service_patch as service_spy, patch.object(
            batch, "refresh_recommendations"
        ):
            mart_df = schedule_batch_run(spark, inputs.add(**rows), warehouse_dir)
        return (
            collect_sorted_tuples(
                mart_df, "route_id", "total_departures", "streaming_departures"
            ),
            service_spy.call_count,
        )

    inputs.add(
        landing_routes=[landed(route_id="A:r")],
        landing_trips=[landed(trip_id="t", route_id="A:r")],
    )
    assert run(landing_stop_times=[landed(trip_id="t", stop_id="s")]) == (
        [("A:r", 1, 0)],
        1,
    )
    assert run(landing_departures=[report("a")]) == ([("A:r", 1, 1)], 0)
    assert run(landing_stop_times=[landed(trip_id="t", stop_id="x")]) == (
        [("A:r", 2, 1)],
        1,
    )
