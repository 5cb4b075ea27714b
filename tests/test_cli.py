"""Tests for the command-line interface."""

import pytest

from routeloom.catalog import discover_queries
from routeloom.cli import main
from tests.support.building import landed, report

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_named_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_queries()) <= set(capsys.readouterr().out.split())


def test_job_output_tables_can_be_listed_and_queried(inputs, warehouse_dir, capsys):
    inputs.add(landing_routes=[landed(route_id="harbour line")] * 2)
    assert (
        main(
            [
                "raw_routes_merge",
                inputs.path,
                "--warehouse-dir",
                warehouse_dir,
                "--rows",
                "0",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out == ""

    assert main(["sql", warehouse_dir, "SELECT upper(route_id) FROM raw_routes"]) == 0
    assert "HARBOUR LINE" in capsys.readouterr().out
    assert main(["tables", warehouse_dir]) == 0
    listing = capsys.readouterr().out.replace(" ", "")
    assert (
        "|RAW|raw_routes|1|ok|" in listing and "|RAW|raw_stops|NULL|missing|" in listing
    )
    assert main(["tables", warehouse_dir, "--strict"]) == 1


def test_rebuild_leaves_one_superseded_directory(inputs, warehouse_dir, capsys):
    inputs.add(landing_routes=[landed(route_id="r")])
    for _ in range(2):
        main(
            [
                "route_performance",
                inputs.path,
                "--warehouse-dir",
                warehouse_dir,
                "--rows",
                "0",
            ]
        )
    assert main(["superseded", warehouse_dir]) == 0
    assert capsys.readouterr().out.count("analytics/route_performance/data/") == 1


def test_failed_quality_check_exits_nonzero_in_strict_mode(inputs):
    inputs.add(landing_departures=[report("a", agency="never loaded")])
    assert main(["quality_live_checks", inputs.path]) == 0
    assert main(["quality_live_checks", inputs.path, "--strict"]) == 1
