"""Run a named job or report, list a warehouse's tables, or query them with SQL."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from routeloom.catalog import discover_queries
from routeloom.plans import inventory
from routeloom.quality.checks import QualityError
from routeloom.session import build_session
from routeloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Help text for shared parameters. The others are documented in their command's description.
_PARAMETER_HELP = {
    "data_dir": "a folder of inputs or, for commands that read only tables, a warehouse",
    "warehouse_dir": "the warehouse; a job that is given none keeps nothing",
    "now": "an ISO date and time (default: the clock)",
    "agency": "keep only this agency (default: %(default)s)",
    "hours": "the horizon (default: %(default)s)",
    "strict": "exit with status 1 on a failure",
}


def list_tables(
    spark: SparkSession, warehouse_dir: str, strict: bool = False
) -> DataFrame:
    """List every stored or expected table with its row count. With `strict`, fail if a table is missing."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    if strict:
        inventory.require_tables(warehouse)
    specs = (*inventory.EXPECTED_TABLES, *(table.spec for table in warehouse.tables()))
    unique_specs = {str(spec): spec for spec in specs}
    return inventory.take_inventory(warehouse, list(unique_specs.values())).orderBy(
        "layer", "table_name"
    )


def list_superseded(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List data directories no longer referenced by any table. They can be deleted while no job is running."""
    folders = Warehouse.at(spark, warehouse_dir).superseded_folders()
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")


def run_sql(spark: SparkSession, warehouse_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement with each warehouse table registered as a view of the same name."""
    Warehouse.at(spark, warehouse_dir).create_views()
    return spark.sql(statement)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, report or tool, and return the exit status."""
    tools = {"tables": list_tables, "superseded": list_superseded, "sql": run_sql}
    return run_command(
        build_command_parser("routeloom", __doc__, discover_queries() | tools), argv
    )


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> int:
    """Parse `argv` with a parser from `build_command_parser`, run the command, and return the exit status."""
    options = vars(parser.parse_args(argv))
    command, master, output_dir, file_format, num_rows = map(
        options.pop, ("command", "master", "output", "format", "rows")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("routeloom").setLevel(logging.INFO)
    try:
        result = command(build_session(master), **options)
    except (QualityError, inventory.MissingTablesError, FileNotFoundError) as exc:
        log.error("%s", exc)
        return 1
    if output_dir:
        result.write.save(output_dir, file_format, header=True, escape='"')
    elif num_rows:
        result.show(num_rows, truncate=False)
    return 0


def build_command_parser(
    prog: str, description: str, functions: Mapping[str, Callable[..., DataFrame]]
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per function, using its docstring as the help text."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    common_parser.add_argument(
        "--output",
        help="write the whole result to this new folder instead of showing it",
    )
    common_parser.add_argument(
        "--format",
        choices=("parquet", "csv", "json"),
        default="parquet",
        help="of the output",
    )
    common_parser.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows to show (default: %(default)s)",
    )

    parser = argparse.ArgumentParser(prog=prog, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, function in functions.items():
        docstring = inspect.getdoc(function)
        summary = docstring.splitlines()[0].replace("%", "%%")
        _add_parameters(
            subparsers.add_parser(
                command, parents=[common_parser], help=summary, description=docstring
            ),
            function,
        )
    return parser


def _add_parameters(
    parser: argparse.ArgumentParser, function: Callable[..., DataFrame]
) -> None:
    """Add a CLI argument for each parameter after the session: positional if required, otherwise an option."""
    parser.set_defaults(command=function)
    for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
        option = f"--{name.replace('_', '-')}"
        default = datetime.now(UTC) if name == "now" else parameter.default
        arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
        add_argument = partial(parser.add_argument, help=_PARAMETER_HELP.get(name))
        if default is parameter.empty:
            add_argument(name)
        elif arg_type is bool:
            add_argument(option, action="store_true")
        else:
            nargs = "*" if get_origin(parameter.annotation) is Sequence else None
            add_argument(
                option,
                type=_parse_datetime if arg_type is datetime else arg_type,
                nargs=nargs,
                default=default,
            )


def _parse_datetime(text: str) -> datetime:
    """Parse an ISO 8601 datetime, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
