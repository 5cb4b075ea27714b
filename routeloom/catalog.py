"""All named jobs and reports: the public functions of each package's `queries` module.

Each takes a session and `data_dir`, and returns a DataFrame. Those that also take `warehouse_dir`
are jobs: they keep their tables there, or in a temporary warehouse if it is not given. The others
are reports, and store nothing that lasts.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "ingest",
    "raw",
    "staging",
    "timetable",
    "marts",
    "streaming",
    "forecasting",
    "reports",
    "archive",
    "quality",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    modules = (import_module(f"routeloom.{package}.queries") for package in PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
