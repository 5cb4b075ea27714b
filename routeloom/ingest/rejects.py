"""Record invalid input for review instead of failing the load."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom import tables
from routeloom.storage.merge import insert_missing
from routeloom.storage.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


def report_files(
    warehouse: Warehouse, job: str, files: DataFrame, received_at: str, problem: str
) -> None:
    """Record the files rejected by `job`."""
    rejected = files.select(
        "source_file", F.col(received_at).alias("received_at")
    ).distinct()
    audit_columns = {"job": F.lit(job), "problem": F.lit(problem)}
    report(warehouse.table(tables.REJECTED_FILES), rejected.withColumns(audit_columns))


def report(table: Table, rejected: DataFrame) -> None:
    """Insert new rejected records and log a warning if any were added."""
    folders_before = table.folders()
    insert_missing(table, rejected)
    if table.folders() != folders_before:
        log.warning("Some input was rejected; see the table %s", table.spec)
