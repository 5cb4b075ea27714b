"""Import externally exported landing tables into a warehouse."""

from collections.abc import Sequence
from functools import partial

from routeloom import tables
from routeloom.ingest.progress import read_new_files
from routeloom.operators.dedup import greatest_per_key
from routeloom.session import run_concurrently
from routeloom.sources.inputs import Inputs
from routeloom.storage.merge import upsert
from routeloom.storage.warehouse import TableSpec, Warehouse


def import_landing(
    warehouse: Warehouse,
    inputs: Inputs,
    specs: Sequence[TableSpec] = tables.LANDING_TABLES,
) -> None:
    """Import each input file exactly once into the table of the same name, preserving data loaded by other jobs."""
    run_concurrently(
        warehouse.spark,
        [partial(_import_table, warehouse, inputs, spec) for spec in specs],
    )


def _import_table(warehouse: Warehouse, inputs: Inputs, spec: TableSpec) -> None:
    if batch := read_new_files(warehouse, inputs, spec.name, tables.LANDING):
        with warehouse.transaction() as txn:
            if spec.name == tables.LOAD_HISTORY.name:
                upsert(
                    txn.table(spec),
                    batch.rows,
                    ["last_load_timestamp"],
                    keep=greatest_per_key,
                )
            else:
                txn.table(spec).append(batch.rows)
            batch.mark_as_read(txn)
