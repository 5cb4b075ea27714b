"""Track the input files that each step has processed.

Row timestamps are not a reliable watermark: rows in a batch share one, and late-arriving rows have old
ones. Each step keeps a table of processed files instead. A rewritten file counts as new.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from routeloom import tables
from routeloom.operators.joins import anti_join
from routeloom.sources.inputs import Inputs
from routeloom.storage.warehouse import TableSpec, Warehouse


class IncrementalBatch(NamedTuple):
    """Rows from the files that a step has not yet processed."""

    rows: DataFrame
    files: DataFrame
    ledger: TableSpec

    def mark_as_read(self, warehouse: Warehouse) -> None:
        """Mark the files as processed. Call after idempotent work, or in the same transaction as non-idempotent work."""
        warehouse.table(self.ledger).append(self.files)


def read_new_files(
    warehouse: Warehouse, inputs: Inputs, name: str, step: str
) -> IncrementalBatch | None:
    """Read the files of input `name` that `step` has not processed.

    Returns None if the step has run before and there are no new files. Only the file listing is
    collected to the driver.
    """
    if not inputs.has(name):
        return None
    processed_spec = tables.processed_files_spec(f"{name}_for_{step}")
    files = inputs.listing(name)
    has_run = warehouse.stores(processed_spec)
    new_files = (
        anti_join(files, warehouse.read(processed_spec)) if has_run else files
    ).toArrow()
    if has_run and not new_files.num_rows:
        return None
    return IncrementalBatch(
        inputs.read_files(name, new_files["path"].to_pylist()),
        warehouse.spark.createDataFrame(new_files),
        processed_spec,
    )
