"""Document pipeline: load polled files into the raw, staging and archive layers."""

from functools import partial

from routeloom import tables
from routeloom.archive import backfill
from routeloom.ingest.poll_loading import load_departure_files, load_stop_files
from routeloom.ingest.progress import read_new_files
from routeloom.session import run_concurrently
from routeloom.sources.inputs import Inputs
from routeloom.staging import models
from routeloom.storage.warehouse import Warehouse

_MODELS = (*models.ALL_MODELS, *backfill.ALL_MODELS)
POLLED_TABLES = (
    tables.RAW_DEPARTURE_DOCUMENTS,
    tables.RAW_STOP_DOCUMENTS,
    *(model.table for model in _MODELS),
)


def run_polled_files(warehouse: Warehouse, inputs: Inputs) -> None:
    """Store unprocessed files as raw documents and merge them into staging and the archive, regardless of age.

    Every step is idempotent. The two inputs run sequentially because both write rejects to the same table.
    """
    for input_name, load_raw in {
        "departure_files": load_departure_files,
        "stop_files": load_stop_files,
    }.items():
        if batch := read_new_files(warehouse, inputs, input_name, "documents"):
            steps = [
                load_raw,
                *(model.merge for model in _MODELS if model.source == input_name),
            ]
            run_concurrently(
                warehouse.spark,
                [partial(step, warehouse, batch.rows) for step in steps],
            )
            batch.mark_as_read(warehouse)
