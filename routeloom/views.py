"""Expose warehouse tables as views over an input directory, so they can be queried without running any jobs."""

from datetime import date, datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom import schemas, tables
from routeloom.archive import backfill
from routeloom.marts.recommendations import build_recommendation_mart
from routeloom.marts.refresh import ALL_MARTS
from routeloom.marts.summary import LiveMarts
from routeloom.raw.current import TIMETABLE_SOURCES, current_departures, current_rows
from routeloom.sources.inputs import Inputs
from routeloom.staging import models
from routeloom.storage.warehouse import TableSpec, Warehouse

# Maps each view name to its builder function, followed by the input tables or views it depends on.
_DEFINITIONS = {
    **{
        raw.name: (partial(current_rows, raw=raw), landing.name)
        for raw, landing in TIMETABLE_SOURCES
    },
    tables.RAW_DEPARTURES.name: (current_departures, "landing_departures"),
    **{
        model.table.name: (model.rows, model.source)
        for model in (*models.ALL_MODELS, *backfill.ALL_MODELS)
    },
    **{
        mart.table.name: (mart.build, *(spec.name for spec in mart.inputs))
        for mart in ALL_MARTS
    },
    tables.DECISION_SUPPORT.name: (
        lambda *marts: build_recommendation_mart(LiveMarts(*marts)),
        *(mart.name for mart in tables.LIVE_MARTS),
    ),
}


class Views:
    """Table source that recomputes each table from the inputs on every read."""

    def __init__(self, inputs: Inputs):
        self.inputs = inputs

    def read(self, spec: TableSpec, since: datetime | None = None) -> DataFrame:
        """Compute a table. Tables keep the latest row per key, so `since` can be pushed down to the inputs."""

        @cache
        def resolve_view(name: str) -> DataFrame:
            if name in schemas.INPUT_TABLES:
                return self._input(name, since)
            build, *dependencies = _DEFINITIONS[name]
            return build(*map(resolve_view, dependencies))

        return resolve_view(spec.name)

    def read_from(self, spec: TableSpec, first_day: date) -> DataFrame:
        return self.read(spec).filter(spec.partition.is_from(first_day))

    def stores(self, spec: TableSpec) -> bool:
        return False

    def _input(self, name: str, since: datetime | None) -> DataFrame:
        is_polled = schemas.INPUT_TABLES[name] == schemas.POLLED_FILES
        df = self.inputs.documents(name) if is_polled else self.inputs.read(name)
        return (
            df
            if since is None
            else df.filter(F.col(schemas.get_ingestion_time_column(name)) >= since)
        )


def open_tables(spark: SparkSession, data_dir: str) -> Views | Warehouse:
    """Return views over the input tables in `data_dir` or, if it is a warehouse, its stored tables."""
    inputs = Inputs(spark, data_dir)
    if any(map(inputs.has, schemas.INPUT_TABLES)):
        return Views(inputs)
    if any((inputs.folder / layer).exists() for layer in tables.LAYERS):
        return Warehouse.at(spark, data_dir)
    raise FileNotFoundError(f"{data_dir} holds neither input tables nor a warehouse")
