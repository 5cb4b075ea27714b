"""Named jobs that each upsert newly polled files from `data_dir` into a staging table and return the table."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from routeloom.sources.documents import FILE_ORDER
from routeloom.sources.inputs import Inputs
from routeloom.staging import models
from routeloom.staging.sightings import PolledModel
from routeloom.storage.warehouse import Warehouse


def stg_departures(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    fall_back: bool = False,
) -> DataFrame:
    """Flatten new single-stop files into one row per departure and poll, with delay, status and date parts.

    Departures from one minute early to five minutes late count as on time. If `fall_back` is set, a null
    trip id falls back to the real-time trip id.
    """
    model = replace(
        models.DEPARTURES,
        sightings=partial(models.departure_sightings, fall_back=fall_back),
    )
    return _build_staging_table(model, Inputs(spark, data_dir), warehouse_dir)


def stg_routes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    fall_back: bool = False,
) -> DataFrame:
    """Upsert the latest names, type and fares of each route in the single-stop files.

    This covers routes for which no timetable has been ingested. If `fall_back` is set, a null mode falls
    back to the mode name.
    """
    model = replace(
        models.ROUTES, sightings=partial(models.route_sightings, fall_back=fall_back)
    )
    return _build_staging_table(model, Inputs(spark, data_dir), warehouse_dir).drop(
        "fares", *FILE_ORDER
    )


def stg_stops(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flatten new nearby-stop files into one row per stop and poll, with type and accessibility labels."""
    return _build_staging_table(models.STOPS, Inputs(spark, data_dir), warehouse_dir)


def stg_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extract service alerts from new single-stop files, one row per alert and poll."""
    return _build_staging_table(models.ALERTS, Inputs(spark, data_dir), warehouse_dir)


def _build_staging_table(
    model: PolledModel, inputs: Inputs, warehouse_dir: str | None
) -> DataFrame:
    warehouse = Warehouse.at(inputs.spark, warehouse_dir)
    model.merge_newer(warehouse, inputs.documents(model.source))
    return warehouse.read(model.table).drop("place_in_file")
