"""Change-only producer that lands a departure only when its trip's predicted time changes."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from routeloom import tables
from routeloom.functions.agencies import infer_agency
from routeloom.functions.basics import first_non_empty
from routeloom.functions.keys import NULL_IN_EVENT_KEY, event_id, concat_null_safe
from routeloom.operators.dedup import last_per_key
from routeloom.operators.joins import semi_join, anti_join
from routeloom.operators.sequences import with_lag
from routeloom.session import run_concurrently
from routeloom.sources.documents import FILE_ORDER, ITEM_POSITION_COLUMNS
from routeloom.storage.merge import Changes
from routeloom.storage.scratch import Scratch
from routeloom.storage.versions import Marks
from routeloom.storage.warehouse import Warehouse
from routeloom.streaming.producer import extract_departure_reports
from routeloom.streaming.running import once_per_batch

_ARRIVAL_ORDER = ("consumed_at", "ingestion_id", *ITEM_POSITION_COLUMNS)


def extract_predictions(
    files: DataFrame, agency_aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Return a landing row for each polled departure, with a `trip_key` that identifies its trip across polls.

    Files are range-partitioned evenly by `FILE_ORDER`, and `chunk` holds each row's partition id.
    """
    stop = "stop.global_stop_id"
    route = "route.global_route_id"
    scheduled = "item.scheduled_departure_time"
    fallback_key = concat_null_safe(
        "|", stop, route, "itinerary.direction_id", scheduled, null_as=NULL_IN_EVENT_KEY
    )
    return extract_departure_reports(
        files.repartitionByRange(*FILE_ORDER),
        event_id(stop, route, scheduled).alias("id"),
        first_non_empty("item.trip_search_key", "item.rt_trip_id", fallback_key).alias(
            "trip_key"
        ),
        infer_agency(stop, route, agency_aliases).alias("agency"),
        F.col("ingestion_timestamp").alias("consumed_at"),
        "ingestion_id",
        *ITEM_POSITION_COLUMNS,
        F.spark_partition_id().alias("chunk"),
    )


def filter_changed_predictions(
    predictions: DataFrame, previous_state: DataFrame
) -> DataFrame:
    """Return predictions that differ from the trip's previous one in `predictions` or `previous_state`."""
    baseline = previous_state.select(
        "trip_key", "departure_time", F.lit(-1).alias("chunk")
    )
    history = predictions.unionByName(baseline, allowMissingColumns=True)
    lagged = with_lag(
        history, "trip_key", "chunk", _ARRIVAL_ORDER, "departure_time", "previous"
    )
    return lagged.filter(
        "ingestion_id IS NOT NULL AND departure_time IS DISTINCT FROM previous"
    ).drop("previous")


def land_changes(
    files: DataFrame,
    warehouse: Warehouse,
    agency_aliases: Mapping[str, str] | None = None,
) -> DataStreamWriter:
    """Build a job that appends changed predictions to the landing table. Batches must arrive in time order.

    Each trip's latest prediction is stored in a table rather than in Spark's state store, which would
    pass all of a trip's rows to a single Python call and would have to retain every trip ever seen.
    """

    def process_batch(batch_df: DataFrame, marks: Marks) -> None:
        with Scratch(warehouse.spark) as scratch, warehouse.transaction() as txn:
            landing_table = txn.table(tables.LANDING_DEPARTURES)
            state_table = txn.table(tables.LAST_PREDICTIONS)
            # Range boundaries are sampled, so materialize the result to give every reader the same partitions.
            predictions = scratch.keep(extract_predictions(batch_df, agency_aliases))
            trip_keys = predictions.select("trip_key")
            previous_state = semi_join(
                state_table.read(state_table.partitions_holding(trip_keys)), trip_keys
            )
            latest = last_per_key(predictions, ["trip_key"], _ARRIVAL_ORDER)
            state_updates = anti_join(
                latest, previous_state.select("trip_key", "departure_time")
            )
            writes = [
                partial(
                    landing_table.append,
                    filter_changed_predictions(predictions, previous_state),
                ),
                partial(
                    Changes.of(state_table, state_updates, previous_state).apply_to,
                    state_table,
                    marks,
                ),
            ]
            run_concurrently(warehouse.spark, writes)

    return once_per_batch(files, warehouse, tables.LAST_PREDICTIONS, process_batch)
