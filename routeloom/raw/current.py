"""Deduplication of landed rows to the current record per key."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from routeloom import schemas, tables
from routeloom.operators.dedup import first_per_key, greatest_per_key, last_per_key
from routeloom.storage.warehouse import TableSource, TableSpec

# Pairs of (raw timetable table, source landing table).
TIMETABLE_SOURCES = tuple(
    zip(tables.RAW_TIMETABLE, tables.LANDING_TIMETABLE, strict=True)
)

# Order reports by ingestion time, breaking ties on the remaining columns in schema order.
LANDED_REPORT_ORDER = tuple(
    dict.fromkeys(("consumed_at", *schemas.LANDING_DEPARTURES.names))
)
RAW_REPORT_ORDER = tuple(
    tables.RAW_DEPARTURE_RENAMES.get(name, name) for name in LANDED_REPORT_ORDER
)


class Timetable:
    """The current timetables of all agencies. Tables are read lazily, so unused ones need not exist."""

    def __init__(self, source: TableSource):
        self._source = source

    @cached_property
    def stops(self) -> DataFrame:
        return self._source.read(tables.RAW_STOPS)

    @cached_property
    def routes(self) -> DataFrame:
        return self._source.read(tables.RAW_ROUTES)

    @cached_property
    def trips(self) -> DataFrame:
        return self._source.read(tables.RAW_TRIPS)

    @cached_property
    def stop_times(self) -> DataFrame:
        return self._source.read(tables.RAW_STOP_TIMES)

    def stop_times_loaded_since(self, since: datetime) -> DataFrame:
        return self._source.read(tables.RAW_STOP_TIMES, since)


def current_rows(landed: DataFrame, raw: TableSpec) -> DataFrame:
    """Return the latest landed row per key of a timetable table. Keys missing from later feeds are retained."""
    return greatest_per_key(landed, raw.key, ["loaded_at"]).select(*raw.schema.names)


def as_raw_departures(landed: DataFrame) -> DataFrame:
    """Rename and select the columns of landed reports to match the raw departures schema."""
    return landed.withColumnsRenamed(tables.RAW_DEPARTURE_RENAMES).select(
        *tables.RAW_DEPARTURES.schema.names
    )


def current_departures(landed: DataFrame) -> DataFrame:
    """Return the latest landed report for each id."""
    return last_per_key(
        as_raw_departures(landed), tables.RAW_DEPARTURES.key, RAW_REPORT_ORDER
    )


def deduplicate_routes_by_id(routes: DataFrame, *columns: str) -> DataFrame:
    """Return one row of `agency` and `columns` per route id, since live data does not identify its timetable.

    If agencies share a route id, keep the first agency in alphabetical order.
    """
    return first_per_key(
        routes.select("route_id", "agency", *columns), ["route_id"], ["agency"]
    )
