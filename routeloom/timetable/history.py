"""Backfill historical departures by expanding timetables across their service dates.

The result is many times larger than the timetables, so it is never shuffled. Until the final step, each
call (a trip's scheduled visit to a stop) is a single row with its service days encoded as a bitmap.
Existing ids are encoded the same way, so detecting new departures does not shuffle them either.
"""

import math
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom import tables
from routeloom.functions.agencies import ALL_AGENCIES, global_id, matches_agency
from routeloom.functions.clock import DAY, clock_seconds, epoch_date
from routeloom.functions.keys import event_key
from routeloom.operators.joins import lookup_join, semi_join
from routeloom.operators.ranking import top_per_group
from routeloom.storage.merge import insert_missing
from routeloom.storage.scratch import Scratch
from routeloom.storage.warehouse import TableSource, Warehouse
from routeloom.timetable.calendars import SERVICE_KEY, expand_service_dates

DAYS_PER_MONTH = 30
DEPARTURES_PER_TASK = 1_000_000
_DAYS_PER_BITMAP = 64
_DAYS_PER_CHUNK = 16
_TRIP_KEY = ("trip_id", "agency", "feed_id")
# Rows sharing this key produce the same departure id for a given bitmap day.
_CALL_DEDUP_KEY = ("time_of_day", "call_id", "first_day")


@dataclass(frozen=True)
class BackfillConfig:
    """Settings for backfilling departures over the `months_back` months ending the day before `today`.

    If set, `daily_cap` keeps only the earliest N departures per agency and day.
    """

    today: date
    months_back: int = 2
    agency: str = ALL_AGENCIES
    daily_cap: int | None = None

    @property
    def first_day(self) -> date:
        return self.today - timedelta(self.months_back * DAYS_PER_MONTH)


def backfill_departures(
    warehouse: Warehouse, source: TableSource, backfill: BackfillConfig
) -> None:
    """Insert missing scheduled departures into the archive departures table."""
    table = warehouse.table(tables.ARCHIVE_DEPARTURES)
    with Scratch(warehouse.spark) as scratch:
        build_departures = partial(
            dated_departures,
            scratch.keep(build_scheduled_calls(source, backfill)),
            backfill,
        )
        # Each id ends with its departure time, so only these date partitions can contain a match.
        insert_missing(
            table,
            build_departures,
            partitions=table.partitions_between(backfill.first_day, backfill.today),
        )


def build_scheduled_calls(source: TableSource, backfill: BackfillConfig) -> DataFrame:
    """Return every call in each agency's latest landed feed, with a `days` bitmap of its trip's service days."""
    specs = (
        tables.LANDING_TRIPS,
        tables.LANDING_STOP_TIMES,
        tables.FEED_CALENDAR,
        tables.FEED_CALENDAR_DATES,
    )
    trips, stop_times, calendar, exceptions = (
        source.read(spec).filter(matches_agency(backfill.agency)) for spec in specs
    )
    service_dates = expand_service_dates(
        calendar, exceptions, backfill.first_day, backfill.today - timedelta(1)
    )
    latest_feeds = trips.groupBy("agency").agg(F.max("feed_id").alias("feed_id"))
    trip_days = _aggregate_trip_days(
        semi_join(trips, latest_feeds),
        _build_service_day_bitmaps(service_dates, backfill.first_day),
    )
    return _aggregate_call_days(semi_join(stop_times, latest_feeds), trip_days)


def dated_departures(
    calls: DataFrame, backfill: BackfillConfig, stored: DataFrame
) -> DataFrame:
    """Expand calls across their service days into one row per `departure_id`, excluding ids already in `stored`."""
    calls_with_stored_days = calls.join(
        _build_stored_day_bitmaps(stored, backfill.first_day),
        list(_CALL_DEDUP_KEY),
        "left",
    )
    departures = (
        _dealt_out(calls_with_stored_days, _estimate_task_count(calls))
        .withColumn("bit", F.col("first_bit") + F.col("day_in_stretch"))
        .filter("getbit(days, bit) = 1")
        .withColumn("day", F.date_add("first_day", "bit"))
        .withColumn(
            "scheduled_departure_time",
            F.unix_date("day").cast("long") * DAY + F.col("time_of_day"),
        )
        .withColumn("departure_id", event_key("call_id", "scheduled_departure_time"))
    )
    # Stored departures count towards the cap, so apply it before filtering them out.
    if backfill.daily_cap is not None:
        sort_columns = ["scheduled_departure_time", "departure_id"]
        departures = top_per_group(
            departures,
            ["call.agency", "day"],
            sort_columns,
            backfill.daily_cap,
            "place",
        )
    new_departures = departures.filter(
        "getbit(coalesce(stored_days, 0), bit) = 0"
    ).selectExpr(
        "departure_id",
        "call.*",
        "scheduled_departure_time",
        "0 AS delay_seconds",
        "false AS is_real_time",
    )
    return new_departures.withColumn("origin", F.lit(tables.SCHEDULED))


def _build_stored_day_bitmaps(stored: DataFrame, start_date: date) -> DataFrame:
    """Parse stored departure ids into `stored_days` bitmaps per call. Ids in any other format match no call."""
    epoch_seconds = F.substring_index("departure_id", "_", -1).try_cast("long")
    call_id = F.expr(
        "left(departure_id, length(departure_id) - length(CAST(moment AS string)) - 1)"
    )
    day_offset = F.floor(F.col("moment") / DAY) - F.unix_date(F.lit(start_date))
    return (
        stored.withColumn("moment", epoch_seconds)
        .withColumn("call_id", call_id)
        .filter(F.col("departure_id") == event_key("call_id", "moment"))
        .withColumn("time_of_day", F.pmod("moment", F.lit(DAY)).cast("int"))
        .withColumn("bit", F.pmod(day_offset, F.lit(_DAYS_PER_BITMAP)).cast("int"))
        .withColumn(
            "first_day", epoch_date(F.try_subtract("moment", F.col("bit") * DAY))
        )
        .groupBy(*_CALL_DEDUP_KEY)
        .agg(F.expr("bit_or(shiftleft(1L, bit)) AS stored_days"))
    )


def _estimate_task_count(calls: DataFrame) -> int:
    """Estimate the task count at which each task can sort its departures in memory when writing daily files."""
    departure_count = calls.agg(F.zeroifnull(F.sum(F.bit_count("days")))).first()[0]
    return max(
        calls.sparkSession.sparkContext.defaultParallelism,
        math.ceil(departure_count / DEPARTURES_PER_TASK),
    )


def _dealt_out(calls: DataFrame, num_partitions: int) -> DataFrame:
    """Explode calls into one row per day of each non-empty bitmap chunk, at bit `first_bit` + `day_in_stretch`.

    Range partitioning gives each task adjacent calls in one chunk of days, so it writes few files that compress well.
    """
    chunk_starts = list(range(0, _DAYS_PER_BITMAP, _DAYS_PER_CHUNK))
    day_offsets = list(range(_DAYS_PER_CHUNK))
    partition_columns = ("first_day", "first_bit", "call_id", "time_of_day")
    # Set the partition count explicitly, because AQE would size partitions from the rows before the explode.
    return (
        calls.withColumn("first_bit", F.explode(F.lit(chunk_starts)))
        .filter(f"(shiftright(days, first_bit) & {2**_DAYS_PER_CHUNK - 1}) != 0")
        .repartitionByRange(num_partitions, *partition_columns)
        .sortWithinPartitions("call_id", "time_of_day")
        .withColumn("day_in_stretch", F.explode(F.lit(day_offsets)))
    )


def _build_service_day_bitmaps(service_dates: DataFrame, start_date: date) -> DataFrame:
    """Encode service dates as `days` bitmaps from `first_day`, plus copies shifted a day for `after_midnight` calls."""
    day_offset = F.datediff("service_date", F.lit(start_date)) + F.col(
        "after_midnight"
    ).cast("int")
    return (
        service_dates.withColumn("after_midnight", F.explode(F.lit([False, True])))
        .withColumn("bit", day_offset % _DAYS_PER_BITMAP)
        .groupBy(
            *SERVICE_KEY,
            "after_midnight",
            F.date_add(F.lit(start_date), day_offset - F.col("bit")).alias("first_day"),
        )
        .agg(F.expr("bit_or(shiftleft(1L, bit)) AS days"))
    )


def _aggregate_trip_days(trips: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Merge `days` bitmaps per trip and route, so duplicate trip rows cannot fan out the join to stop times."""
    trips_with_routes = trips.filter("route_id != ''").withColumn(
        "route_id", global_id("agency", "route_id")
    )
    trip_bitmaps = lookup_join(trips_with_routes, bitmaps, SERVICE_KEY, "inner")
    return trip_bitmaps.groupBy(
        *_TRIP_KEY, "route_id", "after_midnight", "first_day"
    ).agg(F.bit_or("days").alias("days"))


def _aggregate_call_days(stop_times: DataFrame, trip_days: DataFrame) -> DataFrame:
    """Return each `call` with its `days` bitmap, merging calls that would yield duplicate ids (e.g. 25:00 and 01:00)."""
    # Wrap the time in explode() so it is parsed once instead of being re-evaluated in every filter and key.
    parsed_times = stop_times.filter("stop_id IS NOT NULL").select(
        *_TRIP_KEY,
        global_id("agency", "stop_id").alias("stop_id"),
        F.explode(F.array(clock_seconds("departure_time"))).alias("seconds"),
    )
    seconds = F.col("seconds")
    normalized_times = parsed_times.distinct().withColumns(
        {"after_midnight": seconds >= DAY, "time_of_day": seconds % DAY}
    )
    return (
        lookup_join(
            normalized_times, trip_days, [*_TRIP_KEY, "after_midnight"], "inner"
        )
        .withColumn("call_id", event_key("route_id", "stop_id", "trip_id"))
        .repartition(*_CALL_DEDUP_KEY)
        .groupBy(*_CALL_DEDUP_KEY)
        .agg(
            F.min(F.struct("agency", "route_id", "stop_id", "trip_id")).alias("call"),
            F.bit_or("days").alias("days"),
        )
    )
