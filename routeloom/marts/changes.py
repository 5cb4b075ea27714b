"""Determine which route-days are affected by a set of changed departures."""

from functools import reduce
from heapq import nlargest
from itertools import chain, pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.basics import clamp
from routeloom.functions.clock import DAY
from routeloom.marts.grain import ROUTE_DAY_KEY, with_route_hour
from routeloom.marts.reliability import MAX_HEADWAY
from routeloom.operators.joins import semi_join, approx_semi_join
from routeloom.storage.scratch import Scratch
from routeloom.storage.warehouse import Table

# Bounds in epoch days. Times outside them are scanned as one open-ended range on each side.
_FIRST_DAY, _LAST_DAY = -2, 50_000
_MAX_TIME_RANGES = 32


class RouteDays(NamedTuple):
    """A set of route-day keys and all of their raw departures."""

    days: DataFrame
    departures: DataFrame

    @classmethod
    def of(cls, raw: Table, days: DataFrame) -> "RouteDays":
        """Load the raw departures for `days`, which must be unique by route-day."""
        day_starts = days.select(
            (F.unix_date("departure_date").cast("long") * DAY).alias(
                "scheduled_departure_time"
            )
        )
        partitions = raw.partitions_of(day_starts)
        days = days.select(*ROUTE_DAY_KEY)
        departures = semi_join(with_route_hour(raw.read(partitions)), days, unique=True)
        return cls(days, departures.select(*raw.spec.schema.names))


def get_changed_route_days(changed: DataFrame) -> DataFrame:
    """Return the distinct route-days on which changed departures were or are scheduled."""
    return with_route_hour(changed).select(*ROUTE_DAY_KEY).distinct()


def get_headway_refresh_scope(
    changed: DataFrame, raw: Table, scratch: Scratch
) -> tuple[RouteDays, DataFrame]:
    """Return the route-days with affected headways and the departures needed to recompute them.

    A changed departure also alters the headway of its successor, which may be scheduled on another
    day. Recomputing a day in turn requires the predecessors of its departures, regardless of their day.
    Both lookups are limited to departures with nearby actual departure times.
    """
    affected = RouteDays.of(
        raw, scratch.keep(_involved(changed, get_adjacent_departures(changed, raw)))
    )
    return affected, _with_predecessors(affected.departures, raw, scratch)


def get_adjacent_departures(departures: DataFrame, raw: Table) -> DataFrame:
    """Return raw departures that left on the same days as `departures` or within `MAX_HEADWAY` of them.

    Filtering on a small number of time ranges lets the scan prune all other files and row groups.
    """
    bounds = (
        F.col("actual_departure_time").cast("double") + offset
        for offset in (-MAX_HEADWAY, MAX_HEADWAY)
    )
    day = F.explode(
        F.array(
            *(clamp(F.floor(bound / DAY), _FIRST_DAY, _LAST_DAY) for bound in bounds)
        )
    )
    valid_departures = departures.filter("actual_departure_time IS NOT NULL")
    days = sorted(
        epoch_day for (epoch_day,) in valid_departures.select(day).distinct().collect()
    )
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if next_day > prev_day + 1
    ]
    gaps = sorted(nlargest(_MAX_TIME_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0]))
    endpoints = [*days[:1], *chain.from_iterable(gaps), *days[-1:]]
    return raw.read().filter(
        reduce(
            or_, map(_departed_between, endpoints[::2], endpoints[1::2]), F.lit(False)
        )
    )


def _departed_between(first_day: int, last_day: int) -> Column:
    start = first_day * DAY if first_day > _FIRST_DAY else -(2**63)
    end = (last_day + 1) * DAY if last_day < _LAST_DAY else 2**63
    return F.col("actual_departure_time").between(start, end - 1)


def _with_predecessors(
    departures: DataFrame, raw: Table, scratch: Scratch
) -> DataFrame:
    """Return a superset of each route's raw departures on the days `departures` or their predecessors may have left."""
    actual_time = F.col("actual_departure_time")
    day, predecessor_day = (
        F.floor(ts / DAY)
        for ts in (actual_time, F.try_subtract(actual_time, F.lit(MAX_HEADWAY)))
    )
    valid_departures = departures.dropna(
        subset=["route_id", "scheduled_departure_time", "actual_departure_time"]
    )
    days = valid_departures.withColumn(
        "day", F.explode(F.array(day, predecessor_day))
    ).groupBy("route_id", "day")
    required_days = scratch.keep(
        days.agg(F.every(actual_time == 0).alias("is_placeholder"))
    )
    # Any file can contain the placeholder time 0, so scan for it only if it can have a predecessor.
    if (
        not required_days.filter("is_placeholder").isEmpty()
        and raw.read().filter(actual_time.between(-MAX_HEADWAY, -1)).isEmpty()
    ):
        required_days = required_days.filter("NOT is_placeholder")
    day_midpoints = required_days.select(
        ((F.col("day") + 0.5) * DAY).alias("actual_departure_time")
    )
    candidates = get_adjacent_departures(day_midpoints, raw).withColumn("day", day)
    # Extra departures cannot affect these headways, so an exact semi join is not worth the shuffle.
    return approx_semi_join(candidates, required_days.select("route_id", "day")).drop(
        "day"
    )


def _involved(changed: DataFrame, departures: DataFrame) -> DataFrame:
    """Return the route-days of the changed rows and of their possible successors in `departures`.

    Successors are found by bucketing actual departure times into slots of length `MAX_HEADWAY`. A route
    has at most 12 slots per day regardless of its departure count, so the window partitions stay small.
    """
    slots = _slots(changed, is_logged=True).union(_slots(departures, is_logged=False))
    lookback_window = (
        Window.partitionBy("route_global_id").orderBy("slot").rangeBetween(-1, 0)
    )
    # Compare strictly so that reports sharing the placeholder time 0 do not mark every day as affected.
    has_predecessor = F.col("latest") > F.min("earliest").over(lookback_window)
    return (
        slots.withColumns(
            {
                "follows": has_predecessor,
                "is_after_change": F.bool_or("is_logged").over(lookback_window),
            }
        )
        .filter("is_logged OR follows AND is_after_change")
        .select(*ROUTE_DAY_KEY)
        .distinct()
    )


def _slots(departures: DataFrame, is_logged: bool) -> DataFrame:
    actual_time = F.when(
        F.isnotnull("scheduled_departure_time"), F.col("actual_departure_time")
    )
    slots = with_route_hour(departures).groupBy(
        *ROUTE_DAY_KEY, F.floor(actual_time / MAX_HEADWAY).alias("slot")
    )
    time_ranges = slots.agg(
        F.min(actual_time).alias("earliest"), F.max(actual_time).alias("latest")
    )
    return time_ranges.withColumn("is_logged", F.lit(is_logged))
