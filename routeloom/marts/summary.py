"""Route-level summary measures aggregated from the four live marts."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom import tables
from routeloom.marts.grain import ROUTE_DAY_KEY
from routeloom.storage.warehouse import TableSource

# Averaged measures, as {mart: {output column: source column}}.
_MEAN_MEASURES = {
    "reliability": {
        "on_time_pct": "on_time_pct",
        "avg_delay_seconds": "avg_delay_seconds",
        "reliability_score": "reliability_score",
        "avg_headway_minutes": "avg_headway_minutes",
    },
    "demand": {
        "avg_daily_departures": "total_departures",
        "demand_intensity": "demand_intensity_score",
        "peak_pct": "peak_pct",
    },
    "crowding": {
        "capacity_utilization": "capacity_utilization_score",
        "crowded_pct": "crowded_pct",
    },
}
# Summed measures, as {output column: source column in the revenue mart}.
_TOTAL_MEASURES = {
    "total_revenue": "estimated_revenue",
    "revenue_loss": "revenue_loss_delays",
    "revenue_opportunity": "revenue_opportunity",
}


class LiveMarts(NamedTuple):
    reliability: DataFrame
    demand: DataFrame
    crowding: DataFrame
    revenue: DataFrame

    @classmethod
    def of(cls, source: TableSource) -> "LiveMarts":
        return cls(*map(source.read, tables.LIVE_MARTS))


def summarize_weighted_by_activity(marts: LiveMarts) -> DataFrame:
    """Summarize each route as if the four marts were joined on route and date, giving busy days more weight.

    That join would fan out to one row per combination of a day's reliability hours, demand stops and
    crowding hours. Instead, each mart is pre-aggregated to one row per route and day, and each value
    is weighted by its fan-out factor. A day's revenue is counted once per combination.
    """
    row_counts = {
        mart: f"CAST(coalesce({mart}_rows, 1) AS double)" for mart in _MEAN_MEASURES
    }
    mean_exprs = []
    for mart, measures in _MEAN_MEASURES.items():
        fanout = " * ".join(
            count for other_mart, count in row_counts.items() if other_mart != mart
        )
        for name in measures:
            mean_exprs.append(
                f"try_divide(sum({name}_sum * {fanout}), sum({name}_count * {fanout})) AS {name}"
            )
    return _aggregate_by_route(
        marts, mean_exprs, day_weight=" * ".join(row_counts.values())
    )


def summarize_weighted_by_day(marts: LiveMarts) -> DataFrame:
    """Summarize each route, weighting all days equally and counting each day's revenue once."""
    names = (name for measures in _MEAN_MEASURES.values() for name in measures)
    return _aggregate_by_route(
        marts,
        [f"avg(try_divide({name}_sum, {name}_count)) AS {name}" for name in names],
        "1",
    )


def _aggregate_by_route(
    marts: LiveMarts, mean_exprs: list[str], day_weight: str
) -> DataFrame:
    total_exprs = (
        f"coalesce(sum({source} * {day_weight}), 0) AS {name}"
        for name, source in _TOTAL_MEASURES.items()
    )
    return (
        _aggregate_by_route_day(marts)
        .groupBy("route_global_id")
        .agg(
            F.max("route_short_name").alias("route_short_name"),
            *(F.expr(measure) for measure in (*mean_exprs, *total_exprs)),
            F.max("departure_date").alias("last_data_date"),
        )
    )


def _aggregate_by_route_day(marts: LiveMarts) -> DataFrame:
    """Return one row per route and day in the reliability mart, with each measure's sum and count."""

    def aggregate_mart(mart: str, *extra_aggs: Column) -> DataFrame:
        aggs = (
            F.expr(f"{agg_func}({source}) AS {name}_{agg_func}")
            for name, source in _MEAN_MEASURES[mart].items()
            for agg_func in ("sum", "count")
        )
        return (
            getattr(marts, mart)
            .groupBy(*ROUTE_DAY_KEY)
            .agg(F.count("*").alias(f"{mart}_rows"), *aggs, *extra_aggs)
        )

    return (
        aggregate_mart(
            "reliability", F.max("route_short_name").alias("route_short_name")
        )
        .join(aggregate_mart("demand"), list(ROUTE_DAY_KEY), "left")
        .join(aggregate_mart("crowding"), list(ROUTE_DAY_KEY), "left")
        .join(
            marts.revenue.select(*ROUTE_DAY_KEY, *_TOTAL_MEASURES.values()),
            list(ROUTE_DAY_KEY),
            "left",
        )
    )
