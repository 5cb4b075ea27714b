"""Estimated ridership and fare revenue per route and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.keys import surrogate_key
from routeloom.functions.service import AVERAGE_FARE
from routeloom.marts.grain import ROUTE_DAY_KEY, with_route_hour

RIDERS_PER_DEPARTURE = 25
# Share of revenue lost per five minutes of mean delay, capped at MAX_LOSS_SHARE.
LOSS_PER_FIVE_MINUTES = 0.03
MAX_LOSS_SHARE = 0.20
# Revenue grows by PUNCTUALITY_ELASTICITY percent per percentage point gained toward the on-time target.
ON_TIME_TARGET_PCT = 95
PUNCTUALITY_ELASTICITY = 0.08


def revenue_mart(
    departures: DataFrame, reliability: DataFrame, crowding: DataFrame | None = None
) -> DataFrame:
    """Estimate revenue, losses from delays and potential gains from punctuality per route and day.

    Departure counts come from the reliability mart, which excludes departures without a route.
    The `crowding` mart includes those, so passing it avoids a scan of `departures`.
    """
    measures = ("on_time_pct", "avg_delay_seconds", "reliability_score")
    daily_metrics = (
        reliability.unionByName(
            _unrouted_counts(departures, crowding), allowMissingColumns=True
        )
        .groupBy(*ROUTE_DAY_KEY)
        .agg(
            *(F.max(name).alias(name) for name in ("route_short_name", "last_update")),
            F.sum("total_departures").alias("departure_count"),
            *(F.avg(name).alias(name) for name in measures),
        )
    )
    ridership = F.col("departure_count") * RIDERS_PER_DEPARTURE
    revenue = ridership * AVERAGE_FARE
    loss = revenue * delay_loss_share(F.col("avg_delay_seconds"))
    opportunity = revenue * punctuality_gain_share(F.col("on_time_pct"))
    return daily_metrics.select(
        surrogate_key(*ROUTE_DAY_KEY).alias("id"),
        "route_global_id",
        "route_short_name",
        "departure_date",
        "departure_count",
        ridership.alias("estimated_ridership"),
        F.lit(AVERAGE_FARE).alias("avg_fare"),
        revenue.alias("estimated_revenue"),
        *measures,
        (revenue - loss).alias("revenue_after_delays"),
        loss.alias("revenue_loss_delays"),
        (revenue + opportunity).alias("potential_revenue_95_pct"),
        opportunity.alias("revenue_opportunity"),
        (revenue / F.col("departure_count")).alias("revenue_per_departure"),
        "last_update",
    )


def delay_loss_share(mean_delay: Column) -> Column:
    share = F.least(F.lit(MAX_LOSS_SHARE), LOSS_PER_FIVE_MINUTES * mean_delay / 300)
    return F.when(mean_delay > 0, share).otherwise(0.0)


def punctuality_gain_share(on_time_pct: Column) -> Column:
    shortfall = ON_TIME_TARGET_PCT - on_time_pct
    return F.when(shortfall > 0, PUNCTUALITY_ELASTICITY * shortfall / 100).otherwise(
        0.0
    )


def _unrouted_counts(departures: DataFrame, crowding: DataFrame | None) -> DataFrame:
    route_day_cols = (*ROUTE_DAY_KEY, "route_short_name")
    if crowding is not None:
        return crowding.filter("route_global_id IS NULL").select(
            *route_day_cols, "total_departures", "last_update"
        )
    unrouted = with_route_hour(
        departures.filter("route_id IS NULL AND scheduled_departure_time IS NOT NULL")
    )
    return unrouted.selectExpr(
        *route_day_cols, "1L AS total_departures", "load_timestamp AS last_update"
    )
