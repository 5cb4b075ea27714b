"""Derive a recommended action, priority and description from each route's summary."""

from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.basics import first_match, first_non_empty, or_else
from routeloom.functions.clock import MINUTE
from routeloom.functions.keys import surrogate_key
from routeloom.marts.summary import LiveMarts, summarize_weighted_by_activity

# Priority score for each action, in descending order.
PRIORITIES = {
    "ADD_BUSES": 95,
    "IMPROVE_RELIABILITY": 90,
    "FLEET_REALLOCATION": 85,
    "REVENUE_RECOVERY": 80,
    "INCREASE_FREQUENCY": 75,
    "REDUCE_FREQUENCY": 50,
    "MONITOR": 30,
}

# Operator-facing description templates. Numeric placeholders use the format {name:decimals}.
DESCRIPTION_TEMPLATES = {
    "ADD_BUSES": (
        "🚌 ADD CAPACITY: Route {route} has {crowded_pct:1}% crowded departures. "
        "Add 1-2 buses during peak hours."
    ),
    "IMPROVE_RELIABILITY": (
        "⏱️ RELIABILITY ALERT: Route {route} has only {on_time_pct:1}% on-time. "
        "Avg delay: {avg_delay_minutes:1} min. Investigate causes."
    ),
    "REDUCE_FREQUENCY": (
        "📉 UNDERUTILIZED: Route {route} running at {capacity_utilization:1}% capacity. "
        "Consider reducing frequency by 20-30%."
    ),
    "FLEET_REALLOCATION": (
        "🔄 REALLOCATION NEEDED: Route {route} has high demand but low reliability ({reliability_score:1}). "
        "Reallocate fleet resources."
    ),
    "REVENUE_RECOVERY": (
        "💰 REVENUE IMPACT: Route {route} losing ~${revenue_loss:0} due to delays. "
        "Improvement could recover ${revenue_opportunity:0}."
    ),
    "INCREASE_FREQUENCY": (
        "⬆️ INCREASE FREQUENCY: Route {route} has {avg_headway_minutes:1} min headway with high demand. "
        "Consider adding trips."
    ),
    "MONITOR": (
        "✅ MONITOR: Route {route} is performing within normal parameters. "
        "Reliability: {reliability_score:1}/100."
    ),
}


def build_recommendation_mart(marts: LiveMarts) -> DataFrame:
    """Build the recommendation mart with each route's summary, recommended action and description."""
    return with_descriptions(
        with_recommendations(summarize_weighted_by_activity(marts))
    )


def with_recommendations(summary: DataFrame) -> DataFrame:
    """Add each route's action, priority and expected impact to its summary."""
    conditions = _action_conditions()
    is_underutilized = _rounded_measure("capacity_utilization") < 30
    # Low utilization raises the priority even when demand is too high to recommend reducing frequency.
    priority_conditions = conditions | {"REDUCE_FREQUENCY": is_underutilized}
    impact = first_match(
        [
            (_rounded_measure("crowded_pct") > 20, 2 * F.col("crowded_pct")),
            (_rounded_measure("on_time_pct") < 85, 2 * (100 - F.col("on_time_pct"))),
            (is_underutilized, 50 - F.col("capacity_utilization")),
        ],
        otherwise=20.0,
    )
    recommendations = summary.withColumns(
        {
            "recommendation_type": first_match(
                (condition, action) for action, condition in conditions.items()
            ),
            "priority_score": first_match(
                (priority_conditions[action], score)
                for action, score in PRIORITIES.items()
            ),
            "impact_score": impact,
        }
    )
    return recommendations.select(
        surrogate_key("route_global_id", "recommendation_type").alias("id"), "*"
    )


def with_descriptions(recommendations: DataFrame) -> DataFrame:
    """Add each route's description. The revenue template matches any loss, even one below the action threshold."""
    conditions = _action_conditions() | {"REVENUE_RECOVERY": F.col("revenue_loss") > 0}
    description = first_match(
        (condition, _render_template(DESCRIPTION_TEMPLATES[action]))
        for action, condition in conditions.items()
    )
    fields = {
        "route": first_non_empty(
            "route_short_name", "route_global_id", otherwise="Unknown"
        ),
        "avg_delay_minutes": F.col("avg_delay_seconds") / MINUTE,
    }
    return (
        recommendations.withColumns(fields)
        .withColumn("recommendation_description", description)
        .drop(*fields)
    )


def sort_by_priority(recommendations: DataFrame) -> DataFrame:
    return recommendations.orderBy(
        F.desc("priority_score"), F.desc("impact_score"), "route_global_id"
    )


def lacks_capacity() -> Column:
    return (_rounded_measure("crowded_pct") > 20) & (
        _rounded_measure("capacity_utilization") > 70
    )


def has_spare_capacity() -> Column:
    return (_rounded_measure("capacity_utilization") < 30) & (
        _rounded_measure("demand_intensity") < 30
    )


def _action_conditions() -> dict[str, Column]:
    """Return the condition for each action. A route is assigned the first matching action."""
    intensity = _rounded_measure("demand_intensity")
    loss_ratio = F.round(F.try_divide("revenue_loss", "total_revenue"), 12)
    return {
        "ADD_BUSES": lacks_capacity(),
        "IMPROVE_RELIABILITY": (_rounded_measure("on_time_pct") < 85)
        & (_rounded_measure("avg_delay_seconds") > 180),
        "REDUCE_FREQUENCY": has_spare_capacity(),
        "FLEET_REALLOCATION": (_rounded_measure("reliability_score") < 70)
        & (intensity > 60),
        "REVENUE_RECOVERY": loss_ratio > 0.05,
        "INCREASE_FREQUENCY": (_rounded_measure("avg_headway_minutes") > 15)
        & (intensity > 50),
        "MONITOR": F.lit(True),
    }


def _rounded_measure(column_name: str) -> Column:
    """Round a mean so that floating-point error from summation order does not affect threshold comparisons."""
    return F.round(column_name, 9)


def _render_template(template: str) -> Column:
    parts = []
    for text, name, decimals, _ in Formatter().parse(template):
        parts.append(F.lit(text))
        if name:
            value = F.expr(
                f"CAST(try_cast({name} AS decimal(38, {decimals})) AS string)"
                if decimals
                else name
            )
            parts.append(or_else(value, "n/a"))
    return F.concat(*parts)
