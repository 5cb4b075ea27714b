"""Hourly demand, delay and crowding models, persisted between runs and retrained on a schedule.

A model stores exponentially weighted sums per series: overall, per hour of day, and per hour of
week. A forecast shrinks each seasonal mean toward the next coarser estimate, depending on how much
data supports it, so sparse or noisy series fall back to their coarser seasonality. Each series
needs at most 193 slots of sums, regardless of its number of departures.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom import tables
from routeloom.forecasting.trend_model import Z_95
from routeloom.functions.basics import clamp, or_else, percent
from routeloom.functions.clock import HOUR, epoch_hour, epoch_timestamp, hour_sequence
from routeloom.functions.service import estimated_occupancy
from routeloom.storage.warehouse import Warehouse

HALF_LIFE_DAYS = 28.0

_SERIES_KEYS = ("route_id", "stop_id", "measure")
# Seasonal periods in hours, ordered from the coarsest pattern to the finest.
_SEASONAL_PERIODS = (1, 24, 168)
_SPAN_COLUMNS = ("first_hour", "last_hour", "decay")
_TRAINED_AT = "trained_at"
_MIN_REPEATS = 8
# Lower bounds that avoid division by zero when observations are very old or a noise-free series has an empty slot.
_LEAST_WEIGHT, _LEAST_NOISE = 1e-100, 1e-9


@dataclass(frozen=True)
class HourlyModel:
    """Configuration for one hourly forecasting model.

    Attributes:
        mean_of: Returns the per-departure value whose hourly mean per route is predicted. If None, the
            model counts departures per route and stop, and treats an empty hour as 0 rather than missing.
        prior_hours: Prior strength for the hour-of-day and hour-of-week means: the observed hours a noisy
            series needs to weight each equally with the coarser estimate. Less noisy series need fewer.
    """

    measure: str
    horizon_hours: int
    mean_of: Callable[[], Column] | None = None
    prior_hours: tuple[float, float] = (16, 64)
    lowest: float = float("-inf")
    highest: float = float("inf")


def _occupancy() -> Column:
    return estimated_occupancy(epoch_hour("scheduled_departure_time"), "delay_seconds")


MODELS = (
    HourlyModel("demand", 24, prior_hours=(64, 256), lowest=0.0),
    HourlyModel("delay", 48, mean_of=lambda: F.col("delay_seconds")),
    HourlyModel(
        "crowding", 24, mean_of=_occupancy, prior_hours=(1, 8), lowest=0.0, highest=1.0
    ),
)


def train(
    departures: DataFrame,
    now: datetime,
    models: Sequence[HourlyModel] = MODELS,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Compute one row of weighted sums per series, from its first observed hour up to the current hour.

    A series with no observations in past hours is trained on its earliest hour.
    """
    hour = _hour_number()
    weight = F.col("weight")
    actual = F.col("actual")
    first_hour = F.min(hour).over(Window.partitionBy(*_SERIES_KEYS))
    weighted_sums = F.struct(
        F.sum(weight).alias("hours"),
        F.sum(weight * actual).alias("total"),
        F.sum(weight * actual * actual).alias("squares"),
    )
    trained = (
        _aggregate_hourly_actuals(departures, models)
        .withColumns(
            {
                "first_hour": first_hour,
                "decay": F.lit(0.5 ** (1 / (24 * half_life_days))),
            }
        )
        .withColumn(
            "last_hour",
            F.greatest("first_hour", F.lit(int(now.timestamp()) // HOUR - 1)),
        )
        .filter(hour <= F.col("last_hour"))
        .withColumn(
            "weight",
            F.greatest(F.pow("decay", F.col("last_hour") - hour), F.lit(_LEAST_WEIGHT)),
        )
        .withColumn(
            "slot",
            F.explode(
                F.array(*(_seasonal_slot(period, hour) for period in _SEASONAL_PERIODS))
            ),
        )
        .groupBy(*_SERIES_KEYS, *_SPAN_COLUMNS, "slot")
        .agg(weighted_sums.alias("sums"))
        .groupBy(*_SERIES_KEYS, *_SPAN_COLUMNS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "sums"))).alias("slots")
        )
    )
    return trained.withColumns(
        {
            "noise": _unexplained_variance_ratio(_is_count(models)),
            "trained_at": F.lit(now),
        }
    )


def retrain_if_due(
    warehouse: Warehouse,
    departures: DataFrame,
    now: datetime,
    interval: timedelta,
    half_life_days: float = HALF_LIFE_DAYS,
) -> bool:
    """Train and save the models if they are missing or at least `interval` old. Return whether training ran."""
    table = warehouse.table(tables.HOURLY_MODELS)
    is_due = (
        table.is_empty()
        or now.timestamp() - table.mark(_TRAINED_AT) >= interval.total_seconds()
    )
    if is_due:
        table.overwrite(
            train(departures, now, half_life_days=half_life_days),
            {_TRAINED_AT: int(now.timestamp())},
        )
    return is_due


def forecast(
    trained: DataFrame, now: datetime, models: Sequence[HourlyModel] = MODELS
) -> DataFrame:
    """Forecast each series from the current hour through its model's horizon, with 95% prediction intervals."""

    def forecast_measure(model: HourlyModel) -> DataFrame:
        mean = _blend_seasonal_means(model, "total")
        margin = Z_95 * F.sqrt(
            F.greatest(
                _blend_seasonal_means(model, "squares") - mean * mean, F.lit(0.0)
            )
        )
        forecast_columns = {
            "predicted": mean,
            "lower_bound": mean - margin,
            "upper_bound": mean + margin,
            "baseline": _blend_seasonal_means(model, "total", _SEASONAL_PERIODS[:1]),
        }
        return (
            trained.filter(F.col("measure") == model.measure)
            .withColumn(
                "forecast_time",
                F.explode(hour_sequence(_truncate_to_hour(now), model.horizon_hours)),
            )
            .withColumns(
                {
                    f"every_{period}": F.col("slots")[
                        _seasonal_slot(period, _hour_number())
                    ]
                    for period in _SEASONAL_PERIODS
                }
            )
            .select(
                "measure",
                "route_id",
                "stop_id",
                "forecast_time",
                *(
                    clamp(expr, model.lowest, model.highest).alias(name)
                    for name, expr in forecast_columns.items()
                ),
                "trained_at",
            )
        )

    return reduce(DataFrame.union, map(forecast_measure, models))


def backtest(
    departures: DataFrame, now: datetime, models: Sequence[HourlyModel] = MODELS
) -> DataFrame:
    """Evaluate each model on a holdout period, comparing its RMSE with a per-series mean baseline."""
    holdout_end = _truncate_to_hour(now)
    holdout_start = holdout_end - timedelta(
        hours=max(model.horizon_hours for model in models)
    )
    training_data, history = (
        departures.filter(F.col("scheduled_departure_time") < int(cutoff.timestamp()))
        for cutoff in (holdout_start, holdout_end)
    )
    predictions = forecast(
        train(training_data, holdout_start, models), holdout_start, models
    ).fillna({"stop_id": ""})
    actuals = (
        _aggregate_hourly_actuals(history, models)
        .filter(F.col("forecast_time") >= holdout_start)
        .fillna({"stop_id": ""})
    )
    evaluation_data = (
        predictions.join(actuals, [*_SERIES_KEYS, "forecast_time"], "left")
        .withColumn("actual", F.coalesce("actual", F.when(_is_count(models), 0.0)))
        .filter("actual IS NOT NULL")
    )
    covered_count = F.expr(
        "count_if(actual BETWEEN lower_bound - 1e-9 AND upper_bound + 1e-9)"
    )
    return evaluation_data.groupBy("measure").agg(
        F.count("*").alias("hours"),
        F.expr("sqrt(avg(pow(actual - predicted, 2)))").alias("model_rmse"),
        F.expr("sqrt(avg(pow(actual - baseline, 2)))").alias("baseline_rmse"),
        percent(covered_count, F.count("*")).alias("covered_pct"),
    )


def _truncate_to_hour(dt: datetime) -> datetime:
    return datetime.fromtimestamp(dt.timestamp() // HOUR * HOUR, dt.tzinfo)


def _is_count(models: Sequence[HourlyModel]) -> Column:
    return F.col("measure").isin(
        [model.measure for model in models if model.mean_of is None]
    )


def _aggregate_hourly_actuals(
    departures: DataFrame, models: Sequence[HourlyModel]
) -> DataFrame:
    """Compute each series' `actual` value for every hour with departures, in a single pass.

    Feeds use a timestamp of 0 as a sentinel for "unknown", so those rows are excluded.
    """

    def build_observation(model: HourlyModel) -> Column:
        count_columns = F.col("stop_id"), F.when(F.isnotnull("stop_id"), 1)
        stop_id, value = (
            count_columns
            if model.mean_of is None
            else (F.lit(None).cast("string"), model.mean_of())
        )
        return F.struct(
            F.lit(model.measure).alias("measure"),
            stop_id.alias("stop_id"),
            (value * 1.0).alias("value"),
        )

    scheduled_time = F.col("scheduled_departure_time")
    hour = epoch_timestamp(scheduled_time - scheduled_time % HOUR).alias(
        "forecast_time"
    )
    return (
        departures.filter(scheduled_time > 0)
        .select("route_id", hour, F.inline(F.array(*map(build_observation, models))))
        .filter(
            "route_id IS NOT NULL AND value IS NOT NULL AND forecast_time IS NOT NULL"
        )
        .groupBy(*_SERIES_KEYS, "forecast_time")
        .agg(
            F.when(_is_count(models), F.sum("value"))
            .otherwise(F.avg("value"))
            .alias("actual")
        )
    )


def _hour_number() -> Column:
    return F.expr(f"unix_seconds(forecast_time) div {HOUR}")


def _seasonal_slot(period: int, hour: Column) -> Column:
    """Return the slot index of `hour` within a seasonal period. Indices of different periods do not overlap."""
    return (period + F.pmod(hour, F.lit(period))).cast("int")


def _weighted_hours(is_count: Column, period: int, hour: Column) -> Column:
    """Return the total weight of a series' hours in the given seasonal slot.

    Mean models use only observed hours. Count models use every hour since the series began, spanning
    at least one day, so their weights form a geometric series.
    """
    decay = F.col("decay")
    last_hour = F.col("last_hour")
    min_lag = F.pmod(last_hour - hour, F.lit(period))
    num_cycles = (
        F.floor(
            (F.greatest(last_hour - F.col("first_hour"), F.lit(23)) - min_lag) / period
        )
        + 1
    )
    total_weight = (
        F.pow(decay, min_lag)
        * (1 - F.pow(decay, period * num_cycles))
        / (1 - F.pow(decay, period))
    )
    return F.when(is_count, total_weight).otherwise(
        or_else(F.col("slots")[_seasonal_slot(period, hour)].hours, 0.0)
    )


def _unexplained_variance_ratio(is_count: Column) -> Column:
    """Return the fraction of a series' variance not explained by hour of day, or 1 if the series is too short."""

    def sum_daily_slots(term: Callable[[Column, Column], Column]) -> Column:
        def add_term(acc: Column, hour: Column) -> Column:
            sums = F.col("slots")[_seasonal_slot(24, hour)]
            weight = _weighted_hours(is_count, 24, hour)
            return acc + or_else(term(sums, weight), 0.0)

        return F.aggregate(F.sequence(F.lit(0), F.lit(23)), F.lit(0.0), add_term)

    overall_sums = F.col("slots")[1]
    total_weight = _weighted_hours(is_count, 1, F.lit(0))
    # An hour-of-day slot needs more than one observation to contribute to the variance estimate.
    degrees_of_freedom = sum_daily_slots(
        lambda _, weight: F.greatest(weight - 1, F.lit(0.0))
    )
    within_variance = (
        overall_sums.squares
        - sum_daily_slots(lambda sums, weight: F.try_divide(sums.total**2, weight))
    ) / degrees_of_freedom
    total_variance = (overall_sums.squares - overall_sums.total**2 / total_weight) / (
        total_weight - 1
    )
    return F.when(
        degrees_of_freedom >= _MIN_REPEATS,
        clamp(or_else(F.try_divide(within_variance, total_variance), 1.0), 0.0, 1.0),
    ).otherwise(1.0)


def _blend_seasonal_means(
    model: HourlyModel, moment: str, periods: Sequence[int] = _SEASONAL_PERIODS
) -> Column:
    """Estimate `moment` from its weighted sums, shrinking each seasonal mean toward the coarser estimate."""
    estimate = F.lit(0.0)
    for period, prior_hours in zip(periods, (0, *model.prior_hours), strict=False):
        slot_weight = _weighted_hours(
            F.lit(model.mean_of is None), period, _hour_number()
        )
        prior_weight = prior_hours * F.greatest("noise", F.lit(_LEAST_NOISE))
        estimate = (
            or_else(f"every_{period}.{moment}", 0.0) + prior_weight * estimate
        ) / (slot_weight + prior_weight)
    return estimate
