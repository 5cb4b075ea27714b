"""A forecasting model for many short daily series: level, linear trend and weekday effects."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.basics import clamp

Z_95 = 1.96
# A level, a slope and seven weekday effects.
_NUM_PARAMETERS = 9
# Round results to remove floating-point differences caused by Spark's summation order.
_DECIMALS = 6
_MIN_WEIGHT = 1e-6
# Weighted sums required for fitting. x is the day offset, y the value and t the value with outliers clipped.
_WEIGHTED_SUM_TERMS = {
    "w": "1",
    "wx": "x",
    "wxx": "x * x",
    "wt": "t",
    "wxt": "x * t",
    "wy": "y",
    "wxy": "x * y",
    "wyy": "y * y",
}


@dataclass(frozen=True)
class TrendModel:
    """Weighted least squares in closed form, so no series can fail to converge or block another.

    Attributes:
        half_life_days: Half-life of the exponentially decaying sample weights.
        slope_penalty: Ridge penalty that shrinks the trend of short or sparse series.
        weekday_prior: Weight of the pseudo-observation that shrinks each weekday effect toward zero.
        outlier_fence: If set, values are clipped to this many interquartile ranges
            beyond the quartiles before fitting.
        level_risk: Level uncertainty not captured by past residuals, as a fraction of the prediction.
    """

    half_life_days: float = 28
    slope_penalty: float = 300
    weekday_prior: float = 0.5
    outlier_fence: float | None = None
    level_risk: float = 0.0

    def fit(
        self, history: DataFrame, key_cols: Sequence[str], as_of: date
    ) -> DataFrame:
        """Fit one row of parameters per series from daily rows of `key_cols`, `day` and `value`."""
        series_window = Window.partitionBy(*key_cols)
        w, wx, wxx, wt, wxt = (
            F.col(f"total_{name}") for name in ("w", "wx", "wxx", "wt", "wxt")
        )
        weekday_stats = (
            self._weekday_sums(history, key_cols, as_of)
            .withColumns(
                {
                    f"total_{name}": F.sum(name).over(series_window)
                    for name in _WEIGHTED_SUM_TERMS
                }
            )
            .withColumn(
                "slope", (wxt - wx * wt / w) / (wxx - wx * wx / w + self.slope_penalty)
            )
            .withColumn("level", (wt - F.col("slope") * wx) / w)
            .withColumn(
                "base",
                F.expr(
                    f"level + (wt - level * w - slope * wx) / (w + {self.weekday_prior})"
                ),
            )
        )
        # Expanded weighted sum of (y - base - slope * x)^2. The variance is inflated to correct for in-sample bias.
        squared_errors = F.expr(
            "wyy - 2 * (base * wy + slope * wxy) + base * base * w + 2 * base * slope * wx + slope * slope * wxx"
        )
        variance = (
            F.sum(squared_errors) / F.sum("w") * (1 + _NUM_PARAMETERS / F.sum("days"))
        )
        is_constant = F.min("lowest") == F.max("highest")
        weekday_levels = (
            F.expr(f"coalesce(max(if(weekday = {day}, base, NULL)), max(level))")
            for day in range(7)
        )
        return weekday_stats.groupBy(*key_cols).agg(
            F.sum("days").alias("days"),
            F.max("last_day").alias("last_day"),
            (F.sum("total") / F.sum("days")).alias("mean"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            F.lit(as_of).alias("as_of"),
            F.array(*weekday_levels).alias("weekday_levels"),
            F.max("slope").alias("slope"),
            F.when(is_constant, 0.0).otherwise(F.sqrt(F.abs(variance))).alias("sigma"),
            F.lit(self.level_risk).alias("level_risk"),
        )

    def _weekday_sums(
        self, history: DataFrame, key_cols: Sequence[str], as_of: date
    ) -> DataFrame:
        """Aggregate each series by weekday into at most seven rows."""
        x = F.datediff("day", F.lit(as_of)).cast("double")
        y = F.col("value").cast("double")
        weight = F.greatest(
            F.pow(0.5, F.abs(x) / self.half_life_days), F.lit(_MIN_WEIGHT)
        )
        points = history.withColumns(
            {"x": x, "y": y, "t": self._tamed(y, key_cols), "weight": weight}
        )
        return points.groupBy(*key_cols, F.weekday("day").alias("weekday")).agg(
            *(
                F.expr(f"sum(weight * {term}) AS {name}")
                for name, term in _WEIGHTED_SUM_TERMS.items()
            ),
            F.count("*").alias("days"),
            F.max("day").alias("last_day"),
            F.sum("y").alias("total"),
            F.min("y").alias("lowest"),
            F.max("y").alias("highest"),
        )

    def _tamed(self, value: Column, key_cols: Sequence[str]) -> Column:
        if self.outlier_fence is None:
            return value
        quartiles = F.percentile(value, [0.25, 0.75]).over(
            Window.partitionBy(*key_cols)
        )
        iqr_margin = self.outlier_fence * (quartiles[1] - quartiles[0])
        return clamp(value, quartiles[0] - iqr_margin, quartiles[1] + iqr_margin)


def predict(models: DataFrame, dates: Column, floor: float | None = None) -> DataFrame:
    """Return one row per model and `forecast_date` in `dates`, with `predicted` and its 95% prediction interval.

    Predictions are clamped to the observed range plus half its width on each side. No value falls below `floor`.
    """
    fitted = F.expr(
        "weekday_levels[weekday(forecast_date)] + slope * datediff(forecast_date, as_of)"
    )
    margin = (F.col("highest") - F.col("lowest")) / 2
    prediction = clamp(
        F.round(fitted, _DECIMALS), F.col("lowest") - margin, F.col("highest") + margin
    )
    half_width = F.round(
        Z_95 * F.hypot("sigma", F.col("level_risk") * prediction), _DECIMALS
    )
    output_cols = {
        "predicted": prediction,
        "lower_bound": prediction - half_width,
        "upper_bound": prediction + half_width,
    }
    floored_cols = {
        name: F.greatest(value, F.lit(floor).cast("double"))
        for name, value in output_cols.items()
    }
    return models.withColumn("forecast_date", F.explode(dates)).withColumns(
        floored_cols
    )
