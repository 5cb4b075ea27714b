"""Lookback window, horizon and minimum data requirements for daily forecasts."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame

from routeloom.functions.clock import date_sequence, midnight_before

HISTORY_DAYS = 90
HORIZON_DAYS = 7
MIN_TRAINING_POINTS = 10
MIN_BACKTEST_DAYS = 14


def history_start(today: date) -> datetime:
    return midnight_before(today, HISTORY_DAYS)


def history_days(today: date) -> Column:
    """Return an array of the dates in the training window."""
    return date_sequence(history_start(today).date(), HISTORY_DAYS)


def has_min_rows(df: DataFrame, min_rows: int) -> bool:
    """Check whether `df` has at least `min_rows` rows, without a full count."""
    return df.limit(min_rows).count() == min_rows
