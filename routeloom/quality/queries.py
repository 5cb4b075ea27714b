"""Named data quality reports with one row per check. With `strict`, a failed check raises `QualityError`."""

from pyspark.sql import DataFrame, SparkSession

from routeloom import tables
from routeloom.marts.summary import LiveMarts
from routeloom.quality import suites
from routeloom.quality.checks import require_passed
from routeloom.raw.current import Timetable
from routeloom.views import open_tables


def quality_schedule_checks(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the twenty checks on the current timetables: nulls, uniqueness, ranges, agencies and foreign keys."""
    source = open_tables(spark, data_dir)
    results = suites.check_timetable(
        Timetable(source), source.read(tables.LOAD_HISTORY)
    )
    return require_passed(results) if strict else results


def quality_live_checks(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the seven checks on the raw departures: required fields, known agencies and plausible delays."""
    source = open_tables(spark, data_dir)
    results = suites.check_departures(
        source.read(tables.RAW_DEPARTURES), source.read(tables.LOAD_HISTORY)
    )
    return require_passed(results) if strict else results


def quality_staging_checks(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the six checks on the staging tables: required fields, valid coordinates and known delay statuses."""
    source = open_tables(spark, data_dir)
    results = suites.check_staging(
        source.read(tables.STG_DEPARTURES), source.read(tables.STG_STOPS)
    )
    return require_passed(results) if strict else results


def quality_mart_checks(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the seven checks on the marts: score ranges, non-negative revenue and complete recommendations.

    Routes that run early can score above 100; such scores are reported here rather than capped.
    """
    source = open_tables(spark, data_dir)
    results = suites.check_marts(
        LiveMarts.of(source), source.read(tables.DECISION_SUPPORT)
    )
    return require_passed(results) if strict else results
