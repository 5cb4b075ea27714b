"""Data quality check types and the functions that evaluate them."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.storage.scratch import materialize


@dataclass(frozen=True, eq=False)
class RowCheck:
    """A check evaluated independently on each row. With `needs_rows`, an empty table also fails."""

    column: str
    name: str
    fails: Column
    needs_rows: bool = False


@dataclass(frozen=True, eq=False)
class ValueCheck:
    """A check that a column's non-null values exist in `allowed`, or are unique if `allowed` is None."""

    column: str
    name: str
    allowed: DataFrame | None = None


Check = RowCheck | ValueCheck


class QualityError(Exception):
    """Raised when required data quality checks fail."""


def not_null(column: str, needs_rows: bool = False) -> RowCheck:
    return RowCheck(column, "not_null", F.isnull(column), needs_rows)


def in_range(
    column: str,
    low: float,
    high: float = float("inf"),
    *,
    decimals: int | None = None,
    required: bool = False,
) -> RowCheck:
    """Build an inclusive range check. NaN fails; nulls and empty tables fail only if `required` is set."""
    value = F.col(column) if decimals is None else F.round(column, decimals)
    return RowCheck(
        column,
        "range",
        F.coalesce(~value.between(low, high), F.lit(required)),
        required,
    )


def one_of(column: str, values: Collection[str]) -> RowCheck:
    return RowCheck(column, "accepted", ~F.col(column).isin(*values))


def accepted(column: str, allowed_df: DataFrame) -> ValueCheck:
    return ValueCheck(column, "accepted", allowed_df)


def references(column: str, parent_df: DataFrame) -> ValueCheck:
    return ValueCheck(column, "reference", parent_df)


def unique(column: str) -> ValueCheck:
    return ValueCheck(column, "unique")


def run_checks(table_name: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one result row per check. All row checks share a single table scan."""
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    results = [
        _count_value_check(df, check)
        for check in checks
        if isinstance(check, ValueCheck)
    ]
    if row_checks:
        outcomes = (
            _result_struct(
                check, F.count("*"), F.count_if(check.fails), check.needs_rows
            )
            for check in row_checks
        )
        results.append(df.agg(F.array(*outcomes).alias("outcomes")))
    return union_results(*results).select(
        F.lit(table_name).alias("table_name"), F.inline("outcomes")
    )


def union_results(*results: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, results)


def require_passed(results: DataFrame) -> DataFrame:
    """Materialize and return the check results, or raise `QualityError` listing any failed checks."""
    results = materialize(results)
    failures = results.filter("NOT passed").collect()
    if failures:
        messages = (
            f"{row.table_name}.{row.column_name} {row.check_name}: {row.failed_rows} rows"
            for row in failures
        )
        raise QualityError("; ".join(sorted(messages)))
    return results


def _count_value_check(df: DataFrame, check: ValueCheck) -> DataFrame:
    """Count checked and failed rows, pre-aggregating by value so frequent values do not skew the join."""
    value_counts = df.groupBy(check.column).agg(F.count("*").alias("copies"))
    if check.allowed is None:
        is_invalid = F.col("copies") > 1
    else:
        allowed_df = (
            check.allowed.select(check.column)
            .distinct()
            .withColumn("known", F.lit(True))
        )
        value_counts = value_counts.join(allowed_df, check.column, "left")
        is_invalid = F.isnull("known")
    failed_rows = F.sum(F.when(F.isnotnull(check.column) & is_invalid, F.col("copies")))
    return value_counts.agg(
        F.array(
            _result_struct(
                check, F.zeroifnull(F.sum("copies")), F.zeroifnull(failed_rows)
            )
        ).alias("outcomes")
    )


def _result_struct(
    check: Check, checked_rows: Column, failed_rows: Column, needs_rows: bool = False
) -> Column:
    return F.struct(
        F.lit(check.column).alias("column_name"),
        F.lit(check.name).alias("check_name"),
        checked_rows.alias("checked_rows"),
        failed_rows.alias("failed_rows"),
        ((failed_rows == 0) & (checked_rows >= int(needs_rows))).alias("passed"),
    )
