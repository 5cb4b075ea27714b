"""General-purpose column expressions: CASE WHEN chains, ratios and null defaults."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def first_match(
    rules: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Return the result of the first matching `(condition, result)` rule. Null conditions count as false."""
    case_expr = F.when(F.lit(False), None)
    for condition, result in rules:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(otherwise)


def decode(code: ColumnOrName, mapping: Mapping, otherwise: object = None) -> Column:
    """Look up a code in a small static mapping. Null and unknown codes return `otherwise`."""
    code_col = column(code)
    return first_match(
        ((code_col == key, value) for key, value in mapping.items()), otherwise
    )


def or_else(value: ColumnOrName, default: object) -> Column:
    return F.coalesce(value, F.lit(default))


def first_non_empty(*cols: ColumnOrName, otherwise: str | None = None) -> Column:
    """Return the first string that is neither null nor empty."""
    return F.coalesce(*(F.nullif(col, F.lit("")) for col in cols), F.lit(otherwise))


def percent(
    numerator: ColumnOrName, denominator: ColumnOrName, otherwise: float | None = None
) -> Column:
    """Return the ratio as a percentage, or `otherwise` if either input is null or `denominator` is 0."""
    return or_else(F.try_divide(column(numerator) * 100.0, denominator), otherwise)


def clamp(
    value: ColumnOrName, lower_bound: Column | float, upper_bound: Column | float
) -> Column:
    """Clamp a non-null value to the given bounds."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))


def floor_divide(count: Column, divisor: int) -> Column:
    """Divide a count and round down, using exact integer arithmetic."""
    return F.call_function("div", count, F.lit(divisor))
