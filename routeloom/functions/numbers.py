"""Strict numeric parsing for CSV cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeloom.functions.basics import ColumnOrName, column

_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
_DECIMAL_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def read_int(cell: ColumnOrName) -> Column:
    """Parse an optionally signed integer. Return null on overflow or invalid input, including '1.0'."""
    return F.when(column(cell).rlike(_INTEGER_PATTERN), column(cell).try_cast("int"))


def read_double(cell: ColumnOrName) -> Column:
    """Parse decimal or scientific notation, or return null if invalid. A plain cast would accept '1d' and 'NaN'."""
    return F.when(column(cell).rlike(_DECIMAL_PATTERN), column(cell).try_cast("double"))
