"""Helpers for parsing and querying JSON as Spark variants.

Polled documents have inconsistent schemas and types. Variants distinguish missing fields from null
ones, and casting to a declared schema nulls only the mismatched element, whereas `from_json` would
null the entire enclosing array.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from routeloom.functions.basics import ColumnOrName

# Sentinel appended to verify that the parser consumed all input. It is random so that input cannot spoof it.
END_MARKER = f"end_{secrets.token_hex(16)}"


def parse_json_strict(text: ColumnOrName) -> Column:
    """Return a generator expression that parses `text` as a variant, or null unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value, so the input is wrapped in an
    array ending in a sentinel that the parser must reach. Using a generator also prevents the
    optimizer from repeating the parse in every downstream filter.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARKER}"]')))
    return F.explode(
        F.transform(
            F.array(wrapped),
            lambda pair: F.when(
                get_field(pair, "$[1]", "string") == END_MARKER, get_field(pair, "$[0]")
            ),
        )
    )


def get_field(
    document: ColumnOrName, path: str, data_type: DataType | str = "variant"
) -> Column:
    """Return the value at `path` cast to `data_type`, or null if it is missing or the cast fails."""
    return F.try_variant_get(
        document,
        path,
        data_type if isinstance(data_type, str) else data_type.simpleString(),
    )


def has(document: ColumnOrName, *keys: str) -> Column:
    """Check whether an object contains all `keys`, regardless of their values."""
    has_all_keys = F.lit(True)
    for key in keys:
        has_all_keys &= get_field(document, f"$.{key}").isNotNull()
    return has_all_keys


def is_object(document: ColumnOrName, path: str = "$") -> Column:
    return get_field(document, path, "struct<any_key:int>").isNotNull()


def variant_to_json(value: ColumnOrName) -> Column:
    """Serialize a variant to a JSON string, mapping JSON null to SQL null."""
    return F.when(~F.is_variant_null(value), F.to_json(value))
