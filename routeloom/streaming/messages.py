"""Schemas and parsers for the two message types: departure reports and storage notifications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom import schemas, tables
from routeloom.functions.basics import first_match
from routeloom.functions.clock import iso_timestamp
from routeloom.functions.keys import event_id
from routeloom.functions.variants import END_MARKER, get_field, parse_json_strict
from routeloom.schemas import BOOLEAN, STRING, array_of, record
from routeloom.sources.documents import posexplode_non_null

DEPARTURE_MESSAGE = schemas.rename_fields(
    schemas.DEPARTURE_REPORT, {"event_timestamp": "timestamp"}
)
STORAGE_RECORD = record(
    eventSource=STRING, s3=record(bucket=record(name=STRING), object=record(key=STRING))
)
OBJECT_STORE_SOURCE = "aws:s3"
POSITION_COLUMNS = tuple(tables.MESSAGE_POSITION.names)

_ID_FIELDS = ("global_stop_id", "global_route_id", "trip_search_key", "timestamp")
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_reports(messages: DataFrame) -> DataFrame:
    """Parse departure messages into landing rows with ids, storing any rejection reason in `problem`."""

    def default_if_missing(name: str, default: object) -> Column:
        is_missing = ~F.array_contains(F.json_object_keys("message_value"), name)
        return F.coalesce(f"body.{name}", F.when(is_missing, default))

    values = {name: F.col(f"body.{name}") for name in DEPARTURE_MESSAGE.names}
    values["is_real_time"] = default_if_missing("is_real_time", False)
    parsed = messages.select("*", _parse_body()).withColumn(
        "problem", _rejection_reason()
    )
    return parsed.select(
        *POSITION_COLUMNS,
        event_id(*(default_if_missing(name, "") for name in _ID_FIELDS)).alias("id"),
        *(
            value.alias(name)
            for value, name in zip(
                values.values(), schemas.DEPARTURE_REPORT.names, strict=True
            )
        ),
        "received_at",
        "problem",
        F.when(F.isnotnull("problem"), F.col("message_value")).alias("message_value"),
    )


def polled_at() -> Column:
    """Return a parsed report's poll time, falling back to the time its message was received."""
    return F.coalesce(iso_timestamp("event_timestamp"), "received_at")


def parse_valid_reports(messages: DataFrame) -> DataFrame:
    """Parse departure messages into the consumer's landing rows, dropping invalid messages."""
    valid_reports = parse_reports(messages).filter("problem IS NULL")
    return valid_reports.withColumnRenamed("received_at", "consumed_at").select(
        *schemas.LANDING_DEPARTURES.names
    )


def parse_storage_notifications(messages: DataFrame) -> DataFrame:
    """Return one row per object referenced in a storage notification."""
    parsed = messages.select("*", parse_json_strict("message_value").alias("body"))
    records = posexplode_non_null(
        parsed, get_field("body", "$.Records", array_of(STORAGE_RECORD)), "record"
    )
    objects = records.filter(
        F.col("record.eventSource") == OBJECT_STORE_SOURCE
    ).selectExpr(
        *POSITION_COLUMNS,
        "record_no AS record_index",
        "record.s3.bucket.name AS bucket_name",
        "record.s3.object.key AS object_key",
        "received_at",
    )
    return objects.filter("bucket_name != '' AND object_key != ''")


def _parse_body() -> Column:
    """Return a generator expression that parses a message into `body`, `is_whole` and `misfit`.

    `is_whole` flags a complete JSON value, and `misfit` holds the corrupt record on a schema mismatch.

    Spark's parser ignores content after the first value, so the body is wrapped in an array and followed
    by a sentinel. The array and the sentinel use a field name that no input can predict. Using a
    generator prevents the optimizer from repeating the parse in filters.
    """
    wrapped = F.concat(
        F.lit(f'{{"{END_MARKER}":['),
        "message_value",
        F.lit(f',{{"{END_MARKER}":true}}]}}'),
    )
    schema = record(
        **{END_MARKER: array_of(record(DEPARTURE_MESSAGE, **{END_MARKER: BOOLEAN}))},
        misfit=STRING,
    )

    def unwrap(parsed: Column) -> Column:
        body, sentinel = (F.get(parsed[END_MARKER], index) for index in (0, 1))
        return F.struct(
            body.alias("body"),
            sentinel[END_MARKER].alias("is_whole"),
            parsed.misfit.alias("misfit"),
        )

    return F.inline(
        F.transform(F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap)
    )


def _rejection_reason() -> Column:
    """Return the reason a message is rejected, or null if it is valid.

    The parser does not coerce "7" or 7.0 to an integer. A field that has a value in the JSON but is
    null after parsing therefore indicates a type mismatch.
    """
    is_object = F.isnotnull("body") & F.isnotnull("is_whole")
    non_string_fields = (
        field.name for field in DEPARTURE_MESSAGE if field.dataType != STRING
    )
    type_mismatches = (
        (
            F.isnull(f"body.{name}")
            & F.isnotnull(F.get_json_object("message_value", f"$.{name}")),
            f"mistyped {name}",
        )
        for name in non_string_fields
    )
    malformed = "not a JSON object"
    return first_match(
        [(~is_object, malformed), (F.isnull("misfit"), None), *type_mismatches],
        otherwise=malformed,
    )
