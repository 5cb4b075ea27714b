"""Boundary tests for the shared column expressions. The malformed strings are synthetic."""

import hashlib
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from routeloom.functions import (
    agencies,
    clock,
    keys,
    labels,
    numbers,
    service,
    variants,
)
from routeloom.marts.demand import intensity_score
from tests.support.building import at
from tests.support.comparing import collect_column

RULES = {
    "delay status": (
        service.delay_status,
        {
            -61: "EARLY",
            -60: "ON_TIME",
            300: "ON_TIME",
            301: "LATE",
            600: "LATE",
            601: "VERY_LATE",
            None: "UNKNOWN",
        },
    ),
    "punctual": (
        service.is_punctual,
        {-301: False, -300: True, 300: True, 301: False, None: None},
    ),
    "delay band": (
        service.delay_band,
        {300: "good", 301: "warning", 600: "warning", 601: "critical", None: "good"},
    ),
    "score band": (
        service.score_band,
        {74.9: "critical", 75.0: "warning", 89.9: "warning", 90.0: "good"},
    ),
    "day period": (
        service.day_period,
        {
            6: "overnight",
            7: "am_peak",
            10: "midday",
            16: "pm_peak",
            19: "pm_peak",
            20: "evening",
            None: "overnight",
        },
    ),
    "rush hour": (
        service.is_rush_hour,
        {6: False, 7: True, 9: True, 16: False, 17: True, 19: True, 20: False},
    ),
    "intensity": (
        intensity_score,
        {4: 10, 5: 20, 9: 20, 10: 40, 20: 60, 49: 60, 50: 80, 99: 80, 100: 100},
    ),
    "valid clock time": (
        clock.clock_seconds,
        {"8:5": 29_100, " 08:05:09 ": 29_109, "47:59:59": 172_799},
    ),
    "invalid clock time": (
        clock.clock_seconds,
        dict.fromkeys(
            [
                "48:00:00",
                "12:75:00",
                "12:00:60",
                "tba",
                "",
                "8",
                "8:00:",
                "8:00\n",
                "-1:00",
                None,
            ]
        ),
    ),
    "compact date": (
        clock.compact_date,
        {
            "20240229": date(2024, 2, 29),
            "20250229": None,
            "2025-01-01": None,
            "2025011": None,
            "00000101": None,
        },
    ),
    "dashed date": (
        clock.dashed_date,
        {"2025-08-01": date(2025, 8, 1), "2025-8-1": None, "2025-13-01": None},
    ),
    "iso time": (
        clock.iso_timestamp,
        {
            "2025-11-20T08:05:09.120000": at("11-20 08:05:09.12"),
            "2025-11-20T08:05:09Z": at("11-20 08:05:09"),
            "2025-11-20T08:05:09+01:00": at("11-20 07:05:09"),
            **dict.fromkeys(["now", "2025", "2025-11-31T08:05:09Z", ""]),
        },
    ),
    "folder hour": (
        clock.folder_hour,
        {
            "x/year=2025/month=11/day=9/hour=07/a": at("11-09 07:00"),
            "year=2025/month=13/day=1/hour=1/a": None,
        },
    ),
    "epoch hour": (clock.epoch_hour, {-1: 23, 0: 0, 3_599: 0, 3_600: 1, None: None}),
    "epoch date": (
        clock.epoch_date,
        {-1: date(1969, 12, 31), 86_399: date(1970, 1, 1), 2**62: None},
    ),
    "age text": (
        clock.age_text,
        {
            59: "59s ago",
            60: "1m 0s ago",
            3_600: "1h 0m ago",
            86_400: "24h 0m ago",
            86_401: "1d ago",
        },
    ),
    "integer": (
        numbers.read_int,
        {
            " +7 ": 7,
            "-007": -7,
            "1.0": None,
            "": None,
            "1_0": None,
            "99999999999": None,
        },
    ),
    "decimal": (
        numbers.read_double,
        {" 1.5 ": 1.5, "-.5e1": -5.0, "1d": None, "NaN": None, "1,5": None},
    ),
    "route type": (
        labels.route_type_name,
        {0: "Tram/Streetcar", 8: "Other", 12: "Monorail", None: "Other"},
    ),
    "mode": (
        labels.mode_route_type,
        {"metro": 1, "Bus": 3, "StreetCar": 0, "gondola": 99, None: 99},
    ),
    "id prefix": (
        partial(agencies.id_prefix, otherwise="?"),
        {"A:1:2": "A", ":1": "", "12": "?", None: "?"},
    ),
    "path agency": (
        agencies.path_agency,
        {"x/gtfs/A/gtfs/B": "A", "mygtfs/A": "UNKNOWN", "x/gtfs": "UNKNOWN"},
    ),
    "watched agency": (
        partial(agencies.watched_agency, watched=["NORTH", "NORTHEAST"]),
        {"north lines": "NORTH", "Nor": "NORTH", "east": "NORTHEAST", "south": "OTHER"},
    ),
}


@pytest.mark.parametrize("rule", RULES)
def test_column_expression_returns_expected_values(spark, rule):
    column_fn, expected = RULES[rule]
    results_df = spark.tvf.explode(F.lit(list(expected))).select(
        column_fn(F.col("col")).alias("outcome")
    )
    assert (
        dict(zip(expected, collect_column(results_df, "outcome"), strict=True))
        == expected
    )


def test_composite_keys_preserve_null_positions(spark):
    key_parts = F.lit("a"), F.lit(None), F.lit(7)
    event_key, staging_key = (
        spark.range(1)
        .select(keys.event_key(*key_parts), keys.staging_key(*key_parts))
        .first()
    )
    assert event_key == "a_None_7"
    assert staging_key == hashlib.md5(b"a||7").hexdigest()


def test_agency_is_inferred_from_stop_id_with_route_id_fallback(spark):
    ids_df = spark.sql(
        "VALUES ('north:1', 'B:2'), ('1', 'b:2'), ('1', NULL) AS ids(stop, route)"
    )
    inferred_df = ids_df.select(
        agencies.infer_agency("stop", "route", {"NORTH": "Northern"}).alias("agency")
    )
    assert collect_column(inferred_df, "agency") == ["Northern", "B", "Unknown"]


def test_strict_json_parsing_requires_exactly_one_value(spark):
    cases = {
        ' {"a": 1} ': 1,
        '{"a": 1, "a": 2}': 2,
        '{"a": 1} x': None,
        '{"a": 1},{}': None,
        '{"a": 1': None,
        "": None,
    }
    parsed_df = spark.tvf.explode(F.lit(list(cases))).select(
        variants.parse_json_strict("col").alias("document")
    )
    assert collect_column(
        parsed_df.select(variants.get_field("document", "$.a", "int").alias("a")), "a"
    ) == list(cases.values())
