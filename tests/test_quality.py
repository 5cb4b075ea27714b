"""Test each type of data quality check against invalid rows."""

import pytest

from routeloom.quality import checks, queries
from tests.support.building import report
from tests.support.comparing import collect_sorted_tuples


@pytest.fixture(scope="module")
def rows(spark):
    return spark.sql(
        "VALUES ('a', 100.004d), ('a', double('NaN')), ('B', 0d), (NULL, NULL), (NULL, -1d) t(code, size)"
    )


@pytest.mark.parametrize(
    ("make_check", "failed_rows"),
    [
        (lambda reference_df: checks.not_null("code"), 2),
        (lambda reference_df: checks.unique("code"), 2),
        (lambda reference_df: checks.one_of("code", ["a", "b"]), 1),
        (lambda reference_df: checks.references("code", reference_df), 1),
        (lambda reference_df: checks.in_range("size", 0, 100), 3),
        (lambda reference_df: checks.in_range("size", 0, 100, decimals=2), 2),
        (lambda reference_df: checks.in_range("size", 0, required=True), 3),
    ],
    ids=[
        "not null",
        "unique",
        "one of",
        "reference",
        "range",
        "rounded range",
        "required range",
    ],
)
def test_failed_rows_are_counted(spark, rows, make_check, failed_rows):
    reference_df = spark.sql("VALUES ('a'), ('a'), ('b'), (NULL) known(code)")
    results_df = checks.run_checks("table", rows, [make_check(reference_df)])
    assert collect_sorted_tuples(
        results_df, "checked_rows", "failed_rows", "passed"
    ) == [(5, failed_rows, False)]


def test_empty_table_fails_only_checks_that_require_rows(rows):
    suite = [
        checks.not_null("size", needs_rows=True),
        checks.not_null("code"),
        checks.unique("code"),
    ]
    results_df = checks.run_checks("table", rows.limit(0), suite)
    assert collect_sorted_tuples(results_df, "column_name", "passed") == [
        ("code", True),
        ("code", True),
        ("size", False),
    ]


def test_strict_mode_raises_error_naming_failed_check(spark, inputs):
    inputs.add(
        landing_departures=[report("a")],
        load_history=[{"feed_id": "A_1", "agency": "A"}],
    )
    assert queries.quality_live_checks(spark, inputs.path, strict=True).count() == 7
    inputs.add(landing_departures=[report("b", delay=3_601)])
    with pytest.raises(
        checks.QualityError, match="raw_departures.delay_seconds range: 1 rows"
    ):
        queries.quality_live_checks(spark, inputs.path, strict=True)
