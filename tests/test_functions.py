from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from starsift.functions.dates import (
    MIN_EPOCH_SECONDS,
    MAX_EPOCH_SECONDS,
    format_review_date,
)
from starsift.functions.labels import (
    entity_label,
    format_rating,
    parse_label,
    rating_label,
    round_score,
)
from tests.builders import NAN, table


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def check(request, spark, configure):
    """Return a helper asserting that a column function maps each key of a dict to its value."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_mapping(column_fn, data_type, cases):
        input_df = table(spark, f"value {data_type}", [(value,) for value in cases])
        assert [
            row[0] for row in input_df.select(column_fn(F.col("value"))).collect()
        ] == list(cases.values())

    return assert_mapping


def test_review_dates_use_utc_and_invalid_timestamps_format_as_na(check):
    valid_cases = {
        1296000000: "26/01/2011",
        -1: "31/12/1969",
        MIN_EPOCH_SECONDS: "01/01/0001",
        MAX_EPOCH_SECONDS: "31/12/9999",
    }
    invalid_cases = dict.fromkeys(
        [None, 0, MIN_EPOCH_SECONDS - 1, MAX_EPOCH_SECONDS + 1, 2**63 - 1, -(2**63)],
        "N/A",
    )
    check(format_review_date, "bigint", valid_cases | invalid_cases)
    check(
        format_review_date,
        "double",
        {1296000000.0: "26/01/2011", NAN: "N/A", 1e300: "N/A"},
    )
    check(format_review_date, "string", {"1296000000": "26/01/2011", "soon": "N/A"})


def test_review_dates_match_python_even_on_day_skipped_by_session_time_zone(check):
    timestamps = [1325246400, *range(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS, 987_654_321)]
    expected_dates = {
        ts: datetime(1970, 1, 1) + timedelta(seconds=ts) for ts in timestamps
    }
    check(
        format_review_date,
        "bigint",
        {
            ts: f"{d.day:02}/{d.month:02}/{d.year:04}"
            for ts, d in expected_dates.items()
        },
    )


def test_review_dates_with_explicit_time_zone(check):
    cases = {
        1296000000: "25/01/2011",
        0: "N/A",
        MIN_EPOCH_SECONDS: "N/A",
        MIN_EPOCH_SECONDS - 1: "N/A",
        2**63 - 1: "N/A",
    }
    check(lambda ts: format_review_date(ts, "America/New_York"), "bigint", cases)


def test_format_rating_matches_python_formatting(check):
    means = {
        total / count
        for count in range(1, 101)
        for total in range(-count, 5 * count)
        if total
    } | {1234.56}
    check(
        format_rating,
        "double",
        {mean: f"{mean:.1f}/5" for mean in means} | {0.0: "N/A", None: "N/A"},
    )


def test_scores_round_half_to_even(check):
    check(round_score, "float", {4.125: 4.12, 4.375: 4.38, 7.0: 7.0, None: None})


def test_rating_bucket_labels(check):
    check(rating_label, "float", {4.0: "4", None: None})


def test_parse_label_splits_at_last_parentheses(check):
    valid_cases = {
        "Bolt (M6) (P2)": ("Bolt (M6)", "P2"),
        " Ann  (U1)": (" Ann ", "U1"),
        " (U1)": ("", "U1"),
    }
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            "Ann",
            "Ann (U1",
            "Ann (U1) ",
            "Ann (U1)\n",
            "Ann(U1)",
            "Bolt (M6) (P",
        ]
    )
    check(parse_label, "string", valid_cases | invalid_cases)


def test_entity_label_is_null_for_null_name(check):
    check(
        lambda name: entity_label(name, F.lit("U1")),
        "string",
        {"Ann": "Ann (U1)", "": " (U1)", None: None},
    )
