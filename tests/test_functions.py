from datetime import date, datetime, timedelta
from decimal import Decimal
from uuid import RFC_4122, UUID

import pytest
from pyspark.sql import functions as F

from ledgerhound.functions import seeded, text, tiers, times
from ledgerhound.functions.ratios import rate_at_least
from ledgerhound.policy import Thresholds


def evaluate_expression(spark, expression, schema, values):
    return [
        row[0]
        for row in spark.createDataFrame([(value,) for value in values], schema)
        .select(expression)
        .collect()
    ]


def test_amount_thresholds_are_exclusive(spark):
    amounts = [
        Decimal(amount)
        for amount in ("-9000", "4000", "4000.01", "6000", "6000.01", "8000", "8000.01")
    ]
    results = evaluate_expression(
        spark,
        F.struct(tiers.is_high_amount(), tiers.severity_of_amount()),
        "amount decimal(12,2)",
        amounts,
    )
    assert [is_high for is_high, _ in results] == [
        False,
        False,
        True,
        True,
        True,
        True,
        True,
    ]
    assert [severity for _, severity in results] == ["Moderate"] * 4 + [
        "High",
        "High",
        "Critical",
    ]


def test_thresholds_must_be_ascending():
    with pytest.raises(ValueError):
        Thresholds(high=9000)


def test_null_score_is_high_risk(spark):
    levels = evaluate_expression(
        spark, tiers.risk_level(), "risk_score int", [-1, 49, 50, 75, 76, None]
    )
    assert levels == ["Low Risk"] * 2 + ["Medium Risk"] * 2 + ["High Risk"] * 2


@pytest.mark.parametrize("first_day", range(1, 8))
def test_calendar_week_matches_iterative_reference(spark, first_day):
    days = [date(2000, 1, 1) + timedelta(n) for n in range(29 * 365)]
    expected = []
    for day in days:
        expected.append(
            1
            if (day.month, day.day) == (1, 1)
            else expected[-1] + (day.isoweekday() == first_day)
        )
    assert max(expected) == 54
    assert (
        evaluate_expression(
            spark, F.expr(times.calendar_week_sql("day", first_day)), "day date", days
        )
        == expected
    )


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 120000),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(9999, 12, 31),
    ]
    conversions = F.struct(
        times.epoch_micros("at"),
        times.hour_start("at"),
        times.format_timestamp(F.col("at")),
    )
    assert evaluate_expression(spark, conversions, "at timestamp_ntz", timestamps) == [
        (
            times.to_micros(ts - datetime(1970, 1, 1)),
            ts.replace(minute=0, second=0, microsecond=0),
            f"{ts:%F %T.%f}",
        )
        for ts in timestamps
    ]


def test_normalize_email_strips_plus_tag_only_from_local_part(spark):
    cases = {
        " A+b+c@X.example ": "a@x.example",
        "a@x+y@z": "a@x+y@z",
        "a+b": "a+b",
        "+t@x": "@x",
        "  ": None,
    }
    assert evaluate_expression(
        spark, text.normalize_email(), "email string", cases
    ) == list(cases.values())


def test_placeholder_name_requires_character_after_prefix(spark):
    cases = {
        "Customer_1": True,
        "customers": True,
        "CUSTOMER\n": True,
        "Customer": False,
        " Customer_1": False,
    }
    assert evaluate_expression(
        spark, text.is_placeholder_name(), "name string", cases
    ) == list(cases.values())


def test_derived_ids_are_valid_and_distinct_uuids(spark):
    ids = evaluate_expression(
        spark, seeded.derived_uuid("alert", "key"), "key int", range(500)
    )
    assert len(set(ids)) == 500
    assert all(
        str(UUID(value)) == value and UUID(value).variant == RFC_4122 for value in ids
    )


def test_rate_at_least_includes_exact_boundary(spark):
    assert 3 / 10 < 1.5 * (1 / 5)
    assert evaluate_expression(
        spark, rate_at_least("hits", "10", 1.5, "1", "5"), "hits int", [2, 3]
    ) == [False, True]
