"""Test scalar SQL expressions against exact results computed in Python."""

import math
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from sitemart.frames import create_literal_df
from sitemart.functions import dates, metrics, numbers, text

property_test_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)
cents = st.integers(-(10**20), 10**20)


def evaluate_expr(spark, sql, schema, rows):
    return [
        value
        for (value,) in create_literal_df(spark, rows, schema).selectExpr(sql).collect()
    ]


def assert_expr_results(spark, sql, cases):
    """Assert that ``sql`` maps each key of ``cases``, as string column ``x``, to its value."""
    assert (
        dict(zip(cases, evaluate_expr(spark, sql, "x string", zip(cases)), strict=True))
        == cases
    )


def test_parse_date_accepts_only_complete_valid_dates(spark):
    invalid_dates = [
        "2025-02-29",
        "2025-01",
        "02/01/2025",
        " 2025-01-02",
        "2025-01-02\n",
        "",
        None,
    ]
    invalid_dates += ["2025-01-02T08:00", "0000-01-01", "12025-01-02", "２025-01-02"]
    valid_dates = {"2025-1-2": date(2025, 1, 2), "0225-03-04": date(225, 3, 4)}
    assert_expr_results(
        spark, dates.parse_date("x"), valid_dates | dict.fromkeys(invalid_dates)
    )


@property_test_settings
@given(days=st.lists(st.dates(), min_size=20))
@example(days=[date(2025, 12, 29), date(2027, 1, 3), date(1582, 10, 10)])
def test_date_keys_and_calendar_attributes(spark, days):
    key_expr = dates.date_key("d")
    calendar_exprs = dates.calendar_attributes("d")
    exprs = [key_expr, dates.date_from_key(key_expr), *calendar_exprs.values()]
    actual = evaluate_expr(spark, f"struct({', '.join(exprs)})", "d date", zip(days))
    assert [tuple(row) for row in actual] == [
        (
            int(d.isoformat().replace("-", "")),
            d,
            d.day,
            d.month,
            f"{d:%B}",
            (d.month + 2) // 3,
            d.year,
            d.isocalendar().week,
            f"{d:%A}",
            d.isoweekday() > 5,
        )
        for d in days
    ]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 6, 30, 23, 59, 59, 999_999, UTC),
        datetime(2025, 7, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    actual = evaluate_expr(spark, dates.utc_date("t"), "t timestamp", zip(timestamps))
    assert actual == [timestamp.date() for timestamp in timestamps]


def test_round_half_even_matches_numpy(spark):
    values = [
        hours / 8 / available * 100
        for hours in range(193)
        for available in (8, 12, 16, 24)
    ]
    actual = evaluate_expr(
        spark, numbers.round_half_even("x", 2), "x double", zip(values)
    )
    assert actual == np.round(values, 2).tolist()


@property_test_settings
@given(
    values=st.lists(
        st.floats(-1e12, 1e12) | st.integers(-(10**11), 10**11).map(lambda n: n / 1000),
        min_size=200,
    )
)
@example(
    values=[1.005, 2.675, -0.005, -0.004, 999.995, 999.99499, 1e16, math.inf, math.nan]
)
@pytest.mark.parametrize(("precision", "scale"), [(18, 2), (5, 2), (10, 7)])
def test_to_decimal_rounds_shortest_float_repr_half_up(spark, precision, scale, values):
    def compute_expected(value):
        if not abs(value) < 1e16:
            return None
        rounded = Decimal(repr(value)).quantize(
            Decimal(1).scaleb(-scale), ROUND_HALF_UP
        )
        return rounded if abs(rounded) < 10 ** (precision - scale) else None

    actual = evaluate_expr(
        spark, numbers.to_decimal("x", precision, scale), "x double", zip(values)
    )
    assert actual == list(map(compute_expected, values))


@property_test_settings
@given(pairs=st.lists(st.tuples(cents, cents), min_size=20))
@example(pairs=[(1, 200), (-1, 200), (5 * 10**15 - 1, 10**18), (7, 0), (10**20, 1)])
def test_rounded_ratio_rounds_once_with_ties_away_from_zero(spark, pairs):
    def compute_expected(numerator, denominator):
        if not denominator:
            return None
        hundredths = Fraction(100 * numerator, denominator)
        magnitude = math.floor(abs(hundredths) + Fraction(1, 2))
        return Decimal(magnitude if hundredths > 0 else -magnitude).scaleb(-2)

    rows = [(Decimal(n).scaleb(-2), Decimal(d).scaleb(-2)) for n, d in pairs]
    schema = "n decimal(28,2), d decimal(28,2)"
    actual = evaluate_expr(spark, numbers.rounded_ratio("n", "d"), schema, rows)
    assert actual == [compute_expected(*pair) for pair in pairs]


def test_reject_ratio_rounds_ties_to_even(spark):
    cases = {
        (3, 18_206): Decimal("0.000165"),
        (1, 2_000_000): Decimal(0),
        (3, 2_000_000): Decimal("0.000002"),
        (5, 0): Decimal(0),
        (None, 0): None,
        (5, None): None,
        (900, 3): None,
    }
    actual = evaluate_expr(
        spark, metrics.reject_ratio("r", "n"), "r bigint, n bigint", cases
    )
    assert actual == list(cases.values())


def test_utilization_is_clipped_and_zero_without_available_hours(spark):
    cases = {
        (8, 10): 80,
        (0.25, 8): 3.12,
        (8, 4): 100,
        (8, 0): 0,
        (8, -1): 0,
        (8, None): 0,
    }
    actual = evaluate_expr(
        spark, metrics.utilization_pct("ran", "had"), "ran double, had double", cases
    )
    assert actual == list(cases.values())


def test_risk_thresholds_are_inclusive_and_ignore_nulls(spark):
    cases = {
        (-10, 0): "High",
        (0, 500): "High",
        (-9.99, 499.99): "Medium",
        (-5, None): "Medium",
        (None, 250): "Medium",
        (-4.99, 249.99): "Low",
        (None, None): "Low",
    }
    actual = evaluate_expr(
        spark, metrics.risk_tier("v", "h"), "v double, h double", cases
    )
    assert actual == list(cases.values())


def test_format_identifier_pads_without_truncating(spark):
    actual = evaluate_expr(
        spark, text.format_identifier("WRK", "n"), "n int", [(7,), (123_456,)]
    )
    assert actual == ["WRK0007", "WRK123456"]


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (
            text.parse_text,
            {"NA": None, "": None, "#N/A N/A": None, "na": "na", " NA": " NA"},
        ),
        (
            text.parse_number,
            {"3e+14": 3e14, "-.5": -0.5, "12,50": None, "12d": None, "NaN": None},
        ),
        (
            text.parse_integer,
            {"50.0": 50, "-3": -3, "50.5": None, "3e14": None, "tbc": None},
        ),
        (text.parse_boolean, {"TRUE": True, "False": False, "1": None, "yes": None}),
    ],
)
def test_parses_typed_values_from_strings(spark, parse, cases):
    assert_expr_results(spark, parse("x"), cases)


def test_literal_escapes_special_characters(spark):
    value = "it's \\n; DROP ' \"区\" \\"
    assert spark.sql(f"SELECT {text.literal(value)}").first()[0] == value
