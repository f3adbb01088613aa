"""Edge-case tests for column expressions."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from sprintgauge import Thresholds
from sprintgauge.functions import cleaning, dates, json_values, measures, text


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of `expected` to its value."""

    def assert_expression(expression, expected, data_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"value {data_type}"
        )
        assert (
            dict(input_df.select("value", expression(col("value"))).collect())
            == expected
        )

    return assert_expression


def test_parse_points_accepts_only_finite_decimal_numbers(check):
    valid_cases = {"3": 3, " 3.0 ": 3, "-1": -1, "+.5": 0.5, "5.": 5, "1E2": 100}
    invalid_inputs = [
        "",
        " ",
        "?",
        "3,5",
        "NaN",
        "Infinity",
        "1e999",
        "2d",
        "0x10",
        "1 2",
        "3\n",
        "٣",
        None,
    ]
    check(cleaning.parse_points, valid_cases | dict.fromkeys(invalid_inputs))


def test_normalize_member_id_uppercases_and_trims_unicode_whitespace(check):
    check(
        cleaning.normalize_member_id,
        {"\u00a0u1\t": "U1", "\u3000a b\n": "A B", " ": "", None: None},
    )


def test_parse_iso_time_requires_timezone_and_converts_to_utc(check):
    valid_cases = {
        "2025-05-07T23:01:40.572222-05:00": datetime(2025, 5, 8, 4, 1, 40, 572222),
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2025-05-08T02:10+0530": datetime(2025, 5, 7, 20, 40),
        "20250508T021000,5Z": datetime(2025, 5, 8, 2, 10, 0, 500000),
        "2025-05-08T00:00:00.123456789+01": datetime(2025, 5, 7, 23, 0, 0, 123456),
    }
    invalid_inputs = [
        "2025-02-30T02:00:00Z",
        "2025-05-08T02:00:00",
        "2025-05-08 02:00:00Z",
        "2025-05-08",
        "now",
        "",
        None,
    ]
    check(dates.parse_iso_time, valid_cases | dict.fromkeys(invalid_inputs))


def test_elapsed_days_ignores_date_boundaries_and_dst(check):
    start = datetime(2025, 3, 5, 9)
    expected = {
        start + timedelta(hours=hours): days
        for hours, days in {143: 5, 144: 6, -23: 0, -49: -2}.items()
    }
    check(
        lambda end: dates.elapsed_days(dates.timestamp_ntz_literal(start), end),
        expected,
        "timestamp_ntz",
    )


def test_allocation_thresholds_are_exclusive(check):
    expected = {
        50.5: "OVERALLOCATED",
        50.0: "BALANCED",
        45.0: "BALANCED",
        44.5: "UNDERALLOCATED",
        None: "BALANCED",
    }
    check(
        lambda assigned_points: measures.allocation_status(
            assigned_points, lit(50.0), 0.9
        ),
        expected,
        "double",
    )


def test_percentage_divides_before_scaling_and_is_zero_without_positive_denominator(
    check,
):
    check(
        lambda denominator: measures.percentage(lit(23), denominator),
        {160.0: 14.37, 0.0: 0, -1.0: 0, None: 0},
        "double",
    )


def test_completion_bands(check):
    expected = {69.99: "danger", 70.0: "warning", 89.99: "warning", 90.0: "success"}
    check(lambda rate: measures.completion_band(rate, Thresholds()), expected, "double")


def test_format_fixed_point_rounds_half_up_without_exponent_or_negative_zero(check):
    expected = {0.125: "0.13", 12345678.0: "12345678.00", -0.001: "0.00", None: None}
    check(lambda number: text.format_fixed_point(number, 2), expected, "double")


def test_fill_template_does_not_expand_placeholders_in_substituted_values(check):
    def render(value):
        return text.fill_template("{a} 5% {b} {c} {{a}}", {"a": value, "b": lit("B")})

    check(render, {"{b}$1": "{b}$1 5% B {c} {{b}$1}", None: " 5% B {c} {}"})


def test_html_escaping(check):
    check(
        text.escape_html,
        {
            "<a href='x'>\"&amp;": "&lt;a href=&#x27;x&#x27;&gt;&quot;&amp;amp;",
            None: None,
        },
    )


def test_first_names(check):
    check(
        text.first_name, {" Ann\u00a0Lee": "Ann", "Lee, Ann": "Lee,", "\t": "", "": ""}
    )


def test_parse_object_accepts_only_a_single_complete_json_object(check):
    valid_inputs = ['{"a":"x"}', ' {"b":[1]}\n', '{"a":1,"a":2}', "{}"]
    # The malformed documents are synthetic test data.
    invalid_inputs = [
        '{"a":1} x',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        '{"a":1},{}]',
        '[{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":',
    ]
    invalid_inputs += ["null", "1", '"{}"', "", None]
    expected = dict.fromkeys(valid_inputs, True) | dict.fromkeys(invalid_inputs, False)
    check(
        lambda value: json_values.parse_object(value, "a string").isNotNull(), expected
    )
