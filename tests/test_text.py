"""Test parsing of numbers, owner bands, markup and dates from strings."""

import datetime as dt

from shelfline.functions import dates, text
from tests.landed import evaluate_expression


def test_whole_number_parses_digits_with_optional_zero_decimal():
    valid_cases = {"7": 7, "7.0": 7, "007": 7, "9" * 18: 10**18 - 1}
    invalid_cases = dict.fromkeys(
        ["9" * 19, "7.5", "7.00", "-7", "+7", " 7", "7\n", "18+", "٧", "", "nan", None]
    )
    assert (
        evaluate_expression(text.whole_number, valid_cases | invalid_cases)
        == valid_cases | invalid_cases
    )


def test_is_gap_matches_missing_value_markers_exactly():
    expected = {
        None: True,
        "": True,
        "nan": True,
        "None": True,
        "NaN": False,
        " ": False,
        "null": False,
    }
    assert evaluate_expression(text.is_gap, expected) == expected


def test_owners_band_requires_lower_bound_below_upper_bound():
    valid_cases = {"20,000 .. 50,000": (20_000, 50_000), "0 .. 1": (0, 1)}
    invalid_cases = dict.fromkeys(
        [
            "5 .. 5",
            "9 .. 1",
            "1..2",
            " 1 .. 2",
            "1 .. 2 .. 3",
            ", .. ,",
            "-1 .. 2",
            "many",
            None,
        ]
    )
    assert (
        evaluate_expression(text.owners_band, valid_cases | invalid_cases)
        == valid_cases | invalid_cases
    )


def test_strip_tags_removes_text_from_opening_to_next_closing_bracket():
    expected = {
        "<b>a</b> b": "a b",
        "a < b": "a < b",
        "a <x <y> b>": "a  b>",
        "<a\nb>c": "c",
    }
    assert evaluate_expression(text.strip_tags, expected) == expected


def test_strip_tags_stays_fast_on_long_text_without_closing_brackets():
    unclosed_tags = "<a" * 500_000
    assert evaluate_expression(text.strip_tags, [unclosed_tags]) == {
        unclosed_tags: unclosed_tags
    }


def test_week_starts_on_monday_across_year_boundary():
    expected = {
        dt.date(2025, 1, 5): dt.date(2024, 12, 30),
        dt.date(2025, 1, 6): dt.date(2025, 1, 6),
    }
    assert evaluate_expression(dates.week_start, expected, "date") == expected
    assert {day: dates.monday_of(day) for day in expected} == expected


def test_written_day_parses_valid_dates_in_both_store_formats():
    valid_cases = dict.fromkeys(
        ["4 Mar, 2021", "Mar 4, 2021", "04 Mar, 2021"], dt.date(2021, 3, 4)
    )
    invalid_cases = dict.fromkeys(
        [
            "29 Feb, 2021",
            "4 mar, 2021",
            "4 March, 2021",
            "Mar 2021",
            "0 Mar, 2021",
            "Soon",
            None,
        ]
    )
    assert (
        evaluate_expression(dates.written_day, valid_cases | invalid_cases)
        == valid_cases | invalid_cases
    )


def test_clock_micros_ignores_daylight_saving_time():
    before_dst = dt.datetime(2025, 3, 9, 1, 59, 59, 999_999)
    in_dst_gap = dt.datetime(2025, 3, 9, 2, 30)
    micros = evaluate_expression(
        dates.clock_micros, [before_dst, in_dst_gap], "timestamp_ntz"
    )
    assert (
        micros[in_dst_gap] - micros[before_dst] == 30 * 60 * dates.MICROS_PER_SECOND + 1
    )
