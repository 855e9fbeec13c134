import sys
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from panelrisk.functions import calendar
from panelrisk.functions.calendar import Period
from panelrisk.functions.naming import disambiguate_names
from panelrisk.functions.numbers import bin_index
from panelrisk.functions.parsing import parse_number, parse_time
from panelrisk.functions.text import WHITESPACE, clean_label
from tests.rows import at, table


def evaluate(spark, function, inputs, data_type="string"):
    df = table(spark, f"x {data_type}", *[(value,) for value in inputs])
    return dict(df.select("x", function(F.col("x"))).collect())


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(WHITESPACE)
        == {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
        - separators
    )


def test_clean_label_trims_whitespace_and_preserves_case(spark):
    expected = {
        "\u2003Fall\n": "Fall",
        "a  b\xa0": "a  b",
        "nan": "nan",
        "\t": "Unknown",
        None: "Unknown",
    }
    assert evaluate(spark, clean_label, expected) == expected


def test_parse_number_accepts_only_finite_decimals(spark):
    # The malformed readings are synthetic.
    unparseable = [
        "98.6F",
        "1d",
        "97,5",
        "120/80",
        "nan",
        "inf",
        "1e999",
        "0x10",
        ".",
        "1e",
        "\uff17",
        "",
        None,
    ]
    expected = {
        " 72 ": 72,
        "+98": 98,
        "1.2e+02": 120,
        ".5": 0.5,
        "5.": 5,
        "-3\xa0": -3,
        **dict.fromkeys(unparseable),
    }
    assert evaluate(spark, parse_number, expected) == expected


def test_parse_number_rejects_long_string_without_backtracking(spark):
    assert list(evaluate(spark, parse_number, ["1" * 500_000 + "x"]).values()) == [None]


def test_parse_time_accepts_only_valid_iso_timestamps(spark):
    unparseable = [
        "2023-02-29",
        "2024-03-05 24:00",
        "2024-3-5",
        "2024-03-05 07:15:00+02:00",
        "0000-01-01",
        "NaT",
    ]
    expected = {
        "2024-03-05": datetime(2024, 3, 5),
        " 2024-03-05T07:15\t": datetime(2024, 3, 5, 7, 15),
        "2024-03-10 02:30:00.25": datetime(2024, 3, 10, 2, 30, 0, 250_000),
        **dict.fromkeys(unparseable),
    }
    assert evaluate(spark, parse_time, expected) == expected


def test_parse_time_accepts_additional_formats(spark):
    expected = {
        " 01/02/2024": datetime(2024, 1, 2),
        "10.03.2024 02:30": datetime(2024, 3, 10, 2, 30),
        "2024-03-05": datetime(2024, 3, 5),
        "02/30/2024": None,
    }
    assert (
        evaluate(
            spark,
            lambda text: parse_time(text, ["MM/dd/yyyy", "dd.MM.yyyy HH:mm"]),
            expected,
        )
        == expected
    )


def test_weeks_start_on_monday(spark):
    expected = {
        at("01-07 23:59:59.999999"): date(2024, 1, 1),
        at("01-08"): date(2024, 1, 8),
    }
    assert evaluate(spark, calendar.week_start, expected, "timestamp_ntz") == expected


def test_elapsed_days_are_floored_and_ignore_dst(spark):
    start = calendar.timestamp_ntz_literal(at("03-09 23:00"))
    expected = {
        at("03-10 01:00"): 0,
        at("03-09 21:00"): -1,
        at("03-10 23:00"): 1,
        at("03-10 22:59"): 0,
        None: None,
    }
    assert (
        evaluate(
            spark,
            lambda end: calendar.elapsed_days(start, end),
            expected,
            "timestamp_ntz",
        )
        == expected
    )


def test_epoch_micros_are_exact_over_full_datetime_range(spark):
    timestamps = [
        datetime(1, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        at("03-10 02:30"),
        datetime.max,
    ]
    expected = {
        ts: (ts - datetime(1970, 1, 1)) // datetime.resolution for ts in timestamps
    }
    assert (
        evaluate(spark, calendar.epoch_micros, timestamps, "timestamp_ntz") == expected
    )


def test_period_covers_whole_weeks(spark):
    period = Period(date(2023, 10, 1), date(2024, 12, 31))
    assert (period.first_monday, period.last_monday) == (
        date(2023, 10, 2),
        date(2024, 12, 30),
    )
    expected = {at("2023-10-01 23:59"): False, at("2023-10-02"): True}
    expected |= {at("2025-01-05 23:59"): True, at("2025-01-06"): False}
    assert (
        evaluate(spark, lambda _: period.covers("x"), expected, "timestamp_ntz")
        == expected
    )


@pytest.mark.parametrize(("or_equal", "on_edge"), [(False, 1), (True, 3)])
def test_bin_index_counts_edges_below_value(spark, or_equal, on_edge):
    actual = evaluate(
        spark, lambda x: bin_index(x, [1, 2, 2, 5], or_equal), [0, 2, 3, 9], "double"
    )
    assert actual == {0: 0, 2: on_edge, 3: 3, 9: 4}


def test_disambiguate_names_resolves_case_insensitive_collisions():
    labels = ["pulse", "Pulse", "PULSE", "BP - Sys.", "resident_id"]
    names = disambiguate_names(
        {label: label for label in labels}, reserved=["resident_id"]
    )
    assert (names["pulse"], names["BP - Sys."]) == ("pulse", "BP - Sys.")
    assert len({name.lower() for name in names.values()} - {"resident_id"}) == len(
        labels
    )
    assert (
        names["Pulse"]
        == disambiguate_names({"Pulse": "Pulse", "pulse": "pulse"})["Pulse"]
    )
