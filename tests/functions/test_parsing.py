from datetime import date
from functools import partial

import pytest

from roadtoll.functions import parsing
from tests.support import evaluate_column_function

CASES = {
    "number": (
        parsing.number,
        {"1": 1.0, " 1 ": 1.0, "1.0": 1.0, "-.5": -0.5, "2.": 2.0, "1e3": 1000.0},
        ["", " ", "nan", "inf", "1e999", "1d", "0x1p0", "worn", "1 1", ":", "٣"],
    ),
    "whole number": (
        partial(parsing.whole_number, integer_type="int"),
        {
            "1996.0": 1996,
            " +7.00 ": 7,
            "-007": -7,
            "2147483647": 2**31 - 1,
            "0" * 30 + "1": 1,
        },
        ["1.5", "12.", ".0", "1e3", "2147483648", "#VALUE!", "1\n", "\t1", ""],
    ),
    "plain decimal": (
        parsing.plain_decimal,
        {"18.25": 18.25, " -3 ": -3.0},
        ["1e3", "NaN", "9" * 400, "1,5"],
    ),
    "ISO date": (
        parsing.iso_date,
        {"2020-02-29": date(2020, 2, 29)},
        [
            "2021-02-29",
            "2020-2-9",
            " 2020-02-09",
            "2020-02-09 noon",
            "0000-01-01",
            "2020",
        ],
    ),
    "day-first date": (
        parsing.day_first_date,
        {"1/2/2012": date(2012, 2, 1), "01/02/2012": date(2012, 2, 1)},
        [
            "31/4/2012",
            "1/13/2012",
            "1/2/12",
            "2012-02-01",
            "NaN",
            "1/2/2012 ",
            "001/2/2012",
        ],
    ),
    "hour": (
        parsing.hour_of_day,
        {"00:00:00": 0, "7:05:09": 7, "07:05:09": 7, "23:59:59": 23},
        [
            "24:00:00",
            "17:45",
            "noon",
            "08:61:00",
            "8:5:00",
            "08:00:60",
            " 8:00:00",
            "8:00:00\n",
        ],
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("case", CASES)
def test_parses_valid_input_and_returns_null_otherwise(spark, configure, case, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    parse, valid_cases, invalid_inputs = CASES[case]
    parsed = evaluate_column_function(
        spark, parse, [*valid_cases, *invalid_inputs, None]
    )
    assert parsed == [*valid_cases.values(), *[None] * (len(invalid_inputs) + 1)]


def test_band_upper_bound(spark):
    bands = {
        "0-4": 4,
        "18 - 21": 21,
        "70+": 70,
        "70": 70,
        "1-2-3": 2,
        "-5": 5,
        "+7+0": 70,
    }
    invalid_bands = [
        "5-",
        "12-May",
        "Unknown",
        "30\N{EN DASH}39",
        "1-70+",
        "1234567890",
        "",
        None,
    ]
    bounds = evaluate_column_function(
        spark, parsing.band_upper_bound, [*bands, *invalid_bands]
    )
    assert bounds == [*bands.values(), *[0] * len(invalid_bands)]
