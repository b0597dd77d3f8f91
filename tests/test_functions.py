"""Edge-case tests for column expressions."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from coplay.functions import casts, text, times
from coplay.functions.expressions import is_in_strings
from coplay.operators.relational import create_local_dataframe
from tests.support import rows

CASES = {
    casts.whole_number: {
        **{
            "7": 7,
            "_2": 2,
            "3.0": 3,
            "_-40.0": -40,
            "007": 7,
            "999999999": 999_999_999,
        },
        **dict.fromkeys(
            ["", "p1", "3.5", "3.00", " 3", "3\n", "+3", "__2", "1234567890", "٣"]
        ),
    },
    casts.round_number: {"1": 1, "_02.0": 2, **dict.fromkeys(["0", "0.0", "-1", "p1"])},
    casts.zero_or_one: {
        "0": 0,
        "-0": 0,
        "_01.0": 1,
        **dict.fromkeys(["2", "-1", "10", "yes"]),
    },
    casts.number: {
        **{"9.1E-4": 9.1e-4, "_-2.50": -2.5, "12345678901": 12345678901.0},
        **dict.fromkeys(["n/a", "NaN", "Infinity", "1e999", "1d", " 1"]),
    },
    text.url_tail: {
        "http://a/b/c": "c",
        "plain": "plain",
        "http://a/b/": None,
        "": None,
    },
    text.clean_id: {
        "1234.0": "1234",
        "1.0.0": "1.0",
        "nanette": "nanette",
        "nan": None,
        ".0": None,
    },
    text.title_case: {"mary-jane": "Mary-Jane", "d'ÉLOI x2y ": "D'Éloi X2Y ", "": ""},
    text.device_class: {
        "(iPhone; like Mac OS X)": "iPad/iPhone",
        "(Linux; Android 7)": "Android",
        "(Windows Phone; Android)": "Windows",
        "(Macintosh)": "Mac",
        "(X11; CrOS)": "Linux",
        "windows": "Other",
        None: "Other",
    },
    text.country_of: {"A_MA_1": "MA", "A_PH_1": "PH", "A_PH_MA_1": "MA", "PH_1": "US"},
    times.log_timestamp: {
        "2017-09-14 20:01:02,345": datetime(2017, 9, 14, 20, 1, 2, 345_000),
        "2017-03-12 02:30:00": datetime(2017, 3, 12, 2, 30),
        **dict.fromkeys(
            ["2017-09-14 20", "2017-02-30 10:00:00", "2017-09-14 24:00:00", ""]
        ),
        **dict.fromkeys(
            ["2017-09-14 20:01:02.345", "2017-09-14 20:01:02,", "2017-09-14 20:01:60"]
        ),
    },
    times.month_first_date: {
        "9/3/2016": date(2016, 9, 3),
        **dict.fromkeys(["2/30/2016", "2016-09-03", "9/3/16", "unknown"]),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_string_parsing(spark, function):
    expected = {None: None} | CASES[function]
    df = create_local_dataframe(spark, [[value] for value in expected], "value string")
    assert dict(rows(df.select("value", function("value")))) == expected


def test_names_are_split_at_commas(spark):
    df = create_local_dataframe(
        spark, [["Roe , Ann, Jr"], ["Roe"], [" ,Ann"]], "name string"
    )
    assert rows(df.select(*text.split_name("name"))) == [
        (None, "Ann"),
        ("Roe", None),
        ("Roe", "Ann"),
    ]


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    start = datetime(2017, 3, 12, 1, 59, 30, 900_000)
    end = datetime(2017, 3, 12, 2, 30, 0, 900_000)
    df = create_local_dataframe(
        spark, [(start, end)], "start timestamp_ntz, end timestamp_ntz"
    )
    actual_df = df.select(
        times.elapsed_time("end", "start", "minute"),
        times.seconds_to_timestamp(times.timestamp_to_seconds("end")),
    )
    assert rows(actual_df) == [(-30.5, end.replace(microsecond=0))]


def test_is_in_strings_handles_special_characters_and_empty_list(spark):
    allowed_values = ["it's", "back\\slash", "${spark.master}", "two\nlines", "é"]
    df = create_local_dataframe(
        spark, [[value] for value in [*allowed_values, "other"]], "value string"
    )
    assert rows(df.filter(is_in_strings("value", allowed_values))) == [
        (value,) for value in sorted(allowed_values)
    ]
    assert df.filter(is_in_strings("value", [])).isEmpty()
