"""Test parsing and validation of the log's text fields. The malformed values are synthetic."""

import pytest

from storetide.functions.fields import is_distance, is_epoch, is_filled, whole_number
from storetide.functions.macs import hex_digits, is_canonical, mac_kind, with_colons
from tests.builders import make_df

CASES = {
    is_filled: {"a": True, " ": True, "": False, None: False},
    is_epoch: {
        **dict.fromkeys(["0", "0000000007", "9999999999"], True),
        **dict.fromkeys(
            [None, "", " 7", "7\n", "-7", "+7", "7.0", "1e3", "17409600000", "１２"],
            False,
        ),
    },
    is_distance: {
        "0": True,
        "999999999": True,
        "-1": False,
        "3m": False,
        "1000000000": False,
        None: False,
    },
    whole_number: {
        "-1": -1,
        "007": 7,
        "-0": 0,
        **dict.fromkeys(["61.5", "3m", " 7", "-", "1000000000", "", None]),
    },
    is_canonical: {
        "a4:00:00:00:00:0f": True,
        "A4:00:00:00:00:0F": False,
        "a4:00:00:00:00": False,
        None: False,
    },
    hex_digits: {
        **dict.fromkeys(
            ["A4-00-00-00-00-0F", " a4:00:00:00:00:0f ", "a4000000000f"], "a4000000000f"
        ),
        **dict.fromkeys(
            ["a4.00.00.00.00.0f", "a4：00：00：00：00：0f", "g4000000000f", "a4", None]
        ),
    },
    with_colons: {"a4000000000f": "a4:00:00:00:00:0f"},
    mac_kind: {
        **{
            f"0{digit:X}:00:00:00:00:01": "private" if digit & 2 else "factory"
            for digit in range(16)
        },
        **dict.fromkeys(
            ["02-00-00-00-00-01", "02:00:00:00:00:01 ", "0", None], "invalid"
        ),
    },
}


@pytest.mark.parametrize("function", CASES)
def test_text_fields_are_parsed_strictly(function):
    df = make_df("text string", [(text,) for text in CASES[function]])
    assert dict(df.select("text", function("text")).collect()) == CASES[function]
