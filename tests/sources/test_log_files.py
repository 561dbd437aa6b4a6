"""Test reading and parsing log lines. The invalid lines are synthetic."""

import gzip
from itertools import product

import pytest
from pyspark.sql.functions import concat, lit

from storetide.sources.log_files import parse_lines, read_log, write_log
from storetide.sources.schemas import LOG_FIELDS
from storetide.sources.tables import read_table
from tests.builders import make_df, make_log_line, write_lines
from tests.support import collect_sorted_rows

VALID_LINE = make_log_line("a4:01", 7)

LINES_BY_FAULT = {
    None: [
        VALID_LINE,
        f" {VALID_LINE}\r",
        '{"time":7,"mac":"a4:01"}',
        '{"mac":"a4\\u003a01","time":"7","more":{"mac":"b"}}',
    ],
    "blank": ["", "   "],
    "malformed": [
        *(
            VALID_LINE[:-1],
            VALID_LINE + VALID_LINE,
            f"{VALID_LINE},{VALID_LINE}",
            f"{VALID_LINE} done",
            f"[{VALID_LINE}]",
            f"{VALID_LINE}]",
            VALID_LINE.replace('"', "'"),
        ),
        *(
            "probe restarted",
            "null",
            "7",
            "\t",
            VALID_LINE.replace("a4", "a\t4"),
            VALID_LINE.replace('"70"', "NaN"),
        ),
    ],
    "no_mac": [
        "{}",
        make_log_line("", 7),
        make_log_line(None, 7),
        VALID_LINE.replace("mac", "MAC"),
    ],
    "bad_time": [
        make_log_line("a4:01", time) for time in ("", "-7", "7a", " 7", 7.5, 10**10)
    ]
    + ['{"mac":"a","time":7.0}'],
}


def test_parse_lines_assigns_first_matching_fault():
    expected = {
        line: fault for fault, lines in LINES_BY_FAULT.items() for line in lines
    }
    parsed_df = parse_lines(make_df("line_text string", zip(expected)))
    assert dict(collect_sorted_rows(parsed_df, "line_text", "fault")) == expected
    assert set(
        collect_sorted_rows(parsed_df.filter("fault IS NULL"), "mac", "seen_time")
    ) == {("a4:01", "7")}


def test_parse_lines_preserves_original_text_of_unquoted_numbers():
    expected = {
        '{"mac":1.50,"time":7}': ("1.50", "7", None),
        '{"note":"a \\" 5, \\\\","more":[1,{"n":-2}],"mac" : 1e2 ,"time":70}': (
            "1e2",
            "70",
            None,
        ),
        f'{{"note":"{"x1," * 7000}","mac":-0.0E+1,"time":0}}': ("-0.0E+1", "0", None),
        '{"mac":"a 1,","time":-0}': ("a 1,", "-0", "bad_time"),
        **dict.fromkeys(
            ['{"mac":"a","time":07}', '{"mac":1.,"time":7}', '{1:2,"mac":"a"}'],
            (None, None, "malformed"),
        ),
    }
    parsed_rows = collect_sorted_rows(
        parse_lines(make_df("line_text string", zip(expected))),
        "line_text",
        "mac",
        "seen_time",
        "fault",
    )
    assert {row[0]: row[1:] for row in parsed_rows} == expected


@pytest.mark.parametrize("regular", [VALID_LINE, VALID_LINE.replace(" ", "")])
def test_fast_path_matches_json_parser_after_any_single_character_edit(regular):
    """A leading space is insignificant in JSON but forces a full parse instead of splitting on quotes."""
    edits = product(range(len(regular)), ["", *'"\\ ,:-0aG}é\t'], (0, 1))
    lines_df = make_df(
        "edited string",
        {
            (regular[:index] + char + regular[index + num_replaced :],)
            for index, char, num_replaced in edits
        },
    )
    fast_path_df, json_parser_df = (
        parse_lines(lines_df.withColumn("line_text", concat(lit(prefix), "edited")))
        for prefix in ("", " ")
    )
    assert collect_sorted_rows(fast_path_df.drop("line_text")) == collect_sorted_rows(
        json_parser_df.drop("line_text")
    )


def test_log_write_read_round_trip(spark, odd_dir, tmp_path):
    log_df = read_table(spark, odd_dir, "probe_log")
    write_log(log_df, f"{tmp_path}/log")
    assert collect_sorted_rows(
        read_log(spark, f"{tmp_path}/log"), *LOG_FIELDS.values()
    ) == collect_sorted_rows(log_df, *LOG_FIELDS.values())


def test_nested_and_compressed_files_are_read(spark, tmp_path):
    write_lines(tmp_path / "march" / "a.log", [VALID_LINE])
    (tmp_path / "b.log.gz").write_bytes(gzip.compress(VALID_LINE.encode()))
    assert collect_sorted_rows(read_log(spark, str(tmp_path)), "file_name", "mac") == [
        ("a.log", "a4:01"),
        ("b.log.gz", "a4:01"),
    ]
