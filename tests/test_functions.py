from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import collect_tuples
from vigilake.functions.addresses import ipv4_to_long, long_to_ipv4, apply_netmask
from vigilake.functions.json_text import parse_permissive
from vigilake.functions.messages import message_action, message_field
from vigilake.functions.names import clean_name, clean_name_expr, table_folder
from vigilake.functions.sqltext import literal
from vigilake.functions.times import (
    HOUR,
    floor_time,
    format_iso_timestamp,
    parse_utc_timestamp,
)
from vigilake.schemas import FEED_LIST_SCHEMA, FLAG, INT, TEXT, struct


@pytest.fixture
def evaluate(spark):
    def evaluate(expression: str, inputs) -> dict:
        df = spark.createDataFrame([(text,) for text in inputs], "x string")
        return dict(collect_tuples(df.selectExpr("x", f"{expression} AS y")))

    return evaluate


def test_parses_timestamp_strings_to_utc(evaluate):
    expected = {
        "2024-03-10 06:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-01T02:00:00.25": datetime(2023, 12, 31, 22, 0, 0, 250000),
        "1900-01-01 04:00:00": datetime(1900, 1, 1),
        "2024-03-10 02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2024-03-10 02:30:00.000001-00:30": datetime(2024, 3, 10, 3, 0, 0, 1),
        "2023-02-29 00:00:00": None,
        "2024-03-10 23:59:60": None,
        "2024-03-10 02:30:00+99:00": None,
        "2024-03-10 02:30:00.": None,
        "2024-03-10 02:30:00\n": None,
        "2024-03-10 02:30": None,
        None: None,
    }
    assert evaluate(parse_utc_timestamp("x", "+04:00"), expected) == expected


def test_timestamps_in_session_dst_gap_are_not_shifted(evaluate):
    timestamp_expr = "CAST(x AS timestamp_ntz)"
    expected = {
        "2024-03-10 02:30:00": ["2024-03-10T02:30:00", "2024-03-10T02:00:00"],
        "1969-12-31 23:59:59.5": ["1969-12-31T23:59:59.500000", "1969-12-31T23:00:00"],
    }
    array_expr = f"array({format_iso_timestamp(timestamp_expr)}, {format_iso_timestamp(floor_time(timestamp_expr, HOUR))})"
    assert evaluate(array_expr, expected) == expected


def test_extracts_message_action_and_field(evaluate):
    expected = {
        " \tgo\nsrc=a=b src=c": ["go", "a=b"],
        "go src= src=c": ["go", None],
        "go xsrc=a SRC=b": ["go", None],
        "src=a\xa0b": ["src=a\xa0b", "a\xa0b"],
        "": ["", None],
    }
    array_expr = f"array({message_action('x')}, {message_field('x', literal('src'))})"
    assert evaluate(array_expr, expected) == expected


def test_masks_ipv4_to_network_address(evaluate):
    expected = {
        "255.255.255.255": "255.255.240.0",
        "0.1.17.3": "0.1.16.0",
        "1.2.3.04": None,
    }
    assert (
        evaluate(long_to_ipv4(apply_netmask(ipv4_to_long("x"), "20")), expected)
        == expected
    )


def test_json_parsing_rejects_invalid_syntax_but_tolerates_type_mismatches(evaluate):
    null_fields = {"flag": None, "count": None, "text": None}
    expected = {
        '{"flag": "true", "count": 1.5, "text": {"a": [1]}}': [
            {**null_fields, "text": '{"a":[1]}'}
        ],
        '{"flag": [true], "Count": 1, "count": 2}': [{**null_fields, "count": 2}],
        '{"count": 1} trailing': None,
        '{"count": 1},': None,
        '{"count": 1},{"count": 2}': None,
        '{"count": 1': None,
        "{'count': 1}": None,
        '{"other": NaN}': None,
        "": None,
    }
    schema = struct(flag=FLAG, count=INT, text=TEXT)
    assert evaluate(parse_permissive("x", schema), expected) == expected


def test_invalid_json_array_elements_are_nulled_in_place(evaluate):
    expected = {
        '[{"Feed": {"id": 1}}, 7, [], {"Feed": {"id": "2"}}]': ["1", None, None, "2"]
    }
    assert (
        evaluate(f"{parse_permissive('x', FEED_LIST_SCHEMA)}[0].Feed.id", expected)
        == expected
    )


def test_sql_literal_round_trips_special_characters(spark):
    text = "it's \\' ${env:HOME} \n \"é\" `x` -- %_"
    assert spark.range(1).selectExpr(f"{literal(text)} AS x").first().x == text


@given(
    st.lists(st.sampled_from(["[Abu Dhabi, Muscat]", *"aB ,[]()\t\n_"])).map("".join)
)
def test_clean_name_is_idempotent(name):
    assert clean_name(clean_name(name)) == clean_name(name)


def test_clean_name_expr_matches_python_implementation(evaluate):
    names = ["At [Abu Dhabi, Muscat]", "a (b)\t[c]\n, D", ""]
    assert evaluate(clean_name_expr("x"), names) == {
        name: clean_name(name) for name in names
    }


def test_table_folders_are_safe_and_distinct(evaluate):
    folders = evaluate(
        table_folder("x"), ["Heartbeat", "a/b", "a_b", "a?b", "..", "é" * 400]
    )
    assert folders["Heartbeat"] == "Heartbeat"
    assert len(set(folders.values())) == len(folders)
    assert all(
        f.isascii() and len(f) < 100 and not {"/", "."} & set(f)
        for f in folders.values()
    )
