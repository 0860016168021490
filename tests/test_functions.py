"""Tests for column expressions. The malformed inputs in this file are synthetic."""

import json
import random
from datetime import UTC, datetime

from pyspark.sql import functions as F

from earshot.functions import clock, labels, parsing
from earshot.functions.devices import platform_os
from earshot.session import create_local_df
from tests.helpers import at, collect_by_key


def assert_maps_to_expected(
    spark, column_fn, cases: dict, schema: str = "given string"
) -> None:
    df = create_local_df(spark, [[value] for value in cases], schema)
    input_col = df.columns[0]
    assert (
        collect_by_key(
            df.withColumn("result", column_fn(F.col(input_col))), input_col, "result"
        )
        == cases
    )


def test_split_fields(spark):
    cases = {
        "a\t\t b \t": ["a", "", " b ", ""],
        '"a ""b"""\t"c\td"\t""': ['a "b"', "c\td", ""],
        '12" single\t"\tx': ['12" single', '"', "x"],
        "back\\slash\t\u2028\r": ["back\\slash", "\u2028\r"],
        '"' + 'a""' * 100_000 + '"\tb': ['a"' * 100_000, "b"],
    }
    assert_maps_to_expected(spark, parsing.split_fields, cases)


def test_parse_integer(spark):
    invalid_inputs = [
        "9223372036854775808",
        "1.0",
        " 1",
        "1\n",
        "1e3",
        "\u0663",
        "",
        None,
    ]
    cases = {
        "007": 7,
        "+1": 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(invalid_inputs),
    }
    assert_maps_to_expected(spark, parsing.parse_integer, cases)


def test_parse_flag(spark):
    cases = {
        "TRUE": True,
        "fAlse": False,
        **dict.fromkeys(["t", "1", "yes", "true ", None]),
    }
    assert_maps_to_expected(spark, parsing.parse_flag, cases)


def test_parse_timestamp_is_independent_of_session_time_zone(either_way):
    invalid_inputs = [
        "2024-01-06",
        "2023-02-29 00:00:00",
        "2024-01-06 24:00:00",
        "2024-1-6 00:00:00",
        "2024-01-06 00:00:60",
        "2024-01-06T00:00:00+0100",
        "2024-01-06 00:00:00 ",
        "not a date",
    ]
    cases = {
        "2024-01-06T00:00:01Z": at(1),
        "2024-01-06 00:00:01.25": at(1.25),
        "2024-01-05T21:00:00.0000019-03:00": at(0.000001),
        **dict.fromkeys(invalid_inputs),
    }
    assert_maps_to_expected(either_way, parsing.parse_timestamp, cases)


def test_parse_epoch_seconds(spark):
    cases = {
        "0.0": datetime(1970, 1, 1, tzinfo=UTC),
        "-1.5": datetime(1969, 12, 31, 23, 59, 58, 500_000, UTC),
        "1.7e9": datetime(2023, 11, 14, 22, 13, 20, tzinfo=UTC),
        "9223372036": datetime(2262, 4, 11, 23, 47, 16, tzinfo=UTC),
        **dict.fromkeys(
            ["9223372037", "1700000000000", "9" * 50, "1e999", "never", ".", "inf"]
        ),
    }
    assert_maps_to_expected(spark, parsing.parse_epoch_seconds, cases)


def test_is_json_object_matches_strict_parser_on_malformed_json(spark):
    def is_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except json.JSONDecodeError:
            return False

    rng = random.Random(6)
    valid_json = (
        '{"name": "a\\"\\u00e9", "n": [1, -2.5e3, {"x": null}], "album": {"ok": true}}'
    )
    texts = {valid_json[:end] for end in range(len(valid_json) + 1)} | {
        "null",
        "[]",
        f"[{valid_json}]",
        "{},{}",
    }
    texts |= {
        valid_json + suffix
        for suffix in ('],"more":[1', ',"more":1', '],"closed":true}]', "}]")
    }
    for _ in range(3000):
        offset = rng.randrange(len(valid_json) + 1)
        noise = "".join(rng.choices("{}[],:\"'\\ \tx0", k=rng.randrange(3)))
        texts.add(valid_json[:offset] + noise + valid_json[offset + rng.randrange(2) :])
    assert_maps_to_expected(
        spark, parsing.is_json_object, {text: is_object(text) for text in texts}
    )


def test_platform_os(spark):
    cases = {
        "  Android OS 9": "android",
        "\t\u00a0iOS\u00a015": "ios",
        "WebPlayer (ws)": "web_player",
        "Embedded-WebPlayer": "embedded-web_player",
        **dict.fromkeys(["", " \u3000", None]),
    }
    assert_maps_to_expected(spark, platform_os, cases)


def test_time_of_day(spark):
    periods = (
        ["night"] * 6
        + ["morning"] * 6
        + ["noon"] * 3
        + ["afternoon"] * 5
        + ["night"] * 4
    )
    assert_maps_to_expected(
        spark,
        clock.time_of_day,
        {**dict(enumerate(periods)), None: "night"},
        "hour int",
    )


def test_target_and_skipped_labels_differ_only_on_unknown(spark):
    cases = {
        "fwdbtn": [1, 1],
        "unknown": [0, 1],
        "FWDBTN": [0, 0],
        "": [0, 0],
        None: [0, 0],
    }
    label_pair = F.array(labels.target(), labels.skipped())
    assert_maps_to_expected(spark, lambda _: label_pair, cases, "reason_end string")
