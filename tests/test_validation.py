"""Tests for parsing and validation of feed rows. Invalid values are synthetic."""

import random
from datetime import UTC, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from boltgrid.domain import Area
from boltgrid.functions.times import to_micros
from boltgrid.operators.validation import (
    MissingColumnsError,
    validate_rows,
    rejected_rows,
    valid_strikes,
    with_parsed_fields,
)
from tests.rows import parse_timestamp, feed_row, make_input_df

ERROR_CASES = [
    ({}, None),
    ({"latitude": "6.5", "longitude": "97.5", "radiance": "0"}, None),
    ({"flash_type": " ic", "quality_flag": " 2", "event_id": "-3"}, None),
    ({"strike_time": "2023-06-01"}, None),
    (
        {"latitude": "999", "longitude": "999", "flash_type": "XX"},
        "latitude 999.0 outside India bounds; longitude 999.0 outside India bounds; invalid flash_type: XX",
    ),
    ({"latitude": "35.500001"}, "latitude 35.500001 outside India bounds"),
    (
        {"latitude": "nan", "longitude": "-INF"},
        "latitude nan outside India bounds; longitude -inf outside India bounds",
    ),
    ({"latitude": "999", "longitude": "abc", "flash_type": "XX"}, "invalid lat/lon"),
    ({"latitude": "12d"}, "invalid lat/lon"),
    (
        {"latitude": "5", "event_id": "12.0", "flash_type": "XX"},
        "latitude 5.0 outside India bounds; invalid event_id",
    ),
    ({"event_id": str(2**63)}, "invalid event_id"),
    ({"radiance": "", "quality_flag": "9"}, "invalid radiance"),
    ({"radiance": "nan"}, "invalid radiance"),
    ({"radiance": "999999.99995"}, "invalid radiance"),
    ({"radiance": "-inf"}, "radiance cannot be negative"),
    (
        {
            "radiance": "-1",
            "flash_type": "zz",
            "quality_flag": "3",
            "strike_time": "never",
        },
        "radiance cannot be negative; invalid flash_type: ZZ; invalid quality_flag: 3; invalid timestamp format",
    ),
    (
        {"flash_type": None, "quality_flag": "1.0"},
        "invalid flash_type: ; invalid quality_flag: 1.0",
    ),
    (
        {"flash_type": "groß", "quality_flag": "01"},
        "invalid flash_type: GROSS; invalid quality_flag: 01",
    ),
    ({"strike_time": "2023-02-30"}, "invalid timestamp format"),
    ({"strike_time": "19:44:41"}, "invalid timestamp format"),
]


@pytest.fixture(scope="module")
def errors(spark):
    feed_df = make_input_df(
        spark,
        "strike_feed",
        [feed_row(n, **overrides) for n, (overrides, _) in enumerate(ERROR_CASES)],
    )
    return dict(
        rejected_rows(validate_rows(feed_df)).select("row_id", "_errors").collect()
    )


@pytest.mark.parametrize(
    "case", range(len(ERROR_CASES)), ids=lambda case: str(ERROR_CASES[case][0])
)
def test_errors_follow_rule_order_and_fatal_errors_short_circuit(errors, case):
    assert errors.get(case) == ERROR_CASES[case][1]


def test_timestamp_parsing_matches_python_for_any_offset_and_precision(spark):
    rng = random.Random(1)
    raw_values = []
    for _ in range(2000):
        offset = timedelta(
            seconds=rng.choice(
                [rng.randrange(-86399, 86400), 60 * rng.randrange(-1439, 1440)]
            )
        )
        tz = rng.choice([None, timezone(offset)])
        timestamp = datetime(2, 1, 1, tzinfo=tz) + timedelta(
            microseconds=rng.randrange(3 * 10**17)
        )
        precision = rng.choice(
            ["hours", "minutes", "seconds", "milliseconds", "microseconds"]
        )
        raw_values.append(timestamp.isoformat(rng.choice("T _é"), precision))
    feed_df = make_input_df(
        spark,
        "strike_feed",
        [feed_row(n, strike_time=text) for n, text in enumerate(raw_values)],
    )
    actual = dict(
        with_parsed_fields(feed_df)
        .select("strike_time", F.unix_micros("parsed.strike_time"))
        .collect()
    )
    assert actual == {
        text: to_micros(parse_timestamp(text) - datetime(1970, 1, 1, tzinfo=UTC))
        for text in raw_values
    }


def test_numeric_parsing_matches_python_on_fuzzed_input(spark):
    def parse_to_repr(numeric_type, text):
        try:
            return repr(numeric_type(text))
        except ValueError:
            return repr(None)

    rng = random.Random(2)
    tokens = [
        "",
        "+",
        "-",
        ".",
        "0",
        "7",
        "12",
        "e",
        "E",
        " ",
        "\t",
        "nan",
        "Inf",
        "inity",
        "d",
        "x",
        ",",
    ]
    raw_values = sorted(
        {"".join(rng.choices(tokens, k=rng.randrange(1, 6))) for _ in range(5000)}
    )
    feed_df = make_input_df(
        spark,
        "strike_feed",
        [
            feed_row(n, event_id=text, radiance=text)
            for n, text in enumerate(raw_values)
        ],
    )
    parsed_df = with_parsed_fields(feed_df).select(
        "radiance", "parsed.event_id", "parsed.radiance"
    )
    for text, int_value, float_value in parsed_df.collect():
        assert (repr(int_value), repr(float_value)) == (
            parse_to_repr(int, text),
            parse_to_repr(float, text),
        ), text


def test_decimals_round_half_up_and_intensity_category_uses_rounded_radiance(spark):
    rng = random.Random(3)
    raw_values = [
        "49.99995",
        "149.99994",
        *(f"{rng.randrange(10**7) / 10**4:.4f}5" for _ in range(500)),
    ]
    feed_df = make_input_df(
        spark,
        "strike_feed",
        [
            feed_row(n, radiance=text, latitude="20.0000005")
            for n, text in enumerate(raw_values)
        ],
    )
    rows = sorted(valid_strikes(validate_rows(feed_df), "row_id").collect())
    assert [row.radiance for row in rows] == [
        Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP) for text in raw_values
    ]
    assert [row.intensity_category for row in rows[:2]] == ["Medium", "Medium"]
    assert rows[0].latitude == Decimal("20.000001")
    assert rows[0].geom.y == 20.0000005


def test_validation_uses_custom_area_bounds_and_name(spark):
    area = Area("Fjordland", 58, 71, 4, 31)
    validated_df = validate_rows(
        make_input_df(spark, "strike_feed", [feed_row(1, latitude="60")]), area
    )
    assert (
        rejected_rows(validated_df, area).first()["_errors"]
        == "longitude 78.25 outside Fjordland bounds"
    )


def test_validation_reports_missing_and_case_mismatched_columns(spark):
    feed_df = (
        make_input_df(spark, "strike_feed", [])
        .drop("radiance")
        .withColumnRenamed("latitude", "Latitude")
    )
    with pytest.raises(MissingColumnsError, match="latitude, radiance"):
        validate_rows(feed_df)
