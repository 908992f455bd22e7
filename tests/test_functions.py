import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest

from cardwarden.dates import as_date, as_dates
from cardwarden.functions.keys import surrogate_key
from cardwarden.functions.parsing import parse
from cardwarden.functions.sql import literal
from cardwarden.functions.text import full_name, short_name, strip_or_null
from cardwarden.functions.times import (
    from_seconds,
    to_seconds,
    seconds_between,
    format_timestamp,
)
from tests.support import make_df


def evaluate_expression(
    spark, expression: str, inputs, data_type: str = "string"
) -> dict:
    return dict(
        make_df(spark, f"value {data_type}", [(value,) for value in inputs])
        .selectExpr("value", expression)
        .collect()
    )


@pytest.mark.parametrize(
    "data_type, accepted, refused",
    [
        (
            "decimal(10,2)",
            {
                "1046,40": Decimal("1046.40"),
                "7": Decimal(7),
                "0.125": Decimal("0.13"),
                "-0,005": Decimal("-0.01"),
            },
            [
                "1,2,3",
                "100000000",
                "99999999,995",
                "1 000",
                "5\n",
                "+5",
                "1e2",
                ",5",
                "",
                None,
            ],
        ),
        (
            "timestamp_ntz",
            {"2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30)},
            [
                "2021-02-29 00:00:00",
                "2021-03-01 24:00:00",
                "2021-03-01",
                "2021-03-01T01:00:00",
                "0000-01-01 00:00:00",
            ],
        ),
        (
            "bigint",
            {"007": 7, str(-(2**63)): -(2**63)},
            [str(2**63), "1.0", " 1", "+1"],
        ),
        (
            "date",
            {"2020-02-29": date(2020, 2, 29)},
            ["2021-02-29", "2021-3-1", "2021-03-01 00:00:00"],
        ),
    ],
)
def test_parse_accepts_only_declared_format(spark, data_type, accepted, refused):
    expected = {**accepted, **dict.fromkeys(refused)}
    assert evaluate_expression(spark, parse("value", data_type), expected) == expected


def test_strip_or_null_distinguishes_empty_from_whitespace_only(spark):
    expected = {
        None: None,
        "": None,
        "  ": "",
        "\t12 34\r\n": "12 34",
        "\N{NO-BREAK SPACE}1\N{EM SPACE}": "1",
    }
    assert evaluate_expression(spark, strip_or_null("value"), expected) == expected


def test_name_formatting_with_null_first_name(spark):
    person_df = make_df(
        spark,
        "last_name string, first_name string, patronymic string",
        [("A", None, "C")],
    )
    assert tuple(person_df.selectExpr(short_name(), full_name()).first()) == (
        None,
        "A  C",
    )


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    before_gap = literal(datetime(2021, 3, 14, 1, 30))
    in_gap = literal(datetime(2021, 3, 14, 2, 30, 0, 120000))
    result_df = spark.sql(
        f"SELECT {seconds_between(before_gap, in_gap)}, {from_seconds(to_seconds(in_gap))}, {format_timestamp(in_gap)}"
    )
    assert tuple(result_df.first()) == (
        3600,
        datetime(2021, 3, 14, 2, 30),
        "2021-03-14 02:30:00.120000",
    )


def test_string_literals_escape_quotes_and_backslashes(spark):
    assert spark.sql(f"SELECT {literal("it's a \\ b")}").first()[0] == "it's a \\ b"


def test_surrogate_keys_are_deterministic_uuids_of_composite_key(spark):
    df = make_df(spark, "a string, b string", [("ab", "c"), ("a", "bc"), ("ab", "c")])
    first_key, second_key, duplicate_key = (
        row[0] for row in df.selectExpr(surrogate_key("a", "b")).collect()
    )
    assert first_key == duplicate_key != second_key
    assert uuid.UUID(first_key).version == 3


@pytest.mark.parametrize(
    "text", ["2021-02-30", "01.03.2021", "20210301", "2021-3-1", ""]
)
def test_malformed_business_dates_are_rejected(text):
    with pytest.raises(ValueError):
        as_date(text)


def test_business_dates_are_sorted_and_default_to_today():
    assert as_dates(["2021-03-02", date(2021, 3, 1), "2021-03-02"]) == [
        date(2021, 3, 1),
        date(2021, 3, 2),
    ]
    assert as_dates(None) == [as_date(None)] == [date.today()]
