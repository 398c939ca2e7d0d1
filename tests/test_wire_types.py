from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from rowtide.functions.times import LAST_DAY, LAST_MILLI
from rowtide.operators.wire_columns import decode_columns, encode_columns
from tests.support.spark import multiset, make_df, collect_multiset

pytestmark = pytest.mark.usefixtures("far_from_utc")

WIRE_TYPES_SCHEMA = "price decimal(18,2), rate decimal(12,10), at timestamp, wall timestamp_ntz, day date, label string"


def test_values_are_encoded_as_strings_and_epoch_numbers(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_900)
    row = (
        Decimal("-0.5"),
        Decimal("1E-9"),
        before_epoch.replace(tzinfo=UTC),
        before_epoch,
        date(1970, 1, 3),
        "x",
    )
    assert collect_multiset(
        encode_columns(make_df(spark, WIRE_TYPES_SCHEMA, [row, [None] * 6]))
    ) == multiset(("-0.50", "0.0000000010", -1, -1, 2, "x"), (None,) * 6)


def test_encode_decode_round_trip_preserves_values(spark):
    timestamp = datetime(2024, 9, 29, 3, 0, 0, 123_000)
    df = make_df(
        spark,
        WIRE_TYPES_SCHEMA,
        [
            (
                Decimal("9" * 16),
                Decimal(0),
                timestamp.replace(tzinfo=UTC),
                timestamp,
                date(1, 1, 1),
                "",
            )
        ],
    )
    decoded_df = decode_columns(encode_columns(df), df.schema)
    assert collect_multiset(decoded_df, "n_unconverted") == multiset((0,))
    assert decoded_df.drop("n_unconverted").exceptAll(df).isEmpty()


def test_decodes_only_plain_decimal_strings_within_precision(spark):
    valid_cases = {"7": "7.00", "-1.005": "-1.01", "0.004": "0.00", "007.5": "7.50"}
    invalid_cases = [
        "",
        "NaN",
        "1e3",
        "12,50",
        " 1",
        "1\n",
        "+1",
        "1.",
        ".5",
        "9" * 16 + ".995",
    ]
    prices_df = make_df(
        spark,
        "text string, price string",
        [(text, text) for text in [*valid_cases, *invalid_cases]],
    )
    assert collect_multiset(
        decode_columns(prices_df, StructType.fromDDL("price decimal(18,2)"))
    ) == multiset(
        *((text, Decimal(price), 0) for text, price in valid_cases.items()),
        *((text, None, 1) for text in invalid_cases),
    )


def test_out_of_range_times_count_as_unconverted_but_nulls_do_not(spark):
    df = make_df(
        spark,
        "at bigint, day int",
        [(LAST_MILLI + 1, LAST_DAY + 1), (-(2**63), None), (None, None)],
    )
    decoded_df = decode_columns(df, StructType.fromDDL("at timestamp, day date"))
    assert collect_multiset(decoded_df) == multiset(
        (None, None, 2), (None, None, 1), (None, None, 0)
    )
