"""Test column expressions against plain Python reference implementations."""

import base64
import decimal
from datetime import datetime, timedelta

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rowrelay.functions import binary, clock
from tests.support import make_df, to_minimal_bytes

LONGS = st.integers(-(2**63), 2**63 - 1)
KEY_BYTES = {
    "00": 0,
    "7F": 127,
    "0080": 128,
    "FF": 255,
    "03E9": 1001,
    "CFC7": 53191,
    "7FFFFFFFFFFFFFFF": 2**63 - 1,
    "8000000000000000": None,
    "008000000000000000": None,
    "010000000000000000": None,
    "00" * 5000 + "01": 1,
    "00" * 20: 0,
    "": None,
}


def large_lists(elements):
    return st.lists(elements, min_size=50, max_size=200)


def evaluate(spark, column_fn, values, value_type: str) -> list:
    df = make_df(spark, [(value,) for value in values], f"v {value_type}")
    return [row[0] for row in df.select(column_fn(F.col("v"))).collect()]


def test_key_decoding_matches_in_python_and_sql(spark):
    binary.register_key_decoder(spark)
    raw_keys = [*map(bytes.fromhex, KEY_BYTES), None]
    for decoder in (binary.unsigned_long, lambda _: F.expr("decode_key(v)")):
        assert evaluate(spark, decoder, raw_keys, "binary") == [
            *KEY_BYTES.values(),
            None,
        ]


@given(raw=large_lists(st.binary(min_size=1, max_size=10)))
def test_unsigned_long_decodes_big_endian_bytes(spark, raw):
    numbers = [int.from_bytes(value, "big") for value in raw]
    expected = [number if number < 2**63 else None for number in numbers]
    assert evaluate(spark, binary.unsigned_long, raw, "binary") == expected


def test_key_decode_status_reports_reason_for_null_key(spark):
    def decode_status(raw):
        return binary.key_decode_status(raw, binary.unsigned_long(raw))

    actual = evaluate(spark, decode_status, [b"\x00", None, b"", b"\xff" * 8], "binary")
    assert actual == ["ok", "missing", "empty", "overflow"]


def test_from_base64_accepts_only_padded_standard_encoding(spark):
    long_value = bytes(range(256)) * 400
    valid = {
        "A+k=": b"\x03\xe9",
        "": b"",
        base64.b64encode(long_value).decode(): long_value,
    }
    invalid = [
        "A+k",
        "A-k=",
        "A+k=\n",
        " A+k=",
        "A===",
        "AA==AA==",
        "!!!!",
        "éééé",
        None,
    ]
    actual = evaluate(spark, binary.from_base64, [*valid, *invalid], "string")
    assert actual == [*valid.values(), *[None] * len(invalid)]


@given(numbers=large_lists(LONGS))
@example(numbers=[0, -1, 127, 128, -128, -129, 2**63 - 1, -(2**63)])
def test_twos_complement_uses_minimal_encoding(spark, numbers):
    actual = evaluate(spark, binary.twos_complement, numbers, "bigint")
    assert actual == [to_minimal_bytes(number) for number in numbers]


@given(
    pairs=large_lists(
        st.tuples(st.integers(-(2**130), 2**130) | LONGS, st.integers(-45, 45))
    )
)
@example(pairs=[(5, 5), (-5, 5), (49, 6), (0, -(2**31)), (1, -(2**31)), (1, 2**31 - 1)])
@example(
    pairs=[
        (sign * (10**38 - n), scale)
        for sign in (1, -1)
        for n in (0, 1)
        for scale in (3, 4, 5, 42)
    ]
)
def test_variable_decimals_round_half_up_and_are_null_on_overflow(spark, pairs):
    def reference_decode(unscaled: int, scale: int):
        with decimal.localcontext(prec=200, rounding=decimal.ROUND_HALF_UP):
            number = round(
                decimal.Decimal(unscaled).scaleb(-max(-99, min(scale, 99))), 4
            )
            return number if abs(unscaled) < 10**38 and abs(number) < 10**34 else None

    def decode(struct_col):
        return binary.decode_variable_decimal(struct_col, DecimalType(38, 4))

    structs = [
        {"scale": scale, "value": to_minimal_bytes(unscaled)}
        for unscaled, scale in pairs
    ]
    actual = evaluate(spark, decode, structs, "struct<scale: int, value: binary>")
    assert actual == [reference_decode(*pair) for pair in pairs]


@given(times=large_lists(st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1))))
@example(
    times=[datetime(1969, 12, 31, 23, 59, 59, 999_999), datetime(2025, 3, 9, 2, 30)]
)
def test_epoch_ms_and_hour_start_round_down_in_utc(spark, times):
    expected_ms = [
        (time - datetime(1970, 1, 1)) // timedelta(milliseconds=1) for time in times
    ]
    expected_hours = [time.replace(minute=0, second=0, microsecond=0) for time in times]
    assert evaluate(spark, clock.epoch_ms, times, "timestamp_ntz") == expected_ms
    assert evaluate(spark, clock.hour_start, times, "timestamp_ntz") == expected_hours
