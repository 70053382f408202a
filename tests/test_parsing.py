"""Tests for message parsing. All malformed payloads are synthetic."""

import json

import pytest
from pyspark.sql.types import StructType

from rowrelay.model import VARIABLE_DECIMAL, MessageFormat
from rowrelay.operators.keys import with_key, with_key_if_present
from rowrelay.operators.parsing import message_text, parse_any_format, parse_events
from rowrelay.operators.routes import UNROUTED, Route, get_route_rows, split_by_route
from rowrelay.operators.validation import validate_events
from rowrelay.plans.inputs import CUSTOMER_EVENT_SCHEMA, CUSTOMER_ROW_SCHEMA
from tests.support import encode_variable_decimal, event, make_df, make_message, rows

SCHEMA = StructType().add("ID", VARIABLE_DECIMAL).add("N", "long").add("S", "string")


def make_messages_df(spark, values):
    return make_df(
        spark, [make_message(offset, value) for offset, value in enumerate(values)]
    )


def parse_values(spark, values, shape=MessageFormat.BARE) -> list[tuple]:
    events = with_key(
        parse_events(make_messages_df(spark, values), SCHEMA, shape), "ID", "ID"
    )
    return [tuple(row) for row in events.select("ID", "N", "S").collect()]


@pytest.mark.parametrize("shape", MessageFormat)
def test_parses_only_messages_in_requested_format(spark, shape):
    row = {"ID": encode_variable_decimal(1001), "N": 1, "S": "x", "UNDECLARED": [1]}
    values_by_format = {
        MessageFormat.BARE: row,
        MessageFormat.WRAPPED: {"schema": {}, "payload": row},
        MessageFormat.ENVELOPE: {"payload": {"before": None, "after": row}},
    }
    expected = [
        (1001, 1, "x") if fmt == shape else (None, None, None)
        for fmt in values_by_format
    ]
    assert parse_values(spark, values_by_format.values(), shape) == expected


def test_all_fields_are_null_unless_value_is_single_json_object(spark):
    valid_json = b'{"N": 1, "S": "x", "ID": {"scale": 0, "value": "AQ=="}}'
    truncated = [valid_json[:length] for length in range(len(valid_json))]
    suffixed = [
        valid_json + suffix
        for suffix in (b"x", b"]", b",", b"}", valid_json, b"," + valid_json, b",null]")
    ]
    suffixed += [valid_json + suffix for suffix in (b",{}]}", b",null] junk }", b",{}")]
    invalid = [
        None,
        b"null",
        b"[" + valid_json + b"]",
        b"{'N': 1}",
        b'{"N": 1, "S": NaN}',
    ]
    invalid += [
        b'{"N": 1, "S": "raw\nbreak"}',
        b'{"N": 1, "S": "\\x"}',
        b'{"S": "x", "N": 01}',
    ]
    invalid += [
        b'{"N": 1,, "S": "x"}',
        b'{"N": 1 "S": "x"}',
        b'{"N": 1, "ID": {"scale": tru}}',
    ]
    invalid += [b'{"N": 1, "S": 01.5}', b'{"N": 1, 1.5: 2}']
    invalid += [b'{"N": 1, "S": 1.}', b'{"N": 1, "S": 1e}']
    values = [*truncated, *suffixed, *invalid]
    parsed = {
        v: row
        for v, row in zip(values, parse_values(spark, values))
        if row != (None,) * 3
    }
    assert parsed == {}


def test_type_mismatch_nulls_only_affected_field(spark):
    invalid_numbers = ["1", "", 1.0, 1e3, True, 2**63, [1], {"S": "inner"}]
    invalid_ids = [
        "AQ==",
        "",
        1,
        [encode_variable_decimal(1)],
        {"value": "!"},
        {"value": 1234},
        {"value": {"a": 1}},
    ]
    values = [
        {"N": number, "ID": encode_variable_decimal(1), "S": "x"}
        for number in invalid_numbers
    ]
    values += [{"ID": key, "N": 2, "S": "x"} for key in invalid_ids]
    expected = [(1, None, "x")] * len(invalid_numbers) + [(None, 2, "x")] * len(
        invalid_ids
    )
    assert parse_values(spark, values) == expected


def test_string_field_reads_non_string_values_as_compact_json(spark):
    values = [True, 12, -1.5, [1, None, "é"], {"b": 1, "a": {}}]
    expected = [
        json.dumps(value, separators=(",", ":"), ensure_ascii=False) for value in values
    ]
    assert [
        row[2] for row in parse_values(spark, [{"S": value} for value in values])
    ] == expected


def test_string_field_preserves_numeric_literals(spark):
    literals = [
        "12345678.5",
        "12345678901234567890.12",
        "1e999",
        "-0.10",
        '[1.50,"a:2.0",{"b":3E+2}]',
    ]
    values = [
        f'{{"N": 2.0, "X": "\\":1.5,", "S": {literal} }}'.encode()
        for literal in literals
    ]
    assert parse_values(spark, values) == [
        (None, None, literal) for literal in literals
    ]


def test_long_strings_are_preserved_and_field_names_are_case_sensitive(spark):
    text = " Zoë\n" * 20_000
    assert parse_values(spark, [{"S": text, "n": 1}]) == [(None, None, text)]


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    values = [
        b'{"S": "a\xffb"}',
        b'{"S": "\xe2\x82"}',
        b'{"S": "\xf0\x9f\x98 \xc0\xaf"}',
    ]
    decoded = [value.decode(errors="replace") for value in values]
    assert [
        row[0]
        for row in make_messages_df(spark, values).select(message_text()).collect()
    ] == decoded
    assert [row[2] for row in parse_values(spark, values)] == [
        json.loads(text)["S"] for text in decoded
    ]


def test_only_lone_surrogates_are_replaced(spark):
    cases = {"\ud83d": "\ufffd", "a\ude00😀": "a\ufffd😀", "\\ud83d": "\\ud83d"}
    assert [row[2] for row in parse_values(spark, [{"S": text} for text in cases])] == [
        *cases.values()
    ]


def test_colliding_and_dotted_field_names_map_to_distinct_columns(spark):
    schema = StructType.fromDDL(
        "email string, EMAIL string, `a.b` bigint, msg_ts string"
    )
    messages_df = make_messages_df(
        spark, [{"email": "low", "EMAIL": "up", "a.b": 1, "msg_ts": "own"}]
    )
    events = parse_events(messages_df, schema, MessageFormat.BARE).drop(
        *messages_df.columns
    )
    assert events.first().asDict() == {
        "email": "low",
        "EMAIL_": "up",
        "a.b": 1,
        "msg_ts_": "own",
    }


def test_key_is_decoded_only_if_present_in_schema(spark):
    key_struct = {"value": "A+k=", "VALUE": 1}
    inferred_df = make_df(
        spark, [(key_struct,)], "ID struct<value: string, VALUE: int>"
    )
    assert with_key_if_present(inferred_df, "ID", "key").first().key == 1001
    for schema in ("ID string", "id struct<value: string>"):
        keyless_df = make_df(spark, [(None,)], schema)
        assert with_key_if_present(keyless_df, "ID", "key") is keyless_df


def test_format_is_detected_per_message(spark):
    values = [
        event(1, op="c"),
        {"payload": event(2, op="r"), **event(9)},
        {"payload": {"before": event(9), "after": event(3), "op": "u", **event(9)}},
        {"payload": {"before": event(4), "after": None, "op": "d"}},
        {"payload": {"ts_ms": 1}},
    ]
    events = with_key(
        parse_any_format(make_messages_df(spark, values), CUSTOMER_ROW_SCHEMA, "ID"),
        "ID",
        "ID",
    )
    assert rows(events.select("ID", "shape", "__op", "__deleted")) == [
        (None, None, None, None),
        (1, "bare", "c", "false"),
        (2, "wrapped", "r", "false"),
        (3, "envelope", "u", "false"),
        (4, "envelope", "d", "true"),
    ]


def test_validation_reports_first_failure_reason(spark):
    cases = [
        (None, "tombstone"),
        (b"", "malformed"),
        ([1], "malformed"),
        (json.dumps({"payload": event(1)}).encode() + b",{}]}", "malformed"),
        ({}, "wrong_shape"),
        ({"payload": [1]}, "wrong_shape"),
        ({"payload": {"CREATED_AT": "x"}}, "bad_key"),
        ({"payload": event(2**63)}, "bad_key"),
        ({"payload": event(1, CREATED_AT="1")}, "bad_field"),
        ({"payload": event(1, CREATED_AT="")}, "bad_field"),
        ({"payload": event(1, ms=2**63)}, "bad_field"),
        ({"payload": event(1, ms=None, op="?", EXTRA=1)}, None),
    ]
    messages_df = make_messages_df(spark, [value for value, _ in cases])
    validated_df = validate_events(
        messages_df,
        CUSTOMER_EVENT_SCHEMA,
        lambda df: with_key(df, "ID", "key"),
        ["key"],
    )
    assert [row.reason for row in validated_df.collect()] == [
        reason for _, reason in cases
    ]


def test_routes_can_declare_different_types_for_same_field(spark):
    routes = {
        "a": Route("A", StructType.fromDDL("X bigint, Y string")),
        "b": Route("B", StructType.fromDDL("X string, y bigint")),
    }
    values = [
        {"payload": {"__table": table, "X": 1, "Y": "up", "y": 2}} for table in "ABa"
    ]
    routed_df = split_by_route(make_messages_df(spark, [*values, None]), routes)
    assert rows(get_route_rows(routed_df, "a").select("msg_offset", "X", "Y")) == [
        (0, 1, "up")
    ]
    assert rows(get_route_rows(routed_df, "b").select("msg_offset", "X", "y")) == [
        (1, "1", 2)
    ]
    unrouted_df = get_route_rows(routed_df, UNROUTED).select("msg_offset", "msg_value")
    assert rows(unrouted_df) == [(2, json.dumps(values[2]).encode()), (3, None)]
