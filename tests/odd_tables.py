"""Small, valid input tables that cover as many edge cases as possible.

All data, including personal details and deliberately corrupted text, is synthetic.
One hot key holds a third of the rows, arrival times are independent of offsets, values repeat
so that ties are common, and about one field in eight is missing, null or of the wrong type.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from rowrelay.model import MESSAGE_SCHEMA
from tests.support import (
    MONDAY,
    MONDAY_MS,
    encode_variable_decimal,
    to_minimal_bytes,
    write_parquet_file,
)

_BUSINESS_SCHEMA = (
    "first_name string, last_name string, email string, phone string, created_at bigint"
)
_METADATA_SCHEMA = (
    "__op string, __table string, __source_ts_ms bigint, __deleted string"
)
_REPLICA_SCHEMA = f"id_numeric bigint, {_BUSINESS_SCHEMA}, {_METADATA_SCHEMA}"
SCHEMAS = {
    "wrapped_messages": MESSAGE_SCHEMA,
    "bare_messages": MESSAGE_SCHEMA,
    "envelope_messages": MESSAGE_SCHEMA,
    "stock_messages": MESSAGE_SCHEMA,
    "change_archive": f"""msg_offset bigint, msg_partition int, msg_ts timestamp_ntz,
        id struct<scale: int, value: binary>, {_BUSINESS_SCHEMA}, {_METADATA_SCHEMA}""",
    "customer_replica": _REPLICA_SCHEMA,
    "customer_extract": f"id bigint, {_BUSINESS_SCHEMA}",
    "stock_replica": "sku bigint, warehouse string, quantity bigint, unit_cost decimal(38,4)",
    "saved_offsets": "consumer string, msg_partition int, next_offset bigint",
    "target_columns": """target_name string, field_no int, field_name string, field_type string,
        is_nullable boolean, is_key boolean""",
}

DAY_MS = 86_400_000
FIRST_OFFSET = 2**40
HOT_KEY = 7
KEYS = [*range(14), 127, 128, 255, 2**53 + 1, 2**63 - 1]
NAMES = ["Ann", "ann", " Ann ", "", "null", 'Zoë\n\t"\\', "名前😀", "a b\r\n"]
EMAILS = [
    "a@x.example",
    " A@X.example ",
    "b@x.example",
    "É@x.example",
    "é@x.example",
    " ",
    None,
]
PHONES = ["999-01", "(999) 01", "999-02", "n/a", "٩٩٩", None, None]
WAREHOUSES = ["north", "North", "north ", "", "a/b=c"]
WRONG_TYPE_VALUES = [
    None,
    None,
    True,
    12,
    1.5,
    "12",
    "",
    [],
    [1, {"a": None}],
    {},
    {"b": 1, "a": [2]},
]
EDGE_CASE_IDS = [
    {"scale": 0, "value": ""},
    {"scale": 0, "value": "!!!!"},
    {"scale": 0, "value": "Bw"},
    {"scale": 0, "value": 1234},
    {"scale": 0, "value": True},
    {"scale": 0, "value": None},
    {"scale": "0", "value": "AAAAAAAAAAAAAQ=="},
    {"scale": 2**31, "value": "Ag=="},
    {"value": "Aw=="},
    encode_variable_decimal(-1),
    encode_variable_decimal(5, scale=2),
    encode_variable_decimal(2**63),
    encode_variable_decimal(2**64),
]
MALFORMED_VALUES = [
    None,
    None,
    b"",
    b" ",
    b"null",
    b"12",
    b'"text"',
    b"{}",
    b'{"payload": null}',
    b'{"payload": {}}',
    b'{"payload": "text"}',
    b'{"payload": [{"ID": {"scale": 0, "value": "AQ=="}}]}',
    b'[{"payload": {"ID": {"scale": 0, "value": "AQ=="}}}]',
    b"{'payload': {'__op': 'c'}}",
    b"\xff\xfe{\x00}\x00",
    b"two\nlines",
]


def write_tables(data_dir: Path, tables: dict[str, list]) -> None:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet_file(data_dir / f"{name}.parquet", tables.get(name, []), schema)


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list]:
        pick, sample = self.pick, self.random.sample
        extract_rows = [(key, *self.business()) for key in [-1, *sample(KEYS, 12)]]
        stock_keys = sample(
            [(sku, warehouse) for sku in range(6) for warehouse in WAREHOUSES], 15
        )
        return {
            "wrapped_messages": self.topic(400, self.wrapped),
            "bare_messages": self.topic(200, self.bare),
            "envelope_messages": self.topic(250, self.envelope),
            "stock_messages": self.topic(200, self.stock),
            "change_archive": self.delivered(
                300, datetime(2025, 1, 6), 56, self.archived
            ),
            "customer_replica": [
                (key, *self.business(), *self.metadata(pick([-40, -1, 0])).values())
                for key in [*sample(KEYS, 12), *range(1000, 1008)]
            ],
            "customer_extract": extract_rows + extract_rows[:3],
            "stock_replica": [
                (*key, pick([None, -1, 0, 9]), pick([None, Decimal("-1.5")]))
                for key in stock_keys
            ],
            "saved_offsets": [
                (consumer, partition, FIRST_OFFSET + pick([-5, 0, 77, 150, 10_000]))
                for consumer in ("replicator", "Replicator", "")
                for partition in sample([0, 1, 5, 99], 3)
            ],
            "target_columns": self.catalog(),
        }

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def key(self) -> int:
        return HOT_KEY if self.chance(1 / 3) else self.pick(KEYS)

    def business(self) -> tuple:
        if self.chance(0.4):
            return "Ann", "Lee", None, None, 1
        pick = self.pick
        created_at = pick([1, -(2**63), None])
        return pick(NAMES), pick(["Lee", None]), pick(EMAILS), pick(PHONES), created_at

    def metadata(self, start_day: int = 0) -> dict:
        pick = self.pick
        source_ts_ms = MONDAY_MS + (start_day + pick([0, 2, 5])) * DAY_MS
        source_ts_ms += pick(
            [-1, 0, 0, 1_800_000, 3_600_001, self.random.randrange(DAY_MS // 4)]
        )
        return {
            "__op": pick([*"cruuuudd", "U", "t", None]),
            "__table": pick(["CUSTOMERS", "CUSTOMERS", "STOCK", "customers", None]),
            "__source_ts_ms": pick([None, 0, -1]) if self.chance(0.1) else source_ts_ms,
            "__deleted": pick(
                ["false", "false", "false", "true", "true", "TRUE", None]
            ),
        }

    def spoilt(self, fields: dict, clean: bool) -> dict:
        if clean:
            numeric_overrides = {"CREATED_AT": 1, "__source_ts_ms": MONDAY_MS}
            return {
                name: numeric_overrides.get(name, value)
                for name, value in fields.items()
            }
        result = {}
        for name, value in self.random.sample(list(fields.items()), len(fields)):
            if not self.chance(0.12):
                result[name] = value
            elif self.chance(0.6):
                result[name] = self.pick([*WRONG_TYPE_VALUES, 2**63])
            elif self.chance(0.3):
                result[name.swapcase()] = value
        if self.chance(0.3):
            result[self.pick(["TIER", "9_LIVES", "a b", "x`y", "é"])] = self.pick(
                WRONG_TYPE_VALUES
            )
        return result

    def row(self, clean: bool) -> dict:
        key = (
            self.pick(EDGE_CASE_IDS)
            if not clean and self.chance(0.1)
            else encode_variable_decimal(self.key())
        )
        field_names = ["ID", "FIRST_NAME", "LAST_NAME", "EMAIL", "PHONE", "CREATED_AT"]
        return dict(zip(field_names, [key, *self.business()]))

    def bare(self, clean: bool) -> dict:
        return self.spoilt(self.row(clean) | self.metadata(), clean)

    def wrapped(self, clean: bool) -> dict:
        nested_schema = {"a": {"b": {"c": {"d": {"e": self.pick([1, 1.5])}}}}}
        return {"payload": self.bare(clean)} | (
            {"schema": nested_schema} if self.chance(0.1) else {}
        )

    def envelope(self, clean: bool) -> dict:
        op, table, source_ts_ms, _ = self.metadata().values()
        before, after = (self.spoilt(self.row(clean), clean) for _ in range(2))
        if "ID" in before and self.chance(0.6):
            after["ID"] = before["ID"]
        source = {"table": table, "ts_ms": source_ts_ms, "snapshot": False}
        payload = {"before": before, "after": after, "source": source, "op": op}
        return {"payload": self.spoilt(payload, clean)}

    def stock(self, clean: bool) -> dict:
        pick = self.pick
        is_hot_key = self.chance(1 / 3)
        cost = pick(
            [
                0,
                5,
                -5,
                12345,
                -99995,
                10**34 - 1,
                10**38 - 1,
                1 - 10**38,
                10**38,
                2**130,
            ]
        )
        row = {
            "SKU": 1 if is_hot_key else pick([0, 1, 2, 3, -1, 2**63 - 1]),
            "WAREHOUSE": "north" if is_hot_key else pick(WAREHOUSES),
            "QUANTITY": pick([None, -3, 0, 8, 2**40]),
            "UNIT_COST": encode_variable_decimal(
                cost, pick([None, -40, -2, 0, 0, 4, 5, 5, 38, 42, 43])
            ),
        }
        return {"payload": self.spoilt(row | self.metadata(), clean)}

    def archived(self, index: int) -> tuple:
        key_bytes = to_minimal_bytes(self.key())
        if self.chance(0.2):
            key_bytes = self.pick(
                [None, b"", b"\xff", b"\x00" * 20 + key_bytes, b"\x80" * 8, b"\x01" * 9]
            )
        id_struct = (
            None
            if self.chance(0.05)
            else {"scale": self.pick([0, 0, 0, 1, None]), "value": key_bytes}
        )
        return (
            id_struct,
            *self.business(),
            *self.metadata(-7 * self.random.randrange(10)).values(),
        )

    def topic(self, count: int, make_document) -> list[tuple]:
        def make_key_value(index: int) -> tuple:
            key = self.pick(
                [
                    None,
                    b"",
                    json.dumps({"ID": encode_variable_decimal(self.key())}).encode(),
                ]
            )
            # Keep the first message well-formed so jobs that infer a schema from it have data to process.
            if index == 0:
                return key, json.dumps(make_document(True)).encode()
            builder = self.pick(
                [self.bare, self.wrapped, self.envelope] + [make_document] * 30
            )
            json_options = {
                "ensure_ascii": self.chance(0.5),
                "indent": self.pick([None, 1]),
            }
            value = json.dumps(builder(False), **json_options).encode()
            corrupt_values = [
                value[:-1],
                value[:40],
                value + b"x",
                value * 2,
                value.replace(b"Lee", b"L\xffe"),
            ]
            return key, (
                self.pick([*MALFORMED_VALUES, *corrupt_values])
                if self.chance(0.15)
                else value
            )

        return self.delivered(count, MONDAY, 7, make_key_value)

    def delivered(
        self, count: int, start: datetime, num_days: int, make_values
    ) -> list[tuple]:
        """Return shuffled rows at `count` distinct positions, with duplicates and an empty fourth day."""
        positions = [
            (FIRST_OFFSET + n, partition)
            for n in range(count)
            for partition in (0, 1, 5)
        ]
        rows = []
        for index, position in enumerate(sorted(self.random.sample(positions, count))):
            day = self.pick([day for day in range(num_days) if day != 3])
            micros = self.pick([0, 1, 3_600_000_000, 3_600_000_001, 1000 * DAY_MS - 1])
            row = (
                *position,
                start + timedelta(day, microseconds=micros),
                *make_values(index),
            )
            rows += [row] * (count // 4 if index == 1 else self.pick([1] * 9 + [3]))
        self.random.shuffle(rows)
        return rows

    def catalog(self) -> list[tuple]:
        replica_columns = [column.split() for column in _REPLICA_SCHEMA.split(", ")]
        targets = {
            "crm_customers": replica_columns[::-1],
            "billing_customers": [
                (name, dtype.replace("bigint", "int"))
                for name, dtype in replica_columns
            ],
            "shouting": [(name.upper(), dtype) for name, dtype in replica_columns[:3]],
        }
        return [
            (
                target,
                field_no,
                name,
                dtype,
                self.chance(0.5),
                name.lower() == "id_numeric",
            )
            for target, columns in targets.items()
            for field_no, (name, dtype) in enumerate(columns, start=1)
        ]
