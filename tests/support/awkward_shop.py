"""Generator for a small shop dataset with frequent edge cases.

All data is synthetic and generated from a fixed seed, including the people, their addresses and the
deliberately malformed messages. One hot key accounts for over a third of the changes, LSNs can be tied
or null, messages are duplicated and out of order, and columns hold boundary values for their types.
"""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from rowtide.functions.times import (
    FIRST_DAY,
    FIRST_MILLI,
    LAST_DAY,
    LAST_MILLI,
    epoch_millis,
)
from rowtide.plans import shop
from rowtide.tables import ENVELOPE, FLATTENED, Table, schema_ddl
from tests.support.messages import Message, deliver, make_envelope
from tests.support.spark import make_arrow_table

HOT_KEY = 7
KEYS = [HOT_KEY] * 9 + [0, 1, 2, 3, 4, 5, 6, 8, 9, -1, 2**40, 2**63 - 1, -(2**63)]
OPS = [*"cccuuuuuuuudddrr", "t", "U", "u ", None]
TEXTS = [
    "NEW",
    "NEW",
    "PAID",
    "paid",
    " PAID",
    "",
    None,
    'a "b" \\ c',
    "x\ny\t\x01",
    "Ωμέγα 茶 🙂",
    ',"payload":',
]
PRICES = [
    "1.00",
    "1.00",
    "2.50",
    "2.5",
    "-0.005",
    "7",
    "1e3",
    "NaN",
    "",
    "12,50",
    "1.",
    " 3",
    "9" * 17,
    "4\n",
    None,
]
MILLIS = [
    0,
    -1,
    FIRST_MILLI,
    FIRST_MILLI - 1,
    LAST_MILLI,
    LAST_MILLI + 1,
    -12_219_724_800_000,
    2**63 - 1,
    None,
]
TIMESTAMPS = [
    datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=days)
    for days in (-5, -2, 0, 1, 2, 4, 6, 7)
]
JITTER = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, -0.001, 0.000001, 0.001, 61, -1800, 3600, 3600.001, 5000)
]
WIRE_VALUES = {
    "customer_id": [*KEYS, 404, None],
    "product_id": [*KEYS, 404, None],
    "warehouse": ["north", "North", "north ", ""],
    "total_price": PRICES,
    "price": PRICES[:5] + PRICES[-1:],
    "in_stock": [True, False, None],
    "created_at": [5, 5, 5, *MILLIS],
    "updated_at": MILLIS,
    "delivery_date": [
        20_000,
        -1,
        FIRST_DAY,
        FIRST_DAY - 1,
        LAST_DAY,
        LAST_DAY + 1,
        None,
    ],
}
VALUES_BY_TYPE = {
    "bigint": KEYS,
    "int": [1, 2, 0, -3, 2**31 - 1, None],
    "string": TEXTS,
    "decimal(18,2)": [
        Decimal(text) for text in ("0.00", "1.00", "2.50", "-0.05", "9" * 16 + ".99")
    ]
    + [None],
    "timestamp": [
        datetime(1969, 12, 31, 23, 59, 59, 999_001, UTC),
        datetime(2024, 2, 29, 1, 2, 3, 4_999, UTC),
        None,
    ],
    "date": [date(1969, 12, 31), date(2025, 1, 1), None],
}
MISTYPED_VALUES = ["7", 1.5, 2**63, 2**31, True, [], {"a": 1}, ""]
MALFORMED_PAYLOADS = [
    "",
    " ",
    "plain text",
    "{}",
    "null",
    "[]",
    "12",
    '{"payload":null}',
    '{"payload":3}',
    "{'payload':{}}",
]
OTHER_TOPICS = [
    shop.HEARTBEAT_TOPIC,
    "debezium-dlq",
    "dbserver1.public.orders_audit",
    "dbserver1.staging.orders",
]
EVOLVED_TABLES = [
    shop.ORDERS_WITH_DELIVERY_DATE,
    shop.CUSTOMERS.widened(loyalty_tier="string"),
    shop.PRODUCTS.widened(weight_grams="int"),
]


class EdgeCaseShopGenerator:
    def __init__(self, seed: int = 0, size: int = 900) -> None:
        self._random = Random(seed)
        self._size = size
        self.envelopes = self._messages(ENVELOPE)
        self.flattened = self._messages(FLATTENED)

    def write(self, data_dir: Path, files: int = 2) -> Path:
        """Write all input tables, splitting each message table across ``files`` Parquet files."""
        for part_index in range(files):
            self.deliver(data_dir, part_index, files)
        return self.write_tables(data_dir)

    def deliver(self, data_dir: Path, part_index: int, n_parts: int) -> None:
        deliver(data_dir / "cdc_messages.parquet", self.envelopes[part_index::n_parts])
        deliver(data_dir / "flat_messages.parquet", self.flattened[part_index::n_parts])

    def write_tables(self, data_dir: Path) -> Path:
        tables = {
            **{
                name: self._rows_by_key(name)
                for name in ("source_orders", "source_customers", "source_products")
            },
            "captured_changes": [
                self._captured_change(i * 3 - 5) for i in range(self._size // 4)
            ],
            "stored_orders": [
                self._stored_order(row) for row in self._rows_by_key("stored_orders")
            ],
            "order_changes": self._repeating(
                [self._order_change(offset) for offset in range(self._size // 12)]
            ),
            "stored_dead_letters": self._repeating(self._dead_letters()),
            "topic_settings": [
                (topic, 3, 1, retention)
                for topic, retention in zip(
                    [t.topic for t in shop.TABLES] + OTHER_TOPICS,
                    [86_400_000, -1, None, 0],
                )
            ],
            "start_offsets": [
                (table.topic, partition, start_offset)
                for table in (shop.ORDERS, shop.CUSTOMERS)
                for partition, start_offset in {0: 400, 1: -1, 2: -2, 9: 0}.items()
            ],
        }
        data_dir.mkdir(parents=True, exist_ok=True)
        for name, rows in tables.items():
            table = make_arrow_table(
                schema_ddl(shop.INPUT_TABLES[name]), rows if self._size else []
            )
            pq.write_table(table, data_dir / f"{name}.parquet")
        return data_dir

    def _pick(self, values):
        return self._random.choice(values)

    def _sometimes(self, probability: float = 0.04) -> bool:
        return self._random.random() < probability

    def _moment(self) -> datetime:
        return self._pick(TIMESTAMPS) + self._pick(JITTER)

    def _millis(self) -> int | None:
        return (
            self._pick(MILLIS) if self._sometimes(0.1) else epoch_millis(self._moment())
        )

    def _lsn(self) -> int | None:
        return None if self._sometimes(0.08) else self._random.randrange(-2, 40)

    def _row(self, columns: dict[str, str]) -> dict:
        def get_candidate_values(name: str, data_type: str) -> list:
            is_wire_type = data_type in ("bigint", "int", "string", "boolean")
            return (
                WIRE_VALUES[name]
                if is_wire_type and name in WIRE_VALUES
                else VALUES_BY_TYPE[data_type]
            )

        return {
            name: self._pick(get_candidate_values(name, data_type))
            for name, data_type in columns.items()
        }

    def _image(self, columns: dict[str, str], is_required: bool) -> dict | None:
        if self._sometimes(0.04 if is_required else 0.8):
            return None
        return {
            name: value
            for name, value in self._row(columns).items()
            if not self._sometimes()
        }

    def _change(self, columns: dict[str, str]) -> dict:
        op = self._pick(OPS)
        return {
            "op": op,
            "before": self._image(columns, op == "d"),
            "after": self._image(columns, op != "d"),
        }

    def _blocks(self, table: Table) -> dict:
        source = {
            "db": "shop",
            "schema": table.namespace,
            "table": table.name,
            "ts_ms": self._millis(),
        }
        source |= {"lsn": self._lsn(), "txId": self._pick([1, 1, 2, 3, 4, 2**50, None])}
        transaction = {
            "id": "t",
            "total_order": 1,
            "data_collection_order": self._pick([1, 2, 5, 30, 0, -1, None]),
        }
        return {
            "source": None if self._sometimes() else source,
            "ts_ms": self._millis(),
            "transaction": None if self._sometimes(0.3) else transaction,
        }

    def _value(self, table: Table, wire_format: str) -> str:
        payload = self._change(dict(table.columns)) | self._blocks(table)
        for block in payload.values():
            if isinstance(block, dict) and block and self._sometimes(0.03):
                block[self._pick(list(block))] = self._pick(MISTYPED_VALUES)
        if (wire_format == FLATTENED) != self._sometimes(0.02):
            source = payload["source"] or {}
            metadata = {
                "__op": payload["op"],
                "__table": table.name,
                "__lsn": source.get("lsn"),
            }
            metadata |= {
                "__source_ts_ms": source.get("ts_ms"),
                "__deleted": self._pick(["true", "false"]),
            }
            payload = (
                payload["before" if payload["op"] == "d" else "after"] or {}
            ) | metadata
        members = [("schema", self._schema(table)), ("payload", payload)]
        document = dict(members[:: self._pick([1, 1, -1])])
        text = json.dumps(
            document,
            ensure_ascii=self._sometimes(0.5),
            indent=self._pick([None, None, 1]),
        )
        if self._sometimes(0.1):
            text = text.replace('"d"', '"\\u0064"').replace('"c"', '"\\u0063"')
        if self._sometimes(0.07):
            return self._pick(
                [
                    *MALFORMED_PAYLOADS,
                    text[: self._random.randrange(len(text))],
                    text[:-1],
                    text + "}",
                    text * 2,
                ]
            )
        return text

    def _schema(self, table: Table):
        fields = [
            {"type": data_type, "field": name}
            for name, data_type in table.columns.items()
        ]
        edge_cases = [
            {"field": "__op", "type": "string"},
            {"field": 1, "type": "x"},
            {"field": "a"},
            None,
            '{"field":"b"}',
            3,
        ]
        variants = [
            fields,
            fields,
            fields[:-1],
            fields + edge_cases,
            edge_cases,
            [],
            None,
            json.dumps(fields),
            "[]",
            {"a": 1},
        ]
        return self._pick(
            [
                None,
                "text",
                *({"type": "struct", "fields": variant} for variant in variants),
            ]
        )

    def _messages(self, wire_format: str) -> list[Message]:
        messages, offset = [], 0
        for _ in range(self._size):
            table = self._pick([*EVOLVED_TABLES * 4, shop.STOCK_LEVELS])
            topic = self._pick(OTHER_TOPICS) if self._sometimes(0.08) else table.topic
            key = json.dumps(
                {"payload": {"id": self._pick([*KEYS, None, "7", 1.5])}}
            ).encode()
            key = self._pick([None, b"", key[:-1]]) if self._sometimes(0.1) else key
            value = (
                None
                if self._sometimes(0.12)
                else self._value(table, wire_format).encode()
            )
            offset += 2**40 if len(messages) == self._size - 20 else 1
            messages.append(
                Message(
                    topic,
                    self._pick([0, 0, 0, 0, 1, 2, 3]),
                    offset,
                    self._moment(),
                    key,
                    value,
                )
            )
        if wire_format == ENVELOPE and self._size:
            messages += self._key_changes(count(offset + 1))
        return self._repeating(messages)

    def _key_changes(self, offsets: count) -> list[Message]:
        key_changes = [(101 + step, 102 + step) for step in range(9)] + [
            (110, 101),
            (200, 300),
            (201, 300),
            (300, 101),
        ]
        return [
            Message(
                shop.CUSTOMERS.topic,
                0,
                next(offsets),
                TIMESTAMPS[0],
                None,
                make_envelope(op, {"id": key}, lsn).encode(),
            )
            for lsn, key_change in enumerate([*key_changes, (101, 5)], start=100)
            for op, key in zip("dc", key_change)
        ]

    def _repeating(self, rows: list) -> list:
        """Return the rows shuffled, with some duplicated once and one duplicated many times."""
        rows = (
            rows
            + self._random.sample(rows, len(rows) // 10)
            + rows[1:2] * (len(rows) // 20)
        )
        return self._random.sample(rows, len(rows))

    def _rows_by_key(self, table_name: str) -> list[dict]:
        columns = {
            name: data_type
            for name, data_type in shop.INPUT_TABLES[table_name].items()
            if not name.startswith("_cdc_")
        }
        return [
            self._row(columns) | {"id": key} for key in sorted({*KEYS[:-4], 50, 51})
        ]

    def _captured_change(self, change_id: int) -> dict:
        table = self._pick(
            [
                *shop.TABLES * 3,
                Table("orders", shop.ORDERS.columns, namespace="staging"),
            ]
        )
        return {
            "change_id": change_id,
            **self._change(shop.get_database_column_types(*shop.TABLES)),
            **self._blocks(table),
        }

    def _stored_order(self, row: dict) -> dict:
        audit_fields = {
            "_cdc_event_time": self._pick([self._moment(), None]),
            "_cdc_processed_at": self._moment(),
        }
        return (
            row
            | audit_fields
            | {"_cdc_op": self._pick("rcu"), "_cdc_lsn": self._pick([None, 1, 2, 3, 4])}
        )

    def _order_change(self, offset: int) -> dict:
        change = self._change(dict(shop.ORDERS_WITH_DELIVERY_DATE.columns))
        return change | {
            "batch_id": self._pick([0, 1, 1, 2**40]),
            "partition": self._pick([0, 1]),
            "offset": offset,
            "kafka_ts": self._moment(),
            "cdc_op": change["op"],
            "cdc_ts_ms": self._millis(),
            "src_lsn": self._pick([None, 1, 2, 3]),
        }

    def _dead_letters(self) -> list[tuple]:
        cutoff = shop.RETENTION_REFERENCE_TIME - timedelta(days=60)
        dead_letters = []
        for offset, message in enumerate(self.envelopes[::10] + self.flattened[::10]):
            text = None if message.value is None else message.value.decode()
            for delay in self._random.sample(
                sorted(set(JITTER)), self._pick([1, 1, 2])
            ):
                reason = self._pick(["null_value_or_parse_error", "unknown_op"])
                dead_letters.append(
                    (
                        message.topic,
                        0,
                        offset,
                        message.timestamp,
                        text,
                        cutoff + delay,
                        reason,
                    )
                )
        return dead_letters
