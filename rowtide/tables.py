"""Definitions of the source tables whose changes are replicated."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

ENVELOPE = "envelope"
FLATTENED = "flattened"
DEFAULT_SERVER = "dbserver1"


@dataclass(frozen=True)
class Table:
    """Definition of a CDC source table.

    ``columns`` maps each column, in order, to its Spark SQL type on the wire. ``wire`` is the
    message format: an ``envelope`` with before and after row images, or the ``flattened`` row.
    """

    name: str
    columns: Mapping[str, str]
    keys: Sequence[str] = ("id",)
    namespace: str = "public"
    server: str = DEFAULT_SERVER
    wire: str = ENVELOPE

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w[\w-]*", self.name):
            raise ValueError(
                f"table name {self.name!r} cannot name a topic and a folder"
            )
        if any(re.search(r"[.`]|^_cdc_", column) for column in self.columns):
            raise ValueError(
                f"no column of {self.name} may hold a dot or a backtick, or start with _cdc_"
            )
        if not self.keys or not set(self.keys) <= set(self.columns):
            raise ValueError(
                f"the key of {self.name} must be one or more of its columns, not {self.keys!r}"
            )
        if self.wire not in (ENVELOPE, FLATTENED):
            raise ValueError(
                f"wire must be {ENVELOPE!r} or {FLATTENED!r}, not {self.wire!r}"
            )

    @property
    def topic(self) -> str:
        return f"{self.server}.{self.namespace}.{self.name}"

    @property
    def key_columns(self) -> dict[str, str]:
        return {name: self.columns[name] for name in self.keys}

    @property
    def value_columns(self) -> dict[str, str]:
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if name not in self.keys
        }

    def widened(self, **columns: str) -> Table:
        """Return a copy of this definition with additional columns."""
        return replace(self, columns={**self.columns, **columns})

    def sent_as(self, wire_format: str) -> Table:
        """Return a copy of this definition with the given wire format."""
        return replace(self, wire=wire_format)


def tables_from_json(text: str) -> list[Table]:
    """Parse table definitions from a JSON array of objects with the fields of :class:`Table`."""
    return [Table(**definition) for definition in json.loads(text)]


def get_common_keys(tables: Sequence[Table]) -> list[str]:
    """Return the key columns of tables that are reported on together. All must have the same key columns."""
    keys = {tuple(table.keys) for table in tables}
    if len(keys) != 1:
        raise ValueError(
            f"expected tables with the same key columns, found {sorted(keys)}"
        )
    return list(keys.pop())


def schema_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def struct_ddl(fields: Mapping[str, str]) -> str:
    """Build a DDL struct type from field names and types."""
    return f"struct<{schema_ddl(fields)}>"
