"""The storage layout of the replicated tables under one root folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rowtide.operators.stacking import union_with_label
from rowtide.sinks.archive import Archive
from rowtide.sinks.catalog import DEFAULT_DATABASE
from rowtide.sinks.state import StateTable
from rowtide.storage import Location
from rowtide.tables import Table

ARCHIVE, STATE = "raw", "current"


class Lake:
    """Each table's archive (``raw/<table>``) and current state (``current/<table>``), keyed by table name."""

    def __init__(
        self,
        location: Location,
        tables: Sequence[Table],
        database: str | None = DEFAULT_DATABASE,
        archive_format: str = "parquet",
        state_format: str = "parquet",
    ) -> None:
        tables_by_name = {table.name: table for table in tables}
        if len(tables_by_name) < len(tables):
            raise ValueError(
                "two tables have the same name, and so would share their outputs"
            )
        self.location = location
        self.archives = {
            name: Archive(
                location / f"{ARCHIVE}/{name}",
                archive_format,
                database and f"{database}.{name}_archive",
            )
            for name in tables_by_name
        }
        self.states = {
            name: StateTable(
                location / f"{STATE}/{name}", table, database, state_format
            )
            for name, table in tables_by_name.items()
        }

    def read_archives(self) -> DataFrame:
        """Return the union of all archives, with each row labeled by ``table_name``."""
        return union_with_label(
            {name: archive.read() for name, archive in self.archives.items()},
            "table_name",
        )
