"""Batch identifiers that sinks use to detect replays."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

# The column that holds each row's chunk number within a batch.
CHUNK_COLUMN = "_piece"


@dataclass(frozen=True)
class BatchId:
    """Identifies a writer's n-th batch or one chunk of it. A stream's writer name is stable for a given checkpoint."""

    writer: str
    number: int = 0
    piece: int = 0

    def __str__(self) -> str:
        return f"{self.writer}.{self.number}" + (f".{self.piece}" if self.piece else "")


BatchWriter = Callable[[DataFrame, BatchId], None]

# Commits one chunk's previously staged files to a sink.
CommitCallback = Callable[[BatchId], None]
