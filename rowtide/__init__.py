"""Change data capture on PySpark: ingest row-level change events into archives and current-state tables."""

from rowtide.sinks.lake import Lake
from rowtide.sinks.state import read_state
from rowtide.sources.messages import FolderSource, KafkaSource
from rowtide.sources.offsets import StartOffsets
from rowtide.storage import Location
from rowtide.streaming.ingest import Ingest, IngestSettings
from rowtide.streaming.runner import DRAIN, Pace
from rowtide.tables import Table

__all__ = [
    "DRAIN",
    "FolderSource",
    "Ingest",
    "IngestSettings",
    "KafkaSource",
    "Lake",
    "Location",
    "Pace",
    "StartOffsets",
    "Table",
    "read_state",
]
