"""Assign outputs to shared stream readers, so the source is read once while each output keeps its own progress.

Outputs that start together share one reader and one checkpoint. An output that is added later gets
a new reader. If only some of a reader's outputs are enabled, they resume from a copy of its checkpoint,
and the others keep the original until they are re-enabled.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from rowtide.sources.offsets import StartOffsets
from rowtide.storage import Location, ManagedFolder

_READER_MANIFEST_FILE = "outputs.json"
_QUERY_ID_FILE = "metadata"


@dataclass(frozen=True)
class Reader:
    """A stream's checkpoint, the writer ID for its batches, and the initial resume offsets of each output."""

    checkpoint: Location
    writer: str
    outputs: Mapping[str, StartOffsets]

    @property
    def name(self) -> str:
        return self.checkpoint.path.rpartition("/")[2]

    @property
    def is_recovering(self) -> bool:
        """Whether any output already contained messages when this reader was created, implying a lost checkpoint."""
        return any(offsets.by_partition for offsets in self.outputs.values())


def resolve_readers(
    root: Location,
    outputs: Sequence[str],
    get_resume_offsets: Callable[[str], StartOffsets],
) -> list[Reader]:
    """Return readers covering exactly these outputs. ``get_resume_offsets`` is called for outputs with no reader yet."""
    names = root.names("reader-[0-9]*")
    generation = int(names[-1].split("-")[1]) + 1 if names else 0
    readers, unassigned = [], list(outputs)

    def new_checkpoint() -> Location:
        return ManagedFolder(root, f"reader-{generation:06}")

    for saved_reader in filter(
        None, (_load_reader(root / name) for name in reversed(names))
    ):
        assigned = {
            output: saved_reader.outputs[output]
            for output in unassigned
            if output in saved_reader.outputs
        }
        unassigned = [output for output in unassigned if output not in assigned]
        if assigned == saved_reader.outputs:
            readers.append(saved_reader)
        elif assigned:
            readers.append(
                _save_reader(
                    replace(
                        saved_reader,
                        checkpoint=_copy_checkpoint(saved_reader, new_checkpoint()),
                        outputs=assigned,
                    )
                )
            )
    if unassigned:
        new_outputs = {output: get_resume_offsets(output) for output in unassigned}
        readers.append(
            _save_reader(Reader(new_checkpoint(), uuid.uuid4().hex, new_outputs))
        )
    return readers


def _save_reader(reader: Reader) -> Reader:
    """Commit a reader by writing its manifest. Each output belongs to the newest reader that lists it."""
    outputs = {name: str(offsets) for name, offsets in reader.outputs.items()}
    (reader.checkpoint / _READER_MANIFEST_FILE).create_text(
        json.dumps({"writer": reader.writer, "outputs": outputs})
    )
    return reader


def _load_reader(checkpoint: Location) -> Reader | None:
    if not (checkpoint / _READER_MANIFEST_FILE).exists():
        return None
    manifest = json.loads((checkpoint / _READER_MANIFEST_FILE).read_text())
    outputs = {
        name: StartOffsets.parse(offsets)
        for name, offsets in manifest["outputs"].items()
    }
    return Reader(checkpoint, manifest["writer"], outputs)


def _copy_checkpoint(reader: Reader, destination: Location) -> Location:
    """Copy a reader's checkpoint with a new query ID, since Spark will not run two queries with the same ID."""
    for name in set(reader.checkpoint.names()) - {
        _READER_MANIFEST_FILE,
        _QUERY_ID_FILE,
    }:
        (reader.checkpoint / name).copy_to(destination / name)
    (destination / _QUERY_ID_FILE).create_text(json.dumps({"id": str(uuid.uuid4())}))
    return destination
