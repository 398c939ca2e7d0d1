"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence."""

from rowtide.llm.lines.dedup import dedup_lines

__all__ = ["dedup_lines"]
