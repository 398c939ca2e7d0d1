"""Brute-force reference implementations of near-duplicate detection."""

import re
from fractions import Fraction

import xxhash

UINT64_MASK = (1 << 64) - 1


def bit_by_bit(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) & UINT64_MASK).bit_count()


def brute_force_similar_lines(
    texts: list[str | None], threshold: float
) -> list[list[int]]:
    """Return, per text, the indices of lines whose Jaccard similarity to any earlier line meets the threshold."""
    seen, removed, (numerator, denominator) = (
        [],
        [],
        Fraction(str(threshold)).as_integer_ratio(),
    )
    for text in texts:
        removed.append([])
        for line_index, line in enumerate((text or "").split("\n")):
            if tokens := set(
                re.findall(r"[^\x20\x09-\x0D]+", line.encode().lower().decode())
            ):
                if any(
                    denominator * len(tokens & earlier)
                    >= numerator * len(tokens | earlier)
                    for earlier in seen
                ):
                    removed[-1].append(line_index)
                seen.append(tokens)
    return removed
