"""Detect credentials in text.

Three regexes match credential assignments, access key ids and long hexadecimal strings. Any other
encoded string is only a candidate: it is decoded and parsed, and reported only if it is a private key
or a signed token. This avoids false positives on images, checksums and public certificates.
"""

import re
from bisect import bisect
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from rowtide.llm.columns import make_text_udf
from rowtide.llm.key_formats import (
    find_armoured_keys,
    decode_base64,
    is_signed_token,
    detect_private_key_kind,
)

PATTERN_KINDS = ("assign", "access", "hex")
_KEY_KINDS = (
    "rsa_key",
    "dsa_key",
    "ec_key",
    "pkcs8_key",
    "encrypted_key",
    "openssh_key",
    "openpgp_key",
)
CONFIRMED_KINDS = (*_KEY_KINDS, "signed_token")
_KIND_ORDER = {
    kind: index for index, kind in enumerate(PATTERN_KINDS + CONFIRMED_KINDS)
}

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY_ID_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_LONG_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")

# Every hexadecimal string, single-line key and signed token is contained in a match of this pattern.
_ENCODED_RUN_PATTERN = re.compile(r"[A-Za-z0-9+/_.=-]{24,}")

# The smallest key, Ed25519 in PKCS #8, is 48 bytes long.
_HEX_CANDIDATE_PATTERN = re.compile(r"[0-9A-Fa-f]{96,}")
_BASE64_CANDIDATE_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{64,}={0,2}")
_TOKEN_CANDIDATE_PATTERN = re.compile(
    r"(?<![\w-])(?=([\w-]{16,}+)\.([\w-]++)\.([\w-]{43,}))", re.ASCII
)


class Secret(NamedTuple):
    kind: str
    start: int
    end: int


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``secrets`` column with the (kind, start, end) of each match.

    Offsets are in code points, and ``end`` is exclusive. Matches are sorted by start, then by kind in the
    order of ``PATTERN_KINDS`` and ``CONFIRMED_KINDS``. Matches of different kinds may overlap. Null or
    empty text has no matches, and long text is scanned without truncation.
    """
    scan_udf = make_text_udf(
        lambda: find_secrets, "array<struct<kind: string, start: long, end: long>>"
    )
    return docs.withColumn("secrets", scan_udf(text))


def find_secrets(text: str) -> list[Secret]:
    armoured_keys = [Secret(*key) for key in find_armoured_keys(text)]
    armour_bounds = [bound for key in armoured_keys for bound in (key.start, key.end)]
    secrets = {*_find_assignments(text), *armoured_keys}
    secrets.update(
        Secret("access", *match.span())
        for match in _ACCESS_KEY_ID_PATTERN.finditer(text)
    )
    for run in _ENCODED_RUN_PATTERN.finditer(text):
        secrets.update(
            Secret("hex", *match.span())
            for match in _LONG_HEX_PATTERN.finditer(text, *run.span())
        )
        # Skip matches inside armoured blocks: a short key fits on one line and would be reported twice.
        secrets.update(
            key
            for key in _find_confirmed_secrets(text, *run.span())
            if bisect(armour_bounds, key.start) % 2 == 0
        )
    return sorted(
        secrets, key=lambda secret: (secret.start, _KIND_ORDER[secret.kind], secret.end)
    )


def _find_assignments(text: str) -> Iterator[Secret]:
    if "=" in text or ":" in text:
        for match in _ASSIGNMENT_PATTERN.finditer(text):
            if len(match[1]) >= _MIN_ASSIGNED_CHARS:
                yield Secret("assign", *match.span())


def _find_confirmed_secrets(text: str, start: int, end: int) -> Iterator[Secret]:
    for match in _HEX_CANDIDATE_PATTERN.finditer(text, start, end):
        if len(match[0]) % 2 == 0 and (
            kind := detect_private_key_kind(bytes.fromhex(match[0]))
        ):
            yield Secret(kind, *match.span())
    for match in _BASE64_CANDIDATE_PATTERN.finditer(text, start, end):
        if kind := detect_private_key_kind(decode_base64(match[0])):
            yield Secret(kind, *match.span())
    for match in _TOKEN_CANDIDATE_PATTERN.finditer(text, start, end):
        if is_signed_token(*match.groups()):
            yield Secret("signed_token", match.start(), match.end(3))
