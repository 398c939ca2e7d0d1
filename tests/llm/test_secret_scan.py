"""All keys, tokens and passwords in these tests are fake, generated from random bytes."""

import base64
import json
import random
import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm.key_formats import detect_private_key_kind
from rowtide.llm.secret_scan import (
    CONFIRMED_KINDS,
    PATTERN_KINDS,
    find_secrets,
    scan_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, make_documents_df

random_bytes = random.Random(0).randbytes


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def encode_ssh_fields(*fields: bytes) -> bytes:
    return b"".join(len(field).to_bytes(4) + field for field in fields)


def armoured(
    data: bytes, label: str = "PRIVATE KEY", headers: str = "", checksum: str = ""
) -> str:
    body = textwrap.fill(base64.b64encode(data).decode(), 64)
    return f"-----BEGIN {label}-----\n{headers}{body}\n{checksum}-----END {label}-----"


def make_jwt(header: object, signature_bytes: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_bytes),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def find_confirmed_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in find_secrets(text)
        if kind in CONFIRMED_KINDS
    ]


VERSION = encode_der(2, b"\0")
ALGORITHM = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
SSH_HEADER = (
    b"openssh-key-v1\0" + encode_ssh_fields(b"none", b"none", b"") + (1).to_bytes(4)
)
OPENPGP_BODY = b"\4" + random_bytes(4) + b"\x1b" + random_bytes(65)
# One user ID packet and two signature packets, with one-, two- and five-byte length fields.
OPENPGP_TRAILING_PACKETS = (
    b"\xcd\6nobody"
    + b"\xc2\xc0\x08"
    + random_bytes(200)
    + b"\xc2\xff"
    + (70).to_bytes(4)
    + random_bytes(70)
)
PRIVATE_KEYS = {
    "rsa_key": encode_der(
        0x30, VERSION, *(encode_der(2, random_bytes(129)) for _ in range(8))
    ),
    "dsa_key": encode_der(
        0x30, VERSION, *(encode_der(2, random_bytes(65)) for _ in range(5))
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "pkcs8_key": encode_der(
        0x30, VERSION, ALGORITHM, encode_der(4, encode_der(4, random_bytes(32)))
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(
            0x30,
            encode_der(6, random_bytes(9)),
            encode_der(0x30, encode_der(4, random_bytes(8))),
        ),
        encode_der(4, random_bytes(64)),
    ),
    "openssh_key": SSH_HEADER + encode_ssh_fields(random_bytes(51), random_bytes(96)),
    "openpgp_key": b"\x95"
    + len(OPENPGP_BODY).to_bytes(2)
    + OPENPGP_BODY
    + OPENPGP_TRAILING_PACKETS,
}
PUBLIC_KEY = encode_der(0x30, ALGORITHM, encode_der(3, random_bytes(65)))
ARMOR_HEADERS = "Version: 2\nComment: see https://example.com/a-b\n\n"
KEY_ENCODERS = {
    "base64": lambda key: base64.b64encode(key).decode(),
    "url-safe": lambda key: base64.urlsafe_b64encode(key).decode().rstrip("="),
    "hex": lambda key: key.hex().upper(),
    "armoured": armoured,
    "indented": lambda key: armoured(key).replace("\n", "\r\n    "),
    "in JSON": lambda key: armoured(key).replace("\n", "\\n").replace("/", "\\/"),
    "encoded file": lambda key: base64.b64encode(armoured(key).encode()).decode(),
    "encoded bundle": lambda key: base64.b64encode(
        f"{armoured(PUBLIC_KEY)}\n{armoured(key)}".encode()
    ).decode(),
    "encoded JSON": lambda key: base64.b64encode(
        json.dumps({"key": armoured(key)}).encode()
    ).decode(),
    "with headers": lambda key: armoured(
        key, "PGP PRIVATE KEY BLOCK", ARMOR_HEADERS, "=Ab+9\n"
    ),
    "with headers in JSON": lambda key: armoured(key, headers=ARMOR_HEADERS)
    .replace("\n", "\\n")
    .replace("/", "\\/"),
}


@pytest.mark.parametrize("spelling", KEY_ENCODERS)
@pytest.mark.parametrize("kind", PRIVATE_KEYS)
def test_key_is_reported_once_and_only_with_valid_length_fields(kind, spelling):
    encode = KEY_ENCODERS[spelling]
    key = PRIVATE_KEYS[kind]
    assert find_confirmed_secrets(f"é🙂 data={encode(key)}, then") == [
        (kind, encode(key))
    ]
    assert (
        find_confirmed_secrets(encode(key[:-1]))
        == find_confirmed_secrets(encode(b"\0" + key))
        == find_confirmed_secrets(encode(random_bytes(len(key))))
        == []
    )
    assert detect_private_key_kind(key + b"\0") is None


def test_ignores_public_keys_and_keys_with_invalid_nested_lengths():
    assert find_confirmed_secrets(armoured(PUBLIC_KEY, "PUBLIC KEY")) == []
    assert (
        find_confirmed_secrets(
            armoured(b"\x99" + PRIVATE_KEYS["openpgp_key"][1:], "PGP PUBLIC KEY BLOCK")
        )
        == []
    )
    assert (
        find_confirmed_secrets(
            armoured(
                encode_der(
                    0x30,
                    VERSION,
                    encode_der(0x30, b"\x06\x09abc"),
                    encode_der(4, random_bytes(40)),
                )
            )
        )
        == []
    )


def test_encrypted_pem_key_must_align_to_cipher_block_size():
    headers = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{random_bytes(16).hex().upper()}\n\n"
    aligned_key = armoured(random_bytes(160), "RSA PRIVATE KEY", headers)
    assert find_confirmed_secrets(aligned_key) == [("encrypted_key", aligned_key)]
    assert (
        find_confirmed_secrets(armoured(random_bytes(152), "RSA PRIVATE KEY", headers))
        == []
    )
    assert find_confirmed_secrets(armoured(random_bytes(160), "MESSAGE", headers)) == []


@pytest.mark.parametrize("piece", ["\\", "\nA: b", "-----BEGIN A----- B: ", " "])
def test_detects_key_after_long_malformed_pem_block(piece):
    key = armoured(PRIVATE_KEYS["ec_key"])
    assert find_confirmed_secrets(
        f"-----BEGIN A-----{piece * 300_000}-----END A----- {key}"
    ) == [("ec_key", key)]


def test_jwt_signature_length_must_match_header_algorithm():
    for valid_jwt in make_jwt({"alg": "HS256", "typ": "JWT"}, 32), make_jwt(
        {"kid": "k", "alg": "RS256"}, 256
    ):
        assert find_confirmed_secrets(f"see.also.{valid_jwt}.") == [
            ("signed_token", valid_jwt)
        ]
    for header, size in (
        ({"alg": "HS256"}, 33),
        ({"alg": "none"}, 32),
        ({"alg": []}, 32),
        (["HS256", "alg"], 32),
    ):
        assert find_confirmed_secrets(make_jwt(header, size)) == []


@settings(max_examples=300, deadline=None)
@given(
    st.sampled_from(list(PRIVATE_KEYS.values())),
    st.integers(0, 60),
    st.binary(max_size=4),
)
def test_corrupted_keys_never_raise(key, offset, replacement):
    assert detect_private_key_kind(key[:offset] + replacement + key[offset + 1 :]) in (
        None,
        *PRIVATE_KEYS,
    )


TEXT_FRAGMENTS = [
    "token",
    "API_KEY",
    "paſſword",
    "api\u212aey",
    "abc",
    "AKIA",
    "0123456789",
    "F" * 8,
    *' =:"é.',
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_regex_patterns_match_leftmost_and_drop_short_matches(text):
    assignment = r"""(?ai:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    expected = [
        ("assign", *match.span())
        for match in re.finditer(assignment, text)
        if len(match[2]) >= 6
    ]
    expected += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    expected += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    assert [s for s in find_secrets(text) if s.kind in PATTERN_KINDS] == sorted(
        expected, key=lambda span: span[1]
    )


def test_long_documents_are_scanned_without_truncation(spark):
    long_text = "🙂 " * 200_000 + "x" * 100_000 + " passwd: hunter22"
    *edge_case_rows, long_row = collect_sorted(
        scan_secrets(make_documents_df(spark, [*EDGE_CASE_TEXTS, long_text]))
    )
    assert all(row.secrets == [] for row in edge_case_rows)
    assert [(kind, long_text[start:end]) for kind, start, end in long_row.secrets] == [
        ("assign", "passwd: hunter22")
    ]
