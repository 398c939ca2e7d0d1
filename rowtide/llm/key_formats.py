"""Detect private keys and signed tokens by validating their structure.

Each check validates an encoding's nested length fields through to the last byte, which rejects random
data. Public keys and certificates are also well-formed, but are not secrets and are not reported.
"""

import base64
import json
import re
from collections.abc import Iterator

# DER tags (ITU-T X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_DER_DEPTH = 12

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# OpenPGP secret key packet tag, packet versions and public-key algorithm ids (RFC 9580).
_OPENPGP_SECRET_KEY = 5
_OPENPGP_VERSIONS = (4, 5, 6)
_OPENPGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)

# Signature sizes in bytes by algorithm (RFC 7518 and 8037). An RSA signature is as long as the key.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
} | {
    f"{family}{bits}": range(128, 1025, 64)
    for family in ("RS", "PS")
    for bits in (256, 384, 512)
}

# ASCII armour lines may be indented, and their newlines are backslash-escaped in JSON or source code.
_ARMOUR_PATTERN = re.compile(
    r"-----BEGIN (?P<label>[A-Z0-9 ]+)-----"
    r"(?P<headers>(?:(?:\s|\\++[nr])++[A-Za-z][A-Za-z-]*+: (?:(?!-----)[^\r\n\\]|\\++/)*+)*+)"
    r"(?P<body>[A-Za-z0-9+/=\s\\]++)"
    r"-----END (?P=label)-----"
)
_ARMOUR_WHITESPACE_PATTERN = re.compile(r"\\++[nr]?|\s")
_ARMOUR_CHECKSUM_PATTERN = re.compile(r"=[A-Za-z0-9+/]{4}\Z")
_CIPHER_HEADER_PATTERN = re.compile(
    r"DEK-Info: [A-Z0-9-]+-CBC,(?P<vector>(?:[0-9A-Fa-f]{16}){1,2})"
)
_URL_SAFE_TO_STANDARD = str.maketrans("-_", "+/")


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=").translate(_URL_SAFE_TO_STANDARD)
    try:
        return base64.b64decode(unpadded + "=" * (-len(unpadded) % 4), validate=True)
    except ValueError:
        return b""


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the kind of private key in binary or ASCII-armoured data, or None if there is no key."""
    return _detect_binary_kind(data) or next(
        (kind for kind, _, _ in find_armoured_keys(data.decode("latin-1"))), None
    )


def find_armoured_keys(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each ASCII-armoured block that contains a private key."""
    for block in _ARMOUR_PATTERN.finditer(text):
        data = decode_base64(
            _ARMOUR_CHECKSUM_PATTERN.sub(
                "", _ARMOUR_WHITESPACE_PATTERN.sub("", block["body"])
            )
        )
        if kind := _detect_binary_kind(data) or _detect_encrypted_kind(
            block["label"], block["headers"], data
        ):
            yield kind, *block.span()


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Check that base64 JWT segments hold a JSON header, a payload and a signature of the right size for ``alg``."""
    try:
        header_fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = header_fields.get("alg") if isinstance(header_fields, dict) else None
    valid_sizes = (
        _SIGNATURE_BYTES.get(algorithm, ()) if isinstance(algorithm, str) else ()
    )
    return bool(decode_base64(payload)) and len(decode_base64(signature)) in valid_sizes


def _detect_binary_kind(data: bytes) -> str | None:
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _detect_openssh_kind(data)
        return (
            _detect_der_kind(data)
            if data.startswith(bytes([_SEQUENCE]))
            else _detect_openpgp_kind(data)
        )
    except ValueError:
        return None


def _detect_encrypted_kind(label: str, headers: str, data: bytes) -> str | None:
    """Detect a fully encrypted PEM key (RFC 1421).

    The body is opaque, so the only check on it is that its length is a multiple of the IV (block) size.
    """
    cipher_match = _CIPHER_HEADER_PATTERN.search(headers)
    is_block_aligned = (
        cipher_match
        and data
        and len(data) % len(bytes.fromhex(cipher_match["vector"])) == 0
    )
    return (
        "encrypted_key" if is_block_aligned and label.endswith("PRIVATE KEY") else None
    )


def _detect_der_kind(data: bytes) -> str | None:
    elements = _parse_der_elements(data)
    if [tag for tag, _ in elements] != [_SEQUENCE]:
        return None
    tags = [tag for tag, _ in elements[0][1]]
    values = [value for _, value in elements[0][1]]
    has_version = tags[:1] == [_INTEGER] and values[0] in (b"\0", b"\1")
    if has_version and tags[:9] == [_INTEGER] * 9:
        return "rsa_key"
    if has_version and tags == [_INTEGER] * 6:
        return "dsa_key"
    if has_version and tags[1:2] == [_OCTETS] and 20 <= len(values[1]) <= 72:
        return "ec_key"
    if (
        has_version
        and tags[1:3] == [_SEQUENCE, _OCTETS]
        and _is_algorithm_identifier(values[1])
    ):
        return "pkcs8_key"
    if tags == [_SEQUENCE, _OCTETS] and [tag for tag, _ in values[0]] == [
        _OBJECT_ID,
        _SEQUENCE,
    ]:
        return "encrypted_key"
    return None


def _is_algorithm_identifier(elements: list) -> bool:
    return bool(elements) and elements[0][0] == _OBJECT_ID


def _parse_der_elements(data: bytes, depth: int = 0) -> list[tuple[int, bytes | list]]:
    """Parse the entire input into DER (tag, content) elements, recursing into constructed ones."""
    elements, offset = [], 0
    while offset < len(data):
        if depth > _MAX_DER_DEPTH or offset + 2 > len(data) or data[offset + 1] == 0x80:
            raise ValueError("not a DER element")
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length > 0x80:
            length, offset = (
                int.from_bytes(data[offset : offset + length - 0x80]),
                offset + length - 0x80,
            )
        if offset + length > len(data):
            raise ValueError("an element runs past its parent")
        content = data[offset : offset + length]
        offset = offset + length
        elements.append(
            (
                tag,
                (
                    _parse_der_elements(content, depth + 1)
                    if tag & _CONSTRUCTED
                    else content
                ),
            )
        )
    return elements


def _detect_openpgp_kind(data: bytes) -> str | None:
    """Detect an OpenPGP secret key.

    The entire input must parse as packets. The first is the key, which starts with a version, timestamp and algorithm.
    """
    packets = list(_parse_openpgp_packets(data))
    if (
        not packets
        or packets[0][0] != _OPENPGP_SECRET_KEY
        or len(key := packets[0][1]) <= 6
    ):
        return None
    return (
        "openpgp_key"
        if key[0] in _OPENPGP_VERSIONS and key[5] in _OPENPGP_ALGORITHMS
        else None
    )


def _parse_openpgp_packets(data: bytes) -> Iterator[tuple[int, bytes]]:
    offset = 0
    while offset < len(data):
        tag, header_size, length = _parse_openpgp_header(
            data[offset : offset + 6].ljust(6, b"\0")
        )
        start = offset + header_size
        offset = offset + header_size + length
        if offset > len(data):
            raise ValueError("a packet runs past the key")
        yield tag, data[start:offset]


def _parse_openpgp_header(header: bytes) -> tuple[int, int, int]:
    """Return a packet's (tag, header size, body size). Keys may not use partial or indeterminate lengths."""
    first, second, third = header[:3]
    if first >> 6 == 0b10 and first & 3 != 3:
        header_size = 1 + (1 << (first & 3))
        return first >> 2 & 0x0F, header_size, int.from_bytes(header[1:header_size])
    if first >> 6 != 0b11 or 224 <= second < 255:
        raise ValueError("not an OpenPGP packet of known size")
    if second < 192:
        return first & 0x3F, 2, second
    if second < 224:
        return first & 0x3F, 3, (second - 192) * 256 + third + 192
    return first & 0x3F, 6, int.from_bytes(header[2:])


def _detect_openssh_kind(data: bytes) -> str | None:
    """Detect an OpenSSH key by its layout: magic, cipher, KDF, KDF options, key count, public keys, private keys."""
    offset = len(_OPENSSH_MAGIC)
    for _ in range(3):
        offset = _skip_field(data, offset)
    n_keys = int.from_bytes(data[offset : offset + 4])
    offset = offset + 4
    for _ in range(n_keys + 1):
        offset = _skip_field(data, offset)
    return "openssh_key" if n_keys and len(data) - offset in (0, 16) else None


def _skip_field(data: bytes, offset: int) -> int:
    end = offset + 4 + int.from_bytes(data[offset : offset + 4])
    if end > len(data):
        raise ValueError("a field runs past the key")
    return end
