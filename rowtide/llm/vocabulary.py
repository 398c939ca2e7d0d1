"""A byte-level BPE vocabulary, loaded from a Hugging Face ``tokenizers`` JSON file."""

import json
import os
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# The vocabulary is broadcast, so larger files are rejected. The largest public ones are about half this size.
MAX_FILE_BYTES = 64 << 20

# Byte-level vocabularies map these bytes to their Latin-1 characters, and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}

# The ByteLevel pre-tokenizer's built-in split regex, which is not stored in the tokenizer file.
_BYTE_LEVEL_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(directory, name)


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer data for encoding and decoding. Truncation, padding and post-processing settings are ignored."""

    tokens: list[str]
    merges: np.ndarray
    added: dict[str, int]
    word_end: str
    splitter: str
    decodes_bytes: bool
    is_lossless: bool

    @classmethod
    def read(cls, path: str) -> Self:
        """Load a tokenizer file on the driver, rejecting tokenizers that this encoder cannot reproduce."""
        if os.path.getsize(path) > MAX_FILE_BYTES:
            raise ValueError(f"{path} has more than {MAX_FILE_BYTES} bytes")
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if unsupported := _find_unsupported_features(config):
            raise ValueError(
                f"{path} uses {', '.join(unsupported)}, which is not supported"
            )
        model = config["model"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_to_id = model["vocab"] | added_tokens
        if sorted(token_to_id.values()) != list(range(len(token_to_id))):
            raise ValueError(f"the ids of {path} must run from 0 without gaps")
        end_of_word_suffix = model.get("end_of_word_suffix") or ""
        return cls(
            tokens=sorted(token_to_id, key=token_to_id.get),
            merges=_parse_ranked_merges(model),
            added=added_tokens,
            word_end=end_of_word_suffix,
            splitter=_build_pre_tokenizer_config(config),
            decodes_bytes=config["decoder"] is not None,
            is_lossless=not (config["normalizer"] or end_of_word_suffix)
            and config["pre_tokenizer"]["type"] == "ByteLevel",
        )

    def token_bytes(self) -> list[bytes]:
        """Return the raw bytes of each token, indexed by token ID."""
        return [
            (
                token.encode()
                if token in self.added
                else bytes(map(CHAR_TO_BYTE.__getitem__, token))
            )
            for token in self.tokens
        ]


def _find_unsupported_features(config: dict) -> list[str]:
    model = config["model"]
    last_step = _get_pre_tokenizers(config)[-1]
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    features = {
        "a model other than BPE": model["type"] != "BPE",
        "an alphabet other than bytes": last_step.get("type") != "ByteLevel",
        "add_prefix_space": last_step.get("add_prefix_space"),
        "a decoder other than ByteLevel": config["decoder"]
        and config["decoder"]["type"] != "ByteLevel",
        "added tokens with spaces or matching options": any(
            " " in token["content"] or any(token[flag] for flag in flags)
            for token in config["added_tokens"]
        ),
    } | {
        option: model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    }
    return [feature for feature, is_used in features.items() if is_used]


def _get_pre_tokenizers(config: dict) -> list[dict]:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return pre_tokenizer.get("pretokenizers") or [pre_tokenizer]


def _build_pre_tokenizer_config(config: dict) -> str:
    """Build tokenizer JSON with an empty vocabulary that splits words without mapping them to the byte alphabet."""
    *steps, byte_level = _get_pre_tokenizers(config)
    if byte_level.get("use_regex", True):
        steps.append(
            {
                "type": "Split",
                "pattern": {"Regex": _BYTE_LEVEL_WORD_PATTERN},
                "behavior": "Isolated",
                "invert": False,
            }
        )
    empty_vocabulary = {
        "added_tokens": [],
        "model": {"type": "BPE", "vocab": {}, "merges": []},
    }
    return json.dumps(
        config
        | empty_vocabulary
        | {"pre_tokenizer": {"type": "Sequence", "pretokenizers": steps}}
    )


def _parse_ranked_merges(model: dict) -> np.ndarray:
    """Return (left, right, merged) ID rows in rank order. Each merge must create a new token from existing ones."""
    token_to_id = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = np.array(
        [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ],
        np.int32,
    ).reshape(-1, 3)
    ranks = np.arange(len(merges))
    rank_by_id = np.full(max(token_to_id.values()) + 1, -1)
    rank_by_id[merges[:, 2]] = ranks
    if (rank_by_id[merges[:, 2]] != ranks).any() or (
        rank_by_id[merges[:, :2]] >= ranks[:, None]
    ).any():
        raise ValueError(
            "every merge must make a new token from tokens that earlier merges have made"
        )
    return merges
