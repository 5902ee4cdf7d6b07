"""Encode text as token IDs using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Regex used by the byte-level pre-tokenizer to split text before BPE merges.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken takes quadratic time or overflows its stack on long unbroken runs. This only matters for long texts.
LONG_TEXT_CHARS = 30_000
LONG_RUN_PATTERN = re.compile(r"(?<!\S)\S{5000}|(?<!\s)\s{5000}")


class Encoder:
    """Encode text to the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Plain byte-level BPE vocabularies use tiktoken, which produces identical IDs about seven times as fast.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._json = tokenizer_json
        self._fast = _build_byte_level_encoder(json.loads(tokenizer_json))

    def __call__(self, text: str) -> np.ndarray:
        if self._fast and not (
            len(text) > LONG_TEXT_CHARS and LONG_RUN_PATTERN.search(text)
        ):
            return self._fast(text)
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _build_byte_level_encoder(config: dict) -> Callable[[str], np.ndarray] | None:
    if not _is_plain_byte_level(config):
        return None
    # The vocabulary maps visible bytes to their Latin-1 characters and the rest to consecutive code points from 256.
    escaped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(escaped_bytes, 256))
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    vocab = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token not in added_tokens
    }
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocab.items()
    }
    encoding = tiktoken.Encoding(
        "corpus",
        pat_str=BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the config is standard byte-level BPE with no extra options and merges in token ID order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
    ) != ("BPE", "ByteLevel", True):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return not any(unsupported_options) and merged_ids == sorted(set(merged_ids))
