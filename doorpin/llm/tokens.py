"""Encode texts as token ids using a ``tokenizers`` JSON file.

Plain byte-level BPE vocabularies run on ``tiktoken``, which gives the same ids about six times as fast. Any other
tokenizer, and any chunk of text on which the two libraries could differ, falls back to ``tokenizers``. That needs
nearly 200 bytes per character, so long texts are first split at boundaries that no token can cross.
"""

import json
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers

# The pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Control and unassigned characters, which regex engines classify differently, and very long runs.
_UNUSUAL_TEXT_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cf}\s]|\S{200}|[\s\pZ]{200}"

# Where ``_PRETOKENIZE_PATTERN`` always splits: whitespace after a word, and a digit, comma or period after a letter.
_SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S)[ \n]|(?<=[A-Za-z一-龥])[0-9,.，。]")
_PART_CHARS = 1 << 14


class TokenizerFile(NamedTuple):
    """A serializable tokenizer definition to send to tasks. ``ranks`` is empty if ``tiktoken`` cannot run it."""

    definition: str
    ranks: dict[bytes, int]
    added_tokens: list[str]


def load_tokenizer(path: str | Path) -> TokenizerFile:
    """Read a tokenizer's JSON file, which only needs to exist on the driver."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return TokenizerFile(
        definition,
        _byte_ranks(config, added_tokens) if _is_plain_byte_bpe(config) else {},
        added_tokens,
    )


def build_encoder(tokenizer: TokenizerFile) -> Callable[[pa.Array], list[np.ndarray]]:
    """Return a function that encodes texts as ids, without truncation or adding special tokens. Call once per task."""
    fast_encoder = tokenizer.ranks and tiktoken.Encoding(
        "",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    fallback_pattern = "|".join(
        [_UNUSUAL_TEXT_PATTERN, *map(re.escape, tokenizer.added_tokens)]
    )

    @cache
    def get_fallback_tokenizer() -> tokenizers.Tokenizer:
        fallback = tokenizers.Tokenizer.from_str(tokenizer.definition)
        fallback.no_truncation()
        fallback.no_padding()
        return fallback

    def encode_text(text: str, use_fallback: bool = True) -> np.ndarray:
        if use_fallback:
            return np.array(
                get_fallback_tokenizer().encode(text, add_special_tokens=False).ids,
                np.uint32,
            )
        return fast_encoder.encode_to_numpy(text, disallowed_special=())

    def encode_in_chunks(texts: pa.Array) -> list[np.ndarray]:
        chunks_by_text = [list(_split_text(text)) for text in texts.to_pylist()]
        chunks = list(chain.from_iterable(chunks_by_text))
        ids = map(
            encode_text,
            chunks,
            pc.match_substring_regex(
                pa.array(chunks, texts.type), fallback_pattern
            ).to_pylist(),
        )
        return [
            np.concatenate(list(islice(ids, len(text_chunks))))
            for text_chunks in chunks_by_text
        ]

    return (
        encode_in_chunks
        if fast_encoder
        else lambda texts: list(map(encode_text, texts.to_pylist()))
    )


def _split_text(text: str) -> Iterator[str]:
    """Split a text into chunks of about ``_PART_CHARS`` characters without changing how it is tokenized."""
    start = 0
    while boundary := _SAFE_SPLIT_PATTERN.search(text, start + _PART_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the tokenizer splits only by ``_PRETOKENIZE_PATTERN`` and applies merges in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    unsupported += (
        token["rstrip"] or _SAFE_SPLIT_PATTERN.search(token["content"])
        for token in config["added_tokens"]
    )
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return (
        merge_ids == sorted(set(merge_ids))
        and _build_char_to_byte_map().keys() <= model["vocab"].keys()
    )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 maps to itself; other bytes are encoded from U+0100 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = sorted(set(range(256)).difference(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


def _byte_ranks(config: dict, added_tokens: list[str]) -> dict[bytes, int]:
    char_to_byte = _build_char_to_byte_map()
    vocabulary = config["model"]["vocab"]
    return {
        bytes(map(char_to_byte.__getitem__, token)): vocabulary[token]
        for token in vocabulary.keys() - set(added_tokens)
    }
