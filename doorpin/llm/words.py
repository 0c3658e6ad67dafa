"""Vectorized word splitting and hashing for Arrow strings, without converting them to Python objects."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from doorpin.llm.arrays import counts_to_offsets, combine, explode_indices, mix64

WHITE_SPACE = " \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The flattened words of a batch of texts. Text ``i`` spans the word indices ``bounds[i]:bounds[i + 1]``."""

    strings: pa.LargeStringArray
    bounds: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray, lengths: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from concatenated UTF-8 ``data`` and the byte length of each string."""
    return pa.LargeStringArray.from_buffers(
        len(lengths), pa.py_buffer(counts_to_offsets(lengths)), pa.py_buffer(data)
    )


def is_one_of(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a mask of the bytes that are among the given ASCII characters."""
    return np.frombuffer(
        data.tobytes().translate(bytes(chr(byte) in characters for byte in range(256))),
        bool,
    )


def split_words(texts: pa.Array, separators: str = WHITE_SPACE) -> Words:
    """Split texts into non-empty words on the ASCII ``separators``."""
    data, text_offsets = utf8_bytes(texts)
    is_separator = is_one_of(data, separators)
    in_word = ~is_separator
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_separator[1:] | is_separator[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    return Words(
        from_utf8_bytes(data[in_word], ends - starts),
        np.searchsorted(starts, text_offsets),
        starts,
        ends,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string: the sum over its 8-byte blocks, each hashed with its position."""
    data, offsets = utf8_bytes(strings)
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    block_counts = np.maximum((np.diff(offsets) + 7) >> 3, 1)
    string_indices, positions = explode_indices(block_counts)
    starts = offsets[string_indices] + 8 * positions
    remaining = offsets[string_indices + 1] - starts
    hashes = combine(
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]),
        remaining,
    )
    return np.add.reduceat(hashes, counts_to_offsets(block_counts)[:-1])
