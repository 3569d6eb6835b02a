"""Words and phrases of many texts as 64-bit hashes, and counts of them in packed arrays.

Texts are read as bytes, whole columns at a time.  A word's hash adds up its
bytes' random values, each times a weight of its place in the word, so that
equal words get equal hashes in every task.  ``A`` to ``Z`` count as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD, SPACE, BREAK = 0, 1, 2
CHUNK_BYTES = 1 << 20  # text hashed at once; a longer text goes alone

_BYTE_VALUES = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit keys over all bits, one to one."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def byte_kinds(spaces: bytes, breaks: bytes = b"") -> np.ndarray:
    """What each byte value is: part of a word, white space, or a break that phrases don't cross."""
    kinds = np.full(256, WORD, np.uint8)
    kinds[list(spaces)] = SPACE
    kinds[list(breaks)] = BREAK
    return kinds


class Words(NamedTuple):
    """The words of some texts in order: hash, text and piece that holds each, and its bytes' place in ``data``."""

    hashes: np.ndarray
    text: np.ndarray
    piece: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def split_words(texts: pa.Array, kinds: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """Hash the words of a string or binary column; null counts as empty.

    Yields (first row, number of rows, words) for a chunk of rows at a time.
    Text and piece numbers start from 0 in each chunk.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield row, stop - row, _hash_words(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row], kinds)
        row = stop


def _hash_words(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> Words:
    kind = kinds[data]
    first = np.zeros(len(data) + 1, bool)  # a text starts here
    first[offsets] = True
    in_word = np.append(kind == WORD, False)
    after = np.roll(in_word, 1)
    start = np.flatnonzero(in_word & (first | ~after))
    end = np.flatnonzero(after & (first | ~in_word))
    length = end - start
    at = np.flatnonzero(in_word)
    place = np.arange(len(at)) - np.repeat(np.cumsum(length) - length, length)
    weights = mix(np.arange(1, int(length.max(initial=0)) + 1, dtype=np.uint64)) | np.uint64(1)
    values = _BYTE_VALUES[data[at]] * weights[place]
    hashes = mix(np.add.reduceat(values, np.cumsum(length) - length)) if len(start) else np.zeros(0, np.uint64)
    text = np.searchsorted(offsets, start, "right") - 1
    piece = np.cumsum(first[:-1] | (kind == BREAK))[start] if len(start) else start
    return Words(hashes, text, piece, start, end, data)


def join_keys(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The key of a phrase from the key of all but its last word and the last word's hash."""
    return mix(prefix * np.uint64(0x9E3779B97F4A7C15) + word)


def in_buckets(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Cut sorted keys into ranges, ``buckets`` (a power of two) over all possible keys; empty ones are left out."""
    bits = buckets.bit_length() - 1
    if not bits:
        yield from [(0, slice(0, len(keys)))] if len(keys) else []
        return
    of = (keys >> np.uint64(64 - bits)).astype(np.int64)
    starts = np.flatnonzero(np.diff(of, prepend=-1))
    for a, b in zip(starts, np.append(starts[1:], len(keys))):
        yield int(of[a]), slice(int(a), int(b))


def power_of_two(n: float) -> int:
    """The smallest power of two that is at least ``n``."""
    return 1 << max(0, int(np.ceil(n)) - 1).bit_length()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys with their first bytes together, then their second ones and so on, which compresses well."""
    return keys.byteswap().view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_keys(packed: bytes) -> np.ndarray:
    """The keys that :func:`pack_keys` packed."""
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel().byteswap()


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs, after one byte that says how many."""
    narrow = counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
    return bytes([narrow.itemsize]) + narrow.tobytes()


def unpack_counts(packed: bytes) -> np.ndarray:
    """The counts that :func:`pack_counts` packed."""
    return np.frombuffer(packed, f"u{packed[0]}", offset=1).astype(np.int64)
