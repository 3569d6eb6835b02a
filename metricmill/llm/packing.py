"""Simple-8b: integers packed into 64-bit words, with numpy.

The top four bits of a word say how many values it holds and how wide each is;
the value at the lowest bits comes first.  Values of more than 60 bits take two
words, one with the high and one with the low half.  Values are packed in
blocks that start at a word of their own; with the blocks' word offsets any of
them can be decoded alone, and all words of one width are decoded at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024  # values in a block

# Selector, values in a word and bits of each.
MODES = (
    (1, 60, 1), (2, 30, 2), (3, 20, 3), (4, 15, 4), (5, 12, 5), (6, 10, 6), (7, 8, 7),
    (8, 7, 8), (9, 6, 10), (10, 5, 12), (11, 4, 15), (12, 3, 20), (13, 2, 30), (14, 1, 60),
)
HIGH, LOW = 0, 15  # selectors of the two halves of a value over 60 bits
_PAD = 60
_COUNT = np.zeros(16, np.int64)
for _s, _n, _b in MODES:
    _COUNT[_s] = _n
_COUNT[LOW] = 1


def _selectors(width: np.ndarray) -> np.ndarray:
    """For each position the selector that packs most values from there on; LOW for an escape."""
    longest = {1: width}
    for n in (2, 4, 8, 16, 32):
        before = longest[n // 2]
        longest[n] = before.copy()
        np.maximum(before[:, : -(n // 2)], before[:, n // 2 :], out=longest[n][:, : -(n // 2)])
    out = np.full((width.shape[0], width.shape[1] - _PAD), LOW, np.uint8)
    for selector, n, bits in reversed(MODES):
        half = 1 << (n.bit_length() - 1)
        spans, end = longest[half], out.shape[1]
        fits = np.maximum(spans[:, :end], spans[:, n - half : n - half + end]) <= bits
        out[fits] = selector
    return out


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words for ``values`` (unsigned), and the index of each block's first word."""
    n = len(values)
    blocks = -(-n // BLOCK)
    if not blocks:
        return np.empty(0, "<u8"), np.empty(0, np.int32)
    rows = np.zeros((blocks, BLOCK + _PAD), np.uint64)
    full = np.zeros(blocks * BLOCK, np.uint64)
    full[:n] = values
    rows[:, :BLOCK] = full.reshape(blocks, BLOCK)
    selector = _selectors(np.frexp(rows.astype(np.float64))[1].astype(np.uint8))

    # Every block walks from word to word at the same time.
    starts = np.zeros((blocks, BLOCK), bool)
    size = np.full(blocks, BLOCK)
    size[-1] = n - (blocks - 1) * BLOCK
    block, at = np.arange(blocks), np.zeros(blocks, np.int64)
    while len(block):
        starts[block, at] = True
        at = at + _COUNT[selector[block, at]]
        going = at < size[block]
        block, at = block[going], at[going]

    block, at = np.nonzero(starts)
    chosen = selector[block, at]
    words_of = 1 + (chosen == LOW)
    end = np.cumsum(words_of)
    words = np.empty(end[-1], "<u8")
    for s, count, bits in MODES:
        here = np.flatnonzero(chosen == s)
        if len(here):
            word = np.full(len(here), s << 60, np.uint64)
            for i in range(count):
                word |= rows[block[here], at[here] + i] << np.uint64(i * bits)
            words[end[here] - 1] = word
    here = np.flatnonzero(chosen == LOW)
    large = rows[block[here], at[here]]
    words[end[here] - 2] = large >> np.uint64(32)
    words[end[here] - 1] = (large & np.uint64(0xFFFFFFFF)) | np.uint64(LOW << 60)
    first = np.searchsorted(block, np.arange(blocks))
    return words, (end[first] - words_of[first]).astype(np.int32)


def unpack(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values of ``words``; ``offsets`` as ``pack`` gave them."""
    out = np.zeros(len(offsets) * BLOCK + _PAD, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(_COUNT[selector]) - _COUNT[selector]
    # Each block starts anew at a multiple of its size, whatever padding the word before it had.
    block = np.repeat(np.arange(len(offsets)), np.diff(np.append(offsets, len(words))))
    at = before - before[offsets][block] + block * BLOCK if len(words) else before
    for s, count, bits in reversed(MODES):
        here = np.flatnonzero(selector == s)
        for i in range(count if len(here) else 0):
            value = (words[here] >> np.uint64(i * bits)) & np.uint64((1 << bits) - 1)
            inside = at[here] + i < (block[here] + 1) * BLOCK
            out[at[here][inside] + i] = value[inside]
    low = np.flatnonzero(selector == LOW)
    out[at[low]] = (words[low] & np.uint64(0xFFFFFFFF)) | (words[low - 1] << np.uint64(32))
    return out[:n]
