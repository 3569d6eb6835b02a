"""Cutting texts where a byte-level tokenizer always cuts too.

A byte-level pre-tokenizer starts a new piece at every space that is followed
by a visible character, whatever stands before it.  Texts can therefore be cut
there, each distinct segment encoded once, and the ids joined: the result is
that of encoding the whole text.  Words repeat, so most segments are found in
a cache.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

# Some libraries count U+180E as white space and others don't, so no cut is made before it.
_CUT = re.compile(" (?=[^\\s᠎])")

# Segments and words kept in a worker's cache before it starts anew, some 200 bytes each.
CACHE_SIZE = 250_000


def cut(text: str) -> list[str]:
    """The segments of ``text``; all but the first had a space in front, which is left out."""
    return _CUT.split(text)


class SegmentCache:
    """Encodings of segments, computed many at a time and kept up to a limit.

    A segment of letters and closing punctuation is two words to the tokenizer;
    they are encoded apart, as there are fewer of them than of segments.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], size: int = CACHE_SIZE):
        self._encode = encode
        self._size = size
        self._segments: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}
        self._words_before: dict[str, bytes] = {}

    def _learn(self, segments: list[str]) -> None:
        parts = []
        for s in segments:
            letters = s.rstrip(".,;:!?")
            parts.append((" " + letters, s[len(letters) :]) if letters.isalpha() else (" " + s, ""))
        if len(self._words) > self._size:
            # Words that are still in use are taken over, so only rare ones are encoded again.
            self._words, self._words_before = {}, self._words
        words, before = self._words, self._words_before
        missing = {w for pair in parts for w in pair if w not in words}
        new = list(missing - before.keys())
        words.update((w, before[w]) for w in missing if w in before)
        words.update(zip(new, self._encode(new)))
        self._segments.update((s, words[a] + words[b]) for s, (a, b) in zip(segments, parts))

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """For each text its ids as little-endian unsigned 32-bit integers."""
        if len(self._segments) > self._size:
            self._segments = {}
        pieces = [cut(t) for t in texts]
        heads = self._encode([p.pop(0) for p in pieces])
        self._learn(list(set().union(*pieces).difference(self._segments)))
        ids = self._segments.__getitem__
        return [head + b"".join(map(ids, p)) for head, p in zip(heads, pieces)]


def text_blocks(column: pa.Array, max_chars: int = 2_000_000) -> Iterator[tuple[int, list[str]]]:
    """The texts of a column, null ones as empty, in runs of about ``max_chars`` characters with their first row."""
    first, block, size = 0, [], 0
    for row, value in enumerate(column):
        text = value.as_py() or ""
        if block and size + len(text) > max_chars:
            yield first, block
            first, block, size = row, [], 0
        block.append(text)
        size += len(text)
    if block:
        yield first, block
