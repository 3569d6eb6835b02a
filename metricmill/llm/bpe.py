"""Byte-pair encoding in linear time, and decoding by an offset table.

The merge rules of a byte-level tokenizer fix one valid split of every word.
Instead of replaying merges, the encoder walks along the word and takes the
longest token that fits (found for all positions in one Aho-Corasick pass).  A
token may follow another only if the merge rules keep the two apart; a table
of merged pairs decides that.  Where none fits, the encoder takes back the last
token and tries a shorter one.  The split it ends with is the one that the
merges give.

Only the tokenizer file is read; its rules are never trained or changed.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from metricmill.llm.segments import SegmentCache, text_blocks

# How byte-level tokenizers cut a text into words before any merge.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


PAIRS_HELD = 500_000  # tested pairs of tokens kept in a worker


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_of_char() -> dict[str, int]:
    """Tokenizer files write each byte as a printable character; unprintable ones start at U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(b): b for b in printable}
    rest = [b for b in range(256) if b not in set(printable)]
    return table | {chr(256 + i): b for i, b in enumerate(rest)}


def check_byte_level(spec: dict) -> None:
    """Raise ValueError unless a tokenizer cuts and spells texts as this module does."""
    before = spec["pre_tokenizer"] or {}
    plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
    if not plain or spec["normalizer"]:
        raise ValueError("a byte-level tokenizer is needed, without a normalizer or a space put first")


class _PairTable(dict):
    """Whether two tokens can stand next to each other, worked out when first asked for; the left one is the upper half of a key."""

    def __init__(self, stay_apart: Callable[[int, int], bool]):
        self._stay_apart = stay_apart

    def __missing__(self, pair: int) -> bool:
        if len(self) > PAIRS_HELD:
            self.clear()
        self[pair] = found = self._stay_apart(pair >> 32, pair & 0xFFFFFFFF)
        return found


class BytePairCodec:
    """Encoder and decoder for one byte-level tokenizer file, given as its JSON text."""

    def __init__(self, spec: str):
        spec_json = json.loads(spec)
        check_byte_level(spec_json)
        model = spec_json["model"]
        byte = byte_of_char()
        raw = lambda token: bytes(byte[c] for c in token)
        added = {t["content"]: t["id"] for t in spec_json["added_tokens"]}
        vocab = {raw(t): i for t, i in model["vocab"].items() if t not in added}

        # Tokens get ranks: single bytes first, then merged ones in the order of their merges.
        self._bytes = [bytes([b]) for b in range(256)]
        rank = {t: r for r, t in enumerate(self._bytes)}
        self._halves = [(r, r) for r in range(256)]
        self._merged: dict[tuple[int, int], int] = {}
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            left, right = raw(left), raw(right)
            if left + right in rank:
                raise ValueError(f"two merges make the token {left + right!r}")
            pair = rank[left], rank[right]
            self._merged[pair] = rank[left + right] = len(self._bytes)
            self._halves.append(pair)
            self._bytes.append(left + right)
        self._id = [vocab[t] for t in self._bytes]

        self._tokens = ahocorasick.Automaton()
        for token, r in rank.items():
            self._tokens.add_word(token.decode("latin-1"), r)
        self._tokens.make_automaton()
        self._apart = _PairTable(self._stay_apart)
        self._length = [len(t) for t in self._bytes]
        self._shorter = [self._longest_prefix(t, rank) for t in self._bytes]

        self._words = regex.compile(WORD_PATTERN)
        self._added = added
        self._added_cut = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self._cache = SegmentCache(lambda texts: [self._encode_plain(t) for t in texts])

        by_id = {i: t for t, i in vocab.items()} | {i: t.encode() for t, i in added.items()}
        parts = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self._offsets = np.cumsum([0, *map(len, parts)])
        self._spelling = np.frombuffer(b"".join(parts), np.uint8)

    @staticmethod
    def _longest_prefix(token: bytes, rank: dict[bytes, int]) -> int:
        """The longest other token that ``token`` starts with, or -1."""
        return next((rank[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in rank), -1)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens together would leave them as these two.

        They would not if, at some moment of the merging, the pieces that meet
        at the border make a pair that merges before the next step inside
        either token.
        """
        limit = len(self._bytes)
        while True:
            if self._merged.get((left, right), limit) < limit:
                return False
            # Undo the later of the two tokens' last merges; single bytes have none.
            if left > right:
                limit, half = left, self._halves[left][1]
                if left < 256:
                    return True
                left = half
            else:
                if right < 256:
                    if left < 256:
                        return True
                    limit, left = left, self._halves[left][1]
                else:
                    # Of two equal merges the left one comes first, so this border pair still counts.
                    limit, right = right + 1, self._halves[right][0]

    def encode_word(self, word: bytes) -> list[int]:
        """The tokens' ranks for one word of the pre-tokenizer."""
        longest = [0] * len(word)
        for end, r in self._tokens.iter(word.decode("latin-1")):
            longest[end + 1 - self._length[r]] = r
        out: list[int] = []
        dead: set[int] = set()  # positions from which no valid split goes on
        at, token, apart = 0, longest[0], self._apart
        while True:
            end = at + self._length[token]
            if end not in dead and (not out or apart[out[-1] << 32 | token]):
                out.append(token)
                if end == len(word):
                    return out
                at, token = end, longest[end]
                continue
            token = self._shorter[token]
            while token < 0:
                dead.add(at)
                last = out.pop()
                at -= self._length[last]
                token = self._shorter[last]

    def _encode_plain(self, text: str) -> bytes:
        ids: list[int] = []
        for part in self._added_cut.split(text) if self._added_cut else [text]:
            if part in self._added:
                ids.append(self._added[part])
                continue
            for word in self._words.findall(part):
                ids += [self._id[r] for r in self.encode_word(word.encode())]
        return np.array(ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """For each text its ids as little-endian unsigned 32-bit integers."""
        return self._cache.encode_texts(texts)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; unknown ids give nothing, and broken UTF-8 gives U+FFFD."""
        ids = ids[(ids >= 0) & (ids < len(self._offsets) - 1)]
        start = self._offsets[ids]
        length = self._offsets[ids + 1] - start
        ahead = np.cumsum(length) - length
        where = np.repeat(start - ahead, length) + np.arange(length.sum())
        return self._spelling[where].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(spec: str) -> BytePairCodec:
    """The codec of a tokenizer's JSON text, built once in each Python worker."""
    return BytePairCodec(spec)


def _with_column(batch: pa.RecordBatch, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [str(i) for i in range(batch.num_columns + 1)])


def encode(docs: DataFrame, spec: str, text_col: str = "text", out_col: str = "ids", decoded_col: str | None = None) -> DataFrame:
    """``docs`` with the token ids of every whole text in a new column.

    A null or empty text has no ids.  Other columns stay as they are, repeated
    rows too; ``out_col`` must not be among them.  ``decoded_col`` names one
    more column for the text that the ids decode to, made in the same pass.
    """
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(spec)
        for batch in batches:
            for start, texts in text_blocks(batch.column(at)):
                raw = bpe.encode(texts)
                ends = np.cumsum([0, *(len(r) // 4 for r in raw)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(raw), np.int32))
                out = _with_column(batch.slice(start, len(texts)), ids)
                if decoded_col:
                    out = _with_column(out, pa.array([bpe.decode(np.frombuffer(r, "<u4").astype(np.int64)) for r in raw], pa.string()))
                yield out

    added = [StructField(out_col, ArrayType(IntegerType()))]
    if decoded_col:
        added.append(StructField(decoded_col, StringType()))
    return docs.mapInArrow(run, StructType([*docs.schema, *added]))


def decode(docs: DataFrame, spec: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids of each row spell in a new column; null ids give an empty text."""
    at = docs.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(spec)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                lists = part.column(at)
                texts = [bpe.decode(x.values.to_numpy()) if x.is_valid else "" for x in lists]
                yield _with_column(part, pa.array(texts, pa.string()))

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(out_col, StringType())]))


def read_spec(path: str) -> str:
    """The JSON text of a tokenizer file."""
    with open(path, encoding="utf-8") as f:
        return f.read()
