"""Finding benchmark items inside training texts.

The benchmark becomes a BM25 inverted index whose terms are pairs of
neighbouring words.  Every passage of every text is a query: a vectorised upper
bound rules most passages out, block-max WAND finds all items above the
threshold for the others, and both the question and the answer of an item must
then be there word for word, up to small changes.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricmill.sources.tables import fresh_path

ITEM_WORDS = 64  # longer items are indexed in parts
PASSAGE_WORDS = 2 * ITEM_WORDS  # passages overlap by half, so every part lies whole in one of them
THRESHOLD = 0.6  # of the score that a part of an item gives itself
OVERLAP = 0.8  # of question and answer each, by five-word shingles or by words in order
SHINGLE_WORDS = 5
INDEX_BYTES = 16 << 20  # benchmark text that one index, held by every task, may cover
BLOCK = 32  # postings that share an upper bound
K1, B = 1.2, 0.75
_SLOTS = 1 << 20

# ASCII letters and digits stay, in lower case, as does everything outside ASCII.
_PLAIN = bytes(ord(chr(i).lower()) if chr(i).isalnum() or i > 127 else 32 for i in range(128)) + bytes(range(128, 256))


def words(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """The words of an item up to its last sentence, and those of that sentence; halves if there is only one."""
    parts = [words(p.encode()) for p in re.split(r"(?<=[.!?])\s+|\n", text)]
    parts = [p for p in parts if p]
    if len(parts) > 1:
        return [w for p in parts[:-1] for w in p], parts[-1]
    whole = parts[0] if parts else []
    return whole[: len(whole) // 2], whole[len(whole) // 2 :]


def parts_of(whole: list[bytes]) -> list[list[bytes]]:
    """The words of an item in parts of nearly equal length, without those of a single word."""
    size = -(-len(whole) // -(-len(whole) // ITEM_WORDS)) if whole else 1
    return [p for i in range(0, len(whole), size) if len(p := whole[i : i + size]) > 1]


@dataclass
class Frequencies:
    """How many parts of a benchmark there are, their mean number of pairs, and how many parts have each pair."""

    parts: int
    mean: float
    found_in: dict[tuple[bytes, bytes], int]


class Postings:
    """The parts that have a term, with their scores and an upper bound for each block of them."""

    def __init__(self, entries: list[tuple[int, float]]):
        self.parts = [p for p, _ in entries]
        self.scores = [s for _, s in entries]
        self.blocks = [max(self.scores[i : i + BLOCK]) for i in range(0, len(entries), BLOCK)]
        self.most = max(self.blocks)


class ItemIndex:
    """Inverted index over benchmark items; scores are shares of what a part scores against itself."""

    def __init__(self, items: list[tuple[int, str]], known: Frequencies | None = None):
        """``known`` describes the whole benchmark if ``items`` are only some of it."""
        self.items = []
        parts: list[tuple[int, list[bytes]]] = []
        for item_id, text in items:
            question, answer = question_and_answer(text)
            whole = question + answer
            if len(whole) < 2:
                continue
            parts += [(len(self.items), p) for p in parts_of(whole)]
            self.items.append((item_id, question, answer))
        self.item_of = [i for i, _ in parts]
        pairs = [Counter(pairwise(p)) for _, p in parts]
        if known is None:
            known = Frequencies(len(pairs), sum(p.total() for p in pairs) / max(len(pairs), 1), Counter(t for p in pairs for t in p))
        found_in = known.found_in
        entries: dict[tuple[bytes, bytes], list[tuple[int, float]]] = {}
        for n, part in enumerate(pairs):
            length = K1 * (1 - B + B * part.total() / known.mean)
            score = {t: math.log(1 + (known.parts - found_in[t] + 0.5) / (found_in[t] + 0.5)) * k * (K1 + 1) / (k + length) for t, k in part.items()}
            own = sum(score.values())
            for t, s in score.items():
                entries.setdefault(t, []).append((n, s / own))
        self.postings = {t: Postings(e) for t, e in entries.items()}
        self.number = {w: i + 1 for i, w in enumerate({w for t in entries for w in t})}
        # Upper bounds by a hash of the word numbers: terms that share a slot share the larger bound.
        self.bound = np.zeros(_SLOTS, np.float32)
        for (a, b), p in self.postings.items():
            slot = self._slot(self.number[a], self.number[b])
            self.bound[slot] = max(self.bound[slot], p.most)

    @staticmethod
    def _slot(a, b):
        return (a * 40_503 + b * 9_973) % _SLOTS

    def passages(self, text: list[bytes]) -> Iterator[list[bytes]]:
        """The passages of ``text`` whose terms could reach the threshold together."""
        numbers = np.fromiter(map(self.number.get, text, repeat(0)), np.int64, len(text))
        a, b = numbers[:-1], numbers[1:]
        bound = np.where((a > 0) & (b > 0), self.bound[self._slot(a, b)], 0)
        before = np.concatenate([[0.0], np.cumsum(bound, dtype=np.float64)])
        start = np.arange(0, max(1, len(text) - ITEM_WORDS), ITEM_WORDS)
        end = np.minimum(start + PASSAGE_WORDS, len(text))
        for i in np.flatnonzero(before[np.maximum(end - 1, 0)] - before[start] >= THRESHOLD - 1e-6):
            yield text[start[i] : end[i]]

    def search(self, passage: list[bytes]) -> dict[int, float]:
        """Every part whose score reaches the threshold, by block-max WAND."""
        lists = [p for t in set(pairwise(passage)) if (p := self.postings.get(t))]
        cursors = [[p.parts[0], 0, p] for p in lists]
        found: dict[int, float] = {}

        def move(cursor: list, part: int) -> None:
            """To the first posting from ``part`` on."""
            at = bisect_left(cursor[2].parts, part, cursor[1])
            cursor[:2] = (cursor[2].parts[at] if at < len(cursor[2].parts) else math.inf), at

        while True:
            cursors = sorted((c for c in cursors if c[0] < math.inf), key=lambda c: c[0])
            most, pivot = 0.0, None
            for n, c in enumerate(cursors):
                most += c[2].most
                if most >= THRESHOLD - 1e-6:
                    pivot = c[0]
                    break
            if pivot is None:
                return found
            ahead = [c for c in cursors if c[0] <= pivot]
            for c in ahead:
                move(c, pivot)
            here = [c for c in ahead if c[0] == pivot]
            if sum(c[2].blocks[c[1] // BLOCK] for c in here) >= THRESHOLD - 1e-6:
                score = sum(c[2].scores[c[1]] for c in here)
                if score >= THRESHOLD - 1e-6:
                    found[pivot] = score
            for c in here:
                move(c, pivot + 1)

    def matches(self, text: bytes) -> list[tuple[int, float, float, float]]:
        """item_id, score, and the shares of question and answer for every item that ``text`` contains."""
        split = words(text)
        if len(split) < 2:
            return []
        best: dict[int, float] = {}
        for passage in self.passages(split):
            for part, score in self.search(passage).items():
                item = self.item_of[part]
                best[item] = max(best.get(item, 0.0), score)
        if not best:
            return []
        whole, out = b" %b " % b" ".join(split), []
        for item, score in sorted(best.items()):
            item_id, question, answer = self.items[item]
            shares = tuple(s if (s := overlap(p, whole)) >= OVERLAP else max(s, likeness(p, split)) for p in (question, answer))
            # In a part of few words one changed word is more than that; the item as a whole then shows that it's the only one.
            if min(shares) >= OVERLAP or min(shares) > 0 and (1 - likeness(question + answer, split)) * len(question + answer) < 1.5:
                out.append((item_id, min(score, 1.0), *shares))
        return out


def overlap(part: list[bytes], text: bytes) -> float:
    """The share of the part's shingles that stand in ``text``, whose words have single spaces around them."""
    shingles = {b" %b " % b" ".join(part[i : i + SHINGLE_WORDS]) for i in range(max(1, len(part) - SHINGLE_WORDS + 1))}
    return sum(s in text for s in shingles) / len(shingles)


def likeness(part: list[bytes], text: list[bytes]) -> float:
    """The share of the part's words left unedited where ``text`` comes closest to it.

    Myers' bit-parallel search: bit i of ``more`` and ``less`` tells whether the
    edit distance of the first i + 1 words is one above or below that of i.
    """
    places: dict[bytes, int] = {}
    for i, word in enumerate(part):
        places[word] = places.get(word, 0) | 1 << i
    full, last = (1 << len(part)) - 1, 1 << len(part) - 1
    more, less, edits = full, 0, len(part)
    least = edits
    for word in text:
        same = places.get(word, 0)
        down = same | less
        across = (((same & more) + more) ^ more) | same
        up, fall = less | full & ~(across | more), more & across
        edits += bool(up & last) - bool(fall & last)
        least = min(least, edits)
        up, fall = up << 1 & full, fall << 1 & full
        more, less = fall | full & ~(down | up), up & down
    return 1 - least / len(part)


def _counted(items: DataFrame) -> DataFrame:
    """For each pair of words in ``items``, the number of parts that have it and the slices where it occurs.

    The row without a pair has the number of all parts and of all their pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, text in zip(*(c.to_pylist() for c in batch.columns)):
                question, answer = question_and_answer(text)
                rows = []
                for part in parts_of(question + answer):
                    rows += [(None, len(part) - 1), *((b" ".join(t), 1) for t in set(pairwise(part)))]
                columns = [pa.array([n] * len(rows), pa.int64()), pa.array([t for t, _ in rows], pa.binary()), pa.array([k for _, k in rows], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["slice", "pair", "pairs"])

    rows = items.select("slice", "text").mapInArrow(run, "slice long, pair binary, pairs long")
    counts = rows.groupBy("pair").agg(F.count("*").alias("parts"), F.sum("pairs").alias("pairs"), F.collect_set("slice").alias("slices"))
    path = fresh_path(items.sparkSession, "benchmark-pairs")
    counts.write.parquet(path)
    return items.sparkSession.read.schema(counts.schema).parquet(path)


def find_contaminated(docs: DataFrame, benchmark: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, item_id, score, question_share and answer_share for every benchmark item in a text of ``docs``.

    Clean documents have no row.  Null texts match nothing, nor do items of
    fewer than two words.  Repeated rows are reported each.  A benchmark too
    large for one index is searched in several, one after the other.  The columns
    of ``docs`` named in ``also`` follow.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = -(-size // INDEX_BYTES) or 1
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"), *also)
    schema = StructType.fromDDL("doc_id long, item_id long, score double, question_share double, answer_share double")
    schema = StructType(schema.fields + [docs.schema[c] for c in also])
    items = items.withColumn("slice", F.pmod(F.xxhash64("text"), F.lit(slices)).cast("long"))
    counts = _counted(items) if slices > 1 else None
    total = counts.where("pair is null").first() if slices > 1 else None
    found = None
    for n in range(slices):
        part = items.where(F.col("slice") == n).select("item_id", "text").orderBy("item_id", "text")
        known = None
        if total:
            own = counts.where(F.col("pair").isNotNull() & F.array_contains("slices", F.lit(n).cast("long"))).select("pair", "parts")
            known = Frequencies(total["parts"], total["pairs"] / total["parts"], {tuple(bytes(p).split(b" ")): k for p, k in own.toLocalIterator()})
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in part.collect()], known))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(n, *m) for n, t in enumerate(batch.column(1)) if t.is_valid for m in index.value.matches(t.as_py())]
                at, *columns = zip(*hits) if hits else [()] * 5
                own = batch.take(pa.array(at, pa.int64()))
                kinds = (pa.int64(), pa.float64(), pa.float64(), pa.float64())
                found = [pa.array(c, k) for c, k in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays([own.column(0), *found, *own.columns[2:]], schema.names)

        part = rows.mapInArrow(run, schema)
        found = part if found is None else found.unionByName(part)
    return found
