"""Scoring documents with a language model learned from some of them.

The model is a smoothed n-gram model in the form of a backoff automaton.  Its
states are the word sequences seen in training, up to ``order`` - 1 words long.
A word seen after a sequence has an arc that carries its log-probability; where
there is none, the state's failure arc leads to the sequence without its first
word, at a price.  A text is read once from left to right.

The probability of word w after the words h is (c(hw) + PRIOR * p(w | h without
its first word)) / (c(h) + PRIOR), where c counts training text.  A single word
has (c(w) + 1) / (N + V + 1), with N tokens and V distinct ones in training, so
an unknown word has a share as well.  Each text starts with a mark of its own
and ends with an end token, which is counted and scored like a word.

No task holds the whole model.  Documents are dealt into blocks of a few
megabytes.  Each block sends the distinct n-grams that it holds, as packed
hashes, to the tasks that add up the counts of a range of hashes, and gets back
those counts alone, from which it builds the part of the automaton that its
texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.llm.ngrams import byte_kinds, in_buckets, join_keys, pack_counts, pack_keys, power_of_two, split_words, unpack_counts, unpack_keys
from metricmill.sources.tables import fresh_path

ORDER = 2  # words in the longest n-grams
PRIOR = 1_000  # how many sightings of its words a sequence needs to count as much as the shorter one
BLOCK_BYTES = 4 << 20  # text that shares one part of the automaton

_SPACES = byte_kinds(b" \t\n\x0b\x0c\r")
_START, _END = np.uint64(0x5BD1E9955BD1E995), np.uint64(0xC2B2AE3D27D4EB4F)
_SENT = "block int, size int, bucket int, keys binary, counts binary"
_ANSWER = "block int, size int, bucket int, counts binary, tokens long, known long"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


class Grams:
    """The n-grams of some texts, each text being its words between a start mark and an end token.

    ``of[m]`` holds the key of the n-gram of m + 1 words that ends at each place,
    where ``valid(m)`` says that one does.
    """

    def __init__(self, texts: pa.Array, order: int):
        hashes, lengths = [], []
        for _, rows, words in split_words(texts, _SPACES):
            hashes.append(words.hashes)
            lengths.append(np.bincount(words.text, minlength=rows))
        count = np.concatenate(lengths) if lengths else np.zeros(0, np.int64)
        self.starts = np.cumsum(count + 2) - (count + 2)
        self.ends = self.starts + count + 1
        seq = np.zeros(int(count.sum()) + 2 * len(count), np.uint64)
        inner = np.ones(len(seq), bool)
        inner[self.starts] = inner[self.ends] = False
        seq[inner] = np.concatenate(hashes) if hashes else 0
        seq[self.starts], seq[self.ends] = _START, _END
        self.text = np.repeat(np.arange(len(count)), count + 2)
        self.place = np.arange(len(seq)) - np.repeat(self.starts, count + 2)
        self.of = [seq]  # keys of the n-grams that end here
        for _ in range(1, order):
            self.of.append(join_keys(np.roll(self.of[-1], 1), seq))

    def valid(self, m: int) -> np.ndarray:
        """Places where an n-gram of m + 1 words ends; the start mark alone is none."""
        return self.place >= max(m, 1)


def _send(buckets: int, order: int):
    """Per block: its distinct n-grams and how often training texts hold them, cut by range of keys."""

    def run(table: pa.Table) -> pa.Table:
        block, out = table["block"][0].as_py(), []
        grams = Grams(table["text"].combine_chunks(), order)
        held_out = np.asarray(table["held_out"].combine_chunks())[grams.text]
        for m in range(order):
            valid = grams.valid(m)
            keys, counts = np.unique(grams.of[m][valid], return_counts=True)
            unseen, minus = np.unique(grams.of[m][valid & held_out], return_counts=True)
            counts[np.searchsorted(keys, unseen)] -= minus
            out += [(block, m, b, pack_keys(keys[part]), pack_counts(counts[part])) for b, part in in_buckets(keys, buckets)]
        columns = list(zip(*out))
        types = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["block", "size", "bucket", "keys", "counts"])

    return run


def _add_up(table: pa.Table) -> pa.Table:
    """Per range of keys: the total of each n-gram, sent to every block in the order of its keys."""
    keys = [unpack_keys(k) for k in table["keys"].to_pylist()]
    counts = np.concatenate([unpack_counts(c) for c in table["counts"].to_pylist()])
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(which, counts, len(distinct)).astype(np.int64)
    answers = np.split(totals[which], np.cumsum([len(k) for k in keys])[:-1])
    first = np.arange(len(keys)) == 0
    return pa.table({
        "block": table["block"], "size": table["size"], "bucket": table["bucket"],
        "counts": pa.array([pack_counts(a) for a in answers], pa.binary()),
        "tokens": np.where(first, totals.sum(), 0), "known": np.where(first, (totals > 0).sum(), 0),
    })


class Automaton:
    """Word sequences as states, with weighted arcs for words and one failure arc each.

    ``arcs`` finds an arc by state * ``words`` + word.  State 0 is the empty
    sequence; it has an arc for every word.
    """

    def __init__(self, words: int):
        self.words = words
        self.arcs: dict[int, int] = {}
        self.weight: list[float] = []
        self.target: list[int] = []
        self.failure: list[int] = [0]
        self.price: list[float] = [0.0]

    def add_states(self, failure: np.ndarray, price: np.ndarray) -> None:
        self.failure += failure.tolist()
        self.price += price.tolist()

    def add_arcs(self, source: np.ndarray, word: np.ndarray, target: np.ndarray, weight: np.ndarray) -> None:
        self.arcs.update(zip((source * self.words + word).tolist(), range(len(self.weight), len(self.weight) + len(word))))
        self.weight += weight.tolist()
        self.target += target.tolist()

    def read(self, state: int, words: Sequence[int]) -> float:
        """The log-probability of ``words`` from a state on."""
        find, n, weight, target, failure, price = self.arcs.get, self.words, self.weight, self.target, self.failure, self.price
        total = 0.0
        for word in words:
            arc = find(state * n + word)
            while arc is None:
                total += price[state]
                state = failure[state]
                arc = find(state * n + word)
            total += weight[arc]
            state = target[arc]
        return total


def build(grams: Grams, counts: list[np.ndarray], tokens: int, known: int, texts: int, prior: float) -> tuple[Automaton, int, np.ndarray]:
    """The automaton for the n-grams of some texts, the state in which a text starts, and each place's word.

    ``counts[m]`` are the training counts of the distinct n-grams of m + 1 words.
    """
    order = len(grams.of)
    at, last = [], []
    for m in range(order):
        valid = np.flatnonzero(grams.valid(m))
        _, index, inverse = np.unique(grams.of[m][valid], return_index=True, return_inverse=True)
        here = np.full(len(grams.place), -1)
        here[valid] = inverse
        at.append(here)
        last.append(valid[index])
    words = len(last[0])
    made = Automaton(words + 1)
    at[0][grams.starts] = words  # the start mark is a word that only begins sequences
    count = np.append(counts[0], texts).astype(float)
    chance = (count + 1) / (tokens + known + 1)
    is_end = np.append(grams.of[0][last[0]] == _END, False)
    state = np.zeros(words + 1, np.int64)
    if order > 1:
        seen = (count > 0) & ~is_end
        state[seen] = np.arange(1, seen.sum() + 1)
        made.add_states(np.zeros(seen.sum(), np.int64), np.log10(prior / (count[seen] + prior)))
    start = int(state[words])
    made.add_arcs(np.zeros(words, np.int64), np.arange(words), state[:-1], np.log10(chance[:-1]))
    for m in range(1, order):
        prefix, suffix, word = at[m - 1][last[m] - 1], at[m - 1][last[m]], at[0][last[m]]
        more = counts[m].astype(float)
        chance = (more + prior * chance[suffix]) / (count[prefix] + prior)
        source, seen = state[prefix], more > 0
        state = state[suffix]
        if m < order - 1:
            new = seen & ~is_end[word]
            base = len(made.failure)
            made.add_states(state[new], np.log10(prior / (more[new] + prior)))
            state[new] = np.arange(base, base + new.sum())
        made.add_arcs(source[seen], word[seen], state[seen], np.log10(chance[seen]))
        count = more
    return made, start, at[0]


def _score(order: int, prior: float, tokens: int, known: int, texts: int):
    """Per block: the scores of its documents, from its texts and the counts of their n-grams."""

    def run(docs: pa.Table, totals: pa.Table) -> pa.Table:
        grams = Grams(docs["text"].combine_chunks(), order)
        totals = totals.sort_by([("size", "ascending"), ("bucket", "ascending")])
        parts: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(order)]
        for size, counts in zip(totals["size"].to_pylist(), totals["counts"].to_pylist()):
            parts[size].append(unpack_counts(counts))
        counts = [np.concatenate(p) for p in parts]
        made, start, words = build(grams, counts, tokens, known, texts, prior)
        scored = grams.place > 0
        count = np.where(scored, np.append(counts[0], 0)[words], 0)
        base = np.where(scored, np.log10((count + 1) / (tokens + known + 1)), 0.0)
        ids = words.tolist()
        return pa.table({
            "doc_id": docs["doc_id"], "held_out": docs["held_out"], "n_tokens": grams.ends - grams.starts,
            "n_known": np.add.reduceat((count > 0).astype(np.int64), grams.starts),
            "base_score": np.add.reduceat(base, grams.starts),
            "score": pa.array([made.read(start, ids[a + 1 : b + 1]) for a, b in zip(grams.starts, grams.ends)], pa.float64()),
        })

    return run


def score_documents(docs: DataFrame, held_out: Column, order: int = ORDER, prior: float = PRIOR) -> DataFrame:
    """The log10 probability of every document, from a model of those that are not ``held_out``.

    One row per row of ``docs``: doc_id, held_out, n_tokens (with the end token),
    n_known (tokens that training texts hold), train_tokens, base_score (single
    words alone) and score.  A null text counts as empty, which is an end token
    alone; a null in ``held_out`` as true.  Repeated rows are counted and scored
    one by one.  Columns other than doc_id and text are only seen by ``held_out``.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.coalesce(held_out, F.lit(True)).alias("held_out"))
    size, texts = rows.agg(F.sum(F.octet_length("text").cast("long")), F.count_if(~F.col("held_out"))).first()
    blocks = max(1, -(-(size or 0) // BLOCK_BYTES))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    path = fresh_path(spark, "ngram-counts")
    sent = rows.groupBy("block").applyInArrow(_send(power_of_two(blocks), order), _SENT)
    sent.groupBy("size", "bucket").applyInArrow(_add_up, _ANSWER).write.parquet(path)
    totals = spark.read.schema(_ANSWER).parquet(path)
    tokens, known = totals.where("size = 0").agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("known"), F.lit(0))).first()
    counts = totals.select("block", "size", "bucket", "counts")
    scored = rows.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(_score(order, prior, tokens, known, texts), _SCORES)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
