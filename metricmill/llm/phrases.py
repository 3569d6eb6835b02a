"""Phrases whose words stand together more often than the words alone would suggest.

Phrases of up to ``MAX_WORDS`` words that occur at least ``least`` times are
mined in Toivonen's way.  A sample of the documents proposes phrases, by a
threshold lowered so that few are missed.  A pass over all documents then counts
the proposed phrases and their negative border, which are the phrases that
weren't proposed though all their parts were.  If phrases of the border turn out
frequent, longer ones may be as well, so another pass counts all that they open
up, taking for frequent what wasn't counted yet.  Nothing is left open after it.
What is frequent therefore never depends on the sample, only the work does.

The passes count 64-bit keys of phrases, and which keys are known is kept as a
bitmap of bounded size.  Two keys may share a bit, which costs some needless
counting and changes no result: a last pass counts the phrases themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.llm.ngrams import Words, byte_kinds, in_buckets, join_keys, mix, pack_counts, pack_keys, power_of_two, split_words, unpack_counts, unpack_keys
from metricmill.sources.tables import fresh_path

MAX_WORDS = 4
LEAST = 30  # occurrences of a frequent phrase
COVERED_PERCENT = 80  # of a phrase's occurrences inside one longer phrase, from which on it is dropped
TOP = 2_000  # phrases of each language
SAMPLE_PERCENT = 10  # of the documents
MAX_MARK_BITS = 1 << 29  # in a bitmap of known phrases, which every worker holds
_BUCKET_BYTES = 4 << 20  # text whose phrases make one range of keys
_HELD_KEYS = 4_000_000  # keys that a task gathers before it sends their counts
_HELD_BYTES = 8 << 20  # text from which a task gathers phrases before it sends them

_KINDS = byte_kinds(b" \t", b".,;:!?\n\x0b\x0c\r")
_TALLIES = "bucket int, keys binary, counts binary"
_MARKS = "bucket int, marks binary, new long"
_NAMED = "bucket int, lang string, phrases binary, size long, counts binary"
_COUNTED = "lang string, phrase string, f long"


class Marks:
    """A set of keys as a bitmap over their leading bits; it may hold a few more than were put in."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.shift = bits, np.uint64(64 - (8 * len(bits)).bit_length() + 1)

    def has(self, keys: np.ndarray) -> np.ndarray:
        slot = (keys >> self.shift).astype(np.int64)
        return (self.bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def _phrase_keys(words: Words, languages: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``MAX_WORDS`` words: the key of the phrase that ends at each word, and whether one piece holds it."""
    keys = join_keys(languages[words.text], words.hashes)
    yield keys, np.ones(len(keys), bool)
    for n in range(1, MAX_WORDS):
        keys = join_keys(np.roll(keys, 1), words.hashes)
        inside = np.zeros(len(keys), bool)
        inside[n:] = words.piece[n:] == words.piece[:-n] if n < len(keys) else False
        yield keys, inside


def _tally(buckets: int, known: Broadcast | None = None, frequent: Broadcast | None = None):
    """Count every phrase, or those whose parts are all ``known``.

    With ``frequent``, the outcome of counting the latter, count instead those left
    out then that may be frequent: none of their parts was counted and found rare.
    """

    def pack(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        rows = [(b, pack_keys(keys[part]), pack_counts(counts[part])) for b, part in in_buckets(keys, buckets)]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.binary(), pa.binary()))],
                                          names=["bucket", "keys", "counts"])

    def both(of_parts: np.ndarray) -> np.ndarray:
        return of_parts & np.roll(of_parts, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proposed = Marks(known.value) if known else None
        found = Marks(frequent.value) if frequent else None
        held, size = [], 0
        for batch in batches:
            languages = np.asarray(batch["language"]).astype(np.uint64)
            for row, rows, words in split_words(batch["text"], _KINDS):
                part = hopeful = None  # whether the phrases one word shorter were proposed, and whether they may be frequent
                for keys, inside in _phrase_keys(words, languages[row : row + rows]):
                    wanted = counted = inside if part is None or proposed is None else inside & both(part)
                    if found:
                        wanted = inside & ~counted & both(hopeful) if hopeful is not None else ~inside
                        hopeful = wanted | counted & found.has(keys)
                    part = proposed.has(keys) if proposed else inside
                    held.append(keys[wanted])
                    size += len(held[-1])
                if size > _HELD_KEYS:
                    yield pack(held)
                    held, size = [], 0
        if size:
            yield pack(held)

    return run


def _mark_frequent(least: int, buckets: int, bits: int, known: Broadcast | None = None):
    """Per range of keys: the bits of those that occur at least ``least`` times, and how many of these weren't known."""

    def run(table: pa.Table) -> pa.Table:
        keys = np.concatenate([unpack_keys(k) for k in table["keys"].to_pylist()])
        counts = np.concatenate([unpack_counts(c) for c in table["counts"].to_pylist()])
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        frequent = keys[starts][np.add.reduceat(counts, starts) >= least]
        slots = (frequent >> np.uint64(64 - bits.bit_length() + 1)).astype(np.int64) % (bits // buckets)
        marks = np.zeros(bits // buckets, np.uint8)
        marks[slots] = 1
        new = len(frequent) if known is None else int((~Marks(known.value).has(frequent)).sum())
        return pa.table({"bucket": table["bucket"][:1], "marks": [np.packbits(marks, bitorder="little").tobytes()], "new": [new]})

    return run


def _name(frequent: Broadcast, buckets: int):
    """Count the phrases with marked keys as text, and all words of each language as the empty phrase."""

    def found_in(words: Words, languages: np.ndarray, marks: Marks) -> Iterator[tuple[np.ndarray, ...]]:
        """Key, number, first and last byte and text of each marked phrase, and whether single spaces part its words."""
        length = np.cumsum(words.end - words.start)
        phrases = [(mix(languages[words.text]), None), *_phrase_keys(words, languages)]
        for n, (keys, inside) in enumerate(phrases, -1):
            last = np.arange(len(keys)) if inside is None else np.flatnonzero(inside & marks.has(keys))
            found, index, counts = np.unique(keys[last], return_index=True, return_counts=True)
            last = last[index]
            if inside is None:  # a word as such
                yield found, counts, words.start[last], words.start[last], words.text[last], np.ones(len(last), bool)
                continue
            first = last - n
            start, end = words.start[first], words.end[last]
            letters = length[last] - length[first] + words.end[first] - start
            yield found, counts, start, end, words.text[last], end - start - letters == n

    def pack(held: list[tuple[np.ndarray, ...]], texts: list[bytes], langs: list[pa.Array]) -> pa.RecordBatch:
        keys, counts, start, end, text, plain = map(np.concatenate, zip(*held))
        order = np.argsort(keys)
        first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        counts = np.add.reduceat(counts[order], first)
        index = order[first]
        keys, data = keys[index], b"".join(texts)
        phrases = [data[a:b] if p else b" ".join(data[a:b].split()) for a, b, p in zip(start[index].tolist(), end[index].tolist(), plain[index].tolist())]
        named = pa.table({"bucket": (keys >> np.uint64(32)).astype(np.int64) % buckets, "lang": pa.concat_arrays(langs).take(pa.array(text[index])),
                          "phrase": pa.array(phrases, pa.binary()), "f": counts})
        # Phrases in alphabetical order compress to a few bytes each; none holds a line break.
        named = named.sort_by([("bucket", "ascending"), ("lang", "ascending"), ("phrase", "ascending")])
        groups = named.group_by(["bucket", "lang"], use_threads=False).aggregate([("f", "count")])
        ends = np.cumsum(groups["f_count"].to_numpy()).tolist()
        phrases, counts, out = named["phrase"].to_pylist(), named["f"].to_numpy(), []
        for a, b in zip([0, *ends], ends):
            text_of = b"\n".join(phrases[a:b])
            out.append((pa.compress(text_of, "zstd", asbytes=True), len(text_of), pack_counts(counts[a:b])))
        columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.binary(), pa.int64(), pa.binary()))]
        return pa.RecordBatch.from_arrays([groups["bucket"].combine_chunks().cast(pa.int32()), groups["lang"].combine_chunks(), *columns],
                                          names=["bucket", "lang", "phrases", "size", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, held, texts, langs, size, rows_before = Marks(frequent.value), [], [], [], 0, 0
        for batch in batches:
            languages = np.asarray(batch["language"]).astype(np.uint64)
            for row, rows, words in split_words(batch["text"], _KINDS):
                if not len(words.hashes):
                    continue
                held += [(k, c, a + size, b + size, t + rows_before, p) for k, c, a, b, t, p in found_in(words, languages[row : row + rows], marks)]
                texts.append(words.data.tobytes().lower().replace(b"\t", b" "))
                langs.append(batch["lang"].slice(row, rows))
                size, rows_before = size + len(texts[-1]), rows_before + rows
                if size > _HELD_BYTES:
                    yield pack(held, texts, langs)
                    held, texts, langs, size, rows_before = [], [], [], 0, 0
        if held:
            yield pack(held, texts, langs)

    return run


def _add_named(least: int):
    """Per range of keys: the phrases that occur at least ``least`` times, and the number of all words."""

    def run(table: pa.Table) -> pa.Table:
        parts = []
        for lang, phrases, size, counts in zip(*(table[c].to_pylist() for c in ("lang", "phrases", "size", "counts"))):
            phrases = pa.array(pa.decompress(phrases, size, "zstd", asbytes=True).split(b"\n"), pa.binary()).cast(pa.string())
            parts.append(pa.table({"lang": pa.repeat(lang, len(phrases)), "phrase": phrases, "f": unpack_counts(counts)}))
        total = pa.concat_tables(parts).group_by(["lang", "phrase"]).aggregate([("f", "sum")]).rename_columns(["lang", "phrase", "f"])
        return total.filter((pc.field("f") >= least) | (pc.field("phrase") == ""))

    return run


def frequent_phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Every phrase of 1 to ``MAX_WORDS`` words that a language holds at least ``least`` times.

    Columns: lang, phrase (lower-case words joined by spaces) and f, its number of
    occurrences, overlapping ones included.  A row with an empty phrase has the
    number of all words of a language.
    """
    spark = docs.sparkSession
    lang = F.coalesce("lang", F.lit("und"))
    rows = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = power_of_two(size / _BUCKET_BYTES)
    bits = min(MAX_MARK_BITS, max(power_of_two(size / 16), 8 * buckets, 1 << 16))

    def marked(rows: DataFrame, times: int, *counted: Broadcast) -> tuple[np.ndarray, int]:
        tallies = rows.select("language", "text").mapInArrow(_tally(buckets, *counted), _TALLIES)
        found = tallies.groupBy("bucket").applyInArrow(_mark_frequent(times, buckets, bits, *counted[:1]), _MARKS).collect()
        marks = np.zeros((buckets, bits // buckets // 8), np.uint8)  # bits / 8 bytes in all, however many phrases there are
        for r in found:
            marks[r["bucket"]] = np.frombuffer(r["marks"], np.uint8)
        return marks.reshape(-1), sum(r["new"] for r in found)

    share = SAMPLE_PERCENT / 100
    lowered = max(2, int(least * share - (least * share) ** 0.5))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(100)) < SAMPLE_PERCENT)
    known = spark.sparkContext.broadcast(marked(sample, min(lowered, least))[0])
    frequent, new = marked(rows, least, known)
    if new:
        frequent = frequent | marked(rows, least, known, spark.sparkContext.broadcast(frequent))[0]
    named = rows.mapInArrow(_name(spark.sparkContext.broadcast(frequent), max(1, buckets // 8)), _NAMED)
    return named.groupBy("bucket").applyInArrow(_add_named(least), _COUNTED)


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of 2 to ``MAX_WORDS`` words of each language that hold together best.

    A phrase with a occurrences is cut in two where that explains it best, the
    parts having l and r occurrences; its score is 2,000,000 * a / (l + r),
    rounded down.  A phrase that mostly occurs inside one longer phrase is left out.  Columns:
    lang ('und' for null), rank, phrase, a, l, r, n (all words of the language) and
    score.  Null texts count as empty; repeated documents count each time.
    """
    path = fresh_path(docs.sparkSession, "phrases")
    frequent_phrases(docs, least).write.parquet(path)
    counted = docs.sparkSession.read.schema(_COUNTED).parquet(path)
    totals = counted.where("phrase = ''").select("lang", F.col("f").alias("n"))
    counted = counted.where("phrase != ''").withColumn("words", F.split("phrase", " "))
    longer = counted.where("size(words) > 1")

    cuts = longer.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).selectExpr(
        "lang", "phrase", "a", "k", "array_join(slice(words, 1, k), ' ') as left", "array_join(slice(words, k + 1, size(words)), ' ') as right")
    part = lambda side, count: counted.select("lang", F.col("phrase").alias(side), F.col("f").alias(count))
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)").alias("score")
    best = scored.select("lang", "phrase", "a", F.struct(score, "k", "l", "r").alias("cut")).groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut"))

    inner = longer.where("size(words) > 2").select("lang", "f", "words", F.explode(F.expr("sequence(2, size(words) - 1)")).alias("n")).select(
        "lang", "f", F.explode(F.expr("transform(sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))")).alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("f").alias("around"))
    covered = F.expr(f"100 * cast(around as decimal(20, 0)) >= {COVERED_PERCENT} * cast(a as decimal(20, 0))")
    kept = best.join(around, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    w = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
