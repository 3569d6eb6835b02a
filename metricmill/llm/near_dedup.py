"""Near-duplicate documents: banded MinHash, Bayesian pruning, exact verification.

Documents are sets of five-word shingles.  Sets that agree in a band of their
MinHash signatures become candidates.  Signatures are compared a batch of
hashes at a time, and a pair is given up as soon as it is all but certain that
it is less similar than asked.  What survives is grouped, and inside a group
links are confirmed on the full sets.

No step lists all pairs of a group.  Members are visited one after the other
and compared only with those not yet reached, so only links that join something
new come out.  Groups too large for one task are dealt out as pairs of blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.llm.components import components
from metricmill.sources.tables import fresh_path

SHINGLE_WORDS = 5
MIN_PERCENT = 85  # of the union that two sets share, unless asked otherwise
HASHES = 100  # in a signature
BAND_MISS = 1e-5  # chance at most that no band of a pair just similar enough agrees
BATCH = 20  # hashes compared before the next decision
MISS = 1e-4  # chance at most that a pruned pair was similar enough
BLOCK_ROWS = 4_096  # signatures that one task compares with each other
BLOCK_SHINGLES = 2_000_000  # shingles that one task compares with each other
_WORD_CACHE = 300_000  # hashes kept in a worker

_FACTORS = np.random.default_rng(7).integers(1 << 16, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


class _WordHashes(dict):
    """Hashes of words, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > _WORD_CACHE:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def text_key(text: Column) -> Column:
    """A digest that tells texts apart; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text.cast("binary"), F.lit(b"")), 256))


def shingles(text: bytes | None) -> np.ndarray:
    """The sorted distinct shingle hashes of a UTF-8 text; with fewer than five words, one for all of them."""
    words = (text or b"").lower().split()  # of bytes, both treat ASCII only
    h = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(h))
    if not width:
        return h
    out = np.zeros(len(h) - width + 1, np.uint64)
    for i in range(width):
        out = (out ^ h[i : len(h) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash function."""
    short = (shingle_set >> np.uint64(32)).astype(np.uint32)
    parts = [np.multiply.outer(_FACTORS, short[i : i + 10_000]).min(axis=1) for i in range(0, len(short), 10_000)]
    return np.min(parts, axis=0)


def band_rows(share: float) -> int:
    """How many hashes make a band: the most with which the bands still find pairs that share ``share``."""
    return max((n for n in range(1, 11) if (1 - share**n) ** (HASHES // n) <= BAND_MISS), default=1)


def least_matches(share: float, compared: int, miss: float = MISS) -> int:
    """Of ``compared`` hashes, how many must match for a pair to stay a candidate.

    With all similarities equally likely beforehand, the chance that a pair with
    x matches reaches ``share`` is a binomial sum.
    """
    total = 0.0
    for x in range(compared + 1):
        total += comb(compared + 1, x) * share**x * (1 - share) ** (compared + 1 - x)
        if total >= miss:
            return x
    return compared


def forest(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what ``similar`` connects among ``n`` items, without closing any circle.

    ``similar(i, others)`` tells which of ``others`` are similar to item i.
    """
    links, left = [], np.arange(n)
    while len(left):
        first, left = left[0], left[1:]
        queue = [first]
        while queue and len(left):
            found = similar(queue.pop(), left)
            if found.any():
                reached = left[found]
                left = left[~found]
                queue += reached.tolist()
                links += [(first, int(i)) for i in reached]
    return links


def _by_signature(signatures: np.ndarray, min_percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    # Signatures are compared by one byte of each hash, which also matches by chance once in 256 times.
    share = min_percent / 100 + (1 - min_percent / 100) / 256
    steps = [(k, least_matches(share, k)) for k in range(BATCH, HASHES + 1, BATCH)]

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        alive, matches = np.arange(len(others)), np.zeros(len(others), np.int64)
        for end, least in steps:
            span = slice(end - BATCH, end)
            matches = matches + (signatures[others[alive], span] == signatures[i, span]).sum(axis=1)
            stay = matches >= least
            alive, matches = alive[stay], matches[stay]
        out = np.zeros(len(others), bool)
        out[alive] = True
        return out

    return similar


def _by_sets(sets: list[np.ndarray], min_percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    values, items = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(values), bool)
    kept = {"others": None, "items": None, "starts": None}

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        known = kept["others"]
        if known is None or len(others) * 2 < len(known):  # lay the rest out anew when half of it is gone
            kept["others"] = known = others
            kept["items"] = np.concatenate([items[starts[o] : starts[o] + sizes[o]] for o in others])
            kept["starts"] = np.cumsum(sizes[others]) - sizes[others]
        own = items[starts[i] : starts[i] + sizes[i]]
        marked[own] = True
        shared = np.add.reduceat(marked[kept["items"]], kept["starts"], dtype=np.int64)
        marked[own] = False
        shared = shared[np.searchsorted(known, others)]
        return 100 * shared >= min_percent * (sizes[i] + sizes[others] - shared)

    return similar


def _links(rows: DataFrame, kind: str, min_percent: int) -> DataFrame:
    """Links among the rows of each group; columns: group, id and value, sorted by group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, values = None, [], []

        def finish() -> list[tuple[int, int]]:
            if len(ids) < 2:
                return []
            if kind == "signature":
                similar = _by_signature(np.frombuffer(b"".join(values), np.uint8).reshape(len(ids), -1), min_percent)
            else:
                similar = _by_sets([shingles(v) for v in values], min_percent)
            return [(ids[a], ids[b]) for a, b in forest(len(ids), similar)]

        def batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
            a, b = zip(*links) if links else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for part in batches:
            links = []
            for k, i, v in zip(*(c.to_pylist() for c in part.columns)):
                if k != key:
                    links += finish()
                    key, ids, values = k, [], []
                elif i == ids[-1]:  # a repeated row
                    continue
                ids.append(i)
                values.append(v)
            yield batch(links)
        yield batch(finish())

    return rows.select("group", "id", "value").mapInArrow(run, "a long, b long")


def _dealt(rows: DataFrame, *spot: str) -> DataFrame:
    """Rows of the same group and spot together, ordered by id."""
    return rows.withColumn("group", F.xxhash64("group", *spot)).repartition("group").sortWithinPartitions("group", "id")


def _group_links(members: DataFrame, sizes: DataFrame, capacity: int, kind: str, min_percent: int) -> DataFrame:
    """Links that connect what is similar in each group.

    ``members`` has group, id, value and weight, and of ``sizes``, a row per group, the
    whole weight ``n`` and smallest id ``least``.  Groups heavier than ``capacity`` are dealt into
    blocks.  The smallest id visits every block, and what it reaches there needs no
    comparison across blocks.  Only rows that it doesn't reach are compared with all
    others, so a group of copies costs about as much as it has members.
    """
    rows = members.withColumn("blocks", F.ceil(F.col("n") / capacity).cast("long"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    every_block = F.expr("sequence(0L, blocks - 1)")
    spots = F.when(F.col("id") == F.col("least"), every_block).otherwise(F.array("block"))
    links = _written(_links(_dealt(rows.withColumn("block", F.explode(spots)), "block"), kind, min_percent).distinct(), "links")
    if sizes.where(F.col("n") > capacity).isEmpty():
        return links

    # A block starts with its smallest id, so all that the group's smallest one reaches is linked with it directly.
    reached = links.select(F.col("a").alias("least"), F.col("b").alias("id"), F.lit(True).alias("reached"))
    large = rows.where("blocks > 1").join(reached, ["least", "id"], "left").withColumn("apart", F.col("reached").isNull() & (F.col("id") != F.col("least")))
    parts = F.ceil(F.sum("weight") / capacity).cast("long")
    large = large.join(large.where("apart").groupBy("group").agg(parts.alias("parts")), "group")
    # Part p of the rows left apart meets block b of all rows at the spot (p, b).
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    as_any = F.transform(F.expr("sequence(0L, parts - 1)"), lambda p: F.struct(p.alias("part"), F.col("block").alias("block")))
    as_apart = F.transform(every_block, lambda b: F.struct(part.alias("part"), b.alias("block")))
    spots = F.when(F.col("apart"), F.array_union(as_any, as_apart)).otherwise(as_any)
    return links.unionByName(_links(_dealt(large.withColumn("spot", F.explode(spots)), "spot"), kind, min_percent))


def _described(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, signatures, bands = [], [], [], []
        for text in batch.column(1):
            found = shingles(text.as_py())
            sizes.append(len(found))
            keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            if len(found):
                least = signature(found)
                signatures.append(least.astype(np.uint8).tobytes())
                rows = least[: HASHES // width * width].reshape(-1, width)
                bands.append([xxhash.xxh3_64_intdigest(r.tobytes(), seed=i) - (1 << 63) for i, r in enumerate(rows)])
            else:
                signatures.append(None)
                bands.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "text_key", "n_shingles", "set_key", "signature", "bands"],
        )


def _written(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def find_groups(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id, kept and text_key for every row of ``docs``.

    Documents are linked if their shingle sets share at least ``min_percent``
    of their union; a component is what links connect, named by its smallest doc_id,
    whose document is kept.  A null text, or one without words, has an empty
    set and is linked with nothing.  Documents are told apart by doc_id and text,
    so a doc_id may be null, which comes last, or stand for several texts.
    """
    width = band_rows(min_percent / 100)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"), text_key(F.col("text")).alias("text_key"))
    rows = texts.mapInArrow(lambda batches: _described(batches, width), "doc_id long, text_key binary, n_shingles long, set_key binary, signature binary, bands array<long>")
    rows = _written(rows, "signatures")

    # Documents with the same set need only one of them to be compared.
    document = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    sets = rows.where("set_key is not null").groupBy("set_key").agg(
        F.min(document).alias("first"), *(F.first(c).alias(c) for c in ("n_shingles", "signature", "bands"))
    )
    sets = _written(sets.withColumn("id", F.monotonically_increasing_id()), "shingle-sets")

    spots = sets.select("id", F.explode("bands").alias("group"))
    shared = _written(spots.groupBy("group").agg(F.count("*").alias("n"), F.min("id").alias("least")).where("n > 1"), "shared-bands")
    members = spots.join(shared, "group").join(sets.select("id", F.col("signature").alias("value")), "id")
    likely = _group_links(members.withColumn("weight", F.lit(1)), shared, BLOCK_ROWS, "signature", min_percent).distinct()
    groups = _written(components(_written(likely, "likely-links")), "likely-groups")

    # Groups are far smaller than the corpus; only their texts are read again.
    members = groups.join(sets.select("id", "first", F.col("n_shingles").alias("weight")), "id").withColumnRenamed("component", "group")
    sizes = _written(members.groupBy("group").agg(F.sum("weight").alias("n"), F.min("id").alias("least")), "group-sizes")
    same = (F.col("text_key") == F.col("first.text_key")) & F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
    candidates = texts.join(members.join(sizes, "group"), same).select("group", "id", F.col("text").alias("value"), "weight", "n", "least")
    found = components(_written(_group_links(candidates, sizes, BLOCK_SHINGLES, "sets", min_percent), "links"))

    least = found.join(sets.select("id", "first"), "id").groupBy("component").agg(F.min("first").alias("least"))
    linked = found.join(least, "component").select("id", "least")
    named = sets.select("set_key", "id", "first").join(linked, "id", "left").select("set_key", F.coalesce("least", "first").alias("least"))
    out = rows.select("doc_id", "text_key", "n_shingles", "set_key").join(named, "set_key", "left")
    kept = F.col("least").isNull() | (F.col("doc_id").eqNullSafe(F.col("least.doc_id")) & (F.col("text_key") == F.col("least.text_key")))
    return out.select("doc_id", "n_shingles", F.coalesce("least.doc_id", "doc_id").alias("component_id"), kept.alias("kept"), "text_key")
