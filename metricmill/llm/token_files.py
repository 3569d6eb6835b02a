"""Token files: a corpus as one long sequence of token ids, in document order.

Texts are encoded with a public tokenizer, each document gets an end id, and
the ids are packed by ``packing``.  A token file is a Parquet table with one
row per page of some hundred thousand ids: the packed words, the offsets of
their blocks, and the documents in the page.  Parquet gives atomic commits and
works on every store that Spark writes to; the payload is binary and any block
of a page can be decoded alone.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricmill.llm.bpe import byte_of_char, check_byte_level
from metricmill.llm.packing import pack, unpack
from metricmill.llm.segments import SegmentCache, text_blocks

CACHE_SIZE = 500_000  # segments, and twice as many words, whose ids a worker keeps
PAGE_CHARS = 2_000_000  # text in a page; a longer document has a page of its own
PAGE_SCHEMA = (
    "shard int, page int, first long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "offsets binary, words binary"
)


@lru_cache(maxsize=2)
def _library_cache(spec: str) -> SegmentCache:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    check_byte_level(json.loads(spec))
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    char_of = {b: c for c, b in byte_of_char().items()}
    split = tokenizer.model.tokenize

    def run(texts: list[str]) -> list[bytes]:
        # A space and letters are always one word, which the model can split without looking for words first.
        out = [
            array("I", [t.id for t in split(x.encode().decode("latin-1").translate(char_of))]).tobytes() if x[:1] == " " and x[1:].isalpha() else None
            for x in texts
        ]
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, e in zip(rest, tokenizer.encode_batch_fast([texts[i] for i in rest], add_special_tokens=False)):
            out[i] = array("I", e.ids).tobytes()
        return out

    return SegmentCache(run, CACHE_SIZE)


def write_tokens(docs: DataFrame, path: str, spec: str, end_id: int = 0) -> None:
    """Encode ``doc_id``, ``text`` in ascending doc_id order into a token file at ``path``.

    ``spec`` is the JSON text of a byte-level tokenizer.  A null text counts as
    empty and gives the end id alone; rows without doc_id come first; repeated
    rows are written each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _library_cache(spec)
        shard, page, first = TaskContext.get().partitionId(), 0, 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for start, texts in text_blocks(batch.column(1), PAGE_CHARS):
                raw = [r + end for r in library.encode_texts(texts)]
                ids = np.frombuffer(b"".join(raw), "<u4")
                words, offsets = pack(ids)
                row = {
                    "shard": shard, "page": page, "first": first, "n_ids": len(ids),
                    "doc_ids": batch.column(0).slice(start, len(texts)).to_pylist(), "lengths": [len(r) // 4 for r in raw],
                    "offsets": offsets.astype("<i4").tobytes(), "words": words.tobytes(),
                }
                yield pa.RecordBatch.from_pylist([row], _ARROW)
                page, first = page + 1, first + len(ids)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, PAGE_SCHEMA).write.option("compression", "none").parquet(path)


_ARROW = pa.schema(
    [("shard", pa.int32()), ("page", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()),
     ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
     ("offsets", pa.binary()), ("words", pa.binary())]
)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: doc_id, start (ids before it in the whole file), n_tokens, ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    pages = spark.read.schema(PAGE_SCHEMA).parquet(path)
    # One row per shard, of which there are as many as writing tasks.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = pages.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, n_ids, doc_ids, lengths, offsets, words = (c[row] for c in batch.columns)
                ids = unpack(np.frombuffer(words.as_buffer(), "<u8"), np.frombuffer(offsets.as_buffer(), "<i4"), n_ids.as_py())
                raw = ids.astype("<u4").tobytes()
                length = lengths.values.to_numpy()
                ends = np.cumsum(length)
                parts = [raw[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start.as_py() + ends - length), lengths.values, pa.array(parts, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    placed = pages.join(F.broadcast(shards), "shard").select(
        (F.col("shard_start") + F.col("first")).alias("start"), "n_ids", "doc_ids", "lengths", "offsets", "words"
    )
    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
