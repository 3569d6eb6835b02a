"""Language identification by compression.

A compressor that starts from a dictionary of French text needs the fewest
bytes for French.  Every text is compressed with one zstandard raw-content
dictionary per language, and the language with the smallest result wins; a
narrow margin over the next one marks the answer as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import exp

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_TEXTS = 400  # passages of labelled texts that a language is learned from, at most
SAMPLE_CHARS = 1_000  # characters of a passage
SAMPLE_TOTAL = 100_000  # passages of all languages together; with very many languages each gets fewer
PIECE = 8_192  # bytes compressed at a time, so that long texts keep leaning on the dictionary
LEVEL = 5
MIN_MARGIN = 0.01  # share of its size by which the best language must beat the next
SURE_MARGIN = 0.03  # margin with which about five answers in six are right; confidence rises with it from a half towards 1


def learn(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for each ``lang`` from a bounded sample of passages of its texts.

    Reads ``lang`` and ``text`` and ignores rows where either is null or
    empty.  A hash of the text draws both the texts, copies counting once, and the
    place in each where its passage begins, so every part of a text is as likely
    as any other, and neither row order nor partitioning matters.
    """
    rows = labelled.select("lang", "text").where("lang is not null and length(text) > 0")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    per_language = max(1, min(SAMPLE_TEXTS, SAMPLE_TOTAL // len(counts)))
    steps = 1 << 30
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, int(steps * min(1, 2 * per_language / n)))])
    rows = rows.withColumn("draw", F.xxhash64("text"))
    rows = rows.where(F.pmod("draw", F.lit(steps)) <= share[F.col("lang")])
    begin = 1 + F.pmod(F.xxhash64("draw"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1)
    sample = rows.select("lang", "draw", F.substring("text", begin.cast("int"), F.lit(SAMPLE_CHARS)).alias("text")).distinct()
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    sample = sample.withColumn("place", place).where(F.col("place") <= per_language)
    texts: dict[str, list[str]] = {}
    for r in sample.orderBy("lang", "place").collect():
        texts.setdefault(r["lang"], []).append(r["text"].lower())
    return {lang: "\n".join(t).encode() for lang, t in texts.items()}


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    out = []
    for lang, data in dictionaries:
        d = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        d.precompute_compress(level=LEVEL)
        out.append((lang, zstandard.ZstdCompressor(level=LEVEL, dict_data=d, write_content_size=False)))
    return out


def identify(text: str | None, compressors: list[tuple[str, zstandard.ZstdCompressor]]) -> tuple[str, float, bool]:
    """Language, confidence from 0 to 1, and whether the margin is too narrow to trust."""
    if not text or not compressors or not any(map(str.isalpha, text)):
        return "und", 0.0, True
    data = text.lower().encode()
    pieces = [data[i : i + PIECE] for i in range(0, len(data), PIECE)]
    sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in compressors)
    if len(sizes) == 1:
        return sizes[0][1], 1.0, False
    margin = 1 - sizes[0][0] / sizes[1][0]
    return sizes[0][1], 1 - 0.5 * exp(-margin / SURE_MARGIN), margin < MIN_MARGIN


def predict(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """doc_id, lang_pred, score and rejected for every whole text of ``docs``.

    A text that is null or has no letter is ``und``.  Rejected rows keep their
    best guess in lang_pred.  Ties go to the alphabetically first language.
    """
    known = tuple(sorted(dictionaries.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(known)
        for batch in batches:
            found = [identify(t.as_py(), compressors) for t in batch.column(1)]
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.string()), pa.array(columns[1], pa.float64()), pa.array(columns[2], pa.bool_())],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean")
