"""Dealing documents into shards of nearly equal size, equal texts together.

Texts are ordered by a hash and fall into ``CELLS`` cells, so that equal texts
share one.  The cells are cut into contiguous runs, one per shard, with the
smallest possible largest run: a binary search over the capacity, each checked
by filling shards greedily.  Only the cells' sizes reach the driver; there are
never more of them, however large the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.sources.tables import fresh_path

CELLS = 1 << 16
ROW_BYTES = 16  # what a document takes beside its text
PART_ROWS = 1 << 17  # rows numbered together


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """The shard of each of the ordered ``sizes``: contiguous runs whose largest sum is as small as can be."""

    def fill(capacity: int) -> list[int]:
        out, shard, room = [], 0, capacity
        for size in sizes:
            if size > room:
                shard, room = shard + 1, capacity
            room -= size
            out.append(shard)
        return out

    low, high = max(sizes, default=0), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if fill(middle)[-1] < shards:
            high = middle
        else:
            low = middle + 1
    return fill(low)


def assign(cells: dict[int, int], shards: int) -> dict[int, int]:
    """The shard of each cell, given the cells' sizes.

    A cell that is larger than an equal share gets a shard of its own, so that
    it doesn't set the capacity of the others; the rest is cut evenly.
    """
    rest, out, free = dict(cells), {}, shards
    for cell in sorted(cells, key=lambda c: (-cells[c], c)):
        if free < 2 or cells[cell] * free <= sum(rest.values()):
            break
        free -= 1
        out[cell] = free
        del rest[cell]
    order = sorted(rest)
    return out | dict(zip(order, cut_points([rest[c] for c in order], free)))


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot and grown_shard for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 16.  Slots count up from 0 within a
    shard.  Equal texts, null ones among the empty ones, share a shard; one that
    many rows repeat may therefore fill a shard beyond its equal share.
    Repeated rows get a slot each.  ``law`` is always "bytes" and grown_shard
    null: with other shard counts the documents are dealt anew.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.pmod(F.xxhash64(text), F.lit(CELLS)).cast("int").alias("cell"),
    )
    path = fresh_path(spark, "shard-sizes")
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)

    found = rows.groupBy("cell").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    shard_of = assign({r["cell"]: r["size"] for r in found}, shards)

    # Rows are numbered in parts of a cell, so that a text of which there are many copies is spread out.
    plan = spark.createDataFrame(
        [(r["cell"], shard_of[r["cell"]], -(-r["n"] // PART_ROWS)) for r in found], "cell int, shard int, parts long"
    )
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    placed = rows.join(F.broadcast(plan), "cell").withColumn("part", part).drop("parts")
    before = Window.partitionBy("shard").orderBy("cell", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "cell", "part").agg(F.count("*").alias("n"))
    starts = starts.select("cell", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("cell", "part").orderBy("doc_id", "size"))
    numbered = placed.withColumn("within", within).join(F.broadcast(starts), ["cell", "part"])
    return numbered.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("start") + F.col("within") - 1).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
