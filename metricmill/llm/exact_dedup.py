"""Exact de-duplication with an extendible-hash index on shared files.

Texts are compared without white space, byte by byte within a key.  Keys go into
buckets by their leading bits; the directory of buckets doubles as long as one of
them is overfull, so a bucket is a range of keys that one task can own.  The
owner gets the texts of its range, each once however many rows repeat it, compares
those with the same key, chooses the copy that stays, and chains the entries of
different texts whose keys collide.  The entries are the index, a set of shared
files, where documents look theirs up by key and digest.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.sources.tables import fresh_path

BUCKET_ENTRIES = 1 << 15  # keys that one owner handles
FIRST_DEPTH = 4
MAX_DEPTH = 16  # so the directory has 65,536 buckets at most


def normalised(text: Column) -> Column:
    """``text`` without spaces and the five white-space control characters; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for space in " \t\n\x0b\x0c\r":
        out = F.replace(out, F.lit(space), F.lit(""))
    return out


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared work folder."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _leading_bits(key: Column, depth: int) -> Column:
    return F.shiftrightunsigned(key, 64 - depth).cast("int")


def directory(keys: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> dict[int, int]:
    """For each leading ``MAX_DEPTH`` bits in use, the depth of the bucket that holds them.

    Starts with ``FIRST_DEPTH`` bits and splits every bucket that holds more
    than ``bucket_entries`` distinct keys by one more bit, until none does.
    """
    cells = {r[0]: r[1] for r in keys.select("key").distinct().groupBy(_leading_bits(F.col("key"), MAX_DEPTH).alias("cell")).count().collect()}
    depth_of = dict.fromkeys(cells, FIRST_DEPTH)
    for depth in range(FIRST_DEPTH, MAX_DEPTH):
        fill: dict[int, int] = {}
        for cell, n in cells.items():
            if depth_of[cell] == depth:
                fill[cell >> MAX_DEPTH - depth] = fill.get(cell >> MAX_DEPTH - depth, 0) + n
        for cell in cells:
            if depth_of[cell] == depth and fill[cell >> MAX_DEPTH - depth] > bucket_entries:
                depth_of[cell] = depth + 1
    return depth_of


def find_copies(docs: DataFrame, key: Column | None = None, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for every row of ``docs``.

    Of equal texts the one with most characters stays, then the smallest
    doc_id.  Null and empty texts are equal.  Rows that repeat both doc_id and
    text count as copies with the same id.  ``key`` replaces the 64-bit hash of
    the normalised text, which is called norm.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("norm", normalised(F.col("text")))
    rows = rows.withColumn("key", (F.xxhash64("norm") if key is None else key).cast("long"))
    keys = _written(rows.select("doc_id", "key", F.sha2("norm", 256).alias("digest")), "text-keys")
    depths = spark.createDataFrame([*directory(keys, bucket_entries).items()], "cell int, depth int")

    # Rows that repeat a text to the last byte meet before the shuffle, so no owner gets them one by one.
    texts = rows.groupBy("key", "text").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    placed = texts.withColumn("cell", _leading_bits(F.col("key"), MAX_DEPTH)).join(F.broadcast(depths), "cell")
    owned = placed.withColumn("bucket", F.expr(f"shiftright(cell, {MAX_DEPTH} - depth)")).repartition("depth", "bucket")

    # In the owner's task: one number per text ranks copies by length and then by id, so that comparing them needs no sort.
    ids, last_id = F.lit(Decimal(1 << 64)), F.lit(Decimal((1 << 63) - 1))
    rank = F.length("text").cast("decimal(10,0)") * ids + (last_id - F.col("doc_id").cast("decimal(19,0)"))
    entries = owned.groupBy("depth", "bucket", "key", normalised(F.col("text")).alias("norm")).agg(F.max(rank).alias("rank"), F.sum("n").alias("group_size"))
    entry = F.struct(F.sha2("norm", 256).alias("digest"), (last_id - F.col("rank") % ids).cast("long").alias("keep_id"), "group_size")
    index = _written(entries.groupBy("depth", "bucket", "key").agg(F.collect_list(entry).alias("chain")).select("key", "chain"), "text-index")

    found = keys.join(index.select("key", F.inline("chain")), ["key", "digest"])
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), F.col("digest").alias("text_sha256"))
