"""Every operator of this package applied to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.llm import (
    bpe,
    decontamination,
    exact_dedup,
    language_id,
    language_model,
    license_scan,
    near_dedup,
    phrases,
    quality,
    sharding,
    token_files,
    warc,
)
from metricmill.sources.tables import checkpointed, fresh_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For each document the copy that stays, the number of equal texts and their digest."""
    return exact_dedup.find_copies(_table(spark, root, "documents"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in each document, with their places."""
    return license_scan.scan(_table(spark, root, "documents"))


def packed_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of each document in a token file, as read back from it."""
    path = fresh_path(spark, "tokens")
    token_files.write_tokens(_table(spark, root, "documents"), path, bpe.read_spec(bpe.tokenizer_path()))
    tokens = token_files.read_tokens(spark, path)
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Size, digest and record type of each page, as read back from web archives."""
    path = fresh_path(spark, "archives")
    warc.write_archives(_table(spark, root, "pages"), path)
    page_of = lambda c: F.try_to_number(F.split_part(c, F.lit(":"), F.lit(3)), F.lit("9" * 19)).cast("long")
    records = warc.read_archives(spark, path).select(
        page_of(F.col("record_id")).alias("page_id"), "type", page_of(F.col("refers_to")).alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
    )
    records = checkpointed(records)
    responses, revisits = records.where("type = 'response'"), records.where("type = 'revisit'")
    first = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = revisits.drop("payload_bytes", "payload_digest").join(first, "refers_to")
    return responses.unionByName(revisits).select("page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of each document among 40 shards of nearly equal size."""
    return sharding.shard_documents(_table(spark, root, "documents"), 40)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from two thirds of them."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = language_id.predict(docs, language_id.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    both = bpe.encode(docs, bpe.read_spec(bpe.tokenizer_path()), decoded_col="decoded")
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_dedup.find_groups(_table(spark, root, "documents")).drop("text_key")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return decontamination.find_contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for each document, learned from the labelled ones, and whether it is kept."""
    docs = _table(spark, root, "documents")
    return quality.classify(docs, quality.train(docs, _table(spark, root, "labels")))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """The log-probability of each document, from a language model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score_documents(_table(spark, root, "documents"), held_out)


def word_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, root, "documents"))
