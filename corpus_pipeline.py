"""From a table of documents to token ids for training, in five stages.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` from a
folder and applies the stages in order.  Each works on what the one before
kept, written to the shared work folder, so a lost executor repeats one stage
at most.  What becomes of a row depends on its own text: a doc_id may be null or
stand for several texts.  Of copies, one with a doc_id stays before one without.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.llm import bpe, decontamination, exact_dedup, near_dedup, quality
from metricmill.sources.tables import fresh_path

NEAR_PERCENT = 80  # of their shingles that near copies share at least


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id, null or not, and text_key are together in ``dropped``."""
    dropped = dropped.select("doc_id", "text_key").distinct()
    same = docs["doc_id"].cast("long").eqNullSafe(dropped["doc_id"]) & (docs["text_key"] == dropped["text_key"])
    return docs.join(dropped, same, "left_anti")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    rows = docs.withColumn("row", F.struct(*docs.columns))
    return quality.classify(rows, model, also=("row",)).where("kept").select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, white space aside."""
    found = exact_dedup.find_copies(docs)
    keyed = docs.withColumn("text_key", F.sha2(exact_dedup.normalised(F.col("text")), 256))
    out = _without(keyed, found.where("not kept").withColumnRenamed("text_sha256", "text_key"))
    # Rows that repeat both the id and the text of the one that stays are told apart by nothing; the longest text stays.
    if not found.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1").isEmpty():
        longest = F.max_by(F.struct(*docs.columns), F.struct(F.length("text"), "text"))
        out = out.groupBy(F.col("doc_id").alias("id"), "text_key").agg(longest.alias("row")).select("row.*")
    return out.select(*docs.columns)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    keyed = docs.withColumn("text_key", near_dedup.text_key(F.col("text")))
    return _without(keyed, near_dedup.find_groups(docs, NEAR_PERCENT).where("not kept")).select(*docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    keyed = docs.withColumn("text_key", near_dedup.text_key(F.col("text")))
    found = decontamination.find_contaminated(keyed, spark.read.parquet(f"{folder}/benchmark.parquet"), also=("text_key",))
    return _without(keyed, found).select(*docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, their number, and whether they decode to the same text."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    both = bpe.encode(texts, bpe.read_spec(bpe.tokenizer_path()), decoded_col="decoded")
    return both.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), (F.col("decoded") == F.col("text")).alias("lossless"))


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", dissimilar_documents),
    ("benchmark items", clean_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last stage over all ``documents`` of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
