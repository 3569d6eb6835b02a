"""Stages of the corpus pipeline, on small rows made up here."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string"


def numbered(first: int, last: int) -> str:
    """Invented words, each of them once, so that every five-word shingle is distinct."""
    return " ".join(f"word{i}" for i in range(first, last))


def test_near_copies_from_four_fifths_up(spark):
    # Of 100 shingles in either text, 90 are shared: 82 % of the union.  The third shares 78 % with the first.
    docs = spark.createDataFrame([(1, numbered(0, 104)), (2, numbered(10, 114)), (3, numbered(-12, 92))], SCHEMA)
    assert sorted(r["doc_id"] for r in corpus_pipeline.dissimilar_documents(spark, docs, "").collect()) == [1, 3]


def kept(df) -> list[tuple]:
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=repr)


def test_exact_copies_without_or_with_shared_ids(spark):
    rows = [(None, "a b"), (None, "c"), (None, "c"), (None, "twice"), (1, "twice"), (5, "x y"), (5, "xy"), (5, "other"), (6, "other"), (6, "own")]
    out = corpus_pipeline.distinct_documents(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert kept(out) == sorted([(None, "a b"), (None, "c"), (1, "twice"), (5, "x y"), (5, "other"), (6, "own")], key=repr)


def test_near_copies_without_or_with_shared_ids(spark):
    a, b = numbered(0, 200), numbered(1_000, 1_200)
    rows = [(None, a), (None, a + " end"), (7, b), (8, b + " end"), (8, "a text of its own"), (None, "one more"), (9, None)]
    out = kept(corpus_pipeline.dissimilar_documents(spark, spark.createDataFrame(rows, SCHEMA), ""))
    assert len([t for i, t in out if t and t.startswith("word0 ")]) == 1
    assert [r for r in out if not (r[1] or "").startswith("word0 ")] == sorted([(7, b), (8, "a text of its own"), (None, "one more"), (9, None)], key=repr)


def test_benchmark_items_without_or_with_shared_ids(spark, tmp_path):
    item = numbered(0, 30) + ". " + numbered(40, 50) + "."
    spark.createDataFrame([(1, item), (2, numbered(60, 90))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, "see " + item), (None, "clean"), (3, item), (3, "clean too"), (4, None)]
    out = corpus_pipeline.clean_documents(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert kept(out) == sorted([(None, "clean"), (3, "clean too"), (4, None)], key=repr)


def test_rejected_texts_without_or_with_shared_ids(spark, tmp_path):
    good, bad = "A plain sentence about some town, number {}.", "$$$ ### {} @@@ !!! %%%"
    rows = [(i, (good if i % 2 else bad).format(i)) for i in range(60)]
    spark.createDataFrame([(i, i % 2, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    odd = [(None, good.format(70)), (None, bad.format(70)), (99, good.format(71)), (99, bad.format(71))]
    out = corpus_pipeline.good_documents(spark, spark.createDataFrame(rows + odd, SCHEMA), str(tmp_path))
    assert kept(out) == sorted([r for r in rows + odd if r[1].startswith("A")], key=repr)
