"""Language-model scores against a plain count of n-grams; the texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

from metricmill.llm import language_model

TEXTS = [
    (1, "The cat sat on the mat."), (2, "the  cat\tsat"), (3, None), (4, ""), (5, " \n "), (6, "The cat sat on the mat."),
    (6, "The cat sat on the mat."), (None, "the dog sat"), (8, "a " * 500 + "cat"), (9, "unseen words only"), (10, "ÄB äb ÄB on the"),
    (11, "x" * 3_000), (12, "the cat sat on a dog"), (14, "dog"), (16, "sat on the mat. the cat"),
]


def tokens_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return ["<s>", *[w for w in re.split(r"[\x20\x09-\x0D]+", lower) if w], "</s>"]


def expected(rows, order: int, prior: float):
    """Every row's scores, from counts of whole n-grams."""
    train = [tokens_of(t) for i, t in rows if i is not None and i % 2 == 0]
    grams = Counter(tuple(t[i - m : i + 1]) for t in train for m in range(order) for i in range(m, len(t)))
    n = sum(c for g, c in grams.items() if len(g) == 1 and g != ("<s>",))
    v = sum(len(g) == 1 and g != ("<s>",) for g in grams)

    def chance(gram):
        if len(gram) == 1:
            return (grams[gram] + 1) / (n + v + 1)
        return (grams[gram] + prior * chance(gram[1:])) / (grams[gram[:-1]] + prior)

    for doc_id, text in rows:
        t = tokens_of(text)
        yield (doc_id, doc_id is None or doc_id % 2 == 1, len(t) - 1, sum(grams[(w,)] > 0 for w in t[1:]), n,
               sum(log10(chance((w,))) for w in t[1:]), sum(log10(chance(tuple(t[max(0, i - order + 1) : i + 1]))) for i in range(1, len(t))))


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_those_from_plain_counts(spark, order, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1_500)  # several blocks
    docs = spark.createDataFrame([(*r, "clash") for r in TEXTS], "doc_id long, text string, block string")
    got = language_model.score_documents(docs, F.col("doc_id") % 2 == 1, order, 5).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[2])
    for a, b in zip(sorted(map(tuple, got), key=key), sorted(expected(TEXTS, order, 5), key=key), strict=True):
        assert a[:5] == b[:5]
        assert a[5:] == pytest.approx(b[5:], rel=1e-9)


def test_empty_table_and_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert language_model.score_documents(docs.limit(0), F.lit(True)).count() == 0
    row = language_model.score_documents(docs, F.lit(True)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0.0, 0.0)
