"""Mined phrases against a plain count of all phrases; the texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from metricmill.llm import phrases


def made_up(n: int) -> list[tuple]:
    """Texts of few words, some of which often stand together, with odd ones among them."""
    rng = random.Random(5)
    fixed = ["New York City", "in spite of", "as well as", "of  the", "New\tYork  Times"]
    rows = [(i, " ".join(rng.choice(fixed) if rng.random() < 0.3 else rng.choice("abcdefgh") + rng.choice([",", ".", "", "", "", "\n"])
                         for _ in range(rng.randrange(60))), rng.choice(["en", "de", None])) for i in range(n)]
    return rows + [(None, None, "en"), (1, "", None), (7, "a a a a a a", "fr"), (7, "a a a a a a", "fr"), (8, "x" * 2_000 + " " + "a b " * 900, "en"), (9, "!?", "es")]


def expected(rows, least: int, top: int) -> list[tuple]:
    """The phrases as the definition has them, with every phrase counted."""
    f, n = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        n[lang] += 0
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").lower()):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + m]) for m in range(1, 5) for i in range(len(words) - m + 1))
    long = [p for p in f if len(p) > 2 and f[p] >= least]
    out = {}
    for p in long:
        lang, words = p[0], p[1:]
        inside = lambda q: q[0] == lang and len(q) > len(p) and any(q[i : i + len(words)] == words for i in range(1, len(q)))
        if any(inside(q) and 100 * f[q] >= 80 * f[p] for q in long):
            continue
        score, _, l, r = min((2_000_000 * f[p] // (f[lang, *words[:k]] + f[lang, *words[k:]]), k, f[lang, *words[:k]], f[lang, *words[k:]]) for k in range(1, len(words)))
        out.setdefault(lang, []).append((-score, -f[p], " ".join(words), l, r))
    return [(lang, i + 1, w, -a, l, r, n[lang], -s) for lang, found in out.items() for i, (s, a, w, l, r) in enumerate(sorted(found)[:top])]


@pytest.mark.parametrize("sample,least,top", [(10, 30, 50), (0, 30, 2_000), (1, 5, 2_000), (100, 3, 10)])
def test_phrases_equal_those_from_a_full_count(spark, monkeypatch, sample, least, top):
    monkeypatch.setattr(phrases, "SAMPLE_PERCENT", sample)  # without a sample, every phrase comes from failures of the border
    monkeypatch.setattr(phrases, "_BUCKET_BYTES", 5_000)
    monkeypatch.setattr(phrases, "_HELD_KEYS", 3_000)
    monkeypatch.setattr(phrases, "_HELD_BYTES", 4_000)
    rows = made_up(300)
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, n int")
    assert sorted(map(tuple, phrases.collocations(docs, least, top).collect())) == sorted(expected(rows, least, top))


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_texts_without_words(spark):
    rows = [(1, "...", "en"), (2, None, "de"), (3, " ", None)]  # made up for this test
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert phrases.collocations(docs).count() == 0
    some = docs.unionByName(spark.createDataFrame([(4, "a b. " * 30, "en")], docs.schema))  # in a partition of its own
    assert [tuple(r) for r in phrases.collocations(some).collect()] == [("en", 1, "a b", 30, 30, 30, 60, 1_000_000)]
