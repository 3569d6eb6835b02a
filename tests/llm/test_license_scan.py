"""License notices of related licenses, changed ones and word salad; the texts are made up around the licenses' own opening words."""

from __future__ import annotations

import re

import pytest

from metricmill.llm import license_scan

CC = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
GNU = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published"
APACHE = "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License."
MPL = ("The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); "
       "you may not use this file except in compliance with the License.")
FILLER = "some of the words of the text are subject to the use of this and or the other " * 40

CASES = [
    (CC.format(""), "cc-by"), (CC.format("-NonCommercial-ShareAlike"), "cc-by-nc-sa"), (CC.format("-ShareAlike"), "cc-by-sa"),
    (CC.format("-NonCommercial"), "cc-by-nc"), (GNU.format("program", ""), "gpl"), (GNU.format("library", "Lesser "), "lgpl"),
    (GNU.format("program", "Affero "), "agpl"), (MPL, "mpl-1.1"), (APACHE, "apache-2"), (APACHE + " word " * 30 + CC.format(""), "apache-2,cc-by"),
    # A word added, one lost and one changed.
    ("this program really is free software you can redistribute it and or modify it under terms of the gnu general public licence", "gpl"),
    ("attribution commons creative a under licensed is work this", ""),
    ("commons attribution creative commons a creative under a licensed under is licensed work is this work", ""),
    (FILLER, ""), (FILLER + CC.format("") + FILLER, "cc-by"), ("", ""), (None, ""),
]


def test_labels(spark):
    rows = [(i, text, "clash") for i, (text, _) in enumerate(CASES)]
    got = {r.doc_id: r for r in license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string, notice string")).collect()}
    assert {i: got[i].labels for i in got} == {i: want for i, (_, want) in enumerate(CASES)}
    assert got[0].score == pytest.approx(1) and got[11].score < 0.5 and got[12].score < 0.5


def test_base_columns_equal_a_plain_search(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text")
    got = {r.doc_id: r for r in license_scan.scan(docs).collect()}
    for doc_id, text in docs.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        r = got[doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
