"""Finding license notices in texts by diagonal voting.

Every pair of neighbouring words is joined with the word pairs of known
notices.  A hit votes for the diagonal "place in the text minus place in the
notice": an unchanged notice puts all its votes on one diagonal, and one with
some words added or lost puts them on neighbouring ones, which are merged.
Votes are only counted after the words themselves have been compared.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Short phrases, which must stand in a text word for word, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Opening words of common license texts, of which some words may differ, and their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "you may not use this file except in compliance with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license": "agpl",
    "the contents of this file are subject to the mozilla public license version 1 1 the license you may not use this file except in compliance with the license": "mpl-1.1",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2",
    "this work is licensed under a creative commons attribution": "cc-by",
    "this work is licensed under a creative commons attribution sharealike": "cc-by-sa",
    "this work is licensed under a creative commons attribution noderivatives": "cc-by-nd",
    "this work is licensed under a creative commons attribution noncommercial": "cc-by-nc",
    "this work is licensed under a creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "this work is licensed under a creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
}
MIN_SHARE = 0.8  # of a notice's word pairs that a text must have
MAX_SHIFT = 3  # words added or lost between two parts of a notice
MIN_PART = 2  # word pairs of a notice that make a part of it
TEXT_END = -1  # the notice number of the row that ends each text

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The lower-cased runs of letters and digits; every character outside ASCII counts as a letter."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def _word_pairs(spark: SparkSession, notices: list[str]) -> DataFrame:
    rows = [(n, i, a, b) for n, text in enumerate(notices) for i, (a, b) in enumerate(pairwise(text.split()))]
    rows.append((TEXT_END, 0, "", None))
    pairs = spark.createDataFrame(rows, "notice int, place int, first string, second string")
    return pairs.withColumn("pair", F.xxhash64("first", "second"))


def _in_order(parts: Column) -> Column:
    """How many word pairs of a merged span stand in the notice's order, and where the first and last of them start.

    ``parts`` are the diagonals with their places, the one with most votes first.
    Each further one adds what continues the notice before or after the words
    that are in order already.
    """
    empty = F.struct(*[F.lit(x).cast("long").alias(c) for c, x in (("n", 0), ("low", 0), ("low_at", 0), ("high", 0), ("high_at", 0))])

    def add(found: Column, part: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.lit(58)), lambda p: F.getbit(part["places"], p) == 1)
        at = lambda p: p + part["diagonal"]
        after = lambda p: (p > found["high"]) & (at(p) > found["high_at"])
        before = lambda p: (p < found["low"]) & (at(p) < found["low_at"])
        new = F.filter(places, lambda p: (found["n"] == 0) | after(p) | before(p))
        low, high = F.array_min(new), F.array_max(new)
        lower, higher = (found["n"] == 0) | (low < found["low"]), (found["n"] == 0) | (high > found["high"])
        more = F.struct(
            (found["n"] + F.size(new)).alias("n"),
            F.when(lower, low).otherwise(found["low"]).cast("long").alias("low"), F.when(lower, at(low)).otherwise(found["low_at"]).cast("long").alias("low_at"),
            F.when(higher, high).otherwise(found["high"]).cast("long").alias("high"), F.when(higher, at(high)).otherwise(found["high_at"]).cast("long").alias("high_at"))
        return F.when(F.size(new) > 0, more).otherwise(found)

    return F.aggregate(parts, empty, add)


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Labels and places of license notices for every row of ``docs``.

    Columns: doc_id, n_words, n_base (places of ``phrases``), first_word and
    last_word (where the first and last of them start; null without any),
    base_labels, labels (those of ``notices`` too), score (the largest share of
    a notice found).  Phrases and notices have from 2 to 60 words.  A null text
    has no words.  Repeated rows give a result each.
    """
    texts, exact = [*phrases, *notices], len(phrases)
    sizes = [len(t.split()) - 1 for t in texts]
    if min(sizes) < 1 or max(sizes) > 59:
        raise ValueError("a phrase or notice needs from 2 to 60 words")
    labels = F.array(*[F.lit(x) for x in (*phrases.values(), *notices.values())])
    size = F.array(*[F.lit(n) for n in sizes])

    # An empty word ends each text; it stands for texts without any hit and tells the number of words.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
                       F.concat(words(F.col("text")), F.array(F.lit(""))).alias("words"))
    spots = rows.select("doc_id", "text_key", "words", F.posexplode("words").alias("at", "word"))
    following = F.get("words", F.col("at") + 1)
    pairs = F.broadcast(_word_pairs(docs.sparkSession, texts))
    same_words = (F.col("word") == F.col("first")) & following.eqNullSafe(F.col("second"))
    hits = spots.withColumn("pair", F.xxhash64("word", following)).join(pairs, "pair").where(same_words)

    # From here on a document's hits stay together.
    hits = hits.select("doc_id", "text_key", "notice", "place", (F.col("at") - F.col("place")).alias("diagonal"))
    votes = hits.repartition("doc_id", "text_key").groupBy("doc_id", "text_key", "notice", "diagonal").agg(
        F.bit_or(F.expr("shiftleft(1L, place)")).alias("places"), F.count("*").alias("copies")
    )
    is_end, is_phrase = F.col("notice") == TEXT_END, F.col("notice").between(0, exact - 1)
    # A lone pair of a notice, such as "of the", says nothing and would join what is far apart.
    votes = votes.where(is_end | is_phrase | (F.bit_count("places") >= MIN_PART))
    by_notice = Window.partitionBy("doc_id", "text_key", "notice").orderBy("diagonal")
    apart = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(by_notice) > MAX_SHIFT).cast("int"), F.lit(0))
    runs = votes.withColumn("apart", apart).withColumn("run", F.sum("apart").over(by_notice))

    pairs_in = F.get(size, F.col("notice"))
    complete = is_phrase & (F.bit_count("places") == pairs_in)
    part = F.when(~is_end & ~is_phrase, F.struct(F.bit_count("places").alias("votes"), "diagonal", "places"))
    found = runs.groupBy("doc_id", "text_key", "notice", "run").agg(
        F.sort_array(F.collect_list(part), asc=False).alias("parts"), F.count_if(complete).alias("n_exact"), F.max("copies").alias("copies"),
        F.min(F.when(complete, F.col("diagonal"))).alias("first_word"), F.max(F.when(complete, F.col("diagonal"))).alias("last_word"),
        F.max("diagonal").alias("diagonal"),
    )
    found = found.withColumn("span", _in_order(F.col("parts"))).withColumn("share", F.when(is_phrase, (F.col("n_exact") > 0).cast("double")).otherwise(F.col("span.n") / pairs_in))
    accepted = F.col("share") >= MIN_SHARE

    # Accepted notices that overlap are one place in the text.
    notice = accepted & ~is_phrase & ~is_end
    start, end = F.when(notice, F.col("span.low_at")), F.when(notice, F.col("span.high_at"))
    so_far = Window.partitionBy("doc_id", "text_key").orderBy(start.asc_nulls_last(), "notice", "run")
    new_place = F.coalesce((start > F.max(end).over(so_far.rowsBetween(Window.unboundedPreceding, -1))).cast("int"), F.lit(0))
    found = found.withColumn("new", new_place).withColumn("spot", F.when(notice, F.sum("new").over(so_far)))
    same_spot = Window.partitionBy("doc_id", "text_key", "spot")
    explains = F.struct("span.n", "share")
    best = notice & (explains == F.max(F.when(notice, explains)).over(same_spot))
    found = found.withColumn("labelled", is_phrase & accepted | F.coalesce(best, F.lit(False)))

    label = F.get(labels, F.col("notice"))
    joined = lambda condition: F.array_join(F.array_sort(F.collect_set(F.when(condition, label))), ",")
    result = found.groupBy("doc_id", "text_key").agg(
        F.max(F.when(is_end, F.col("diagonal"))).cast("long").alias("n_words"), F.sum("n_exact").alias("n_base"),
        F.min("first_word").cast("long").alias("first_word"), F.max("last_word").cast("long").alias("last_word"),
        joined(is_phrase & accepted).alias("base_labels"), joined(F.col("labelled")).alias("labels"),
        F.coalesce(F.max(F.when(~is_end, F.col("share"))), F.lit(0.0)).alias("score"), F.max(F.when(is_end, F.col("copies"))).alias("copies"),
    )
    return result.withColumn("copy", F.explode(F.expr("sequence(1, copies)"))).drop("text_key", "copies", "copy")
