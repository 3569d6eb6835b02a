"""Text operators against brute-force versions and exact round trips, on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from metricmill.llm import bpe, decontamination, exact_dedup, language_id, license_scan, near_dedup, packing, quality, sharding, token_files, warc

# Invented words; the rows below are made up for these tests.
WORDS = [a + b + c for a in ("ba", "ke", "li", "mo") for b in ("", "ra", "tu", "né") for c in ("n", "s", "", "ck")]
SCHEMA = "doc_id long, text string, keep_id long, n int"  # keep_id and n clash with names that operators use


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def rows() -> list[tuple]:
    rng = random.Random(3)
    base = prose(rng, 120)
    near = [" ".join("changed" if i == k else w for i, w in enumerate(base.split())) for k in (10, 60, 119)]
    texts = [None, "", " \t\n", "one", "One two", "one two", base, base.replace(" ", "\n"), base + " ", *near, prose(rng, 30_000), "é\x00\x85 <|endoftext|> 🙂"]
    texts += [prose(rng, rng.randint(1, 80)) for _ in range(40)]
    return [(100 - i, t, None, i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def texts():
    return {r[0]: r[1] or "" for r in rows()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("weak_key", [False, True])
def test_exact_copies(docs, texts, weak_key):
    from pyspark.sql import functions as F

    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", t)].append(i)
    want = {}
    for norm, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i]), i))
        want |= {i: (keep, len(ids), i == keep, hashlib.sha256(norm.encode()).hexdigest()) for i in ids}
    # A key that many texts share makes chains, and a small bucket makes the directory double.
    key = F.length("norm") % 5 if weak_key else None
    got = exact_dedup.find_copies(docs, key, bucket_entries=4 if weak_key else exact_dedup.BUCKET_ENTRIES)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want


def test_near_copies(docs, texts):
    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", t.lower())
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    name = {i: i for i in sets}
    for _ in sets:  # until no label moves on
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
    got = near_dedup.find_groups(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {i: (len(sets[i]), name[i], name[i] == i) for i in sets}


def test_large_near_groups_are_dealt_out(docs, monkeypatch):
    want = {r["doc_id"]: r["component_id"] for r in near_dedup.find_groups(docs).collect()}
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 2)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 150)
    assert {r["doc_id"]: r["component_id"] for r in near_dedup.find_groups(docs).collect()} == want


def test_links_across_blocks_are_kept(spark, monkeypatch):
    """A made-up chain, each text similar to its neighbours only, between copies of one text with a word changed."""
    rng = random.Random(12)
    words = [f"w{i}" for i in range(400)]
    base = [f"b{i}" for i in range(90)]
    texts = [" ".join(words[i * 6 : i * 6 + 120]) for i in range(40)] + [" ".join(f"c{k}" if k == i else w for k, w in enumerate(base)) for i in range(40)]
    texts += [prose(rng, 60) for _ in range(10)]
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = lambda: {r["doc_id"]: r["component_id"] for r in near_dedup.find_groups(docs).collect()}
    want = groups()
    assert len(set(want.values())) == 12
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 5)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 700)
    assert groups() == want


def test_license_notices(spark):
    notice = next(iter(license_scan.NOTICES))
    changed = notice.replace("copy of", "copy made of")
    data = [(1, "Released under the MIT License. CC BY-NC 4.0"), (2, changed), (3, None), (4, "under the mit"), (5, "Apache License, Version 2.0 under-the MIT license"), (5, "x")]
    got = license_scan.scan(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for r in got) == [
        (1, 10, 2, 1, 5, "cc-by-nc,mit", "cc-by-nc,mit"), (2, 21, 0, None, None, "", "mit"), (3, 0, 0, None, None, "", ""), (4, 3, 0, None, None, "", ""),
        (5, 1, 0, None, None, "", ""), (5, 9, 2, 0, 5, "apache-2,mit", "apache-2,mit"),
    ]


def test_packing_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 1023, 1024, 1025, 4000):
        for high in (2, 50_000, 1 << 63):
            values = rng.integers(0, high, n, dtype=np.uint64)
            values[::9] = 2**64 - 1
            words, offsets = packing.pack(values)
            assert (packing.unpack(words, offsets, n) == values).all()


def test_tokens_match_the_library(spark, docs, texts, tmp_path):
    spec = bpe.read_spec(bpe.tokenizer_path())
    library = Tokenizer.from_str(spec)
    want = {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    both = bpe.encode(docs, spec, decoded_col="decoded")
    assert {r["doc_id"]: (r["ids"], r["decoded"]) for r in both.collect()} == {i: (ids, texts[i]) for i, ids in want.items()}
    assert {r["doc_id"]: r["again"] for r in bpe.decode(both, spec, out_col="again").collect()} == texts

    path = os.path.join(tmp_path, "tokens")
    token_files.write_tokens(docs, path, spec)
    start = 0
    for r in sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r["doc_id"]):
        ids = want[r["doc_id"]] + [0]
        assert (r["start"], r["n_tokens"], bytes(r["ids"])) == (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_archives_round_trip(spark, tmp_path):
    long = "é<p>" * 60_000
    pages = [(1, "http://a.test/", long), (2, None, long), (3, "u", None), (4, "u v", "short"), (5, "u", "short"), (6, "u", "WARC/1.1\r\n\r\n" * 20)]
    path = os.path.join(tmp_path, "warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {int(r["record_id"].split(":")[2]): (r["type"], bytes(r["payload"]).decode()) for r in warc.read_archives(spark, path).collect()}
    assert got == {1: ("response", long), 2: ("revisit", ""), 3: ("response", ""), 4: ("response", "short"), 5: ("response", "short"), 6: ("response", pages[5][2])}


@pytest.mark.parametrize("lost", [1, 2, 3])
def test_lost_segment_is_an_error(spark, tmp_path, lost):
    """A made-up record in three segments, of which one is missing."""
    parts = {1: b"HTTP/1.1 200 OK\r\n\r\nabc", 2: b"defgh", 3: b"ij"}
    total = sum(map(len, parts.values()))
    out = b""
    for n, part in parts.items():
        head = f"WARC/1.1\r\nWARC-Type: {'response' if n == 1 else 'continuation'}\r\nWARC-Record-ID: <urn:x:{n}>\r\nWARC-Segment-Number: {n}\r\nContent-Length: {len(part)}\r\n"
        head += "" if n == 1 else "WARC-Segment-Origin-ID: <urn:x:1>\r\n"
        head += f"WARC-Segment-Total-Length: {total}\r\n" if n == 3 else ""
        out += b"" if n == lost else head.encode() + b"\r\n" + part + b"\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(out)
    with pytest.raises(Exception, match="segment"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_shards(docs, texts):
    got = sharding.shard_documents(docs, 5).collect()
    slots, shards = defaultdict(list), defaultdict(set)
    for r in got:
        data = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
        slots[r["shard"]].append(r["slot"])
        shards[data].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in shards.values())


def test_smallest_largest_run():
    rng = random.Random(5)
    for _ in range(30):
        sizes = [rng.randint(1, 20) for _ in range(9)]
        runs = lambda cuts: max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, 9)))
        best = min(runs((a, b)) for a in range(10) for b in range(a, 10))
        shard = sharding.cut_points(sizes, 3)
        assert max(sum(s for s, k in zip(sizes, shard) if k == n) for n in range(3)) == best


def test_benchmark_items(spark):
    rng = random.Random(8)
    items = [(i, prose(rng, 30) + ". " + prose(rng, 8) + ".") for i in range(30)] + [(40, None), (41, "a"), (42, prose(rng, 300))]
    texts = [(1, prose(rng, 300) + " " + items[3][1].replace("b", "B").replace(".", " ;")), (2, prose(rng, 300)), (3, None), (4, items[-1][1] + " end"), (5, items[5][1][:150])]
    got = decontamination.find_contaminated(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in got.collect()) == [(1, 3), (4, 42)]


def test_benchmark_items_with_a_changed_word():
    rng = random.Random(9)
    items = [(i, prose(rng, 12) + ". " + prose(rng, n) + ".") for i, n in enumerate((2, 4, 6, 9, 20))]
    index = decontamination.ItemIndex(items)
    for item_id, question, answer in index.items:
        whole = question + answer
        for place in (6, len(question) + len(answer) // 2):
            changed = b" ".join([*whole[:place], b"changed", *whole[place + 1 :]])
            assert [m[0] for m in index.matches(b"before " + changed + b" after")] == [item_id]
        assert index.matches(b" ".join(question)) == []


def test_scores_do_not_depend_on_slices(spark, monkeypatch):
    rng = random.Random(10)
    items = [(i, prose(rng, 20 + i) + ". " + prose(rng, 8) + ".") for i in range(30)]
    texts = [(i, t.replace(t.split()[4], "changed", 1)) for i, t in items]
    docs, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = lambda: {(r["doc_id"], r["item_id"]): round(r["score"], 9) for r in decontamination.find_contaminated(docs, benchmark).collect()}
    whole = found()
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 2_000)
    assert len(whole) == 30 and found() == whole


def test_held_out_accuracy(spark, small_root):
    docs = spark.read.parquet(small_root.replace("sf0.001", "sf0.01") + "/documents.parquet")
    found = language_id.predict(docs.where("doc_id % 3 = 1"), language_id.learn(docs.where("doc_id % 3 != 1"))).join(docs, "doc_id").collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in found]) > 0.95

    labels = spark.read.parquet(small_root.replace("sf0.001", "sf0.01") + "/labels.parquet")
    model = quality.train(docs, labels.where("doc_id % 4 != 1"))
    found = quality.classify(docs, model).join(labels.where("doc_id % 4 = 1"), "doc_id").collect()
    assert np.mean([r["kept"] for r in found if r["quality"] and not r["toxic"]]) > 0.95
    assert np.mean([r["kept"] for r in found if not r["quality"]]) < 0.3


def test_empty_tables(spark, empty, docs, tmp_path):
    spec = bpe.read_spec(bpe.tokenizer_path())
    token_files.write_tokens(empty, os.path.join(tmp_path, "t"), spec)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [
        exact_dedup.find_copies(empty), near_dedup.find_groups(empty), license_scan.scan(empty), sharding.shard_documents(empty), bpe.encode(empty, spec),
        token_files.read_tokens(spark, os.path.join(tmp_path, "t")), language_id.predict(empty, language_id.learn(empty.withColumn("lang", empty["text"]))),
        quality.classify(empty, quality.train(empty, labels)), decontamination.find_contaminated(docs, benchmark),
    ]
    assert [r.count() for r in results] == [0] * len(results)
