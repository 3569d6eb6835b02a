"""A document classifier trained by two views that teach each other.

One view sees only what a text looks like, the other only what is known about
the document: its source, language and length.  Each is a logistic regression
on labelled documents.  Over some rounds each labels the unlabelled documents
that it is sure of, and the other learns from them.  The views are then
calibrated together on labelled documents that neither has seen, which decides
how much each counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricmill.llm.decontamination import words
from metricmill.llm.license_scan import words as words_of

SAMPLE_ROWS = 12_000  # labelled documents learned from, and as many unlabelled ones, at most
ROUNDS = 3
SURE = 0.98  # probability from which a view's own label teaches the other
GOOD_KEPT = 0.998  # share of good documents that the threshold must keep
WORD_DOCS, WORD_SHARE, MAX_WORDS = 5, 0.8, 1_000  # for the list of abusive words
SLOTS = 32  # sources and languages are told apart by so many hash values each

_UPPER, _LOWER, _DIGIT = (bytes(range(*r)) for r in ((65, 91), (97, 123), (48, 58)))
_SPACE, _STOP = b" \t\r\x0b\x0c\n", b".,;:?'\"-()"
_OTHER = bytes(b for b in range(128) if b not in _UPPER + _LOWER + _DIGIT + _SPACE + _STOP)


def text_view(text: bytes | None, abusive: frozenset[bytes]) -> list[float]:
    """What a text looks like: shares of kinds of characters, repetition, word lengths and abusive words."""
    text = text or b""
    n = max(len(text), 1)
    share = lambda kind: (n - len(text.translate(None, kind))) / n if text else 0.0
    upper, other = share(_UPPER), share(_OTHER)
    found = words(text)
    counts = Counter(found)
    lines = text.split(b"\n")
    lengths = len(b"".join(found)) / max(len(found), 1)
    return [
        upper, min(upper, 0.1), other, min(other, 0.02), share(_DIGIT), share(_STOP), share(_SPACE),
        len(counts) / max(len(found), 1), max(counts.values(), default=0) / max(len(found), 1), len(set(lines)) / len(lines),
        min(lengths, 20.0), np.log1p(len(found)), float(min(len(abusive & counts.keys()), 3)), float(not found),
    ]


def metadata_view(source_slot: int, lang_slot: int, n_chars: int | None) -> list[float]:
    """What is known beside the text."""
    out = [0.0] * (2 * SLOTS + 2)
    out[source_slot] = out[SLOTS + lang_slot] = 1.0
    out[-2:] = np.log1p(max(n_chars or 0, 0)), float(n_chars is None)
    return out


@dataclass
class Logistic:
    """A logistic regression on standardised columns."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> Logistic:
        """By Newton's method, with a penalty on large weights."""
        mean, scale = x.mean(axis=0), x.std(axis=0)
        scale[scale < 1e-9] = 1.0
        model = cls(mean, scale, np.zeros(x.shape[1] + 1))
        z = model._columns(x)
        penalty = np.diag([ridge] * x.shape[1] + [1e-6])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(z @ model.weights, -30, 30)))
            slope = z.T @ (p - y) + penalty @ model.weights
            step = np.linalg.solve((z.T * (p * (1 - p) + 1e-6)) @ z + penalty, slope)
            model.weights = model.weights - step
            if np.abs(step).max() < 1e-6:
                break
        return model

    def _columns(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([np.clip((x - self.mean) / self.scale, -20, 20), np.ones((len(x), 1))])

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self._columns(x) @ self.weights, -30, 30)


@dataclass
class Classifier:
    """Both views, how they are combined, and the score from which a document is good."""

    abusive: frozenset[bytes]
    views: tuple[Logistic, Logistic]
    combined: Logistic
    threshold: float

    def score(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        both = np.column_stack([v.logit(x) for v, x in zip(self.views, (text, metadata))])
        return 1 / (1 + np.exp(-self.combined.logit(both)))


def co_train(labelled: tuple[np.ndarray, np.ndarray], good: np.ndarray, unlabelled: tuple[np.ndarray, np.ndarray], abusive: frozenset[bytes]) -> Classifier:
    """Train on both views of labelled and unlabelled documents; every third labelled one is for calibration."""
    held = np.arange(len(good)) % 3 == 2
    known, y = [x[~held] for x in labelled], good[~held]
    lessons = [(x, y) for x in known]
    for _ in range(ROUNDS):
        views = [Logistic.fit(*lesson) for lesson in lessons]
        logits = [v.logit(x) for v, x in zip(views, unlabelled)]
        sure = [np.abs(z) >= np.log(SURE / (1 - SURE)) for z in logits]
        # Each view learns the true labels and what the other one is sure of.
        lessons = [
            (np.vstack([known[i], unlabelled[i][sure[1 - i]]]), np.concatenate([y, logits[1 - i][sure[1 - i]] > 0])) for i in (0, 1)
        ]
    views = [Logistic.fit(*lesson) for lesson in lessons]
    both = np.column_stack([v.logit(x[held]) for v, x in zip(views, labelled)])
    model = Classifier(abusive, tuple(views), Logistic.fit(both, good[held]), 0.5)
    scores = model.score(*(x[held] for x in labelled))[good[held] > 0]
    model.threshold = float(min(0.5, np.quantile(scores, 1 - GOOD_KEPT))) if len(scores) else 0.5
    return model


_COLUMNS = ("doc_id", "text", "source_slot", "lang_slot", "n_chars")


def _views(docs: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """The columns that the views are made from, and those in ``also``; source, lang and n_chars may be missing."""
    slot = lambda c: F.pmod(F.xxhash64(F.col(c) if c in docs.columns else F.lit("")), F.lit(SLOTS)).cast("int")
    chars = F.col("n_chars").cast("long") if "n_chars" in docs.columns else F.length("text").cast("long")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                       slot("source").alias("source_slot"), slot("lang").alias("lang_slot"), chars.alias("n_chars"), *also)


def _sampled(rows: DataFrame, n: int) -> DataFrame:
    """About ``n`` rows at most, chosen by a hash of doc_id."""
    share = min(1.0, n / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))


def _features(batch: pa.RecordBatch, abusive: frozenset[bytes]) -> tuple[np.ndarray, np.ndarray]:
    _, text, source, lang, chars = (c.to_pylist() for c in batch.columns[:5])
    return np.array([text_view(t, abusive) for t in text]), np.array([metadata_view(*m) for m in zip(source, lang, chars)])


def train(docs: DataFrame, labels: DataFrame) -> Classifier | None:
    """A classifier from ``labels`` (doc_id, quality, toxic), or None if they don't hold both kinds.

    Good documents have quality 1 and aren't toxic.  At most about
    ``SAMPLE_ROWS`` labelled documents, and as many without a label, are used.
    """
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"), F.max(F.coalesce("toxic", F.lit(0)) == 1).alias("toxic")
    )
    sample = F.broadcast(_sampled(labels, SAMPLE_ROWS))
    known = docs.select("doc_id", "text").join(sample, "doc_id")
    seen = known.select("toxic", F.explode(F.array_distinct(words_of(F.col("text")))).alias("word")).groupBy("word")
    seen = seen.agg(F.count("*").alias("n"), F.avg(F.col("toxic").cast("int")).alias("share"))
    seen = seen.where((F.col("n") >= WORD_DOCS) & (F.col("share") >= WORD_SHARE)).orderBy(F.desc("n"), "word").limit(MAX_WORDS)
    abusive = frozenset(r["word"].encode() for r in seen.collect())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, metadata = _features(batch, abusive)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(5), *(pa.array([r.astype("<f4").tobytes() for r in x], pa.binary()) for x in (text, metadata))],
                ["doc_id", "good", "text", "metadata"],
            )

    rows = _views(docs)
    unlabelled = _sampled(docs.select("doc_id"), SAMPLE_ROWS).select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    picked = sample.select("doc_id", "good").unionByName(unlabelled.join(labels, "doc_id", "left_anti").withColumn("good", F.lit(None).cast("boolean")))
    out = rows.join(F.broadcast(picked), "doc_id").mapInArrow(run, "doc_id long, good boolean, text binary, metadata binary")
    out = sorted(out.collect(), key=lambda r: (r["doc_id"], bytes(r["text"])))
    with_label, without = [r for r in out if r["good"] is not None], [r for r in out if r["good"] is None]
    good = np.array([r["good"] for r in with_label], float)
    if len(good) < 6 or len({*good[np.arange(len(good)) % 3 != 2]}) < 2:
        return None

    def both(rows: list) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.frombuffer(b"".join(r[k] for r in rows), "<f4").reshape(len(rows), len(out[0][k]) // 4).astype(float) for k in ("text", "metadata"))

    return co_train(both(with_label), good, both(without), abusive)


def classify(docs: DataFrame, model: Classifier | None, also: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, score (0 to 1) and kept for every whole text of ``docs``; without a model all are kept, with score 1.

    A null text counts as empty.  Repeated rows get a result each.  The columns
    of ``docs`` named in ``also`` follow.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(*_features(batch, model.abusive)) if model and batch.num_rows else np.ones(batch.num_rows)
            kept = score >= (model.threshold if model else 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array(kept), *batch.columns[5:]], ["doc_id", "score", "kept", *also])

    schema = StructType.fromDDL("doc_id long, score double, kept boolean")
    return _views(docs, also).mapInArrow(run, StructType(schema.fields + [docs.schema[c] for c in also]))
