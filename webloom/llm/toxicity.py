"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram of a text is a feature, weighted by its naive Bayes log-count ratio:
how much more often it occurs in toxic training texts than in others. Logistic
regression over the weighted features then learns how far to trust each ratio.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webloom.llm.common import values

#: n-grams of these many bytes, hashed into 2**BITS features.
SIZES, BITS = (5, 8), 20
#: Only n-grams at least this many times (as a logarithm) as frequent in toxic texts count. Evidence for clean text
#: is left out, since any long text would gather enough of it to hide a few toxic words.
LEAST_RATIO = 1.0
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PIECE = 1 << 20
_PLAIN = bytes(b + 32 if 0x41 <= b <= 0x5A else 0x20 if b < 0x30 or 0x3A <= b < 0x61 or 0x7B <= b < 0x80 else b for b in range(256))


class Features:
    """The distinct n-gram features of texts."""

    def __init__(self):
        self._last = np.zeros(1 << BITS, np.int32)

    def _piece(self, text: bytes) -> np.ndarray:
        data = np.frombuffer(b" " + b" ".join(text.translate(_PLAIN).split()) + b" ", np.uint8).astype(np.uint64)
        found, gram = [], data
        for size in range(2, max(SIZES) + 1):
            if len(data) < size:
                break
            gram = (gram[: len(data) - size + 1] << np.uint64(8)) | data[size - 1 :]
            if size in SIZES:
                found.append(((gram + np.uint64(size)) * _MIX) >> np.uint64(64 - BITS))
        return np.concatenate(found).astype(np.int64) if found else np.empty(0, np.int64)

    def __call__(self, text: bytes | None) -> np.ndarray:
        text = text or b""
        grams = np.concatenate([self._distinct(self._piece(text[at : at + _PIECE])) for at in range(0, max(1, len(text)), _PIECE)])
        return self._distinct(grams) if len(text) > _PIECE else grams

    def _distinct(self, grams: np.ndarray) -> np.ndarray:
        places = np.arange(len(grams), dtype=np.int32)
        self._last[grams] = places
        return grams[self._last[grams] == places]


@dataclass
class Model:
    """Weight of each feature, and a constant."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        features = Features()
        sums = np.array([self.weights[features(t)].sum() for t in values(texts)], float)
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -500, 500)))


def log_count_ratios(rows: list[np.ndarray], toxic: np.ndarray, smoothing: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Naive Bayes weight of each feature, and the number of texts that have it.

    The weight is the logarithm of the feature's share among toxic texts over its
    share among the others.
    """
    counts = np.zeros((2, 1 << BITS))
    for row, label in zip(rows, toxic, strict=True):
        counts[int(label), row] += 1
    shares = (counts + smoothing) / (np.array([[(1 - toxic).sum()], [toxic.sum()]]) + 2 * smoothing)
    return np.log(shares[1]) - np.log(shares[0]), counts.sum(0)


def fit(texts: list[bytes | None], toxic: np.ndarray, rounds: int = 150, penalty: float = 1e-3, rare: int = 3) -> Model:
    """Train the classifier. Features in fewer than ``rare`` texts are left out."""
    features = Features()
    rows = [features(t).astype(np.int32) for t in texts]
    toxic = np.asarray(toxic, float)
    if not len(rows) or toxic.min() == toxic.max():
        return Model(np.zeros(1 << BITS), -4.0 if not len(rows) else 4.0 * (2 * toxic[0] - 1))
    ratios, seen = log_count_ratios(rows, toxic)
    ratios[(ratios < LEAST_RATIO) | (seen < rare)] = 0
    rows = [r[ratios[r] > 0] for r in rows]
    flat = np.concatenate(rows)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    value = ratios[flat]
    weight = np.where(toxic > 0, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())
    beta, bias = np.zeros(1 << BITS), 0.0
    first, second = np.zeros(1 << BITS), np.zeros(1 << BITS)
    moment = np.zeros(2)
    for step in range(1, rounds + 1):
        margin = np.bincount(owner, beta[flat] * value, len(rows)) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - toxic) * weight
        slope = np.bincount(flat, error[owner] * value, 1 << BITS) + penalty * beta / len(rows)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        beta -= 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        moment = np.array([0.9 * moment[0] + 0.1 * error.sum(), 0.99 * moment[1] + 0.01 * error.sum() ** 2])
        bias -= 0.05 * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8)
    return Model(beta * ratios, float(bias))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for evaluation: one in three, by the checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def training_texts(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Labelled texts to learn from: ``text``, ``toxic``.

    About ``most`` texts at most, a third of them toxic if there are so many. They
    are chosen by a hash of their ids.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    number = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    steps = 1 << 20
    share = F.when(F.col("toxic") == 1, int(steps * most / 3 / max(1, number.get(1, 0)))).otherwise(int(steps * most / 1.5 / max(1, number.get(0, 0))))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < share)
    # The chosen ids are few however many labels there are; texts stay where they are read.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("text").cast("binary").alias("text"), "toxic")


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, most: int = 6000) -> DataFrame:
    """Train on labelled texts and score every text of ``docs (doc_id, text)``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1, other rows are ignored); the
    labels of every third document are kept out of training. The classifier is fit
    on the driver to a sample of at most about ``most`` labelled texts; all other
    work covers all rows. Returns one row per row of ``docs``: ``doc_id``,
    ``held_out``, ``score`` from 0 to 1 and ``predicted`` (1 from ``threshold`` on).
    A null text scores like an empty one. Without labels of both kinds, scores are
    constant.
    """
    rows = training_texts(docs, labels, most).orderBy(F.xxhash64("text"), "toxic").toArrow()
    model = fit(rows["text"].to_pylist(), rows["toxic"].to_numpy())
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(sent.value.scores(texts), pa.float64())

    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.arrow_udf(score, "double")(F.col("text").cast("binary")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
