"""Toxicity scores from a linear classifier on naive Bayes features.

Each character n-gram that a text contains counts as its log-count ratio: how
much more often toxic texts contain it than others. A logistic regression on
the most telling n-grams weighs these ratios against one another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.ngrams import ngram_buckets
from shoplake.sources.store import saved

SIZES = range(3, 6)
BITS = 18
SAMPLE_ROWS = 8000
FEATURES = 2048


@dataclass
class ToxicityModel:
    """``weights`` has the weight of each bucket's ratio times the ratio, 0 for unused buckets."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        found = ngram_buckets(text or "", SIZES, BITS)
        found = np.unique(found[self.weights[found] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[found].sum(), -30, 30))))


def fit_logistic(x: np.ndarray, y: np.ndarray, l2: float = 1e-3, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression, by accelerated gradient steps."""
    x = np.hstack((x, np.ones((len(x), 1), np.float32)))
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        v = x.T @ (x @ v)
        size = float(np.linalg.norm(v))
        v /= size
    rate = 1 / (size / 4 / len(x) + l2)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        gradient = x.T @ (p - y) / len(x) + l2 * np.append(ahead[:-1], 0)
        last, w = w, (ahead - rate * gradient).astype(np.float32)
        ahead = w + k / (k + 3) * (w - last)
    return w[:-1], float(w[-1])


def class_counts(labelled: DataFrame) -> DataFrame:
    """How many toxic and how many other texts hold each n-gram ``bucket``, over all (label, text) rows.

    Each task counts into two fixed arrays, so what is shuffled is bounded by
    tasks and buckets, not by texts. The bucket after the last counts the texts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, (1 << BITS) + 1), np.int64)
        for batch in batches:
            for label, text in zip(batch.column(0), batch.column(1), strict=True):
                seen[label.as_py(), np.unique(ngram_buckets(text.as_py() or "", SIZES, BITS))] += 1
                seen[label.as_py(), -1] += 1
        used = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[1, used]), pa.array(seen[0, used])], names=["bucket", "toxic", "clean"])

    counted = labelled.select("label", "text").mapInArrow(count, "bucket bigint, toxic bigint, clean bigint")
    return counted.groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          sample_rows: int = SAMPLE_ROWS, features: int = FEATURES) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` marks with 0 or 1 (other labels are ignored).

    The log-count ratios, and the choice of the ``features`` n-grams that tell the
    classes apart best, come from all of them. The regression weights are fitted on
    at most ``sample_rows`` labels, chosen by a hash of the key. Null texts count as
    empty. If only one class is there, every text gets the share of toxic labels
    as its score.
    """
    marked = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    # Labels grow with the documents, so they are never broadcast here.
    counts = saved(class_counts(texts.join(marked.hint("merge"), "key")), "toxicity-counts")
    toxic, clean = counts.where(F.col("bucket") == 1 << BITS).select("toxic", "clean").first() or (0, 0)
    if not toxic or not clean:
        share = (toxic + 1) / (toxic + clean + 2)
        return ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log(share / (1 - share))))
    p, q = F.col("toxic"), F.col("clean")
    ratio = F.log((p + 1) / (toxic + 2)) - F.log((q + 1) / (clean + 2))
    telling = F.pow(p * float(clean) - q * float(toxic), F.lit(2.0)) / ((p + q) * (toxic + clean - p - q + 1.0))  # chi-squared, up to a factor
    best = counts.where(F.col("bucket") < 1 << BITS).select("bucket", ratio.alias("ratio"), telling.alias("telling")).orderBy(
        F.desc("telling"), "bucket").limit(features).collect()
    best.sort(key=lambda r: r["bucket"])
    buckets, ratios = np.array([r["bucket"] for r in best]), np.array([r["ratio"] for r in best], np.float32)

    def places(values: pa.Array) -> pa.Array:
        """Which of the chosen n-grams each text holds."""
        return pa.array((np.flatnonzero(np.isin(buckets, ngram_buckets(t.as_py() or "", SIZES, BITS))) for t in values), pa.list_(pa.int64()))

    chosen = marked.orderBy(F.xxhash64("key"), "key", "label").limit(sample_rows)
    sample = texts.join(F.broadcast(chosen), "key")  # sample_rows bounds the broadcast side
    rows = sample.select("label", F.arrow_udf(places, "array<bigint>")("text").alias("places")).collect()
    rows.sort(key=lambda r: (r["label"], r["places"]))
    x = np.zeros((len(rows), len(buckets)), np.float32)
    for i, row in enumerate(rows):
        x[i, row["places"]] = 1
    w, bias = fit_logistic(x * ratios, np.array([r["label"] for r in rows], np.float32))
    weights = np.zeros(1 << BITS, np.float32)
    weights[buckets] = w * ratios
    return ToxicityModel(weights, bias)


def toxicity(text: Column, model: ToxicityModel, spark) -> Column:
    """The chance that each whole text is toxic; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array((shared.value.score(t.as_py()) for t in texts), pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(text)
