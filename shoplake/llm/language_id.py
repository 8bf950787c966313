"""Language identification from character n-grams.

A multinomial logistic regression on TF-IDF features, trained one small batch
after another with the follow-the-regularised-leader method, whose L1 penalty
keeps weights sparse; a temperature then makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.ngrams import ngram_buckets

SIZES = range(1, 4)
BITS = 12
SAMPLE_ROWS = 3000
UNDETERMINED = "und"


def term_frequencies(text: str) -> np.ndarray:
    """Damped n-gram counts of a text, one for each bucket."""
    return np.log1p(np.bincount(ngram_buckets(text, SIZES, BITS), minlength=1 << BITS)).astype(np.float32)


def has_letter(text: str | None) -> bool:
    return any(c.isalpha() for c in text or "")


@dataclass
class LanguageModel:
    """``weights`` has a row for each bucket and one for the constant feature, a column for each language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, frequencies: np.ndarray) -> np.ndarray:
        x = frequencies * self.idf
        x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
        return np.hstack((x, np.ones((len(x), 1), np.float32)))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        z = features @ self.weights / self.temperature
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        chances = self.probabilities(self.features(term_frequencies(text)[None]))[0]
        best = int(chances.argmax())
        return self.languages[best], float(min(1.0, chances[best]))

    def calibrate(self, features: np.ndarray, labels: np.ndarray) -> None:
        """Choose the temperature under which held-back rows are likeliest."""
        logits = features @ self.weights

        def loss(t: float) -> float:
            z = logits / t
            z -= z.max(axis=1, keepdims=True)
            return float(np.mean(np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(z)), labels]))

        self.temperature = float(min(np.geomspace(0.05, 5, 60), key=loss))


def fit_ftrl(x: np.ndarray, y: np.ndarray, classes: int, alpha: float = 1.0, beta: float = 1.0, l1: float = 1e-3,
             l2: float = 1e-3, epochs: int = 6, batch: int = 16) -> np.ndarray:
    """Weights of a softmax regression by FTRL-proximal steps with an elastic-net penalty."""
    z, n = np.zeros((x.shape[1], classes), np.float32), np.zeros((x.shape[1], classes), np.float32)

    def weights() -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0).astype(np.float32)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for rows in np.array_split(order.permutation(len(x)), max(1, len(x) // batch)):
            w = weights()
            p = x[rows] @ w
            p = np.exp(p - p.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(rows)), y[rows]] -= 1
            g = x[rows].T @ p
            z += g - (np.sqrt(n + g * g) - np.sqrt(n)) / alpha * w
            n += g * g
    return weights()


def inverse_document_frequencies(documents: DataFrame, text: str) -> np.ndarray:
    """From all texts of the table: a count per bucket and partition, summed by Spark."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((1 << BITS) + 1, np.int64)  # the last place counts texts
        for batch in batches:
            for value in batch.column(0):
                seen[np.flatnonzero(np.bincount(ngram_buckets(value.as_py() or "", SIZES, BITS)))] += 1
                seen[-1] += 1
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["bucket", "texts"])

    counts = np.zeros((1 << BITS) + 1)
    summed = documents.select(text).mapInArrow(count, "bucket bigint, texts bigint").groupBy("bucket").agg(F.sum("texts"))
    for bucket, texts in summed.collect():  # at most one row per bucket
        counts[bucket] = texts
    return np.log((1 + counts[-1]) / (1 + counts[:-1])).astype(np.float32) + 1


def sample_texts(rows: DataFrame, sample_rows: int) -> tuple[list[str], DataFrame]:
    """The languages of (label, text) rows, and different texts of each: those with the least hashes.

    No language gets more than ``sample_rows`` divided by the number of languages (but at least
    one), and each has that many if it has as many different texts, however often some are repeated.
    """
    hashed = rows.withColumn("hash", F.xxhash64("text"))
    sizes = {r["label"]: r["texts"] for r in hashed.groupBy("label").agg(F.approx_count_distinct("hash", 0.02).alias("texts")).collect()}
    most = max(1, sample_rows // max(1, len(sizes)))

    def up_to(last: dict[str, int]) -> DataFrame:
        return hashed.where(F.col("hash") <= F.create_map(*[F.lit(x) for pair in last.items() for x in pair])[F.col("label")])

    if not sizes:
        return [], rows
    # about twice as many hashes as wanted, and some more for small numbers; the exact limit comes from them
    wide = {k: -(1 << 63) + int(min(1.0, (2 * most + 30) / max(1, v)) * ((1 << 64) - 1)) for k, v in sizes.items()}
    wide = {k: min(v, (1 << 63) - 1) for k, v in wide.items()}
    hashes: dict[str, list[int]] = {}
    for label, value in up_to(wide).select("label", "hash").distinct().collect():
        hashes.setdefault(label, []).append(value)
    last = {k: sorted(v)[:most][-1] for k, v in hashes.items()}
    return sorted(sizes), up_to(last).groupBy("label", "hash").agg(F.min("text").alias("text")).select("label", "text")


def train(labelled: DataFrame, text: str = "text", language: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit a model on rows whose language is known (others are ignored).

    Document frequencies come from all rows. The weights are fitted on at most
    ``sample_rows`` different texts, as many of each language where there are enough
    (see ``sample_texts``); a fifth of them is kept for the temperature. Without any
    labelled row every text is undetermined.
    """
    rows = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(language).alias("label"), F.col(text).alias("text"))
    languages, chosen = sample_texts(rows, sample_rows)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros(0))

    def frequencies(texts: pa.Array) -> pa.Array:
        return pa.array((term_frequencies(t.as_py()).astype(np.float16).tobytes() for t in texts), pa.binary())

    sample = chosen.select("label", F.arrow_udf(frequencies, "binary")("text").alias("tf")).collect()
    sample.sort(key=lambda r: (r["tf"], r["label"]))
    model = LanguageModel(languages, inverse_document_frequencies(rows, "text"), np.zeros(0))
    x = model.features(np.stack([np.frombuffer(r["tf"], np.float16) for r in sample]).astype(np.float32))
    y = np.array([languages.index(r["label"]) for r in sample])
    kept = np.random.default_rng(1).random(len(x)) < 0.2 if len(x) >= 50 else np.zeros(len(x), bool)
    model.weights = fit_ftrl(x[~kept], y[~kept], len(languages))
    if kept.any():
        model.calibrate(x[kept], y[kept])
    return model


def identify(text: Column, model: LanguageModel, spark) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each whole text; texts without a letter are undetermined."""
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                                          names=["lang_pred", "score"])

    return F.arrow_udf(predict, "struct<lang_pred:string,score:double>").asNondeterministic()(text)
