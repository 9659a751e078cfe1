"""Document quality from supervised subword embeddings.

Every word and every run of three characters is hashed to a learned vector,
and immediate repeats of a word share one more; a document is the mean of its vectors, and a softmax layer on the mean gives
the chance that the document is good. The vectors and the layer are trained
together by stochastic gradient descent on a bounded sample of labelled rows.

Because the layer is linear, each hash bucket's share of the decision is one
number once training ends. Scoring therefore only hashes the text and
averages numbers, whatever the embedding width.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackledger.llm.labels import held_out, training_rows
from hackledger.sources.tables import read_table

BITS = 16
BLOCK = 1 << 19
_BASE = 0x9E3779B97F4A7C15


@dataclass
class QualityModel:
    """``weights``: each bucket's share of the decision; ``bias``: the decision for a text without words."""

    weights: np.ndarray
    bias: float


def text_blocks(texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Code points of whole texts in blocks of about ``BLOCK``, with each one's text number.

    Long texts continue in the next block; the cut falls after white space
    where there is any, so words stay whole.
    """
    numbers, parts, held = [], [], 0
    for i, text in enumerate(texts):
        start = 0
        while start < len(text):
            end = min(len(text), start + BLOCK)
            if end < len(text):
                end = max(text.rfind(" ", start, end), text.rfind("\n", start, end)) + 1 or end
                end = end if end > start else start + BLOCK
            parts.append(text[start:end] + "\n")
            numbers.append(i)
            held += len(parts[-1])
            start = end
            if held >= BLOCK:
                yield _block(numbers, parts)
                numbers, parts, held = [], [], 0
    if parts:
        yield _block(numbers, parts)


def _block(numbers: list[int], parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    parts[0] = "\n" + parts[0]
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "replace"), "<u4")
    return np.repeat(numbers, [len(p) for p in parts]), codes


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    one = np.ones(1, np.uint64)
    return tuple(np.cumprod(np.concatenate((one, np.full(n, base, np.uint64))), dtype=np.uint64)
                 for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def subword_buckets(codes: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hash buckets of all words and of all three-character runs around a character of a word.

    A word that repeats the one before it in its text also counts for a bucket
    that all such words share. ``numbers`` says which text a place belongs to.
    """
    codes = np.where(codes <= 32, np.uint64(32), codes.astype(np.uint64))
    inside = codes != 32
    edge = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    up, down = _powers(1 << max(20, len(codes).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * up[: len(codes)], dtype=np.uint64)))
    words = (sums[ends] - sums[starts]) * down[starts]
    middle = np.flatnonzero(inside[1:-1]) + 1
    runs = (codes[middle - 1] * np.uint64(1 << 42) + codes[middle] * np.uint64(1 << 21) + codes[middle + 1]) ^ np.uint64(_BASE)
    again = starts[1:][(words[1:] == words[:-1]) & (numbers[starts[1:]] == numbers[starts[:-1]])]
    hashes = np.concatenate((words, runs, np.full(len(again), _BASE, np.uint64)))
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return np.concatenate((starts, middle, again)), (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def _bucket_counts(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        total: dict[int, int] = {}
        for numbers, codes in text_blocks([text]):
            buckets, counts = np.unique(subword_buckets(codes, numbers)[1], return_counts=True)
            for b, n in zip(buckets.tolist(), counts.tolist()):
                total[b] = total.get(b, 0) + n
        rows.append((list(total), list(total.values())))
    return pd.DataFrame(rows, columns=["buckets", "counts"])


def train(features: pd.DataFrame, width: int = 8, epochs: int = 12, rate: float = 2.0, seed: int = 5) -> QualityModel:
    """Fit bucket vectors and the softmax layer by stochastic gradient descent, one document at a time.

    ``features`` holds ``label`` and each document's ``buckets`` and ``counts``.
    Without rows of both labels the model gives every text the share of label 1 seen, or a half.
    """
    labels = features["label"].to_numpy(int) if len(features) else np.zeros(0, int)
    share = (labels.sum() + 1) / (len(labels) + 2)
    prior = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(1 << BITS, np.float32), prior)
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (1 << BITS, width))
    layer = random.normal(0, 0.5, (width, 2))
    bias = np.array([0.0, prior])
    docs = [(np.asarray(b, np.int64), np.asarray(c, float) / max(1, np.sum(c)))
            for b, c in zip(features["buckets"], features["counts"])]
    steps, step = epochs * len(docs), 0
    for _ in range(epochs):
        for i in random.permutation(len(docs)):
            pace = rate * (1 - step / steps)
            step += 1
            buckets, part = docs[i]
            mean = part @ vectors[buckets]
            odds = mean @ layer + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= pace * 0.1 * np.outer(mean, error)
            bias -= pace * 0.01 * error
            vectors[buckets] -= pace * len(buckets) ** 0.5 * part[:, None] * back
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = 3000) -> QualityModel:
    """Train on at most ``limit`` labelled documents outside the held-out fold; whole texts are hashed inside tasks."""
    counts = F.pandas_udf(_bucket_counts, "buckets array<int>, counts array<int>")
    rows = training_rows(docs, labels, label, limit).select("doc_id", "label", counts("text").alias("f"))
    return train(rows.select("doc_id", "label", "f.*").toPandas().sort_values("doc_id", ignore_index=True))


def quality_scores(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``.

    Only ``doc_id`` and ``text`` are read, so other columns can't clash. Null
    and blank texts get the model's score for no words. Repeated rows give
    repeated results.
    """
    def score(texts: pd.Series) -> pd.Series:
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for numbers, codes in text_blocks(texts):
            places, buckets = subword_buckets(codes, numbers)
            total += np.bincount(numbers[places], model.weights[buckets], len(texts))
            count += np.bincount(numbers[places], minlength=len(texts))
        return pd.Series(1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + model.bias, -500, 500))))

    value = F.pandas_udf(score, "double")(F.coalesce("text", F.lit("")))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), value.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of the folder, learned from its labels."""
    docs = read_table(spark, folder, "documents")
    return quality_scores(docs, fit_quality(docs, read_table(spark, folder, "labels")))
