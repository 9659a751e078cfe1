"""Drawing documents that resemble a target collection.

Runs of words are hashed to buckets. A bucket's gain says how much more common
it is in the target than in the corpus, and a document's weight is the mean
gain of its features. Adding Gumbel noise to the weights and taking the highest
scores draws documents without replacement, each with a chance that grows with
its weight. The scores are ranked by a distributed radix sort.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackledger.llm.radix import radix_places
from hackledger.llm.words import word_runs
from hackledger.session import materialize
from hackledger.sources.tables import read_table

BUCKETS = 10_000
#: Features whose buckets a task remembers (about 100 bytes each).
CACHED_FEATURES = 500_000
_LAST_ID = (1 << 63) - 1


class FeatureBuckets(dict):
    """Bucket of each feature: the CRC-32 of its bytes modulo the number of buckets."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        bucket = crc32(feature) % self.buckets
        if len(self) < CACHED_FEATURES:
            self[feature] = bucket
        return bucket

    def of(self, features: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, features), np.int64, len(features))


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """Features in each bucket over all rows of ``texts``; tasks send one number for each bucket they meet."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, total = FeatureBuckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for features in word_runs(text, longest):
                    total += np.bincount(bucket.of(features), minlength=buckets)
        met = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": met, "n": total[met]})

    found = (texts.where("text is not null").select(F.col("text").cast("binary").alias("text"))
             .mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")))
    total = np.zeros(buckets, np.int64)
    for row in found.collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's share in the target and in the corpus, each count raised by one."""
    s_all, t_all, m = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([floor(1000 * log((t + 1) * (s_all + m) / ((s + 1) * (t_all + m))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain (no features: 0), for every row."""
    def weigh(texts: pd.Series) -> pd.DataFrame:
        bucket, rows = FeatureBuckets(len(gains)), []
        for text in texts:
            words = features = total = 0
            for i, runs in enumerate(word_runs(text, longest)):
                words += len(runs) if i % longest == 0 else 0
                features += len(runs)
                total += int(gains[bucket.of(runs)].sum())
            rows.append((words, features, total // features if features else 0))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    text = F.coalesce("text", F.lit("")).cast("binary")
    weight = F.pandas_udf(weigh, "n_words long, n_features long, weight long")(text)
    return docs.select("doc_id", weight.alias("w")).select("doc_id", "w.*")


def gumbel_noise(doc_id, seed: int):
    """Thousandths of a Gumbel draw fixed by the seed and the id, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, favouring those like ``target``.

    Returns every row's ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank`` (from 1, null if not drawn). Of equal scores the smaller id is
    drawn first; a null id comes last, and its noise is that of an empty id.
    Rows that repeat an id take part one by one. Null and empty texts have no
    words; an empty target gives gains from the corpus alone. Only ``doc_id``
    and ``text`` are read.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = document_weights(docs, gains, longest).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "scored-documents")
    able = scored.where(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    keys = able.select("row", F.bitwise_not("score").alias("falling"), F.coalesce("doc_id", F.lit(_LAST_ID)).alias("id"))
    places = radix_places(keys, ["falling", "id"], "row").where(F.col("place") < drawn)
    return scored.join(places.select("row", (F.col("place") + 1).alias("rank")), "row", "left").select(
        "doc_id", "n_features", "weight", "score", "rank")


def run_resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the folder's documents, favouring those that resemble its benchmark texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
