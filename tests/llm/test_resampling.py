"""Importance resampling against a one-document-at-a-time calculation, and the radix sort against sorted()."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from math import floor, log
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from hackledger.llm import radix
from hackledger.llm.resampling import resample
from tests.llm.helpers import DOCS, empty_documents, odd_documents
from tests.llm.test_decontamination import TESTS, words_of


def runs(text, longest):
    words = words_of(text)
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, least, longest, buckets, seed):
    bucket = lambda f: crc32(f.encode()) % buckets
    s, t = (Counter(bucket(f) for text in texts for f in runs(text, longest)) for texts in ([d[1] for d in docs], target))
    gain = lambda b: floor(1000 * log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for doc, text in docs:
        features = runs(text, longest)
        weight = sum(gain(bucket(f)) for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows.append((doc, len(features), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296)))))
    able = sorted((-r[3], r[0] is None, r[0] or 0) for r, (_, text) in zip(rows, docs) if len(words_of(text)) >= least)
    drawn = able[:len(able) * percent // 100]
    return rows, drawn


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_plain_calculation(spark, longest):
    r = random.Random(longest)
    texts = [" ".join(r.choices(["Ab", "cd", "é", "x1", "y", "z-z"], k=r.randint(0, 12))) for _ in range(300)]
    df = odd_documents(spark, texts + [None, ""])
    target = [" ".join(r.choices(["ab", "q", "é"], k=9)), None]
    tests = spark.createDataFrame(list(enumerate(target)), TESTS)
    rows, drawn = expected([(x["doc_id"], x["text"]) for x in df.collect()], target, 30, 5, longest, 50, 7)
    got = resample(df, tests, 30, 5, longest, 50, 7).collect()
    key = lambda x: (x[0] is None, x)
    assert sorted((tuple(x)[:4] for x in got), key=key) == sorted(rows, key=key)
    ranked = sorted((x for x in got if x["rank"] is not None), key=lambda x: x["rank"])
    assert [x["rank"] for x in ranked] == list(range(1, len(drawn) + 1))
    assert [(-x["score"], x["doc_id"] is None, x["doc_id"] or 0) for x in ranked] == drawn


def test_empty_tables(spark):
    none = spark.createDataFrame([], TESTS)
    assert resample(empty_documents(spark), none).count() == 0
    assert resample(odd_documents(spark), none).count() == odd_documents(spark).count()


def test_radix_sort_is_stable_over_blocks(spark, monkeypatch):
    """Small blocks and digits: very common keys, negative and extreme numbers."""
    monkeypatch.setattr(radix, "BLOCK_BITS", 3)
    monkeypatch.setattr(radix, "DIGIT_BITS", 16)
    r = random.Random(1)
    rows = [(r.choice((5, 5, 5, -(1 << 63), (1 << 63) - 1, -1)), r.randint(-70_000, 3), i) for i in range(400)]
    df = spark.createDataFrame(rows, "a long, b long, n long")
    got = radix.radix_places(df, ["a", "b"], "n").orderBy("place").collect()
    assert [tuple(x)[:3] for x in got] == sorted(rows) and [x["place"] for x in got] == list(range(400))
    one = radix.radix_places(df.where("n < 1"), ["a"], "n")
    assert [x["place"] for x in one.collect()] == [0]
    assert radix.radix_places(df.where(F.lit(False)), ["a"], "n").count() == 0
