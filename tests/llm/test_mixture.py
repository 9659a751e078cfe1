"""Source mixing: targets by hand, words taken near them, fair shards and odd rows."""

from __future__ import annotations

import collections
import random

import pytest

from hackledger.llm import mixture
from tests.llm.helpers import DOCS, empty_documents, odd_documents


def _targets(sizes, weights=(1, 2, 3), repeats=3):
    """Share all words by weight, cut what exceeds the caps and share it again until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = {}, float(sum(sizes.values())), set(order)
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > repeats * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = float(repeats * sizes[s])
            left -= target[s]
        open_ -= over
    return target


@pytest.mark.parametrize("seed", range(3))
def test_words_taken_meet_the_targets(spark, seed):
    r = random.Random(seed)
    names = [None, "", "a", "b", "c", "Z", "é"]
    rows = [(i, "w " * int(r.paretovariate(0.9) * 5 % 3000), "en", r.choices(names, [60, 1, 5, 9, 20, 2, 3])[0], 0) for i in range(1500)]
    docs = spark.createDataFrame(rows, DOCS)
    out = mixture.mix_sources(docs).collect()
    assert sorted(map(tuple, out)) == sorted(map(tuple, mixture.mix_sources(docs).collect()))
    source = {row[0]: row[3] for row in rows}
    sizes, taken = collections.Counter(), collections.Counter()
    for o in out:
        assert o["taken"] <= 3 * o["size"]
        sizes[source[o["doc_id"]]] += o["size"]
        taken[source[o["doc_id"]]] += o["taken"]
    targets = _targets(sizes)
    for o in out:
        s = source[o["doc_id"]]
        assert o["source_size"] == sizes[s] and o["target"] == pytest.approx(targets[s])
    for s in sizes:
        assert taken[s] == pytest.approx(targets[s], rel=0.02, abs=20)


def test_shards_are_even_and_hold_the_whole_mix(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "en", "ab"[i % 2], 0) for i in range(4000)], DOCS)
    mixed = mixture.mix_sources(docs, levels=3)
    shards = collections.Counter(s for r in mixed.collect() for s in r["shards"])
    assert len(shards) == 8 and max(shards.values()) < 1.3 * min(shards.values())
    rows = mixture.mixed_documents(docs, levels=3)
    assert rows.columns == docs.columns and rows.count() == sum(shards.values())


def test_hypergeometric_draws_have_the_right_mean(spark):
    draws = spark.range(4000).selectExpr(mixture.hypergeometric("50L", "20L", "30L", "(id + 0.5D) / 4000") + " AS d")
    row = draws.selectExpr("avg(d) AS mean", "var_pop(d) AS spread", "min(d) AS low", "max(d) AS high").first()
    assert row["mean"] == pytest.approx(12, abs=0.02)
    assert row["spread"] == pytest.approx(30 * 0.4 * 0.6 * 20 / 49, rel=0.02)
    assert 0 <= row["low"] and row["high"] <= 20


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = mixture.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    assert {r["size"] for r in rows if r["doc_id"] in (0, 1, 2)} == {0}
    assert mixture.mix_sources(empty_documents(spark)).count() == 0
    only_blank = docs.where("doc_id < 3")
    assert {r["taken"] for r in mixture.mix_sources(only_blank).collect()} == {0}
