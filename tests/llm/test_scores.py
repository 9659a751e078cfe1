"""Quality and toxicity scores: held-out accuracy on made-up labelled texts, and odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from hackledger.llm import quality, toxicity
from tests.llm.helpers import DOCS, empty_documents, odd_documents

LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: bad ones carry symbols, toxic ones carry invented insults that share a stem."""
    r = random.Random(4)
    syllables = ["ba", "ne", "ti", "ro", "lu", "ke", "so"]
    docs, labels = [], []
    for i in range(600):
        words = ["".join(r.choices(syllables, k=r.randint(1, 4))) for _ in range(r.randint(5, 120))]
        good, bad = int(r.random() < 0.8), int(r.random() < 0.3)
        if not good:
            words = [w + "###" if r.random() < 0.7 else w for w in words]
        if bad:
            for _ in range(4):
                words.insert(r.randrange(len(words)), "grumz" + r.choice(syllables))
        docs.append((i, " ".join(words), "en", "s", 0))
        labels.append((i, good, bad))
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS), labels


def _held_out_accuracy(scores, labels, column):
    truth = {r[0]: r[column] for r in labels}
    rows = [r for r in scores.collect() if r["held_out"]]
    assert len(rows) > 80 and all(zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0 for r in rows)
    return np.mean([truth[r["doc_id"]] == r["predicted"] for r in rows])


def test_quality_on_held_out_rows(labelled):
    docs, labels, truth = labelled
    assert _held_out_accuracy(quality.quality_scores(docs, quality.fit_quality(docs, labels)), truth, 1) > 0.95


def test_toxicity_on_held_out_rows(labelled):
    docs, labels, truth = labelled
    assert _held_out_accuracy(toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels)), truth, 2) > 0.95


@pytest.mark.parametrize("fit, scores", [(quality.fit_quality, quality.quality_scores), (toxicity.fit_toxicity, toxicity.toxicity_scores)])
def test_odd_rows_get_scores(spark, fit, scores):
    docs = odd_documents(spark)
    model = fit(docs, spark.createDataFrame([(1, None, 3), (2, 1, 1), (2, 1, 0), (None, 0, 0)], LABELS))
    rows = scores(docs, model).collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert scores(empty_documents(spark), model).count() == 0


def test_long_texts_are_cut_between_words():
    text = "ab cde " * 300_000
    parts = list(quality.text_blocks([text]))
    assert len(parts) > 1
    words = sum(len(quality.subword_buckets(c, n)[1]) for n, c in parts)
    assert words == 600_000 + 1_500_000


def test_quality_scores_do_not_depend_on_neighbours(spark):
    """A text scores the same alone as after one that ends with its first word."""
    model = quality.QualityModel(np.random.default_rng(1).normal(size=1 << quality.BITS).astype(np.float32), 0.1)
    texts = ["alpha beta", "beta gamma", "gamma gamma", "gamma", None, "", "beta"]
    together = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    scores = {r["doc_id"]: r["score"] for r in quality.quality_scores(together, model).collect()}
    for i in scores:
        assert quality.quality_scores(together.where(f"doc_id = {i}"), model).first()["score"] == pytest.approx(scores[i], abs=1e-12)


def test_the_clause_decides_what_an_insult_counts():
    """Made-up clauses: addressing someone counts more than a bare word, denying or quoting less, aiming at nobody little."""
    model = toxicity.ToxicityModel({"idiot": 3.0})
    score = {t: float(model.scores(np.array([toxicity.clause_sum(t, model)]))[0]) for t in (
        "you idiot", "an idiot", "you are not an idiot", "he said you idiot", "I will kill you", "I will not kill you",
        "kill the process", "he said I will kill you", "", "not today. you idiot", "not so very long ago you idiot")}
    assert score["you idiot"] > score["an idiot"] > score["he said you idiot"] > score["you are not an idiot"] > score[""]
    assert score["I will kill you"] > score["he said I will kill you"] > score["I will not kill you"]
    assert score["I will kill you"] > 0.5 > 0.1 > score["kill the process"]
    assert score["not today. you idiot"] == score["not so very long ago you idiot"] == score["you idiot"]


def test_long_texts_are_read_clause_by_clause(monkeypatch):
    model = toxicity.ToxicityModel({"idiot": 3.0})
    text = "he said you idiot, not. " * 40 + "you idiot"
    whole = toxicity.clause_sum(text, model)
    monkeypatch.setattr(toxicity, "BLOCK", 10)
    assert toxicity.clause_sum(text, model) == pytest.approx(whole) and whole > 0
