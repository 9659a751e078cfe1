"""Passage search against plain comparison of every window, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from hackledger.llm import words as W
from hackledger.llm.decontamination import contamination, find_passages
from tests.llm.helpers import empty_documents, odd_documents

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
TESTS = "item_id long, text string"


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, tests, window):
    words, hit, items = words_of(text), set(), set()
    for item, test in tests:
        given = words_of(test)
        size = min(window, len(given))
        for at in range(len(given) - size + 1 if given else 0):
            for i in range(len(words) - size + 1):
                if words[i:i + size] == given[at:at + size]:
                    hit.update(range(i, i + size))
                    items.add("" if item is None else str(item))
    digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
    return len(words), len(hit), len(items), digest, bool(hit)


def made_up(seed):
    r = random.Random(seed)
    vocabulary = ["to", "be", "or", "Not", "é", "Ünd", "7", "so"]
    text = lambda n: "".join(r.choice(vocabulary) + r.choice((" ", ", ", "\n", " - ")) for _ in range(n))
    tests = [(i, text(r.choice((1, 3, 4, 6, 12, 20)))) for i in range(12)] + [(3, text(9)), (None, text(8)), (40, None), (41, "..."), (42, "")]
    docs = [text(r.randint(0, 60)) + r.choice(tests[:14])[1] + text(5) for _ in range(80)]
    return docs, tests


@pytest.mark.parametrize("window, pass_bytes", [(4, 1 << 20), (10, 1 << 20), (4, 100)])
def test_equals_plain_search(spark, window, pass_bytes, monkeypatch):
    docs, tests = made_up(window)
    df, given = odd_documents(spark, docs + [None, ""]), spark.createDataFrame(tests, TESTS)
    if pass_bytes == 100:
        passages = find_passages(df, given, window, pass_bytes)
        got = sorted((x["doc_id"] is None, x["doc_id"], x["n_words"], len({p for s in x["spans"] for p in range(s["start"], s["end"])}),
                      len(x["items"])) for x in passages.collect())
        want = sorted((x["doc_id"] is None, x["doc_id"], *expected(x["text"], tests, window)[:3]) for x in df.collect())
    else:
        got = sorted((x[0] is None, *x) for x in contamination(df, given, window).collect())
        want = sorted((x["doc_id"] is None, x["doc_id"], *expected(x["text"], tests, window)) for x in df.collect())
    assert got == want


def test_passages_across_blocks(monkeypatch):
    """Cutting texts into small blocks changes neither words nor passages."""
    from hackledger.llm.decontamination import text_passages, window_searches

    docs, tests = made_up(3)
    searches = window_searches([(str(i), (t or "").encode()) for i, t in tests], 6)
    whole = [text_passages(d.encode(), searches) for d in docs]
    monkeypatch.setattr(W, "BLOCK", 7)
    for doc, (n, starts, ends, items) in zip(docs, whole):
        cut = text_passages(doc.encode(), searches)
        covered = lambda s, e: {p for a, b in zip(s, e) for p in range(a, b)}
        assert (cut[0], covered(cut[1], cut[2]), set(cut[3])) == (n, covered(starts, ends), set(items))
        assert [w for b in W.word_blocks(doc.encode()) for w in b] == [w.encode() for w in words_of(doc)]


def test_empty_tables(spark):
    no_tests = spark.createDataFrame([], TESTS)
    assert contamination(empty_documents(spark), no_tests).count() == 0
    assert {(x["n_hit"], x["contaminated"]) for x in contamination(odd_documents(spark), no_tests).collect()} == {(0, False)}
