"""Personal data: standard spans against the plain patterns, and proposals in other notations. All data is made up."""

from __future__ import annotations

import random
import re

import numpy as np

from hackledger.llm import boosting, pii
from tests.llm.helpers import empty_documents, odd_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and pii.passes_luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if good:
                spans.append((m.start(), m.end(), kind))
    return sorted(spans)


def test_very_long_numbers_are_no_addresses():
    assert pii.standard_spans("1.2.3." + "0" * 5000) == [(0, 5006, "ip")]
    assert pii.standard_spans("1.2.3." + "9" * 5000) == []


def test_standard_spans_equal_the_plain_patterns():
    r = random.Random(8)
    pieces = ["@", ".", "a", "Z9", "-", " ", "+", "(", ")", "1", "25", "256", "1.2.3.4", "4539578763621486", "+1 (017) 555-7713", "é",
              "x.y@b.co", "..", "0001", "5", "\n", "%", "_", "x@y"]
    for _ in range(20_000):
        text = "".join(r.choices(pieces, k=r.randint(1, 14)))
        assert sorted(pii.standard_spans(text)) == _plain(text), text


def test_luhn():
    assert pii.passes_luhn("4539578763621486") and not pii.passes_luhn("4539578763621487")


def test_long_runs_take_linear_time():
    for text in ("9" * 300_000, "a" * 300_000 + "@", "1." * 150_000, "+" * 100_000, "a@" * 100_000, "1 " * 150_000):
        pii.standard_spans(text)
        for _ in pii.proposals(text):
            pass


def test_every_number_of_a_list_is_proposed():
    # Made-up numbers.
    numbers = ["030 1234567", "4539.5787.6362.1486", "(017) 555-7713", "030 7654321", "10-1-2-3"]
    for gap in (", ", " / ", " "):
        text = gap.join(numbers * 4)
        found = {text[a:b] for a, b, _ in pii.proposals(text)}
        assert found >= {n.lstrip("(") for n in numbers}
    text = "+1 (017) 555-7713, 017 555 7714"
    assert (19, 31, "phone") in set(pii.proposals(text))


def test_trees_learn_a_rule():
    r = np.random.default_rng(1)
    x = r.normal(size=(2000, 4))
    y = ((x[:, 0] > 0.2) & (x[:, 2] < 0.5)).astype(float)
    trees = boosting.boost(x[:1500], y[:1500])
    assert ((trees.chance(x[1500:]) > 0.5) == y[1500:]).mean() > 0.97


def test_other_notations_are_added_and_lookalikes_left(spark):
    r = random.Random(9)
    number = lambda k: "".join(r.choices("0123456789", k=k))
    rows = []
    for i in range(800):
        rows.append((i, r.choice([f"call +1 ({number(3)}) 555-{number(4)} now", f"id {number(16)} end", f"mail b.{number(2)}@m.example.com",
                                  f"host {r.randrange(255)}.{r.randrange(255)}.1.{r.randrange(255)} up", f"build 2.{number(3)}.900.{number(4)} ok"])))
    rows += [(1000, "call (017) 555-7713 now"), (1001, "id 4539578763621487 end"), (1002, "mail b.11 (at) m.example.com")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in pii.find_personal_data(docs, pii.fit_spans(docs)).collect()}
    assert found[1002]["spans"] == "email:5:28" and found[1002]["base"] == ""
    assert found[1001]["spans"] == ""
    for i, text in rows[:800]:
        assert found[i]["base"] == ",".join(f"{k}:{a}:{b}" for a, b, k in _plain(text))


def test_common_other_notations_are_all_found(spark):
    # Made-up numbers and addresses; most or all of them are in other notations.
    r = random.Random(5)
    number = lambda k: "".join(r.choices("0123456789", k=k))
    plain = [f"call +1 ({number(3)}) 555-{number(4)} now" for _ in range(20)]
    other = [f"call {number(3)}.555.{number(4)} now" for _ in range(200)] + [f"mail b{number(2)} (at) m.example.com now" for _ in range(200)]
    for texts in (plain + other, other):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = {r["doc_id"]: r["spans"] for r in pii.find_personal_data(docs, pii.fit_spans(docs)).collect()}
        for i, text in enumerate(texts):
            assert found[i] == f"{'email' if '(at)' in text else 'phone'}:5:{len(text) - 4}", text


def test_equal_cases_are_fetched_once(spark, monkeypatch):
    # Made-up addresses, very many in one document.
    docs = spark.createDataFrame([(1, "host 10.1.2.3 up " * 3000)], "doc_id long, text string")
    sizes, fit = [], pii.boost
    monkeypatch.setattr(pii, "boost", lambda x, y, **more: sizes.append(len(x)) or fit(x, y, **more))
    for texts in (docs, docs.limit(0)):
        pii.fit_spans(texts)
    assert sizes[0] - sizes[1] < 300


def test_odd_rows_and_redaction(spark):
    docs = odd_documents(spark, [None, "", "a@b.co +1 (017) 555-7713", "é 1.2.3.4"])
    model = pii.fit_spans(docs)
    assert {r["text"] for r in pii.redact(docs, model).collect()} == {"", "[email] [phone]", "é [ip]", "no id"}
    assert pii.find_personal_data(docs, model).count() == docs.count()
    assert pii.find_personal_data(empty_documents(spark), pii.fit_spans(empty_documents(spark))).count() == 0


def test_counts_are_of_standard_spans(spark, tmp_path):
    # Made-up numbers; the second one lacks its country sign.
    texts = ["call +1 (017) 555-7713 now", "call (017) 555-7713 now"] * 20
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in pii.run_personal_data(spark, str(tmp_path)).collect()}
    assert [(found[i]["n_phone"], found[i]["n_spans"]) for i in (0, 1)] == [(1, 1), (0, 1)]
    assert found[1]["spans"].startswith("phone:")


def test_every_document_teaches(spark, monkeypatch):
    # Made-up addresses in a few of very many documents.
    texts = [f"host 10.1.2.3 {'x' * i} up" if i % 2 else f"mail b{'7' * i}@m.example.com" for i in range(1, 13)]
    some = spark.createDataFrame([(5000 * i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    empty = spark.range(60_000).selectExpr("id AS doc_id", "'' AS text").where("doc_id % 5000 != 0")
    sizes, fit = [], pii.boost
    monkeypatch.setattr(pii, "boost", lambda x, y, **more: sizes.append(len(x)) or fit(x, y, **more))
    for docs in (some, some.union(empty)):
        pii.fit_spans(docs)
    assert sizes[0] == sizes[1]
