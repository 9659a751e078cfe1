"""The whole pipeline on made-up rows: each stage's decisions take effect and clean documents stay."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.helpers import DOCS


def test_stages_keep_what_they_should(spark, scratch):
    r = random.Random(12)
    word = lambda: "".join(r.choices("abcdefgh", k=r.randint(3, 8)))
    texts = [" ".join(word() for _ in range(120)) for _ in range(60)]
    docs = [(i, t, "en", "s" + str(i % 2), 0) for i, t in enumerate(texts)]
    docs += [(100, texts[0], "en", "s0", 0), (101, texts[1] + " more", "en", "s1", 0), (102, None, None, None, None), docs[5]]
    docs += [(200 + i, "you grumzo " + word() + " you idiot", "en", "s0", 0) for i in range(20)]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{scratch}/documents.parquet")
    labels = [(d[0], 1, int(d[0] >= 200)) for d in docs[:60] + docs[-20:]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    rows, left = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:4]:
        columns = rows.columns
        rows = stage(spark, rows, scratch)
        assert rows.columns == columns, name
        left.append(sorted(r["doc_id"] for r in rows.collect()))
    clean, single, distinct, mixed = left
    assert clean == sorted([*range(60), 5, 100, 101, 102])
    assert single == sorted([*range(1, 60), 100, 101, 102])
    assert set(distinct) <= set(single) and set(range(2, 60)) <= set(distinct)
    assert set(mixed) <= set(distinct)
    assert corpus_pipeline.run(spark, scratch).count() >= len(set(mixed))


def test_rows_that_share_an_id_and_clashing_columns(spark):
    """Made-up rows: the same id with different texts, a repeated row, null ids, and columns named like those used inside."""
    r = random.Random(3)
    text = lambda: " ".join("".join(r.choices("abcdefgh", k=6)) for _ in range(200))
    a, b, c = text(), text(), text()
    rows = [(5, a), (5, b), (5, b), (3, a.upper()), (None, c), (None, c), (7, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], DOCS)
    for name in ("key", "kept_key", "number", "doc", "digest", "target", "block", "shard", "shards", "order", "source_size", "mark"):
        docs = docs.selectExpr("*", f"'clash' AS {name}")
    stage = dict(corpus_pipeline.STAGES)
    left = lambda df: sorted((x["doc_id"] is None, x["doc_id"] or 0, x["text"] or "") for x in df.collect())
    single = stage["exact dedup"](spark, docs, "")
    assert single.columns == docs.columns
    assert left(single) == sorted([(False, 5, a), (False, 5, b), (False, 3, a.upper()), (True, 0, c), (False, 8, "")])
    distinct = stage["near dedup"](spark, single, "")
    assert left(distinct) == sorted([(False, 5, b), (False, 3, a.upper()), (True, 0, c), (False, 8, "")])
    mixed = stage["source mix"](spark, distinct, "")
    assert mixed.columns == docs.columns and set(left(mixed)) == set(left(distinct))
    assert {x["target"] for x in mixed.collect()} == {"clash"}


def test_empty_table(spark, scratch):
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
