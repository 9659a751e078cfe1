"""Small tables for the corpus operators, with rows that real tables may also hold."""

from __future__ import annotations

import itertools

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
#: Made up for the tests: null, empty, blank, very long, repeated and accented texts.
ODD_TEXTS = [None, "", " \t\n ", "one", "one", "Über café naïve", "x" * 5000, "word " * 4000, "a b c d e f", "A B C d e f", "\x0b a\x1cb "]


def odd_documents(spark, texts=None):
    """Documents with odd texts, repeated rows, a null id and extra columns whose names operators use inside."""
    texts = ODD_TEXTS if texts is None else texts
    rows = [(i, t, "en", [None, "b", "a", ""][i % 4], 0) for i, t in enumerate(texts)]
    rows += rows[3:5] + [(None, "no id", None, None, None)]
    df = spark.createDataFrame(rows, DOCS)
    for name in ("row", "id", "digest", "block", "print", "size", "part", "shard", "key", "label", "score"):
        df = df.selectExpr("*", f"'clash' AS {name}")
    return df


def empty_documents(spark):
    return spark.createDataFrame([], DOCS)


def groups_by_links(keys, linked):
    """Smallest key reachable from each key, comparing all pairs."""
    root = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(keys, 2):
            if root[a] != root[b] and linked(a, b):
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root
