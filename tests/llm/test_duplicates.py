"""Exact and near duplicates of texts and vectors against comparing all pairs."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pandas as pd
import xxhash

from hackledger.llm import exact, simhash, vectors
from hackledger.operators.graph import connected_components
from tests.llm.helpers import empty_documents, groups_by_links, odd_documents


def test_equal_texts(spark):
    docs = odd_documents(spark)
    rows = exact.duplicate_groups(docs).collect()
    source = [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()]
    assert len(rows) == len(source)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): [i for i, u in source if u == t] for _, t in source}
    for r in rows:
        ids = by_digest[r["text_sha256"]]
        assert r["group_size"] == len(ids) and r["keep_id"] == max(ids, key=lambda i: -1 if i is None else i)
    for digest in by_digest:
        assert sum(r["kept"] for r in rows if r["text_sha256"] == digest) == 1
    assert exact.duplicate_groups(empty_documents(spark)).count() == 0


def test_equal_texts_against_a_history(spark):
    new = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "doc_id long, text string")
    old = spark.createDataFrame([(9, "a"), (8, "c")], "doc_id long, text string")
    rows = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact.duplicate_groups(new, old).collect()}
    assert rows == {1: (9, 2, False), 9: (9, 2, True), 2: (3, 2, False), 3: (3, 2, True), 8: (8, 1, True)}


def test_perfect_hash_gives_each_digest_its_own_slot():
    digests = np.random.default_rng(1).integers(0, 256, (5000, 32), np.uint8)
    sizes, bits, slots = exact.perfect_hash(digests[:4000])
    assert sorted(slots) == list(range(4000))
    assert (exact.find_slots(sizes, bits, digests[:4000]) == slots).all()
    found = exact.find_slots(sizes, bits, digests[4000:])
    assert found.max() < 4000


def _fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_texts(spark):
    r = random.Random(7)
    texts = list(exact_texts := [None, "", "one", "A b", "a B", "é É"])
    for _ in range(12):
        words = [str(r.randrange(1000)) for _ in range(300)]
        for _ in range(r.randint(1, 12)):
            words[r.randrange(300)] = "new"
            texts.append(" ".join(words))
    rows = simhash.near_duplicates(odd_documents(spark, texts)).collect()
    prints = {i: _fingerprint(t or "") for i, t in enumerate(texts)}
    root = groups_by_links(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    for row in rows:
        if row["doc_id"] is not None:
            assert row["fingerprint"] == f"{prints[row['doc_id']]:016x}" and row["component_id"] == root[row["doc_id"]]
    assert len(exact_texts) < len(set(root.values())) < len(texts)
    assert simhash.near_duplicates(empty_documents(spark)).count() == 0


def test_large_groups_of_fingerprints_lose_no_link(spark):
    r = random.Random(3)
    centre = r.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 3))) for _ in range(250)}
    prints |= {r.getrandbits(64) for _ in range(50)}
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    for distance in (1, 2):
        near = {(r["a"], r["b"]) for r in simhash.fingerprint_links(table, distance).collect()}
        assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= distance for a, b in near)
        mask = (1 << 64) - 1
        assert (groups_by_links(signed, lambda a, b: ((a ^ b) & mask).bit_count() <= distance)
                == groups_by_links(signed, lambda a, b: (a, b) in near or (b, a) in near))


def test_thresholds_cover_every_distance():
    both = np.full((64, 64), 250.0) + np.diag(np.full(64, 250.0))
    for n in (1e3, 1e9):
        parts = simhash.choose_thresholds(both * n / 1000, n, 2)
        assert sum(t + 1 for _, t in parts) == 3
        assert all(a & b == 0 for i, (a, _) in enumerate(parts) for b, _ in parts[:i])


def test_near_vectors(spark):
    r = np.random.default_rng(2)
    rows = []
    for size, noise in ((150, 0.02), (40, 0.045), (1, 0), (3, 0.01), (60, 0.08)):
        centre = r.normal(size=16)
        rows += [(centre / np.linalg.norm(centre) + noise * r.normal(size=16)).tolist() for _ in range(size)]
    rows += [rows[0]] * 5 + [[0.0] * 16, None, [float("nan")] * 16, [None] * 16, [1.0, 2.0], []]
    table = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(rows)], "vec_id long, embedding array<float>, node string")
    unit = {}
    for i, v in enumerate(rows):
        v = np.array([np.nan if x is None else x for x in v or [0.0]], np.float32).astype(float)
        if np.isfinite(v).all() and np.linalg.norm(v) > 0:
            unit[i] = v / np.linalg.norm(v)
    near = lambda a, b: len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.95
    root = groups_by_links(list(unit), near)
    for row in vectors.near_vectors(table, window=8).collect():
        i = row["vec_id"]
        links = sum(near(i, j) for j in unit if j != i) if i in unit else 0
        assert (row["n_links"], row["component_id"], row["kept"]) == (links, root.get(i, i), root.get(i, i) == i), i
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_vector_links_do_not_depend_on_partitions(spark):
    r = np.random.default_rng(5)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    centres = unit(r.normal(size=(15, 16)))
    rows = np.concatenate((centres, unit(centres + 0.01 * r.normal(size=(15, 16)))))
    classes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "node long, v array<double>")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "60")
        links = {(r["node"], r["root"]) for r in vectors.projection_links(classes, 0.95, 32, 0.9999, 9).collect() if r["root"] != r["node"]}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert links == {(i + 15, i) for i in range(15)}


def test_blocks_hold_whole_neighbourhoods(spark):
    rows = vectors.number_rows(spark.range(1000).selectExpr("(id * 7) % 1000 as x"), ["x"])
    assert all(r["x"] == r["place"] for r in rows.collect())
    blocks = {}
    for r in vectors.in_blocks(rows, 100, 9).collect():
        blocks.setdefault(r["block"], set()).add(r["place"])
    assert all(set(range(max(0, x - 9), min(1000, x + 10))) <= blocks[x // 100] for x in range(1000))


def test_dense_regions_lose_no_link(spark):
    r = np.random.default_rng(6)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    centre = unit(r.normal(size=64))
    # Background vectors have a cosine of about 0.8 with each other, pairs one of about 0.96.
    dense = unit(centre + 0.5 * unit(r.normal(size=(1200, 64))))
    pairs = unit(dense[:300] + 0.29 * unit(r.normal(size=(300, 64))))
    rows = np.concatenate((dense, pairs, unit(r.normal(size=(1500, 64)))))
    classes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "node long, v array<double>")
    near = rows @ rows.T >= 0.95
    root = groups_by_links(range(len(rows)), lambda a, b: near[a, b])
    links = {(r["node"], r["root"]) for r in vectors.near_links(classes, 0.95, 4, 0.9999, 9).collect()}
    assert all(root[a] == root[b] for a, b in links)
    assert groups_by_links(range(len(rows)), lambda a, b: (a, b) in links or (b, a) in links) == root


def test_recall_of_the_passes_on_a_large_table(spark):
    """Among 50,000 made-up vectors, a third in one dense region, nearly all true pairs end in one group."""
    r = np.random.default_rng(8)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    size, pairs = 48, 1000
    dense = unit(unit(r.normal(size=size)) + 0.4 * unit(r.normal(size=(16_000, size))))
    rest = unit(r.normal(size=(33_000, size)))
    first = np.concatenate((dense[:pairs // 2], rest[:pairs // 2]))
    rows = np.concatenate((dense, rest, unit(first + 0.3 * unit(r.normal(size=first.shape)))))
    true = [(i if i < pairs // 2 else len(dense) + i - pairs // 2, 49_000 + i) for i in range(pairs)]
    true = [(a, b) for a, b in true if rows[a] @ rows[b] >= 0.95]
    table = spark.createDataFrame(pd.DataFrame({"node": np.arange(len(rows)), "v": [v.tolist() for v in rows]}), "node long, v array<double>")
    found = connected_components(vectors.near_links(table, 0.95, 32, 0.9999, 9), "node", "root")
    group = {x["node"]: x["component"] for x in found.collect()}
    assert len(true) > 800 and np.mean([group.get(a, -1) == group.get(b, -2) for a, b in true]) >= 0.99
