"""Packing: exact round trips, bin counts against placing pieces one by one, and odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hackledger.llm import packing, sequences
from tests.llm.helpers import empty_documents, odd_documents

TEXTS = [None, "", "Don't stop, \x1c it's 42!", "Ünïcode ΣΑΣ ́ İstanbul", "a<|endoftext|>b", "wörter, Wörter. WÖRTER!", "tab\tand\x0bmore\nlines",
         "hello... world?! (yes)", *(" ".join(f"w{i * j % 97}" for j in range(i * 60)) for i in range(1, 40))]


def _ids(text):
    return [*Tokenizer.from_file(packing.default_tokenizer()).encode(text or "", add_special_tokens=False).ids, 0]


def _check_gapless(places):
    """``places``: sequence, offset and length of each piece."""
    ends = {}
    for sequence, offset, length in sorted(places):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values(), default=0) <= packing.SEQUENCE
    return len(ends)


def test_pieces_hold_the_tokenizers_ids(spark):
    docs = odd_documents(spark, TEXTS)
    rows = packing.packed_documents(docs, packing.default_tokenizer()).collect()
    for i, text in enumerate(TEXTS):
        ids = np.array(_ids(text), "<u4")
        mine = {r["piece"]: r for r in rows if r["doc_id"] == i}
        assert len(mine) == -(-len(ids) // packing.SEQUENCE)
        for n, r in mine.items():
            cut = ids[n * packing.SEQUENCE:(n + 1) * packing.SEQUENCE]
            assert (r["start"], r["length"], r["ids_crc32"]) == (n * packing.SEQUENCE, len(cut), zlib.crc32(cut.tobytes()))
    _check_gapless([(r["sequence_id"], r["offset"], r["length"]) for r in rows])
    assert packing.packed_documents(empty_documents(spark), packing.default_tokenizer()).count() == 0


def test_ids_of_words_with_any_letter():
    """Every letter outside the large ideographic blocks, inside words and before punctuation."""
    definition = open(packing.default_tokenizer(), encoding="utf-8").read()
    letters = [chr(c) for c in range(0x80, 0x3400) if chr(c).isalpha()] + [chr(c) for c in range(0xA000, 0x1F000, 7) if chr(c).isalpha()]
    texts = [t for c in letters for t in (f"a{c}, x", f"{c}b. {c}", f"A{c.upper()}! Y?")] + ["TARİHİ, x"]
    want = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    got = packing.WordTokenizer.get(definition, "<u4").encode(pa.array(texts))
    assert [t for t, g, w in zip(texts, got, want) if np.frombuffer(g, "<u4").tolist() != w.ids] == []


def _one_by_one(lengths, size):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [(r, i) for i, r in enumerate(rooms) if r >= length]
        if fits:
            rooms[min(fits)[1]] -= length
        else:
            rooms.append(size - length)
    return sorted(rooms)


def test_plan_equals_placing_pieces_one_by_one():
    r = random.Random(5)
    for _ in range(150):
        size = r.choice([10, 64, 100])
        lengths = [min(size, int(r.paretovariate(0.7))) if r.random() < 0.5 else r.randint(1, size) for _ in range(r.randint(0, 300))]
        counts = {n: lengths.count(n) for n in set(lengths)}
        used, placed = {}, 0
        for run, following in zip(plan := packing.best_fit_plan(counts, size).to_dict("records"), plan[1:] + [None]):
            end = following["rank"] if following and following["length"] == run["length"] else counts[run["length"]]
            for k in range(end - run["rank"]):
                sequence, offset = run["sequence"] + k // run["each"], run["offset"] + k % run["each"] * run["length"]
                assert used.get(sequence, 0) == offset
                used[sequence] = offset + run["length"]
                placed += 1
        assert placed == len(lengths)
        assert sorted(size - u for u in used.values()) == _one_by_one(lengths, size)


def test_matrix_round_trip(spark):
    docs = odd_documents(spark, TEXTS)
    found = {}
    for row in sequences.id_matrix(docs, packing.default_tokenizer()).collect():
        ids, cuts = np.frombuffer(row["ids"], "<u2"), row["cu_seqlens"]
        assert len(ids) == packing.SEQUENCE and not ids[cuts[-1]:].any()
        assert row["position_ids"] == [p for a, b in zip(cuts, cuts[1:]) for p in range(b - a)]
        for doc, piece, a, b in zip(row["doc_ids"], row["pieces"], cuts, cuts[1:]):
            found.setdefault((doc, piece), ids[a:b].tolist())
    for i, text in enumerate(TEXTS):
        assert sum((found[k] for k in sorted(k for k in found if k[0] == i)), []) == _ids(text)
