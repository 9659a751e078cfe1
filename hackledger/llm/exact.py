"""Exact duplicates against a history of known texts.

The history is kept as an index: a minimal perfect hash over its distinct
digests, cut into parts by digest. A part's hash is a stack of bit arrays; a
digest that has a bit to itself at some level owns the slot with that bit's
rank. Each slot holds the full digest, the winner's id and row, and how many
texts there were, so a lookup is one slot read and a byte comparison. New
texts found there are repeats; the others form groups among themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackledger.session import materialize
from hackledger.sources.tables import read_table

#: Distinct digests in one part of the index.
PART_DIGESTS = 50_000
_NO_ID = -(1 << 63)
_GROUPS = "part int, digest binary, id long, row long, texts long"
_INDEX = "part int, sizes array<long>, bits binary, digests binary, ids binary, rows binary, texts binary"


def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Place of each 32-byte digest in a level's bit array."""
    a, b = digests[:, :8].copy().view("<u8")[:, 0], digests[:, 8:16].copy().view("<u8")[:, 0]
    h = (a + np.uint64(2 * level + 1) * b) * np.uint64(0x9E3779B97F4A7C15)
    return ((h ^ (h >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Sizes and bits of the levels for distinct digests (n x 32 bytes), and each digest's slot."""
    slots, left, sizes, bits, used = np.zeros(len(digests), np.int64), np.arange(len(digests)), [], [], 0
    while len(left):
        size = 2 * len(left) + 1
        places = _places(digests[left], len(sizes), size)
        alone = np.bincount(places, minlength=size) == 1
        mine = alone[places]
        slots[left[mine]] = used + np.cumsum(alone)[places[mine]] - 1
        used += int(alone.sum())
        sizes.append(size)
        bits.append(alone)
        left = left[~mine]
    return sizes, np.concatenate(bits) if bits else np.zeros(0, bool), slots


def find_slots(sizes: list[int], bits: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Slot of each digest, or -1. Unknown digests may get any slot: compare the stored digest."""
    slots, left, start = np.full(len(digests), -1, np.int64), np.arange(len(digests)), 0
    ranks = np.cumsum(bits) - 1
    for level, size in enumerate(sizes):
        places = start + _places(digests[left], level, size)
        hit = bits[places]
        slots[left[hit]] = ranks[places[hit]]
        left, start = left[~hit], start + size
    return slots


def _digest_array(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def _index_part(table: pa.Table) -> pa.Table:
    digests = _digest_array(table["digest"])
    sizes, bits, slots = perfect_hash(digests)
    order = np.argsort(slots)
    packed = {c: [table[c].to_numpy()[order].astype("<i8").tobytes()] for c in ("id", "row", "texts")}
    return pa.table({
        "part": table["part"].slice(0, 1).cast(pa.int32()), "sizes": pa.array([sizes], pa.list_(pa.int64())),
        "bits": [np.packbits(bits).tobytes()], "digests": [digests[order].tobytes()],
        "ids": packed["id"], "rows": packed["row"], "texts": packed["texts"]})


def build_index(groups: DataFrame) -> DataFrame:
    """Index distinct digests: one row for each part. ``groups`` has ``part``, ``digest``, ``id``, ``row`` and ``texts``."""
    return groups.groupBy("part").applyInArrow(_index_part, _INDEX)


def _merge_part(known: pa.Table, new: pa.Table) -> pa.Table:
    """All groups of a part: the history's, with what the new texts add to them, and those of unknown new texts."""
    fresh, part = _digest_array(new["digest"]), (known if known.num_rows else new)["part"][0].as_py()
    ids, rows, texts = (new[c].to_numpy().copy() for c in ("id", "row", "texts"))
    if known.num_rows:
        row = known.slice(0, 1).to_pylist()[0]
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["sizes"])).astype(bool)
        stored = np.frombuffer(row["digests"], np.uint8).reshape(-1, 32)
        old = [np.frombuffer(row[c], "<i8").copy() for c in ("ids", "rows", "texts")]
        slots = find_slots(row["sizes"], bits, fresh)
        repeat = slots >= 0
        repeat[repeat] = (stored[slots[repeat]] == fresh[repeat]).all(1)
        at = slots[repeat]
        later = (ids[repeat] > old[0][at]) | ((ids[repeat] == old[0][at]) & (rows[repeat] > old[1][at]))
        old[0][at[later]], old[1][at[later]] = ids[repeat][later], rows[repeat][later]
        old[2][at] += texts[repeat]
        fresh = np.concatenate((stored, fresh[~repeat]))
        ids, rows, texts = (np.concatenate((o, n[~repeat])) for o, n in zip(old, (ids, rows, texts)))
    return pa.table({"part": pa.array(np.full(len(ids), part, np.int32)),
                     "digest": pa.array([d.tobytes() for d in fresh], pa.binary()), "id": ids, "row": rows, "texts": texts})


def merge_new(index: DataFrame, groups: DataFrame) -> DataFrame:
    """Look new groups up in the index and return all groups, old and new, with their winners."""
    return groups.groupBy("part").cogroup(index.groupBy("part")).applyInArrow(lambda new, known: _merge_part(known, new), _GROUPS)


def duplicate_groups(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Group equal texts: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    ``docs`` is checked against ``history`` (same columns), and rows of both
    are returned. Without a history, the lower half of the id range is the
    history of the upper half. Null texts equal empty ones. The row with the
    largest id stays; among rows that also share the id, exactly one stays,
    and a null id loses to any other. Only ``doc_id`` and ``text`` are read.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    rows = docs.select("doc_id", digest.alias("text_sha256"), F.lit(False).alias("old"))
    if history is not None:
        rows = rows.unionByName(history.select("doc_id", digest.alias("text_sha256"), F.lit(True).alias("old")))
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "text-digests")
    total, low, high = rows.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    if history is None:
        middle = ((low or 0) + (high or 0)) // 2
        rows = rows.withColumn("old", F.coalesce(F.col("doc_id") <= middle, F.lit(False)))
    parts = total // PART_DIGESTS + 1
    newest = F.max(F.struct(F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"), "row"))
    groups = (rows.groupBy("old", "text_sha256").agg(newest.alias("w"), F.count("*").alias("texts"))
              .select("old", F.pmod(F.xxhash64("text_sha256"), F.lit(parts)).cast("int").alias("part"),
                      F.unhex("text_sha256").alias("digest"), "w.id", "w.row", "texts"))
    index = build_index(groups.where("old").drop("old"))
    winners = materialize(merge_new(index, groups.where("not old").drop("old"))
                          .select(F.lower(F.hex("digest")).alias("text_sha256"), F.col("id").alias("keep_id"),
                                  F.col("row").alias("keep_row"), F.col("texts").alias("group_size")), "text-winners")
    return rows.join(winners, "text_sha256").select(
        "doc_id", F.when(F.col("keep_id") != _NO_ID, F.col("keep_id")).alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def run_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over all documents of the folder."""
    return duplicate_groups(read_table(spark, folder, "documents"))
