"""Near-duplicate texts by SimHash fingerprints.

A fingerprint's 64 bits are the majority bits of the hashes of a text's word
shingles. Fingerprints within a few bits of each other are found by the
generalised pigeonhole principle: bits that agree together are grouped into
parts, and each part gets its own distance threshold. If the thresholds plus
one add up to the distance plus one, two fingerprints within the distance
must meet some part's threshold. The split among the parts, including parts
that are skipped, is the one with the fewest expected candidates, found by
dynamic programming over statistics of all fingerprints. Each fingerprint is
then filed under its part values (with up to the threshold's number of bits
left out), fingerprints filed together are compared, and links are joined
into groups.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackledger.operators.graph import connected_components
from hackledger.session import materialize
from hackledger.sources.tables import read_table

BITS = 64
#: Fingerprints under one key that are compared pair by pair; larger groups are linked through their shared neighbours.
PAIRWISE = 48


def fingerprint(text: str, shingle: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles (XXH64, seed 42); 0 for a text without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[shingle - 1:].tolist() or [len(line)]
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(ends), 1 << 15):
        part = [xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts[i:i + (1 << 15)], ends[i:i + (1 << 15)])]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(ends), bitorder="little").view("<i8")[0])


def _pair_counts(batches):
    """Sums over a task's fingerprints: how many there are, and for each two bits how many set both."""
    both, n = np.zeros((BITS, BITS)), 0
    for batch in batches:
        prints = batch["print"].to_numpy("<i8")
        bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
        both += bits.T @ bits
        n += len(bits)
    yield pd.DataFrame({"cell": np.arange(BITS * BITS + 1), "total": np.append(both.ravel(), n)})


def agreement(both: np.ndarray, n: float) -> tuple[np.ndarray, np.ndarray]:
    """For two fingerprints drawn at random: the chance that they agree on each bit, and on each two bits."""
    ones = np.diag(both)
    cells = [both, ones[:, None] - both, ones[None, :] - both, n - ones[:, None] - ones[None, :] + both]
    pairs = sum((c / n) ** 2 for c in cells)
    share = ones / n
    return share ** 2 + (1 - share) ** 2, pairs


def group_bits(single: np.ndarray, pairs: np.ndarray, parts: int) -> list[list[int]]:
    """Put bits that tend to agree together into the same part; parts differ by one bit at most."""
    extra = pairs - np.outer(single, single)
    free, groups = set(range(BITS)), []
    for i in range(parts):
        room = (BITS - i + parts - 1) // parts
        rest = sorted(free)
        group = [max(rest, key=lambda b: extra[b, rest].sum() - extra[b, b])]
        free.remove(group[0])
        while len(group) < room:
            group.append(max(sorted(free), key=lambda b: extra[b, group].sum()))
            free.remove(group[-1])
        groups.append(group)
    return groups


def within(single: np.ndarray, pairs: np.ndarray, group: list[int], most: int) -> np.ndarray:
    """Chance that two random fingerprints differ in at most 0, 1, ... ``most`` bits of a part."""
    chance = np.zeros(most + 1)
    chance[0] = 1
    for k, b in enumerate(group):
        same = single[b] if k == 0 else min(1.0, pairs[b, group[k - 1]] / single[group[k - 1]])
        chance = chance * same + np.concatenate(([0], chance[:-1])) * (1 - same)
    return np.cumsum(chance)


def choose_thresholds(both: np.ndarray, n: float, distance: int) -> list[tuple[int, int]]:
    """Part masks and thresholds with the least expected work for ``n`` fingerprints; skipped parts are left out."""
    single, pairs = agreement(both, max(n, 1))
    best: tuple[float, list[tuple[int, int]]] = (np.inf, [])
    for parts in range(1, distance + 3):
        # plans[u]: least work and choice when the parts so far have used u of the distance + 1 units.
        plans: dict[int, tuple[float, list[tuple[int, int]]]] = {0: (0.0, [])}
        for group in group_bits(single, pairs, parts):
            near, mask = within(single, pairs, group, distance), sum(1 << b for b in group)
            nxt: dict[int, tuple[float, list[tuple[int, int]]]] = {}
            for used, (work, chosen) in plans.items():
                for t in range(-1, distance - used + 1):
                    keys = 0 if t < 0 else len(list(combinations(group, t)))
                    cost = work + keys * n * 4 + (0 if t < 0 else near[t] * n * n / 2)
                    if cost < nxt.get(used + t + 1, (np.inf,))[0]:
                        nxt[used + t + 1] = (cost, chosen + ([(mask, t)] if t >= 0 else []))
            plans = nxt
        best = min(best, plans.get(distance + 1, (np.inf, [])), key=lambda p: p[0])
    return best[1]


def key_masks(parts: list[tuple[int, int]]) -> list[int]:
    """Masks to file fingerprints under: each part's bits, less every choice of as many bits as its threshold."""
    masks = []
    for mask, threshold in parts:
        bits = [b for b in range(BITS) if mask >> b & 1]
        masks += [mask & ~sum(1 << b for b in left) for left in combinations(bits, threshold)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``print``) within ``distance`` (1 or 2) bits."""
    if distance not in (1, 2):
        raise ValueError("the distance must be 1 or 2 bits")
    stats = (prints.mapInPandas(_pair_counts, "cell int, total double").groupBy("cell").agg(F.sum("total").alias("total"))
             .toPandas().set_index("cell")["total"].reindex(range(BITS * BITS + 1), fill_value=0).to_numpy())
    masks = key_masks(choose_thresholds(stats[:-1].reshape(BITS, BITS), stats[-1], distance))
    filed = prints.select("print", F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask")).withColumn(
        "value", F.col("print").bitwiseAND(F.col("mask")))
    sizes = filed.groupBy("mask", "value").agg(F.count("*").alias("n")).where("n > 1")
    shared = filed.join(sizes, ["mask", "value"])
    few = shared.where(F.col("n") <= PAIRWISE).groupBy("mask", "value").agg(F.collect_list("print").alias("p"))
    near = F.expr(f"flatten(transform(p, a -> transform(filter(p, b -> b > a and bit_count(a ^ b) <= {distance}), "
                  "b -> struct(a, b))))")
    pairs = few.select(F.explode(near).alias("l")).select("l.a", "l.b")
    # Large groups are linked through shared neighbours: two fingerprints are within two bits exactly if some value
    # is within one bit of both, and within one bit exactly if they agree once some bit is left out.
    many = shared.where(F.col("n") > PAIRWISE).select("print").distinct()
    nearby = []
    for mask in key_masks([((1 << BITS) - 1, 1)]):
        bit = F.lit(mask).cast("long")
        nearby.append((F.lit(0), F.col("print").bitwiseXOR(F.bitwise_not(bit))) if distance == 2 else (bit, F.col("print").bitwiseAND(bit)))
    around = [F.struct(m.cast("long").alias("mask"), v.alias("value")) for m, v in [(F.lit(0), F.col("print")), *nearby]]
    hubs = many.select("print", F.explode(F.array(*around)).alias("hub"))
    centres = hubs.groupBy("hub").agg(F.min("print").alias("a"), F.count("*").alias("n")).where("n > 1")
    through = hubs.join(centres, "hub").where("a < print").select("a", F.col("print").alias("b"))
    return pairs.unionByName(through).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Groups of near-equal texts: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    A-Z are lower-cased and words are split at ASCII white space. A text with
    fewer words than ``shingle`` has one shingle, its whole word sequence;
    null texts and texts without words have fingerprint 0, which links like
    any other. Fingerprints link at ``distance`` or fewer differing bits, and
    ``component_id`` is the smallest id reachable. Rows with a null id take
    part; a group of null ids only has a null component. Repeated rows give
    repeated results. Only ``doc_id`` and ``text`` are read.
    """
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    value = F.pandas_udf(prints, "long")(F.coalesce("text", F.lit("")))
    rows = materialize(docs.select("doc_id", value.alias("print")), "fingerprints")
    distinct = materialize(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = connected_components(fingerprint_links(distinct.select("print"), distance), "a", "b")
    grouped = (distinct.join(links, distinct["print"] == links["node"], "left")
               .select("print", "first_id", F.coalesce("component", "print").alias("root")))
    first = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = materialize(grouped.join(first, "root").select("print", "component_id"), "fingerprint-groups")
    return rows.join(components, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents of the folder."""
    return near_duplicates(read_table(spark, folder, "documents"))
