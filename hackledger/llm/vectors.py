"""Near-duplicate vectors by cosine, with sorted projection passes.

A pass hashes every vector to a string of random hyperplane signs, sorts all
vectors by it and compares each with its next neighbours. Vectors that are
close agree on a long beginning of the string in some pass and meet there;
the number of passes follows from the number of vectors and the recall asked
for. How many signs a vector must share with another to meet it is measured in
every pass. Vectors in dense regions, where that is too many for the recall,
are compared again among themselves by new passes, up to a number of rounds.
Verified pairs are joined into groups, so a pair that never met is still in
one group if others connect it.

A group's links are then counted exactly, whatever the window was: members
are binned by their angle to the group's first vector. Two members whose
angles add up to less than the linking angle are linked, so such bins are
only counted; the remaining pairs of bins are compared vector by vector.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackledger.operators.graph import connected_components
from hackledger.session import materialize
from hackledger.sources.tables import read_table

SIGNS = 63
#: Sorted rows that one task compares at a time.
BLOCK = 8192
#: Bins that the linking angle is divided into.
BINS = 64
#: Rounds of passes that a vector takes part in at most.
ROUNDS = 3


def passes_needed(vectors: int, window: int, cosine: float, recall: float) -> int:
    """Passes after which a pair at the threshold has met with chance ``recall``."""
    depth = max(0.0, math.log2(max(vectors, 1) / window))
    # On either side, neighbours `window` places apart share about `depth` signs, often one more.
    meet = (1 - math.acos(cosine) / math.pi) ** (depth + 2)
    return 1 if depth == 0 else math.ceil(math.log(1 - recall) / math.log(1 - meet))


def sign_keys(vectors: np.ndarray, number: int, seed: int) -> np.ndarray:
    """Signs of random projections as one sortable number for each vector."""
    planes = np.random.default_rng([seed, number, vectors.shape[1]]).normal(size=(vectors.shape[1], SIGNS))
    return (vectors @ planes > 0) @ (1 << np.arange(SIGNS, dtype=np.int64)[::-1])


def window_links(nodes: np.ndarray, vectors: np.ndarray, window: int, cosine: float) -> np.ndarray:
    """For each sorted vector the smallest node that verified pairs of its neighbourhood connect it with."""
    roots = nodes.copy()
    pairs = []
    for step in range(1, min(window, len(nodes) - 1) + 1):
        hit = np.flatnonzero(np.einsum("ij,ij->i", vectors[:-step], vectors[step:]) >= cosine)
        pairs.append(np.stack((hit, hit + step)))
    a, b = np.concatenate(pairs, 1) if pairs else np.zeros((2, 0), int)
    while len(a):
        low = np.minimum(roots[a], roots[b])
        if (low == roots[a]).all() and (low == roots[b]).all():
            break
        np.minimum.at(roots, a, low)
        np.minimum.at(roots, b, low)
    return roots


def signs_to_meet(runs: np.ndarray, window: int) -> np.ndarray:
    """For each of the sorted keys, how many first signs another key must share to be surely within the window; SIGNS + 1: no number is enough."""
    need = np.zeros(len(runs), int)
    if len(runs) > window:
        differ = runs[window:] ^ runs[:-window]
        high = differ >> 32
        length = np.where(high > 0, 32 + np.frexp(high.astype(float))[1], np.frexp((differ & 0xFFFFFFFF).astype(float))[1])
        apart = SIGNS - length + 1
        need[:-window] = apart
        need[window:] = np.maximum(need[window:], apart)
    return need


def near_links(classes: DataFrame, cosine: float, window: int, recall: float, seed: int, rounds: int = ROUNDS) -> DataFrame:
    """Links ``node``, ``root`` that hold each linked pair with chance ``recall``.

    Vectors that one round of passes leaves below that chance go through the
    next one; those still open after the last, in very dense regions, keep the
    links found so far. Work grows with the number of vectors only.
    """
    rest, links = classes, []
    for number in range(rounds):
        met = materialize(projection_links(rest, cosine, window, recall, seed + number), "vector-links")
        links.append(met.where("root != node").select("node", "root"))
        # A pair is only open if both of its vectors are.
        missed = met.groupBy("node").agg(F.sum("missed").alias("missed")).where(F.col("missed") > math.log(1 - recall))
        rest = materialize(rest.join(missed.select("node"), "node"), "open-vectors")
        if number + 1 < rounds and rest.isEmpty():
            break
    return reduce(DataFrame.union, links)


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def number_rows(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with their ``place`` in the whole order, counted from 0."""
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The id holds the task's number above bit 33 and the row's place in the task below.
    placed = materialize(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id())
                         .withColumn("part", F.shiftright("id", 33)), "sorted-keys")
    sizes = sorted(placed.groupBy("part").count().collect())
    starts = spark.createDataFrame([(part, sum(n for _, n in sizes[:i])) for i, (part, _) in enumerate(sizes)], "part long, start long")
    return placed.join(F.broadcast(starts), "part").withColumn(
        "place", F.col("start") + F.col("id") - F.shiftleft("part", 33)).drop("id", "part", "start")


def in_blocks(rows: DataFrame, size: int, border: int) -> DataFrame:
    """Rows by ``block`` of ``size`` places; each block also gets the ``border`` rows on either side, so no neighbourhood is cut."""
    mine, offset = F.floor(F.col("place") / size), F.col("place") % size
    blocks = F.array(mine, F.when((offset < border) & (mine > 0), mine - 1), F.when(offset >= size - border, mine + 1))
    return rows.withColumn("block", F.explode(F.array_compact(blocks)))


def projection_links(classes: DataFrame, cosine: float, window: int, recall: float, seed: int) -> DataFrame:
    """What the sorted passes over ``classes`` (``node`` and the unit vector ``v``) find: ``node``, ``root`` and ``missed``.

    There is a row for each vector and pass. ``root`` is the vector itself if
    it links with nothing smaller there; ``missed`` is the log of the chance
    that a vector at the threshold did not meet it.
    """
    passes, size = passes_needed(classes.count(), window, cosine, recall), max(BLOCK, window)

    def keys(vectors: pd.Series) -> pd.Series:
        out: list = [None] * len(vectors)
        sizes = vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            block = np.stack(vectors.iloc[rows].to_list())
            for i, k in zip(rows, np.stack([sign_keys(block, p, seed) for p in range(passes)], 1)):
                out[i] = k
        return pd.Series(out)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, run in rows.sort_values("place").groupby(["size", "pass"], sort=False):
            nodes, need = run["node"].to_numpy(), signs_to_meet(run["key"].to_numpy(), window)
            roots = window_links(nodes, np.stack(run["v"].to_list()), window, cosine)
            chance = np.where(need > SIGNS, 0.0, (1 - math.acos(cosine) / math.pi) ** need)
            found = pd.DataFrame({"node": nodes, "root": roots, "missed": np.log(np.maximum(1 - chance, 1e-300))})
            # Border rows count where their own block is compared, but their links hold here too.
            border = (run["place"] // size != run["block"]).to_numpy()
            found.loc[border, "missed"] = 0.0
            out.append(found[~border | (roots != nodes)])
        return pd.concat(out)

    keyed = classes.select("node", F.size("v").alias("size"), F.posexplode(F.pandas_udf(keys, "array<long>")("v")).alias("pass", "key"))
    blocks = in_blocks(number_rows(keyed, ["size", "pass", "key", "node"]), size, window)
    return (blocks.join(classes.select("node", "v"), "node").groupBy("block").applyInPandas(compare, "node long, root long, missed double"))


def count_links(members: DataFrame, cosine: float) -> DataFrame:
    """Exact number of linked vectors for each member: ``node``, ``links`` (copies of the member itself left out).

    ``members`` has ``component``, ``node``, ``v`` and ``copies``.
    """
    width = math.acos(cosine) / BINS
    first = members.where("node = component").select("component", F.col("v").alias("centre"))
    angle = F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), _dot("v", "centre"))))
    binned = materialize(members.join(first, "component").withColumn("bin", F.floor(angle / width + 1e-6).cast("int")).drop("centre"),
                         "vector-bins")
    bins = binned.groupBy("component", "bin").agg(F.sum("copies").alias("n"))
    both = bins.join(bins.select("component", F.col("bin").alias("other"), F.col("n").alias("m")), "component")
    sure = (both.where(F.col("bin") + F.col("other") + 2 <= BINS).groupBy("component", "bin").agg(F.sum("m").alias("sure")))
    open_bins = both.where((F.col("bin") + F.col("other") + 2 > BINS) & (F.abs(F.col("bin") - F.col("other")) <= BINS)).select(
        "component", "bin", "other")
    other = binned.select("component", F.col("bin").alias("other"), F.col("v").alias("w"), F.col("copies").alias("m"),
                          F.col("node").alias("to"))
    compared = (binned.join(open_bins, ["component", "bin"]).join(other, ["component", "other"])
                .where((F.col("node") == F.col("to")) | (_dot("v", "w") >= cosine)).groupBy("node").agg(F.sum("m").alias("near")))
    return (binned.join(sure, ["component", "bin"], "left").join(compared, "node", "left")
            .select("node", (F.coalesce("sure", F.lit(0)) + F.coalesce("near", F.lit(0)) - F.col("copies")).alias("links")))


def near_vectors(vectors: DataFrame, cosine: float = 0.95, window: int = 32, recall: float = 0.9999, seed: int = 9) -> DataFrame:
    """Groups of near-equal vectors: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors that are null, empty or zero, or hold a null or non-finite
    number, link with nothing, and neither do vectors of different lengths.
    Equal vectors are compared once. Repeated ids are separate vectors.
    ``component_id`` is the smallest id reachable, null only where all ids
    are null. Only ``vec_id`` and ``embedding`` are read.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    rows = materialize(vectors.select("vec_id", numbers.alias("e"), F.monotonically_increasing_id().alias("row")), "vectors")
    finite = ~F.exists("e", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    norm = F.sqrt(_dot("e", "e"))
    usable = F.col("e").isNotNull() & finite & (norm > 0)
    classes = materialize(
        rows.where(usable).groupBy("e").agg(F.min("vec_id").alias("first_id"), F.min("row").alias("node"), F.count("*").alias("copies"))
        .withColumn("norm", norm).withColumn("v", F.transform("e", lambda x: x / F.col("norm"))).drop("norm"), "vector-classes")
    links = near_links(classes.select("node", "v"), cosine, window, recall, seed)
    groups = connected_components(links, "node", "root")
    members = materialize(classes.join(groups, "node"), "vector-groups")
    first = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(count_links(members, cosine), "node").join(first, "component").select("node", "links", "component_id")
    found = materialize(classes.join(named, "node", "left").select(
        "e", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id")),
        "vector-results")
    out = rows.join(found, "e", "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def run_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all embeddings of the folder."""
    return near_vectors(read_table(spark, folder, "embeddings"))
