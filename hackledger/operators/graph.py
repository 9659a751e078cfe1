"""Connected components of an undirected graph given as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al.
("Connected Components in MapReduce and Beyond", SoCC 2014): each round is
one aggregation and one join over the edges, the edge count never grows,
and the number of rounds is logarithmic in the graph size, unlike plain
label propagation whose rounds grow with the diameter. Each round's edges
are written to the session's shared checkpoint folder and read back, so
plans do not grow with the rounds and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackledger.session import Rounds, materialize


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    return (edges.select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
            .where(F.col("lo") != F.col("hi")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("lo").alias("a"), F.col("hi").alias("b")).unionByName(
        e.select(F.col("hi").alias("a"), F.col("lo").alias("b")))
    m = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return _canonical(both.join(m, "a").where(F.col("b") > F.col("a")), "b", "m")


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("hi").agg(F.min("lo").alias("m"))
    linked = e.join(m, "hi").select(F.col("lo").alias("x"), "m")
    roots = m.select(F.col("hi").alias("x"), "m")
    return _canonical(linked.unionByName(roots), "x", "m")


def _checksum(e: DataFrame) -> tuple:
    """Number of edges and two sums over their hashes: equal for equal edge sets, and one small pass."""
    h = F.xxhash64("lo", "hi")
    return tuple(e.agg(F.count("*"), F.bit_xor(h), F.sum(h.cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, src: str, dst: str, max_rounds: int = 100) -> DataFrame:
    """Component of every node appearing in ``edges``: ``node`` and ``component`` (smallest node id).

    Node ids must be non-null whole numbers. Raises if the rounds do not
    converge within ``max_rounds``.
    """
    edges = materialize(edges.select(src, dst), "component-links")
    nodes = edges.select(F.col(src).alias("node")).union(edges.select(dst)).distinct()
    rounds = Rounds(edges.sparkSession, "component-edges")
    e = rounds.put(_canonical(edges, src, dst))
    last = _checksum(e)
    for _ in range(max_rounds if last[0] else 0):
        e = rounds.put(_small_star(_large_star(e)))
        now = _checksum(e)
        if now == last:
            break
        last = now
    else:
        if last[0]:
            raise RuntimeError("connected components did not converge")
    # At convergence every component is a star around its smallest node.
    root = e.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("component"))
    return (nodes.join(root, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
