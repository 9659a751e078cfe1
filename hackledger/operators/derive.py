"""Deriving tables from tables with seeded, partition-independent randomness.

Every random draw is a hash of (seed, ids) computed with ``xxhash64``, so the
same inputs and seed give the same rows however the data is partitioned or
ordered, and draws of different ids are independent. No operator lists a
group against its whole pool: sampling joins slots to a numbered pool on
equality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackledger.functions.core import MICROS_PER_DAY, utc_timestamp
from hackledger.operators.running import global_row_number

_UNIT = 1 << 40


def uniform(seed: int, *cols) -> Column:
    """A deterministic draw in [0, 1) from a hash of the seed and the given columns."""
    h = F.xxhash64(F.lit(seed).cast("long"), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(_UNIT)).cast("double") / F.lit(float(_UNIT))


def assign_weighted(df: DataFrame, id_col: str, labels: Sequence[str], weights: Sequence[float],
                    seed: int, name: str = "label") -> DataFrame:
    """Give each row a label drawn with the given weights from a hash of (seed, id)."""
    total = float(sum(weights))
    u = uniform(seed, id_col) * F.lit(total)
    expr = None
    acc = 0.0
    for label, w in zip(labels[:-1], weights[:-1]):
        acc += w
        expr = (F.when(u < F.lit(acc), F.lit(label)) if expr is None
                else expr.when(u < F.lit(acc), F.lit(label)))
    expr = F.lit(labels[-1]) if expr is None else expr.otherwise(F.lit(labels[-1]))
    return df.withColumn(name, expr)


def backfill_stages(snapshot: DataFrame, id_col: str, status_col: str, stages: Sequence[str],
                    start: str, gap_days: float, seed: int) -> DataFrame:
    """One row per stage walked up to each row's current stage, with non-decreasing times.

    A row at the k-th stage gets stages 1..k. Stage 1 is at ``start``; each
    later stage follows the previous one by a gap drawn in [0, ``gap_days``]
    days from a hash of (seed, id, stage). Rows whose status is not one of
    ``stages`` get none. Row-local: no shuffle.
    """
    labels = F.array(*[F.lit(s) for s in stages])
    k = F.array_position(labels, F.col(status_col)).cast("int")
    gap_us = F.lit(float(gap_days) * MICROS_PER_DAY)
    rows = (snapshot.select(F.col(id_col).alias("project_id"), k.alias("_k"))
            .where(F.col("_k") > 0)
            .select("project_id", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("stage_order")))
    offset = F.aggregate(
        F.sequence(F.lit(1), F.col("stage_order")), F.lit(0).cast("long"),
        lambda acc, j: acc + F.when(j > 1, F.floor(uniform(seed, F.col("project_id"), j) * gap_us)
                                    ).otherwise(F.lit(0)).cast("long"))
    return rows.select(
        "project_id", F.element_at(labels, F.col("stage_order")).alias("status"),
        F.col("stage_order").cast("int"),
        F.timestamp_micros(F.unix_micros(utc_timestamp(start)) + offset).alias("changed_at"),
        F.lit("system").alias("changed_by"))


def sample_per_group(groups: DataFrame, group_col: str, scope_col: str, pool: DataFrame,
                     member_col: str, pool_scope_col: str, size: int, seed: int,
                     bucket_width: int = 1 << 52) -> DataFrame:
    """Draw up to ``size`` distinct pool members for each group, from the pool of its scope.

    The pool of a scope is shuffled by numbering its distinct members in the
    order of a seeded hash; each group takes ``min(size, pool size)``
    consecutive positions (cyclically) from a hashed offset. The draw depends
    only on the seed, the group id and the member ids. Slots are joined to the
    numbered pool on (scope, position), so no group meets the whole pool.
    Returns ``group``, ``member`` and ``slot`` (0 for the first drawn).
    """
    members = (pool.select(F.col(pool_scope_col).alias("_scope"), F.col(member_col).alias("_member"))
               .dropna().distinct()
               .withColumn("_h", F.xxhash64(F.lit(seed).cast("long"), F.col("_member"))))
    numbered = global_row_number(members, ["_h", "_member"], bucket_width, "_pos", keys=["_scope"])
    sizes = members.groupBy("_scope").agg(F.count(F.lit(1)).alias("_n"))
    g = (groups.select(F.col(group_col).alias("_group"), F.col(scope_col).alias("_scope"))
         .dropna().join(sizes, "_scope"))
    offset = F.pmod(F.xxhash64(F.lit(seed + 1).cast("long"), F.col("_group")), F.col("_n"))
    slots = (g.withColumn("_o", offset)
             .select("_group", "_scope", "_n", "_o",
                     F.explode(F.sequence(F.lit(0), F.least(F.lit(size), F.col("_n")) - 1)).alias("slot"))
             .withColumn("_pos", F.pmod(F.col("_o") + F.col("slot"), F.col("_n")) + 1))
    return (slots.join(numbered, ["_scope", "_pos"])
            .select(F.col("_group").alias("group"), F.col("_member").alias("member"), "slot"))
