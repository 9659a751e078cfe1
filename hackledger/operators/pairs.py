"""Statistics over ordered event pairs without listing the pairs.

The stage reports pair every *start* event with every strictly later *end*
event of the same key (two starts before one end are two pairs). Listing the
pairs costs the product of the two counts per key, which explodes on a hot
key. Every statistic they need is a function of, for each end event, the
count, sum, minimum and maximum of the start times strictly before it:

* pairs         = sum over ends of count
* total gap     = sum over ends of (count * end_time - sum of start times)
* shortest gap  = min over ends of (end_time - latest earlier start)
* longest gap   = max over ends of (end_time - earliest earlier start)

Those per-end values are running aggregates, computed by
``prefix_aggregates`` with hourly buckets so that a hot key is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackledger.functions.core import MICROS_PER_HOUR
from hackledger.operators.running import prefix_aggregates
from hackledger.session import materialize


def pair_gaps_per_end(
    events: DataFrame,
    keys: Sequence[str],
    micros: str,
    is_start: Column,
    is_end: Column,
    bucket_width: int = MICROS_PER_HOUR,
) -> DataFrame:
    """One row per end event that has at least one earlier start of its key.

    ``events`` holds the candidate rows with a non-null whole-number time
    column ``micros``; a row may be a start, an end or both. Returns ``keys``
    plus ``pairs`` (long), ``gap_sum`` (decimal(38,0) microseconds),
    ``gap_min`` and ``gap_max`` (long microseconds), along with every other
    column of ``events``.
    """
    t = F.col(micros)
    start_t = F.when(is_start, t)
    measures = {
        "_n": ("sum", F.when(is_start, F.lit(1)).otherwise(F.lit(0)).cast("long")),
        "_s": ("sum", start_t.cast("decimal(28,0)")),
        "_lo": ("min", start_t),
        "_hi": ("max", start_t),
    }
    tagged = events.withColumn("_is_end", is_end)
    withp = prefix_aggregates(tagged, keys, micros, measures, bucket_width)
    ends = withp.where(F.col("_is_end") & (F.col("_n") > 0))
    return ends.select(
        *[c for c in events.columns],
        F.col("_n").alias("pairs"),
        (F.col("_n").cast("decimal(38,0)") * t.cast("decimal(38,0)") - F.col("_s"))
        .cast("decimal(38,0)").alias("gap_sum"),
        (t - F.col("_hi")).alias("gap_min"),
        (t - F.col("_lo")).alias("gap_max"),
    )


def pair_gap_totals(per_end: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Fold ``pair_gaps_per_end`` rows into pair count and gap statistics per group."""
    aggs = [
        F.sum("pairs").alias("pairs"),
        F.sum("gap_sum").cast("decimal(38,0)").alias("gap_sum"),
        F.min("gap_min").alias("gap_min"),
        F.max("gap_max").alias("gap_max"),
    ]
    if group_by:
        return per_end.groupBy(*group_by).agg(*aggs)
    return per_end.agg(*aggs)


def _rank_counts(starts: DataFrame, ends: DataFrame, keys: Sequence[str], thresholds: Sequence[int],
                 bucket_width: int) -> dict[int, tuple[int, int]]:
    """For each threshold x: (pairs with gap < x, pairs with gap <= x), counted exactly.

    ``ends`` has the ``pairs``, ``gap_min`` and ``gap_max`` of each end. They
    tell the count for every x outside its gaps. For an x inside, the starts
    before an end at time e with gap <= x are its pairs less N(< e - x), the
    number of starts of the key before e - x. Only these probe times become
    rows, with a zero weight, in one running count over starts and probes.
    """
    keys = list(keys)
    xs = sorted({int(x) - d for x in thresholds for d in (0, 1)})
    asked = (ends.select(*keys, "_t", "pairs", "gap_min", "gap_max",
                         F.posexplode(F.array(*[F.lit(x).cast("long") for x in xs])).alias("_i", "_x"))
             .where(F.col("gap_min") <= F.col("_x")))
    upto = dict.fromkeys(range(len(xs)), 0)
    upto |= {r["_i"]: r["_m"] for r in asked.groupBy("_i").agg(F.sum("pairs").alias("_m")).collect()}
    probes = asked.where(F.col("_x") < F.col("gap_max")).select(*keys, (F.col("_t") - F.col("_x")).alias("_t"), "_i")
    rows = starts.select(*keys, "_t", F.lit(None).cast("int").alias("_i")).unionByName(probes)
    counted = prefix_aggregates(rows, keys, "_t", {"_n": ("sum", F.col("_i").isNull().cast("long"))}, bucket_width)
    for r in counted.where("_i IS NOT NULL").groupBy("_i").agg(F.sum("_n").alias("_m")).collect():
        upto[r["_i"]] -= r["_m"]
    found = dict(zip(xs, upto.values()))
    return {int(x): (found[int(x) - 1], found[int(x)]) for x in thresholds}


def pair_gap_quantiles(events: DataFrame, keys: Sequence[str], micros: str, is_start: Column,
                       is_end: Column, quantiles: Sequence[float], rank_error: float = 0.01,
                       probes: int = 32, bucket_width: int = MICROS_PER_HOUR,
                       max_rounds: int = 12) -> dict[float, int]:
    """Gap quantiles over all start-end pairs, each within ``rank_error`` of its rank.

    The value returned for q is a whole number of microseconds x with at most
    (q + rank_error) * pairs gaps below x and at most (1 - q + rank_error) *
    pairs above it. It is found by narrowing a bracket: each round counts, at
    ``probes`` thresholds per unresolved quantile, the exact number of pairs
    with a smaller and a not-larger gap (``_rank_counts``), then keeps the
    interval where the rank crosses q. Pairs are never listed; each round is
    one pass over the events. Returns {} when there are no pairs.
    """
    keys = list(keys)
    ev = events.select(*keys, F.col(micros).alias("_t"), is_start.alias("_start"), is_end.alias("_end"))
    ends = materialize(pair_gaps_per_end(ev, keys, "_t", F.col("_start"), F.col("_end"), bucket_width)
                       .select(*keys, "_t", "pairs", "gap_sum", "gap_min", "gap_max"), "pair-ends")
    # Starts of keys where every end has one gap are never probed.
    several = ends.where("gap_min < gap_max").select(*keys).distinct()
    starts = materialize(ev.where("_start").select(*keys, "_t").join(several, keys, "left_semi"), "pair-starts")
    totals = pair_gap_totals(ends).first()
    pairs = totals["pairs"] or 0
    if pairs == 0:
        return {}
    lo_all, hi_all = int(totals["gap_min"]), int(totals["gap_max"])
    bracket = {q: (lo_all, hi_all) for q in quantiles}
    found: dict[float, int] = {}
    for _ in range(max_rounds):
        todo = [q for q in quantiles if q not in found]
        if not todo:
            break
        xs = set()
        for q in todo:
            lo, hi = bracket[q]
            step = max(1, (hi - lo) // probes)
            xs.update(range(lo, hi + 1, step))
            xs.add(hi)
        counts = _rank_counts(starts, ends, keys, sorted(xs), bucket_width)
        for q in todo:
            lo, hi = bracket[q]
            cand = sorted(x for x in counts if lo <= x <= hi)
            ok = [x for x in cand if counts[x][0] <= (q + rank_error) * pairs
                  and counts[x][1] >= (q - rank_error) * pairs]
            if ok:
                found[q] = ok[0]
                continue
            # The first candidate whose not-larger count reaches q bounds the bracket above.
            above = next((x for x in cand if counts[x][1] >= q * pairs), hi)
            below = max((x for x in cand if x < above), default=lo)
            bracket[q] = (below, above)
    if len(found) < len(set(quantiles)):
        raise RuntimeError(f"gap quantiles not found in {max_rounds} rounds")
    return found
