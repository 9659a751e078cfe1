"""Running aggregates and previous-row lookups within a key, safe under key skew.

A plain ``Window.partitionBy(key).orderBy(t)`` puts every row of a key into
one task. The tables this library reads have hot keys (one project can hold a
large share of the stage history, one team or mentor a large share of the
requests), so these operators split each key into buckets of its ordering
value:

1. rows are windowed per ``(key, bucket)``, which spreads a hot key over many
   tasks;
2. each bucket is reduced to one row of partial aggregates (a map-side
   combined aggregation), and a small window over those bucket rows per key
   carries the aggregate of all earlier buckets;
3. an equi-join on ``(key, bucket)`` adds the carried value back to the rows.

The bucket table holds at most one row per key and non-empty bucket, so its
per-key window is bounded by the bucket count, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "min": F.min, "max": F.max}


def _combine(kind: str, carried: Column, within: Column) -> Column:
    if kind == "sum":
        return F.coalesce(carried, F.lit(0)) + F.coalesce(within, F.lit(0))
    if kind == "min":
        return F.least(carried, within)
    return F.greatest(carried, within)


def prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    measures: dict[str, tuple[str, Column]],
    bucket_width: int,
    inclusive: bool = False,
) -> DataFrame:
    """Add, to each row, aggregates over the rows of its key that come earlier.

    ``keys`` must not be NULL; ``order`` must be a whole-number column (for
    example epoch microseconds or an arrival sequence). Earlier means a
    strictly smaller ``order`` value, or also an equal one when ``inclusive``. ``measures`` maps an output column to
    ``(kind, expression)`` with kind ``sum``, ``min`` or ``max``; a sum over no
    rows is 0, a min or max over no rows is NULL. ``bucket_width`` is the span
    of ``order`` values per bucket: small enough that one key's rows in one
    bucket fit a task comfortably.
    """
    keys = list(keys)
    b = "_bucket"
    work = df.withColumn(b, F.floor(F.col(order) / F.lit(bucket_width)))
    for name, (kind, expr) in measures.items():
        work = work.withColumn(f"_v_{name}", expr)

    # Within a (key, bucket): a range frame over the order value, and the bucket's total.
    # Both windows share one partitioning, so the rows are shuffled once.
    upper = 0 if inclusive else -1
    part = Window.partitionBy(*keys, b)
    w_in = part.orderBy(F.col(order)).rangeBetween(Window.unboundedPreceding, upper)
    within = work
    for name, (kind, _) in measures.items():
        within = (within.withColumn(f"_in_{name}", _AGGS[kind](f"_v_{name}").over(w_in))
                  .withColumn(f"_p_{name}", _AGGS[kind](f"_v_{name}").over(part)))

    # One row per bucket (no new shuffle: rows are already partitioned by it),
    # then a carry over the earlier buckets of the key.
    partial = within.groupBy(*keys, b).agg(
        *[F.first(f"_p_{name}").alias(f"_p_{name}") for name in measures])
    w_b = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = partial.select(
        *keys, b,
        *[_AGGS[kind](f"_p_{name}").over(w_b).alias(f"_c_{name}")
          for name, (kind, _) in measures.items()])

    joined = within.join(carried, keys + [b], "left")
    out = joined.select(
        *df.columns,
        *[_combine(kind, F.col(f"_c_{name}"), F.col(f"_in_{name}")).alias(name)
          for name, (kind, _) in measures.items()])
    return out


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket_width: int,
    prefix: str = "prev_",
) -> DataFrame:
    """Attach the values of ``carry`` from the previous row of the same key.

    Rows are ordered by the columns ``order``, which must be unique within a
    key; the first of them is a whole number that also defines the buckets.
    ``keys`` must not be NULL. The first row of a key gets NULLs. Works like
    ``lag`` over ``partitionBy(keys).orderBy(order)`` without gathering a hot
    key in one task.
    """
    keys, order = list(keys), list(order)
    b = "_bucket"
    work = df.withColumn(b, F.floor(F.col(order[0]) / F.lit(bucket_width)))
    w_in = Window.partitionBy(*keys, b).orderBy(*order)
    lagged = work
    for c in carry:
        lagged = lagged.withColumn(f"_lag_{c}", F.lag(c).over(w_in))
    lagged = (lagged.withColumn("_first", F.row_number().over(w_in) == 1)
              .withColumn("_last", F.lead(F.lit(1)).over(w_in).isNull()))

    # The last row of every bucket (rows are already partitioned by bucket),
    # then, per key, the last row of the bucket before.
    last = (lagged.where("_last").select(*keys, b, F.struct(*[F.col(c).alias(c) for c in carry])
                                         .alias("_tail")))
    w_b = Window.partitionBy(*keys).orderBy(b)
    prev_bucket = last.select(*keys, b, F.lag("_tail").over(w_b).alias("_carry"))

    joined = lagged.join(prev_bucket, keys + [b], "left")
    return joined.select(
        *df.columns,
        *[F.when(F.col("_first"), F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}"))
          .alias(f"{prefix}{c}") for c in carry])


def as_of(df: DataFrame, changes: DataFrame, key: str, time: str, change_time: str, ties: Sequence[str],
          carry: Sequence[str], bucket_width: int) -> DataFrame:
    """Attach to each row the values of ``carry`` from the latest change of its key at or before its time.

    Changes at the same time are ranked by the columns ``ties``, the greatest
    winning. Rows without a key, a time or an earlier change get NULLs. Both
    sides are read once and a hot key is spread over buckets of
    ``bucket_width`` microseconds; no pair of a row and a change is formed.
    """
    change = F.struct(F.unix_micros(change_time).alias("_at"), *ties, F.struct(*carry).alias("_carry"))
    rows = df.select(F.col(key).alias("_key"), F.unix_micros(time).alias("_at"), F.struct(*df.columns).alias("_row"))
    empty = F.lit(None).cast(rows.schema["_row"].dataType)
    events = changes.select(F.col(key).alias("_key"), F.unix_micros(change_time).alias("_at"), empty.alias("_row"), change.alias("_change"))
    events = events.unionByName(rows, allowMissingColumns=True).where("_at is not null")
    found = prefix_aggregates(events.where("_key is not null"), ["_key"], "_at", {"_last": ("max", F.col("_change"))}, bucket_width, inclusive=True)
    alone = rows.where("_key is null or _at is null").select("_row", F.lit(None).cast(found.schema["_last"].dataType).alias("_last"))
    return (found.where("_row is not null").select("_row", "_last").unionByName(alone)
            .select("_row.*", *[F.col(f"_last._carry.{c}").alias(c) for c in carry]))


def global_row_number(df: DataFrame, order: str | Sequence[str], bucket_width: int,
                      name: str = "row_number", keys: Sequence[str] = ()) -> DataFrame:
    """1-based position of each row in ascending ``order`` (within ``keys``), gap-free.

    Equivalent to ``row_number()`` over a window ordered by ``order`` (and
    partitioned by ``keys``), which would move every row of a key -- or, with
    no keys, every row -- into one task. Rows are numbered within buckets of
    the first ``order`` column (a whole number); each bucket's offset is the
    count of rows in earlier buckets of its key, taken from a table with one
    row per non-empty bucket. The ``order`` columns must be unique within a key.
    """
    order = [order] if isinstance(order, str) else list(order)
    keys = list(keys)
    b = "_bucket"
    work = df.withColumn(b, F.floor(F.col(order[0]) / F.lit(bucket_width)))
    within = work.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys, b).orderBy(*order)))
    counts = work.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(*keys, b, F.coalesce(F.sum("_n").over(
        Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    return (within.join(offsets, keys + [b]).withColumn(name, (F.col("_off") + F.col("_rn")).cast("long"))
            .drop(b, "_rn", "_off"))
