"""Relational building blocks the jobs share.

Small DataFrame compositions with one meaning each, so that jobs read as
what they compute: a position in a literal list, a share of a total, a
top-k with ties, a lookup that flags misses, a null-safe inequality, a
filter on column tuples and an append that fills omitted columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hackledger.functions.core import col, round_ratio


def list_position(c, values: Sequence) -> Column:
    """1-based position of ``c`` in the literal list ``values``; NULL when absent."""
    pos = F.array_position(F.array(*[F.lit(v) for v in values]), col(c))
    return F.nullif(pos, F.lit(0)).cast("int")


def sort_by_list(df: DataFrame, c: str, values: Sequence, *then: str) -> DataFrame:
    """Rows ordered by the position of ``c`` in ``values``; values not in the list last."""
    return df.orderBy(list_position(c, values).asc_nulls_last(), *then)


def is_distinct_from(a, b) -> Column:
    """Null-safe inequality: NULL differs from every value and equals NULL."""
    return ~col(a).eqNullSafe(col(b))


def filter_tuple_in(df: DataFrame, cols: Sequence[str], tuples: Sequence[tuple]) -> DataFrame:
    """Rows whose column tuple is one of ``tuples`` (a NULL never matches)."""
    cond = F.lit(False)
    for t in tuples:
        term = F.lit(True)
        for c, v in zip(cols, t):
            term = term & (F.col(c) == F.lit(v))
        cond = cond | term
    return df.where(F.coalesce(cond, F.lit(False)))


def share_of_total(measure: str, scale: int, percent: bool = False) -> Column:
    """``measure`` over its sum across all rows, rounded half away from zero, as a double.

    An unpartitioned window: use it on aggregated rows only.
    """
    num = F.col(measure) * 100 if percent else F.col(measure)
    return round_ratio(num, F.sum(measure).over(Window.partitionBy()), scale).cast("double")


def top_k_with_ties(df: DataFrame, order: Column, k: int, partition: Sequence[str] = (),
                    name: str = "ranking") -> DataFrame:
    """Rows whose rank (ties share a rank, gaps follow) is at most ``k``, with the rank.

    Spark keeps the ``k`` best of every partition before the final window, so
    only a few rows per group are shuffled.
    """
    w = Window.partitionBy(*partition).orderBy(order)
    return df.withColumn(name, F.rank().over(w).cast("int")).where(F.col(name) <= k)


def top_n(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows in ``order`` (add a unique tie-break to make the cut deterministic)."""
    return df.orderBy(*order).limit(n)


def lookup_flag(rows: DataFrame, dim: DataFrame, row_key: str, dim_key: str, flag: str) -> DataFrame:
    """``rows`` with a boolean ``flag``: whether ``row_key`` matches a ``dim_key`` value."""
    keys = dim.select(F.col(dim_key).alias(row_key)).distinct().withColumn(flag, F.lit(True))
    return rows.join(keys, row_key, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def append_rows(table: DataFrame, rows: DataFrame, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """``table`` plus ``rows``; columns missing from ``rows`` get their default, else NULL."""
    for name, value in (defaults or {}).items():
        if name in table.columns and name not in rows.columns:
            rows = rows.withColumn(name, F.lit(value).cast(table.schema[name].dataType))
    return table.unionByName(rows, allowMissingColumns=True).select(*table.columns)
