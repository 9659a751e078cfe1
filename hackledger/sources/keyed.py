"""Tables laid out so that a few files hold all rows with a given key value, for one key or several.

Rows are ordered by the interleaved bits of their keys' ranks and cut into
files of equal size. Rows that are close in any one of the keys then share
files: of n files, a lookup by one of two keys needs about the square root of n.
A small table beside the data (``<path>.ranges``) holds each file's lowest and
highest value of every key, so a lookup opens only files that can match.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackledger.sources.parquet import write_parquet

#: A key's values are ranked in 2 ** RANK_BITS steps that hold about equally many rows.
RANK_BITS = 10


def write_by_keys(rows: DataFrame, path: str, keys: Sequence[str], rows_per_file: int = 1_000_000, least_files: int = 16) -> None:
    """Write ``rows`` to ``path``, which must not exist, in files that serve lookups by each of the numeric ``keys``.

    Rows with a null key are stored too. A value with very many rows is spread
    over several files.
    """
    steps = 2 ** RANK_BITS
    found = rows.agg(F.count("*").alias("n"), *[
        F.percentile_approx(k, [i / steps for i in range(1, steps)]).alias(f"cut_{i}") for i, k in enumerate(keys)]).first()
    splits = [[-float("inf"), *sorted({float(c) for c in found[f"cut_{i}"] or [0]}), float("inf")] for i in range(len(keys))]
    ranks = [f"rank_{i}_{k}" for i, k in enumerate(keys)]
    ranked = Bucketizer(splitsArray=splits, inputCols=[*keys], outputCols=ranks, handleInvalid="keep").transform(rows)
    # The keep option gives invalid values a rank of their own, one above the others.
    bits = [F.shiftleft(F.shiftright(F.coalesce(F.col(r), F.lit(0)).cast("long"), b).bitwiseAND(F.lit(1)), b * len(keys) + i)
            for b in range(RANK_BITS + 1) for i, r in enumerate(ranks)]
    order = [reduce(lambda a, b: a + b, bits), *keys, F.xxhash64(*rows.columns)]
    files = max(least_files, -(-found["n"] // rows_per_file))
    placed = ranked.repartitionByRange(files, *order).sortWithinPartitions(*order).select(*rows.columns)
    write_parquet(placed, path, "errorifexists")

    stored = rows.sparkSession.read.parquet(path)
    spans = stored.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.array(*[
        F.struct(F.lit(k).alias("key"), F.min(k).cast("long").alias("lowest"), F.max(k).cast("long").alias("highest")) for k in keys]).alias("spans"))
    write_parquet(spans.select("file", F.inline("spans")), f"{path}.ranges", "errorifexists")


def files_by_value(spark: SparkSession, path: str, key: str, values: Sequence[int]) -> DataFrame:
    """``value`` and ``file`` for each file that may hold rows whose ``key`` has one of the values."""
    asked = spark.createDataFrame([(v,) for v in set(values)], "value long")
    return spark.read.parquet(f"{path}.ranges").where(F.col("key") == key).join(
        F.broadcast(asked), F.col("value").between(F.col("lowest"), F.col("highest"))).select("value", "file")


def read_by_key(spark: SparkSession, path: str, key: str, values: Sequence[int]) -> DataFrame:
    """Stored rows whose ``key`` has one of the values; files that can't hold any are not opened."""
    files = [r["file"] for r in files_by_value(spark, path, key, values).select("file").distinct().collect()]
    stored = spark.read.parquet(path)
    if not files:
        return stored.where(F.lit(False))
    return spark.read.schema(stored.schema).parquet(*[f"{path}/{f}" for f in files]).where(F.col(key).isin(*set(values)))
