"""Distributed radix sort: the place of every row in the order of whole-number keys.

Keys are sorted digit by digit, from the least significant digit of the last
key to the most significant of the first. Each pass is a stable counting sort:
rows are counted for each block of places and each digit, running totals of
those counts say where a block's rows with a digit go, and the rows are
numbered inside their block and digit. No task sorts more than one block of
rows, however often a key value occurs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hackledger.session import Rounds

DIGIT_BITS = 12
#: Places in a block are numbered with this many bits.
BLOCK_BITS = 20
_SIGN = -(1 << 63)


def radix_places(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """``rows`` with ``place``, from 0: their order by ``keys``, then by ``order``.

    ``keys`` are columns of longs without nulls. ``order`` is a long that
    differs by row, such as ``monotonically_increasing_id`` of a stored table.
    """
    # With the sign bit turned, unsigned digits sort like the signed numbers.
    names = [f"_key{i}" for i in range(len(keys))]
    turned = [F.col(k).bitwiseXOR(F.lit(_SIGN)).alias(n) for k, n in zip(keys, names)]
    rounds = Rounds(rows.sparkSession, "radix")
    rows = rounds.put(rows.select("*", *turned, F.col(order).alias("place")))
    varying = rows.agg(*[F.bit_or(n).bitwiseXOR(F.bit_and(n)) for n in names]).first()
    mask, ranked = (1 << DIGIT_BITS) - 1, False
    for name, bits in reversed(list(zip(names, varying))):
        for shift in range(0, 64, DIGIT_BITS):
            if (bits or 0) >> shift & mask:
                rows, ranked = rounds.put(_counting_pass(rows, F.shiftrightunsigned(name, shift).bitwiseAND(F.lit(mask)))), True
    if not ranked:
        rows = rounds.put(_counting_pass(rows, F.lit(0)))
    return rows.drop(*names)


def _counting_pass(rows: DataFrame, digit) -> DataFrame:
    """Rows with the places they have after a stable sort by ``digit``."""
    rows = rows.withColumn("_block", F.shiftright("place", BLOCK_BITS)).withColumn("_digit", digit.cast("int"))
    cells = rows.groupBy("_block", "_digit").agg(F.count("*").alias("_n"))
    # One row for each digit: at most 2 ** DIGIT_BITS rows are numbered in one task.
    digits = cells.groupBy("_digit").agg(F.sum("_n").alias("_all"))
    digits = digits.select("_digit", (F.sum("_all").over(Window.orderBy("_digit")) - F.col("_all")).alias("_lower"))
    earlier = F.sum("_n").over(Window.partitionBy("_digit").orderBy("_block")) - F.col("_n")
    starts = cells.withColumn("_earlier", earlier).join(digits, "_digit").select(
        "_block", "_digit", (F.col("_lower") + F.col("_earlier")).alias("_start"))
    number = F.row_number().over(Window.partitionBy("_block", "_digit").orderBy("place")) - 1
    return (rows.withColumn("_number", number).join(starts, ["_block", "_digit"])
            .withColumn("place", F.col("_start") + F.col("_number")).drop("_block", "_digit", "_start", "_number"))
