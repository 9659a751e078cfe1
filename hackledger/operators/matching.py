"""Matching two tables through shared labels, each right-hand row taking a limited number of partners.

The result is a maximal matching: nobody is left alone who shares a label with
someone that could take one more. It is settled in rounds of offers and
acceptances. A left-hand row without a partner picks one of its labels and,
under that label, one right-hand row with room; each of those accepts as many
offers as it has room for. Whoever is refused met a partner that is now full,
so the next rounds have fewer choices and the work shrinks quickly.

Pairs that share a label are never listed: an offer is one row, whatever the
label's frequency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackledger.operators.running import global_row_number
from hackledger.session import Rounds, materialize

#: Offers and places are numbered in this many parts of a label or right-hand row, so common ones need no single task.
PARTS = 256
_DRAWS = 1 << 30


def match_by_label(left: DataFrame, right: DataFrame, room: DataFrame, seed: int = 0) -> DataFrame:
    """Partners ``left_id``, ``right_id``, at most one for each left-hand id.

    ``left`` has ``left_id`` and ``label``, ``right`` has ``right_id`` and
    ``label``, and ``room`` says how many partners each ``right_id`` takes
    (``room``; null or below 1: none). Ids are whole numbers. Rows with a null
    and repeated rows change nothing. The same tables and seed give the same
    result.
    """
    spark = left.sparkSession
    offers = materialize(right.select("right_id", "label").dropna().distinct(), "match-labels")
    open_room, waiting = Rounds(spark, "match-room"), Rounds(spark, "match-waiting")
    free = open_room.put(room.select("right_id", "room").where("room > 0").dropna())
    alone = waiting.put(left.select("left_id", "label").dropna().distinct())
    matched = []
    while True:
        number = seed * 1_000_003 + len(matched)  # every round draws anew

        def draw(*columns: str, most: Column | None = None) -> Column:
            return F.pmod(F.xxhash64(F.lit(number), *columns), F.lit(_DRAWS) if most is None else most)

        placed = global_row_number(offers.join(free, "right_id").withColumn("draw", draw("right_id", "label")),
                                   ["draw", "right_id"], _DRAWS // PARTS, "place", ["label"]).select("label", "place", "right_id", "room")
        placed = materialize(placed, "match-places")
        sizes = placed.groupBy("label").agg(F.max("place").alias("size"))
        choice = F.min(F.struct(draw("left_id", "label").alias("draw"), "label", "size"))
        asked = (alone.join(sizes, "label").groupBy("left_id").agg(choice.alias("c")).select("left_id", "c.label", "c.size")
                 .withColumn("place", draw("left_id", most=F.col("size")) + 1).join(placed, ["label", "place"])
                 .select("left_id", "right_id", "room", draw("right_id", "left_id").alias("draw")))
        ranked = global_row_number(asked, ["draw", "left_id"], _DRAWS // PARTS, "rank", ["right_id"])
        accepted = materialize(ranked.where("rank <= room").select("left_id", "right_id"), "match-accepted")
        matched.append(accepted)
        if accepted.isEmpty():
            break
        taken = accepted.groupBy("right_id").agg(F.count("*").alias("taken"))
        free = open_room.put(free.join(taken, "right_id", "left").select(
            "right_id", (F.col("room") - F.coalesce("taken", F.lit(0))).alias("room")).where("room > 0"))
        # Labels that nobody with room offers any more are dropped too.
        alone = waiting.put(alone.join(accepted, "left_id", "left_anti").join(offers.join(free, "right_id").select("label").distinct(), "label", "left_semi"))
    result = matched[0]
    for more in matched[1:]:
        result = result.union(more)
    return result
