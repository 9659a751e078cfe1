"""Shared relational operators on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from hackledger.operators import relational as O


def test_list_position_and_sort(spark):
    df = spark.createDataFrame([("b",), ("z",), (None,), ("a",)], "s string")
    got = [r.s for r in O.sort_by_list(df, "s", ["a", "b"], "s").collect()]
    assert got[:2] == ["a", "b"] and set(got[2:]) == {"z", None}
    pos = {r.s: r.p for r in df.select("s", O.list_position("s", ["a", "b"]).alias("p")).collect()}
    assert pos == {"a": 1, "b": 2, "z": None, None: None}


def test_tuple_filter_and_null_safe_inequality(spark):
    df = spark.createDataFrame([("Idea", "Approved"), ("Idea", "Delivered"), (None, "Approved"),
                                ("Approved", None)], "a string, b string")
    kept = O.filter_tuple_in(df, ["a", "b"], [("Idea", "Approved"), ("Approved", None)])
    assert [tuple(r) for r in kept.collect()] == [("Idea", "Approved")]
    flags = [r.d for r in df.select(O.is_distinct_from("a", F.lit(None).cast("string")).alias("d")).collect()]
    assert flags == [True, True, False, True]


def test_top_k_with_ties_and_share(spark):
    df = spark.createDataFrame([("x", 5), ("y", 9), ("z", 9), ("w", 7), ("v", 1)], "k string, n long")
    top = {r.k: r.ranking for r in O.top_k_with_ties(df, F.col("n").desc(), 2).collect()}
    assert top == {"y": 1, "z": 1}
    top3 = {r.k: r.ranking for r in O.top_k_with_ties(df, F.col("n").desc(), 3).collect()}
    assert top3 == {"y": 1, "z": 1, "w": 3}
    shares = {r.k: r.s for r in df.select("k", O.share_of_total("n", 4).alias("s")).collect()}
    assert shares["y"] == round(9 / 31, 4) and abs(sum(shares.values()) - 1) < 1e-3


def test_lookup_and_append(spark):
    rows = spark.createDataFrame([(1,), (2,), (None,)], "id long")
    dim = spark.createDataFrame([(2,), (2,)], "id long")
    got = sorted((r.id is None, r.id, r.hit) for r in O.lookup_flag(rows, dim, "id", "id", "hit").collect())
    assert [g[2] for g in got] == [False, True, False]
    table = spark.createDataFrame([(1, "a")], "id long, s string")
    out = O.append_rows(table, spark.createDataFrame([(2,)], "id long"))
    assert [tuple(r) for r in out.orderBy("id").collect()] == [(1, "a"), (2, None)]


def test_appended_rows_get_defaults_for_omitted_columns(spark):
    table = spark.createDataFrame([(1, 2, "Lead")], "team_id long, participant_id long, role string")
    new = spark.createDataFrame([(1, 3)], "team_id long, participant_id long")
    assert [r.role for r in O.append_rows(table, new, {"role": "Member"}).orderBy("participant_id").collect()] == [
        "Lead", "Member"]
    assert O.append_rows(table, new).where("role IS NULL").count() == 1
