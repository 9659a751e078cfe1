"""Mentor plans keep their laws: partners fit, nobody is over quota, nobody is left out needlessly."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from hackledger.operators.matching import match_by_label
from hackledger.plans.mentoring import run_plan_mentor_assignments
from hackledger.sources.tables import read_table
from tests.helpers import array_items


def check_matching(pairs, left, right, room):
    """``left`` and ``right`` map ids to label sets; checks the laws by comparing everyone with everyone."""
    partner, load = dict(pairs), Counter(r for _, r in pairs)
    assert len(partner) == len(pairs)
    assert all(left[a] & right[b] for a, b in pairs)
    assert all(n <= (room[r] or 0) for r, n in load.items())
    free = [r for r in right if load[r] < (room[r] or 0)]
    assert not [(a, r) for a in left if a not in partner for r in free if left[a] & right[r]]


@pytest.mark.parametrize("seed", range(4))
def test_random_tables(spark, seed):
    r = random.Random(seed)
    labels = [f"s{i}" for i in range(6)]
    some = lambda: set(r.sample(labels, r.choice((0, 1, 1, 2, 3))))
    left, right = {i: some() for i in range(80)}, {i: some() for i in range(25)}
    room = {i: r.choice((None, -1, 0, 1, 2, 5)) for i in right}
    table = lambda groups, name: spark.createDataFrame([(i, x) for i, s in groups.items() for x in [*s, *list(s)[:1], None]], f"{name} long, label string")
    rooms = spark.createDataFrame(list(room.items()), "right_id long, room int")
    pairs = [tuple(p) for p in match_by_label(table(left, "left_id"), table(right, "right_id"), rooms, seed).collect()]
    check_matching(pairs, left, right, room)


def test_one_label_for_all(spark):
    """20,000 rows and 2,000 partners share one label: 40 million pairs fit, none is listed, and every place is taken."""
    left = spark.range(20_000).selectExpr("id as left_id", "'common' as label")
    right = spark.range(2_000).selectExpr("id as right_id", "'common' as label")
    pairs = match_by_label(left, right, spark.range(2_000).selectExpr("id as right_id", "9 as room"))
    assert pairs.distinct().count() == 18_000 and pairs.groupBy("right_id").count().where("count <> 9").count() == 0


def _items(text):
    return {x.strip().lower() for x in array_items(text)}


@pytest.mark.parametrize("which", ["odd", "sf0001"])
def test_sample_tables(spark, request, scratch, which):
    folder = request.getfixturevalue(which)
    rows = {n: read_table(spark, folder, n).collect() for n in ("team", "team_participant", "participant", "mentor")}
    skills = {p["id"]: _items(p["skills"]) for p in rows["participant"]}
    left = {t["id"]: set() for t in rows["team"]}
    for m in rows["team_participant"]:
        left.get(m["team_id"], set()).update(skills.get(m["participant_id"], ()))
    right = {m["id"]: _items(m["expertise"]) for m in rows["mentor"]}
    plan = [tuple(p) for p in run_plan_mentor_assignments(spark, folder, scratch).collect()]
    assert sorted(t for t, _ in plan) == sorted(t["id"] for t in rows["team"])
    pairs = [p for p in plan if p[1] is not None]
    check_matching(pairs, left, right, {m["id"]: m["max_teams"] for m in rows["mentor"]})
    assert pairs and sorted(map(tuple, read_table(spark, scratch, "team_mentor").collect())) == sorted(pairs)
