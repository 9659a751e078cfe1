"""Derived tables: determinism under repartitioning, quotas of draws, stage order and weights."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from hackledger.plans import derive as D
from hackledger.schema import STAGES
from hackledger.sources.tables import read_table


def _set(df):
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sample_team_members(spark, request, which):
    folder = request.getfixturevalue(which)
    team, part = read_table(spark, folder, "team"), read_table(spark, folder, "participant")
    out = D.sample_team_members(team, part, size=4, seed=3)
    rows = out.collect()
    again = D.sample_team_members(team.repartition(5).orderBy(F.rand()), part.repartition(3), 4, 3)
    assert _set(out) == _set(again)
    pools = {}
    for r in part.collect():
        if r.hackathon_id is not None:
            pools.setdefault(r.hackathon_id, set()).add(r.id)
    by_team = {}
    for r in rows:
        by_team.setdefault(r.team_id, []).append(r)
    for t in team.collect():
        got = by_team.get(t.id, [])
        pool = pools.get(t.hackathon_id, set())
        if t.hackathon_id is None:
            assert not got
            continue
        # One team row per id in these tables except repeats, which draw the same members.
        members = {r.participant_id for r in got}
        assert len(members) == min(4, len(pool))
        assert members <= pool
        if members:
            assert len({r.participant_id for r in got if r.role == "Lead"}) == 1


def test_weighted_status(spark, sf001):
    project = read_table(spark, sf001, "project")
    a = D.assign_weighted_status(project, seed=5)
    b = D.assign_weighted_status(project.repartition(7), seed=5)
    assert _set(a) == _set(b)
    n = project.count()
    counts = {r.assigned_status: r["count"] for r in a.groupBy("assigned_status").count().collect()}
    for label, w in zip(STAGES, D.STAGE_WEIGHTS):
        p = w / 100
        assert abs(counts.get(label, 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p))


def test_backfill_history(spark, sf001):
    project = read_table(spark, sf001, "project")
    h = D.backfill_history(project, "2024-01-01 00:00:00", 5, 9)
    rows = h.collect()
    expect = sum(STAGES.index(r.current_status) + 1 for r in project.collect() if r.current_status in STAGES)
    assert len(rows) == expect
    by = {}
    for r in rows:
        by.setdefault(r.project_id, []).append(r)
    for pid, rs in by.items():
        rs.sort(key=lambda r: r.stage_order)
        assert [r.status for r in rs] == list(STAGES[: len(rs)])
        assert rs[0].changed_at.isoformat().startswith("2024-01-01T00:00")
        for a, b in zip(rs, rs[1:]):
            assert a.changed_at <= b.changed_at
            assert (b.changed_at - a.changed_at).total_seconds() <= 5 * 86400
    assert _set(h) == _set(D.backfill_history(project.repartition(4), "2024-01-01 00:00:00", 5, 9))
