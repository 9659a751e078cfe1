"""Set-based write rules against one-request-at-a-time models, on the sample tables and on random batches."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hackledger.plans import write_path as W
from hackledger.sources.tables import read_table
from tests import models
from tests.helpers import assert_same_rows, duck


def _rows(spark, folder, name):
    return read_table(spark, folder, name).collect()


def _requests(spark, folder, kind, cols):
    rows = {r.seq: r for r in _rows(spark, folder, "change_request") if r.kind == kind}
    return [tuple(getattr(rows[s], c) for c in cols) for s in sorted(rows)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_team_members_match_model(spark, request, which):
    folder = request.getfixturevalue(which)
    teams = {r.id: r.hackathon_id for r in _rows(spark, folder, "team")}
    sizes = {r.id: r.max_team_size for r in _rows(spark, folder, "hackathon")}
    people = {r.id for r in _rows(spark, folder, "participant")}
    stored = {(r.team_id, r.participant_id) for r in _rows(spark, folder, "team_participant")}
    reqs = _requests(spark, folder, "join_team", ["seq", "team_id", "participant_id"])
    want = models.quota(reqs, stored, lambda t: sizes.get(teams.get(t)),
                        lambda a, b: a in teams and b in people, 0)
    got = {r.seq: r.outcome for r in W.run_admit_team_members(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_mentor_assignments_match_model(spark, request, which):
    folder = request.getfixturevalue(which)
    teams = {r.id for r in _rows(spark, folder, "team")}
    limits = {r.id: r.max_teams for r in _rows(spark, folder, "mentor")}
    stored = {(r.team_id, r.mentor_id) for r in _rows(spark, folder, "team_mentor")}
    reqs = _requests(spark, folder, "assign_mentor", ["seq", "team_id", "mentor_id"])
    want = models.quota(reqs, stored, lambda m: limits.get(m),
                        lambda a, b: a in teams and b in limits, 1)
    got = {r.seq: r.outcome for r in W.run_admit_mentor_assignments(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_status_updates_match_model(spark, request, which):
    folder = request.getfixturevalue(which)
    stored = {r.id: r.current_status for r in _rows(spark, folder, "project")}
    reqs = _requests(spark, folder, "set_status", ["seq", "project_id", "status", "requested_at"])
    want = models.status_updates(reqs, stored)
    got = {r.seq: (r.outcome, r.logged) for r in W.run_apply_status_updates(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_submissions_match_model(spark, request, which):
    folder = request.getfixturevalue(which)
    projects = [(r.id, r.team_id, r.current_status) for r in _rows(spark, folder, "project")]
    judges = {r.id for r in _rows(spark, folder, "judge")}
    pairs = {(r.project_id, r.judge_id) for r in _rows(spark, folder, "evaluation")}
    reqs = _requests(spark, folder, "submit_evaluation", ["seq", "team_id", "judge_id", "score"])
    want = models.submissions(reqs, projects, judges, pairs)
    got = {r.seq: r.outcome for r in W.run_submit_evaluations(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_insert_projects_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(W.run_insert_projects(spark, folder), duck(folder, W.INSERT_PROJECTS_SQL))


def test_rejection_messages(spark, sf001):
    out = W.run_rejection_messages(spark, sf001)
    rows = out.collect()
    assert len(rows) == len({r.seq for r in rows})
    by_code = {r.error_code for r in rows}
    assert None not in by_code
    cap = [r.message for r in rows if r.message.startswith("Team ") and "capacity" in r.message]
    assert cap and all(m.endswith("participants.") for m in cap)
    wrong = [r.message for r in rows if r.message.startswith("Cannot evaluate")]
    assert wrong and all('must be "Delivered".' in m for m in wrong)


def test_quota_hand_made(spark):
    # One place left; an invalid request, then two valid ones: only the first valid one is admitted.
    cr = spark.createDataFrame(
        [(1, "join_team", 1, 99), (2, "join_team", 1, 11), (3, "join_team", 1, 12),
         (3, "join_team", 1, 12)],
        "seq long, kind string, team_id long, participant_id long").withColumn("role", __import__(
            "pyspark.sql.functions").sql.functions.lit("Member"))
    tp = spark.createDataFrame([(1, 10)], "team_id long, participant_id long, role string"
                               .replace(", role string", "")).selectExpr("*", "'Lead' AS role")
    team = spark.createDataFrame([(1, 1)], "id long, hackathon_id long")
    hack = spark.createDataFrame([(1, 2)], "id long, max_team_size int")
    people = spark.createDataFrame([(10,), (11,), (12,)], "id long")
    out = {r.seq: r.outcome for r in W.admit_team_members(cr, tp, team, hack, people).collect()}
    assert out == {1: "missing_parent", 2: "admitted", 3: "capacity"}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 6)), min_size=1, max_size=30),
       st.lists(st.tuples(st.integers(0, 3), st.integers(0, 6)), max_size=8),
       st.lists(st.integers(0, 4), min_size=4, max_size=4))
def test_quota_random_batches(spark, reqs, stored, limits):
    requests = [(i + 1, t, p) for i, (t, p) in enumerate(reqs)]
    limit_of = {t: (None if lim == 4 else lim) for t, lim in enumerate(limits)}
    # Teams 0..2 exist; participant 6 does not.
    def ok(a, b):
        return a in (0, 1, 2) and b != 6

    def limit(t):
        return limit_of.get(t) if t in (0, 1, 2) else None

    want = models.quota(requests, set(stored), limit, ok, 0)
    req_df = spark.createDataFrame(requests, "seq long, team_id long, participant_id long")
    stored_df = spark.createDataFrame(stored or [(0, 0)], "team_id long, participant_id long")
    if not stored:
        stored_df = stored_df.limit(0)
    limits_df = spark.createDataFrame([(t, limit_of[t]) for t in (0, 1, 2)], "team_id long, _limit int")
    from pyspark.sql import functions as F
    okc = F.col("team_id").isin(0, 1, 2) & (F.col("participant_id") != 6)
    got = {r.seq: r.outcome for r in W.admit_in_order(
        req_df, "team_id", ["team_id", "participant_id"], stored_df, limits_df, okc).collect()}
    assert got == want
