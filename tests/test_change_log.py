"""The combined write path against the one-request-at-a-time model."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from hackledger.plans import change_log as C
from hackledger.schema import SPECS
from hackledger.sources.tables import read_table
from tests import models


def _model(spark, folder):
    cr = {r.seq: r for r in read_table(spark, folder, "change_request").collect()
          if r.kind in ("set_status", "submit_evaluation")}
    reqs = [(s, r.kind, r.project_id, r.status, r.requested_at, r.team_id, r.judge_id, r.score)
            for s, r in sorted(cr.items())]
    projects = [(r.id, r.team_id, r.current_status) for r in read_table(spark, folder, "project").collect()]
    judges = {r.id for r in read_table(spark, folder, "judge").collect()}
    pairs = {(r.project_id, r.judge_id) for r in read_table(spark, folder, "evaluation").collect()}
    return models.stages_and_scores(reqs, projects, judges, pairs)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stage_and_score_outcomes_match_model(spark, request, which):
    folder = request.getfixturevalue(which)
    t = {n: read_table(spark, folder, n) for n in ("change_request", "project", "judge", "evaluation")}
    got = {r.seq: (r.outcome, r.logged) for r in C.stage_and_score_outcomes(
        t["change_request"], t["project"], t["judge"], t["evaluation"]).collect()}
    assert got == _model(spark, folder)


def test_interleaved_segments(spark):
    # Made-up requests: a project delivered, scored, reopened and scored again.
    at = dt.datetime(2026, 1, 1)
    rows = [
        (1, "submit_evaluation", at, 10, None, None, None, None, None, None, 1, "80", None),
        (2, "set_status", at, None, None, None, None, 100, "Delivered", "ann", None, None, None),
        (3, "submit_evaluation", at, 10, None, None, None, None, None, None, 1, "-1", None),
        (4, "submit_evaluation", at, 10, None, None, None, None, None, None, 1, "81", None),
        (5, "submit_evaluation", at, 10, None, None, None, None, None, None, 2, "82", None),
        (6, "set_status", at, None, None, None, None, 100, "Delivered", "ann", None, None, None),
        (7, "submit_evaluation", at, 10, None, None, None, None, None, None, 1, "83", None),
        (8, "submit_evaluation", at, 10, None, None, None, None, None, None, 2, "84", None),
        (9, "set_status", at, None, None, None, None, 100, "Evaluated", "ann", None, None, None),
    ]
    cr = spark.createDataFrame(rows, SPECS["change_request"].schema)
    project = spark.createDataFrame([(100, 10, "t", None, None, "In Development")], SPECS["project"].schema)
    judge = spark.createDataFrame([(1, "a", "a@x", None), (2, "b", "b@x", None)], SPECS["judge"].schema)
    ev = spark.createDataFrame([], SPECS["evaluation"].schema)
    got = {r.seq: (r.outcome, r.logged) for r in C.stage_and_score_outcomes(cr, project, judge, ev).collect()}
    assert got == {1: ("wrong_status", False), 2: ("applied", True), 3: ("invalid_score", False),
                   4: ("accepted", True), 5: ("wrong_status", False), 6: ("applied", True),
                   7: ("duplicate", False), 8: ("accepted", True), 9: ("applied", False)}


def test_process_change_requests_writes_tables(spark, sf0001, scratch):
    target = os.path.join(scratch, "out")
    out = C.process_change_requests(spark, sf0001, target)
    rows = out.collect()
    assert len(rows) == len({r.seq for r in rows})
    assert len(rows) == read_table(spark, sf0001, "change_request").dropDuplicates(["seq"]).count()
    admitted = sum(1 for r in rows if r.kind == "join_team" and r.outcome == "admitted")
    before = read_table(spark, sf0001, "team_participant").count()
    assert read_table(spark, target, "team_participant").count() == before + admitted
    accepted = sum(1 for r in rows if r.outcome == "accepted")
    assert read_table(spark, target, "evaluation").count() == \
        read_table(spark, sf0001, "evaluation").count() + accepted
