"""Integrity jobs against DuckDB statements, and quarantine splits on hand-made rows."""

from __future__ import annotations

import pytest

from hackledger.plans import integrity as I
from hackledger.schema import SPECS
from tests.helpers import assert_same_rows, duck

CASES = [
    (I.run_check_not_null, I.CHECK_NOT_NULL_SQL),
    (I.run_check_predicates, I.CHECK_PREDICATES_SQL),
    (I.run_conform_types, I.CONFORM_TYPES_SQL),
    (I.run_check_unique, I.CHECK_UNIQUE_SQL),
    (I.run_check_foreign_keys, I.CHECK_FOREIGN_KEYS_SQL),
    (I.run_apply_defaults, I.APPLY_DEFAULTS_SQL),
    (I.run_delete_cascade, I.DELETE_CASCADE_SQL),
    (I.run_assign_ids, I.ASSIGN_IDS_SQL),
    (I.run_delete_events_and_projects, I.DELETE_EVENTS_AND_PROJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_integrity_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck(folder, sql))


def test_row_counts(spark, sf001):
    t = I.read_record_tables(spark, sf001)
    assert I.check_not_null(t).count() == 40
    assert I.check_unique(t).count() == 19
    assert I.check_foreign_keys(t).count() == 12


def test_defaults_only_fill_omitted_columns(spark):
    rows = spark.createDataFrame([(1, 10, None), (2, 11, "Lead")],
                                 "team_id long, participant_id long, role string")
    kept = I.apply_defaults(rows, SPECS["team_participant"], "2026-01-01 00:00:00").collect()
    assert [r.role for r in kept] == [None, "Lead"]
    omitted = I.apply_defaults(rows.drop("role"), SPECS["team_participant"], "2026-01-01 00:00:00")
    assert [r.role for r in omitted.collect()] == ["Member", "Member"]
    assert "joined_at" in omitted.columns


def test_score_overflow_and_range(spark):
    ev = spark.createDataFrame(
        [(1, 1, 1, "99.99"), (2, 1, 2, "100.00"), (3, 1, 3, "-1.00"), (4, 1, 4, None)],
        "id long, project_id long, judge_id long, score string",
    ).withColumn("score", __import__("pyspark.sql.functions").sql.functions.col("score").cast("decimal(5,2)"))
    v = {(r.row_key, r.reason) for r in I.type_violations(ev, SPECS["evaluation"]).collect()}
    assert v == {("2", "overflow")}
    c = {(r.id, r.reason) for r in I.check_violations(ev, SPECS["evaluation"]).collect()}
    assert c == {(3, "score_range")}


def test_unique_keeps_first_arrival(spark):
    # Made-up e-mail addresses.
    df = spark.createDataFrame([(1, "a@x", 3), (2, "a@x", 1), (3, None, 2), (4, None, 0)],
                               "id long, email string, seq long")
    kept, rejected = I.unique_violations(df, ["email"], ["seq"])
    assert sorted(r.id for r in kept.collect()) == [2, 3, 4]
    assert [(r.id, r.reason) for r in rejected.collect()] == [(1, "unique:email")]


def test_reference_split(spark):
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    child = spark.createDataFrame([(10, 1), (11, 3), (12, None)], "id long, team_id long")
    from hackledger.schema import ForeignKey, TableSpec
    spec = TableSpec("x", (), foreign_keys=(ForeignKey("team_id", "team"),))
    ok, bad = I.reference_violations(child, spec, {"team": parent})
    assert sorted(r.id for r in ok.collect()) == [10, 12]
    assert [r.id for r in bad.collect()] == [11]


def test_delete_cascade_refuses_owned_teams(spark):
    team = spark.createDataFrame([(1,), (2,)], "id long")
    tp = spark.createDataFrame([(1, 5), (1, 5), (2, 6)], "team_id long, participant_id long")
    tm = spark.createDataFrame([(1, 9)], "team_id long, mentor_id long")
    project = spark.createDataFrame([(100, 2)], "id long, team_id long")
    out = I.delete_cascade(team, tp, tm, project, [1, 2, 3])
    got = {r.team_id: (r.outcome, r.memberships_removed, r.mentor_links_removed)
           for r in out["outcome"].collect()}
    assert got == {1: ("deleted", 2, 1), 2: ("refused", 0, 0), 3: ("not_found", 0, 0)}
    assert [r.id for r in out["team"].collect()] == [2]
    assert out["team_participant"].count() == 1 and out["team_mentor"].count() == 0
