"""The stage, funnel and leaderboard reports against their DuckDB statements."""

from __future__ import annotations

import pytest

from hackledger.plans import analytics as A
from hackledger.plans import reports as R
from hackledger.sources.tables import read_table
from tests.helpers import array_items, assert_same_rows, duck

CASES = [
    (R.run_stage_duration, R.STAGE_DURATION_SQL),
    (R.run_stage_duration_by_hackathon, R.STAGE_DURATION_BY_HACKATHON_SQL),
    (R.run_transition_times, R.TRANSITION_TIMES_SQL),
    (R.run_transition_times_by_track, R.TRANSITION_TIMES_BY_TRACK_SQL),
    (R.run_status_funnel, R.STATUS_FUNNEL_SQL),
    (R.run_status_funnel_by_hackathon, R.STATUS_FUNNEL_BY_HACKATHON_SQL),
    (R.run_cumulative_stage_reach, R.CUMULATIVE_STAGE_REACH_SQL),
    (R.run_participant_distribution, R.PARTICIPANT_DISTRIBUTION_SQL),
    (R.run_top_mentors, R.TOP_MENTORS_SQL),
    (R.run_mentor_leaderboard, R.MENTOR_LEADERBOARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck(folder, sql))


ANALYTICS = [
    (A.run_history_as_of, A.HISTORY_AS_OF_SQL),
    (A.run_stalled_projects, A.STALLED_PROJECTS_SQL),
    (A.run_rebuild_project_snapshot, A.REBUILD_PROJECT_SNAPSHOT_SQL),
    (A.run_reconcile_current_status, A.RECONCILE_CURRENT_STATUS_SQL),
    (A.run_dedupe_status_history, A.DEDUPE_STATUS_HISTORY_SQL),
    (A.run_status_regressions, A.STATUS_REGRESSIONS_SQL),
    (A.run_stage_entry_cohorts, A.STAGE_ENTRY_COHORTS_SQL),
    (A.run_evaluation_anomalies, A.EVALUATION_ANOMALIES_SQL),
    (A.run_score_distribution, A.SCORE_DISTRIBUTION_SQL),
    (A.run_judge_activity, A.JUDGE_ACTIVITY_SQL),
    (A.run_judge_normalized_scores, A.JUDGE_NORMALIZED_SCORES_SQL),
    (A.run_project_leaderboard_by_hackathon, A.PROJECT_LEADERBOARD_BY_HACKATHON_SQL),
    (A.run_mentor_effect, A.MENTOR_EFFECT_SQL),
    (A.run_project_scorecard, A.PROJECT_SCORECARD_SQL),
    (A.run_hackathon_summary, A.HACKATHON_SUMMARY_SQL),
    (A.run_registration_timeline, A.REGISTRATION_TIMELINE_SQL),
    (A.run_country_distribution, A.COUNTRY_DISTRIBUTION_SQL),
    (A.run_repeat_participants, A.REPEAT_PARTICIPANTS_SQL),
    (A.run_participant_multi_team, A.PARTICIPANT_MULTI_TEAM_SQL),
    (A.run_team_size_audit, A.TEAM_SIZE_AUDIT_SQL),
    (A.run_mentor_load, A.MENTOR_LOAD_SQL),
    (A.run_team_roster, A.TEAM_ROSTER_SQL),
    (A.run_judge_agreement, A.JUDGE_AGREEMENT_SQL),
    (A.run_stage_dwell_times, A.STAGE_DWELL_TIMES_SQL),
    (A.run_membership_event_mismatch, A.MEMBERSHIP_EVENT_MISMATCH_SQL),
    (A.run_track_event_mismatch, A.TRACK_EVENT_MISMATCH_SQL),
]


@pytest.mark.parametrize("job,sql", ANALYTICS, ids=[c[0].__name__ for c in ANALYTICS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_analytics_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck(folder, sql))


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_estimated_counts_are_close(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = {n: read_table(spark, folder, n).collect() for n in ("track", "team", "team_participant", "participant")}
    names, tracks, people = {t["id"]: t["name"] for t in rows["track"]}, {t["id"]: t["track_id"] for t in rows["team"]}, {}
    for m in rows["team_participant"]:
        if tracks.get(m["team_id"]) in names:
            people.setdefault(names[tracks[m["team_id"]]], set()).add(m["participant_id"])
    got = dict(map(tuple, R.run_approx_distinct_participants_by_track(spark, folder).collect()))
    assert got.keys() == people.keys() and all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in people.items())
    events = {None: set()}
    for p in rows["participant"]:
        for event in (None, p["hackathon_id"]):
            events.setdefault(event, set()).add(p["email"].strip().lower())
    got = dict(map(tuple, A.run_approx_distinct_people(spark, folder).collect()))
    assert got.keys() == events.keys() and all(abs(got[k] - len(v)) <= 0.03 * len(v) for k, v in events.items())


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_skill_demand_counts_members(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = {n: read_table(spark, folder, n).collect() for n in ("track", "team", "team_participant", "participant")}
    names, tracks = {t["id"]: t["name"] for t in rows["track"]}, {t["id"]: t["track_id"] for t in rows["team"]}
    skills, want = {p["id"]: set(array_items(p["skills"])) for p in rows["participant"]}, {}
    for m in rows["team_participant"]:
        if tracks.get(m["team_id"]) in names:
            for skill in skills.get(m["participant_id"], ()):
                want.setdefault((names[tracks[m["team_id"]]], skill), set()).add(m["participant_id"])
    got = {(r["track_name"], r["skill"]): r["members"] for r in A.run_skill_demand_by_track(spark, folder).collect()}
    assert got == {k: len(v) for k, v in want.items()}
