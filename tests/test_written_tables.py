"""What the write rules and integrity jobs leave in their target folder, read back and checked."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from hackledger.plans import analytics as A
from hackledger.plans import integrity as I
from hackledger.plans import write_path as W
from hackledger.schema import SPECS, STAGES, TABLE_NAMES
from hackledger.sources.store import TableStore
from hackledger.sources.tables import read_table
from hackledger.streaming import live as LV


def _requests(spark, folder, kind):
    return {r.seq: r for r in read_table(spark, folder, "change_request").collect() if r.kind == kind}


def _top(spark, folder, name):
    return max((r.id for r in read_table(spark, folder, name).collect()), default=0)


@pytest.mark.parametrize("job,kind,table,member,rejects", [
    (W.run_admit_team_members, "join_team", "team_participant", "participant_id", "rejected_members"),
    (W.run_admit_mentor_assignments, "assign_mentor", "team_mentor", "mentor_id", "rejected_mentors")])
def test_admissions_are_appended(spark, odd, scratch, job, kind, table, member, rejects):
    outcome = {r.seq: r.outcome for r in job(spark, odd, target=scratch).collect()}
    asked = _requests(spark, odd, kind)
    got = read_table(spark, scratch, table).collect()
    assert Counter((r.team_id, r[member]) for r in got) == Counter(
        (asked[s].team_id, asked[s][member]) for s, o in outcome.items() if o == "admitted")
    if kind == "join_team":
        assert {(r.team_id, r.participant_id, r.role) for r in got} == {
            (asked[s].team_id, asked[s].participant_id, asked[s].role) for s, o in outcome.items() if o == "admitted"}
    assert {r.seq: r.outcome for r in read_table(spark, scratch, rejects).collect()} == {
        s: o for s, o in outcome.items() if o != "admitted"}


def test_status_updates_are_written(spark, odd, scratch):
    rows = W.run_apply_status_updates(spark, odd, target=scratch).collect()
    asked = _requests(spark, odd, "set_status")
    stage = {r.id: (r.current_status, None) for r in read_table(spark, odd, "project").collect()}
    for r in sorted(rows, key=lambda r: r.seq):
        if r.outcome == "applied":
            stage[r.project_id] = (r.status, asked[r.seq].requested_at)
    assert {r.id: (r.current_status, r.updated_at)
            for r in read_table(spark, scratch, "project").collect()} == stage
    top = _top(spark, odd, "project_status_history")
    logged = sorted(r.seq for r in rows if r.logged)
    assert {(r.id, r.project_id, r.status, r.changed_at, r.changed_by)
            for r in read_table(spark, scratch, "project_status_history").collect()} == {
        (top + i, asked[s].project_id, asked[s].status, asked[s].requested_at, asked[s].changed_by)
        for i, s in enumerate(logged, 1)}
    assert {r.seq for r in read_table(spark, scratch, "rejected_updates").collect()} == {
        r.seq for r in rows if r.outcome == "rejected"}


def test_scores_are_written(spark, sf001, scratch):
    rows = W.run_submit_evaluations(spark, sf001, target=scratch).collect()
    accepted = sorted((r for r in rows if r.outcome == "accepted"), key=lambda r: r.seq)
    assert accepted
    top = _top(spark, sf001, "evaluation")
    assert {(r.id, r.project_id, r.judge_id, r.score)
            for r in read_table(spark, scratch, "evaluation").collect()} == {
        (top + i, r.project_id, r.judge_id, r.score) for i, r in enumerate(accepted, 1)}
    done = {r.project_id for r in accepted}
    before = {r.id: r.current_status for r in read_table(spark, sf001, "project").collect()}
    assert {r.id: r.current_status for r in read_table(spark, scratch, "project").collect()} == {
        p: "Evaluated" if p in done else s for p, s in before.items()}
    log = read_table(spark, scratch, "project_status_history").collect()
    assert {(r.project_id, r.status) for r in log} == {(p, "Evaluated") for p in done} and len(log) == len(done)
    assert {r.seq for r in read_table(spark, scratch, "rejected_scores").collect()} == {
        r.seq for r in rows if r.outcome != "accepted"}


@pytest.mark.parametrize("stream,batch,tables", [
    (LV.run_stream_admission, (W.run_admit_team_members, W.run_admit_mentor_assignments),
     ("team_participant", "team_mentor")),
    (LV.run_stream_status_log, (W.run_apply_status_updates,), ("project_status_history",)),
    (LV.run_stream_evaluation_submissions, (W.run_submit_evaluations,), ("evaluation", "project_status_history"))])
def test_streams_add_what_the_batch_rules_write(spark, odd, scratch, stream, batch, tables):
    stream(spark, odd, f"{scratch}/stream")
    for job in batch:
        job(spark, odd, target=f"{scratch}/batch")
    for name in tables:
        want = read_table(spark, odd, name).unionByName(read_table(spark, f"{scratch}/batch", name))
        got = TableStore(spark, f"{scratch}/stream").read(name, SPECS[name].schema)
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0, name
    if "project_status_history" in tables:
        stages = [df.select("id", "current_status") for df in (
            LV.current_projects(TableStore(spark, f"{scratch}/stream")), read_table(spark, f"{scratch}/batch", "project"))]
        assert stages[0].exceptAll(stages[1]).count() == 0


def test_initial_stages_are_appended(spark, odd, scratch):
    rows = W.run_insert_projects(spark, odd, target=scratch).collect()
    stored = read_table(spark, scratch, "project_status_history")
    assert stored.columns == read_table(spark, odd, "project_status_history").columns
    assert {(r.id, r.project_id, r.status) for r in stored.collect()} == {(r.id, r.project_id, r.status) for r in rows}
    assert {r.status for r in rows} <= set(STAGES)


def test_rejections_are_written_and_strict_mode_stops(spark, odd, scratch):
    rows = W.run_rejection_messages(spark, odd, target=scratch).collect()
    stored = read_table(spark, scratch, "rejected_requests").collect()
    assert {(r.seq, r.error_code, r.message) for r in stored} == {tuple(r) for r in rows}
    asked = {r.seq: r for r in read_table(spark, odd, "change_request").collect()}
    assert all(r.team_id == asked[r.seq].team_id for r in stored)
    with pytest.raises(W.RequestRejected) as error:
        W.run_rejection_messages(spark, odd, strict=True)
    assert error.value.seq == min(r.seq for r in rows)


def _quarantined(spark, folder):
    return [(r.table_name, r.reason, json.loads(r.row), r.copies)
            for r in read_table(spark, folder, "quarantine").collect()]


def test_null_rows_are_quarantined(spark, odd, scratch):
    counts = {(r.table_name, r.column_name): r.null_rows for r in I.run_check_not_null(spark, odd, scratch).collect()}
    got = Counter()
    for table, reason, row, _ in _quarantined(spark, scratch):
        for column in reason.split(","):
            assert row[column] is None
            got[table, column] += 1
    assert got == Counter({k: n for k, n in counts.items() if n})


@pytest.mark.parametrize("job,key,name", [(I.run_check_predicates, "row_id", "check_name"),
                                          (I.run_conform_types, "row_key", "reason")])
def test_failing_rows_are_quarantined(spark, odd, scratch, job, key, name):
    rows = job(spark, odd, scratch).collect()
    want = {(r.table_name, str(r[key]), r[name] + (f":{r.column_name}" if name == "reason" else "")) for r in rows}
    got = {(t, ",".join(str(row[c]) for c in SPECS[t].primary_key), reason)
           for t, reasons, row, _ in _quarantined(spark, scratch) for reason in reasons.split(",")}
    assert got == want and want


def test_orphans_are_quarantined(spark, odd, scratch):
    counts = {r.child: r.orphan_rows for r in I.run_check_foreign_keys(spark, odd, scratch).collect()}
    assert Counter(f"{t}.{reason}" for t, reason, _, _ in _quarantined(spark, scratch)) == Counter(
        {k: n for k, n in counts.items() if n})


def test_first_arrivals_stay(spark, odd, scratch):
    I.run_check_unique(spark, odd, scratch)
    lost = Counter()
    for table, _, _, copies in _quarantined(spark, scratch):
        lost[table] += copies
    for name in TABLE_NAMES:
        kept = read_table(spark, scratch, name)
        assert kept.count() + lost[name] == read_table(spark, odd, name).count()
    kept = {n: read_table(spark, scratch, n) for n in TABLE_NAMES}
    assert {r.duplicate_rows for r in I.check_unique(kept).collect()} == {0}


def test_repeats_by_hand(spark):
    # Made-up rows: 1 and 2 share a name, 3 comes twice, NULL names never collide.
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (3, "b"), (4, None), (5, None)], "id long, name string")
    got = {r.id: (r.copies, r.reason) for r in I.mark_repeats(df, [("id",), ("name",)], ("id",)).collect()}
    assert got == {1: (1, None), 2: (1, "unique:name"), 3: (2, None), 4: (1, None), 5: (1, None)}


def test_rejected_rows_hold_no_other_key(spark):
    # Made-up rows: the second is rejected for its id, so the third keeps the name.
    df = spark.createDataFrame([(1, "a", None), (1, "b", None), (2, "b", None), (3, "b", 1)], "id long, name string, size int")
    got = {(r.id, r.name): r.reason for r in I.mark_repeats(df, [("id",), ("name",)], ("id",)).collect()}
    assert got == {(1, "a"): None, (1, "b"): "unique:id", (2, "b"): None, (3, "b"): "unique:name"}


def test_deleted_teams_are_gone(spark, odd, scratch):
    ids = [r.id for r in read_table(spark, odd, "team").collect()]
    gone = {r.team_id for r in I.run_delete_cascade(spark, odd, ids, scratch).collect() if r.outcome == "deleted"}
    for name, column in (("team", "id"), ("team_participant", "team_id"), ("team_mentor", "team_id")):
        before = Counter(r[column] for r in read_table(spark, odd, name).collect())
        assert Counter(r[column] for r in read_table(spark, scratch, name).collect()) == Counter(
            {k: n for k, n in before.items() if k not in gone})


def test_history_tables_are_written(spark, odd, scratch):
    rows = A.run_dedupe_status_history(spark, odd, scratch)
    assert rows.count() == read_table(spark, scratch, "project_status_history").select("id").distinct().count()
    snapshot = A.run_rebuild_project_snapshot(spark, odd, scratch)
    assert snapshot.count() == read_table(spark, scratch, "project_snapshot").count() > 0


def test_rows_that_share_no_key_are_not_shuffled(spark):
    df = spark.range(1000).selectExpr("id", "concat('n', greatest(id, 1)) AS name")
    marked = I.mark_repeats(df, [("id",), ("name",)], ("id",))
    assert "hashpartitioning" not in marked._jdf.queryExecution().executedPlan().toString()
    assert [(r.id, r.reason) for r in marked.where("reason IS NOT NULL").collect()] == [(1, "unique:name")]
