"""The live write path equals a request-by-request model, however the stream is cut, delayed or stopped."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hackledger.schema import SPECS
from hackledger.sources.store import TableStore
from hackledger.sources.tables import read_table
from hackledger.streaming import live
from tests import models

NAMES = ("hackathon", "participant", "team", "mentor", "judge", *live.CHANGED)


def expected(spark, folder):
    """Outcome and whether the stage changed, for every request."""
    t = {n: read_table(spark, folder, n).collect() for n in (*NAMES, "change_request")}
    requests = sorted({r["seq"]: r for r in t["change_request"]}.values(), key=lambda r: r["seq"])
    of = lambda kind, *cols: [tuple(r[c] for c in cols) for r in requests if r["kind"] == kind]
    sizes, teams = {e["id"]: e["max_team_size"] for e in t["hackathon"]}, {x["id"]: x["hackathon_id"] for x in t["team"]}
    people, most = {p["id"] for p in t["participant"]}, {m["id"]: m["max_teams"] for m in t["mentor"]}
    out = {r["seq"]: ("unknown_kind", False) for r in requests}
    quotas = models.quota(of("join_team", "seq", "team_id", "participant_id"), {tuple(x)[:2] for x in t["team_participant"]},
                          lambda g: sizes.get(teams.get(g)), lambda a, b: a in teams and b in people, 0)
    quotas |= models.quota(of("assign_mentor", "seq", "team_id", "mentor_id"), {tuple(x)[:2] for x in t["team_mentor"]},
                           most.get, lambda a, b: a in teams and b in most, 1)
    out |= {s: (o, False) for s, o in quotas.items()}
    both = [tuple(r[c] for c in ("seq", "kind", "project_id", "status", "requested_at", "team_id", "judge_id", "score"))
            for r in requests if r["kind"] in ("set_status", "submit_evaluation")]
    return out | models.stages_and_scores(both, [(p["id"], p["team_id"], p["current_status"]) for p in t["project"]],
                                          {j["id"] for j in t["judge"]}, {(e["project_id"], e["judge_id"]) for e in t["evaluation"]})


def check_tables(spark, folder, target, want):
    """Every change is in its table exactly once."""
    store, requests = TableStore(spark, target), {r["seq"]: r for r in read_table(spark, folder, "change_request").collect()}
    count = lambda name: store.read(name, SPECS[name].schema).count() - read_table(spark, folder, name).count()
    admitted = [requests[s]["kind"] for s, (o, _) in want.items() if o == "admitted"]
    assert (count("team_participant"), count("team_mentor")) == (admitted.count("join_team"), admitted.count("assign_mentor"))
    assert count("project_status_history") == sum(logged for _, logged in want.values())
    assert count("evaluation") == sum(o == "accepted" for o, _ in want.values())
    new = store.read("project_status_history", "id long").subtract(read_table(spark, folder, "project_status_history").select("id"))
    assert new.count() == count("project_status_history")
    stage = {p["id"]: p["current_status"] for p in read_table(spark, folder, "project").collect()}
    for r in store.read("request_outcome", live._OUTCOME).where("outcome in ('applied', 'accepted')").orderBy("seq").collect():
        stage[r["project_id"]] = r["status"]
    assert {p["id"]: p["current_status"] for p in live.current_projects(store).collect()} == stage


def test_one_run(spark, odd, scratch):
    want = expected(spark, odd)
    got = live.run_stream_change_requests(spark, odd, scratch)
    assert {r["seq"]: (r["outcome"], r["logged"]) for r in got.collect()} == want
    check_tables(spark, odd, scratch, want)
    assert live.run_stream_change_requests(spark, odd, scratch).count() == len(want)
    check_tables(spark, odd, scratch, want)


def test_late_requests_stops_and_lost_progress(spark, odd, scratch, monkeypatch):
    """Files hold the requests in mixed order; a run breaks off between writing and committing; progress is lost once."""
    monkeypatch.setattr(live, "MERGE_EVERY", 2)
    want = expected(spark, odd)
    requests, source, target = read_table(spark, odd, "change_request"), f"{scratch}/in", f"{scratch}/store"
    tables = {n: read_table(spark, odd, n) for n in NAMES}
    stream = lambda: spark.readStream.schema(requests.schema).option("maxFilesPerTrigger", "1").parquet(source)
    part = F.when(F.pmod(F.hash("seq"), F.lit(7)) == 0, 2).otherwise((F.col("seq") > 1500).cast("int"))

    def arrive(n):
        requests.where(part == n).coalesce(1).write.mode("append").parquet(source)

    arrive(1)
    store = live.stream_requests(stream(), tables, target)
    assert live.outcomes(store).count() == 0, "nothing has its turn before the first request"
    arrive(0)
    commit = TableStore.commit

    def broken(self, batch, added=None, *rest):
        for name, rows in (added or {}).items():
            rows.write.parquet(f"{self.folder}/{name}/left-over")
        raise OSError("stopped before the commit")

    monkeypatch.setattr(TableStore, "commit", broken)
    with pytest.raises(Exception, match="stopped before"):
        live.stream_requests(stream(), tables, target)
    monkeypatch.setattr(TableStore, "commit", commit)
    live.stream_requests(stream(), tables, target)
    arrive(2)
    live.stream_requests(stream(), tables, target)
    # Without its progress the stream delivers everything again.
    again = TableStore(spark, target)
    live.apply_requests(again, tables, requests)
    assert {r["seq"]: (r["outcome"], r["logged"]) for r in live.outcomes(again).collect()} == want
    check_tables(spark, odd, target, want)


def test_stored_tables_are_looked_up_once(spark, scratch):
    """Outcomes read kept rows, so that no step goes back to the stored tables."""
    # Made-up requests and records.
    rows = {"hackathon": [{"id": 1, "max_team_size": 2}], "team": [{"id": 1, "hackathon_id": 1}], "participant": [{"id": 1}],
            "mentor": [{"id": 1, "max_teams": 1}], "judge": [{"id": 1}], "project": [{"id": 1, "team_id": 1, "current_status": "Delivered"}],
            "team_participant": [{"team_id": 1, "participant_id": 5}], "team_mentor": [{"team_id": 5, "mentor_id": 5}],
            "evaluation": [{"id": 1, "project_id": 5, "judge_id": 1}],
            "change_request": [{"seq": 1, "kind": "join_team", "team_id": 1, "participant_id": 1},
                               {"seq": 2, "kind": "assign_mentor", "team_id": 1, "mentor_id": 1},
                               {"seq": 3, "kind": "submit_evaluation", "team_id": 1, "judge_id": 1, "score": "90"}]}
    for name, records in rows.items():
        spark.createDataFrame(records, SPECS[name].schema if name in SPECS else live.CHANGE_REQUEST.schema).write.parquet(f"{scratch}/{name}.parquet")
    tables = {n: read_table(spark, scratch, n) for n in rows}
    got = live.judge(tables.pop("change_request"), tables)
    assert {r["seq"]: r["outcome"] for r in got.collect()} == {1: "admitted", 2: "admitted", 3: "accepted"}
    assert {f.split(scratch)[1].split("/")[1] for f in got.inputFiles() if scratch in f} == {"change_request.parquet"}
