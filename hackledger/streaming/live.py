"""The write rules applied to requests as they arrive.

The request log numbers its requests without gaps (``seq``), and they apply in
that order. A micro-batch therefore applies the requests up to the first
missing number; later ones wait in the store until the missing request has
come. Late requests take their turn, no outcome ever has to be corrected, and
a request that was applied is never read again: what counts is the state that
it left in the tables. A number below the last applied one is a redelivery.

All changes of a micro-batch -- new members, mentors, scores and history rows,
the projects' stages, the outcomes, and which request was applied last -- are one
commit of a ``TableStore``. A run that stops before the commit has changed
nothing, and one that repeats a micro-batch finds its requests applied.

A batch writes only the projects whose stage it changed (``project_stage``);
``current_projects`` lays them over the project table, and every so often they
are merged into it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackledger.plans.change_log import stage_and_score_outcomes
from hackledger.plans.integrity import assign_ids
from hackledger.plans.write_path import (
    ADMIT_MENTOR_ASSIGNMENTS_SQL,
    ADMIT_TEAM_MEMBERS_SQL,
    SUBMIT_EVALUATIONS_SQL,
    admit_mentor_assignments,
    admit_team_members,
)
from hackledger.schema import CHANGE_REQUEST, SPECS
from hackledger.session import materialize, run_together, work_dir
from hackledger.sources.store import TableStore
from hackledger.sources.tables import read_table
from hackledger.streaming.jobs import run_available, stream_table

KINDS = ("join_team", "assign_mentor", "set_status", "submit_evaluation")
#: Tables that requests change; the others only say what exists.
CHANGED = ("team_participant", "team_mentor", "project", "project_status_history", "evaluation")
#: Commits after which changed stages are merged into the project table.
MERGE_EVERY = 50
_STAGE = "project_id long, status string, updated_at timestamp, seq long"
_OUTCOME = ("seq long, kind string, outcome string, logged boolean, team_id long, member_id long, project_id long, "
            "judge_id long, status string, score decimal(4,2), requested_at timestamp, changed_by string")
Tables = Mapping[str, DataFrame]


def _schema(name: str):
    schema = SPECS[name].schema
    return schema.add("updated_at", "timestamp") if name == "project" else schema


def open_store(spark: SparkSession, target: str, tables: Tables) -> TableStore:
    """The store at ``target``; a new one starts with a copy of the tables that requests change."""
    store = TableStore(spark, target)
    if not store.commits():
        first = {n: tables[n] for n in CHANGED if n in tables}
        if "project" in first and "updated_at" not in first["project"].columns:
            first["project"] = first["project"].withColumn("updated_at", F.lit(None).cast("timestamp"))
        ids = {n: first[n].agg(F.max("id")).first()[0] or 0 for n in ("project_status_history", "evaluation") if n in first}
        store.commit("start", replaced={n: df.select(*_schema(n).names) for n, df in first.items()},
                     notes={"applied_to": 0, "largest_ids": ids})
    return store


def current_projects(store: TableStore) -> DataFrame:
    """The project table with every project's newest stage and the time it was asked for."""
    newest = store.read("project_stage", _STAGE).groupBy("project_id").agg(F.max_by(F.struct("status", "updated_at"), "seq").alias("new"))
    project = store.read("project", _schema("project"))
    changed = F.col("new").isNotNull()
    return project.join(newest, project["id"] == newest["project_id"], "left").withColumns({
        "current_status": F.when(changed, F.col("new.status")).otherwise(F.col("current_status")),
        "updated_at": F.when(changed, F.col("new.updated_at")).otherwise(F.col("updated_at"))}).select(*project.columns)


def _outcomes(df: DataFrame, kind: str | None = None, **more) -> DataFrame:
    """Rows in the columns of the outcome table; columns that a rule doesn't give are null."""
    given = {c: F.col(c) for c in df.columns} | more | ({"kind": F.lit(kind)} if kind else {})
    fields = [f.split(" ", 1) for f in _OUTCOME.split(", ")]
    return df.select(*[(given.get(name, F.lit(None))).cast(t).alias(name) for name, t in fields],
                     *[given.get(c, F.lit(None).cast("string")).alias(c) for c in ("role", "feedback")])


def judge(requests: DataFrame, tables: Tables, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Outcome of every request, given the tables as they are before the first one; other kinds are ``unknown_kind``.

    No ``seq`` may repeat in ``requests``.
    """
    no = F.lit(False)

    def members() -> DataFrame:
        out = admit_team_members(requests, *[tables[n] for n in ("team_participant", "team", "hackathon", "participant")], distinct=True)
        return _outcomes(out, "join_team", member_id=F.col("participant_id"), logged=no)

    def mentors() -> DataFrame:
        out = admit_mentor_assignments(requests, *[tables[n] for n in ("team_mentor", "mentor", "team")], distinct=True)
        return _outcomes(out, "assign_mentor", member_id=F.col("mentor_id"), logged=no)

    def stages() -> DataFrame:
        some = requests.where(F.col("kind").isin(*kinds))
        empty = {n: requests.sparkSession.createDataFrame([], SPECS[n].schema) for n in ("judge", "evaluation")}
        return _outcomes(stage_and_score_outcomes(some, tables["project"], *[tables.get(n, empty[n]) for n in empty], distinct=True)
                         .where(F.col("kind").isin(*kinds)))

    # The rules don't touch each other's tables, so they are worked out at the same time.
    rules = {members: KINDS[:1], mentors: KINDS[1:2], stages: KINDS[2:]}
    out = _outcomes(requests.where(~F.col("kind").isin(*KINDS)), outcome=F.lit("unknown_kind"), logged=no)
    for more in run_together(rule for rule, of in rules.items() if set(of) & set(kinds)):
        out = out.unionByName(more)
    return out


def _changes(outcomes: DataFrame, ids: dict[str, int]) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Rows that the outcomes add to the tables, and the largest ids after that."""
    spark, good = outcomes.sparkSession, outcomes.where(F.col("outcome").isin("admitted", "applied", "accepted"))
    score, added, largest = F.col("kind") == "submit_evaluation", {}, dict(ids)
    added["team_participant"] = good.where("kind = 'join_team'").select("team_id", F.col("member_id").alias("participant_id"), "role")
    added["team_mentor"] = good.where("kind = 'assign_mentor'").select("team_id", F.col("member_id").alias("mentor_id"))
    added["project_stage"] = good.where("project_id is not null").groupBy("project_id").agg(
        F.max_by(F.struct("status", F.col("requested_at").alias("updated_at"), "seq"), "seq").alias("s")).select("project_id", "s.*")
    for name, rows in (("project_status_history", good.where("logged").withColumn("changed_at", F.col("requested_at"))),
                       ("evaluation", good.where(score))):
        if name in ids:
            numbered = assign_ids(rows.withColumn("notes", F.lit(None).cast("string")), "seq", spark.range(ids[name], ids[name] + 1).toDF("id"))
            added[name] = numbered.select(*[F.col(c).cast(t) for c, t in SPECS[name].columns])
            largest[name] += rows.count()
    return added, largest


def apply_requests(store: TableStore, tables: Tables, requests: DataFrame, kinds: Sequence[str] = KINDS, gaps: bool = False) -> None:
    """Apply what has its turn of the given and the waiting requests, and commit everything that follows.

    With ``gaps``, missing numbers are given up: all waiting requests apply,
    and a missing one that still comes later is taken for a redelivery.
    """
    spark, notes = store.spark, store.commits()[-1]["notes"]
    last = notes["applied_to"]
    schema = CHANGE_REQUEST.schema
    rows = materialize(requests.select(*schema.names).unionByName(store.read("waiting", schema))
                       .where(F.col("seq") > last).dropDuplicates(["seq"]), "live-requests")
    if rows.isEmpty():
        return
    numbers = rows.select("seq").union(spark.range(last, last + 1))
    ends = numbers if gaps else numbers.join(numbers.select((F.col("seq") - 1).alias("before")), F.col("seq") == F.col("before"), "left_anti")
    upto = ends.agg(F.max("seq") if gaps else F.min("seq")).first()[0]
    ready = rows.where(F.col("seq") <= upto)
    stored = {n: store.read(n, _schema(n)) for n in CHANGED if n in tables and n != "project"}
    if "project" in tables:
        stored["project"] = current_projects(store)
    outcomes = materialize(judge(ready, {**tables, **stored}, kinds), "live-outcomes")
    added, ids = _changes(outcomes, notes["largest_ids"])
    added = {n: df for n, df in added.items() if n in tables or n == "project_stage" and "project" in tables}
    added["request_outcome"] = outcomes.drop("role", "feedback")
    refused = outcomes.where(~F.col("outcome").isin("admitted", "applied", "accepted")).select("seq", "outcome")
    added["rejected_request"] = ready.join(refused, "seq")
    replaced = {"waiting": rows.where(F.col("seq") > upto)}
    if "project" in tables and len(store.commits()) % MERGE_EVERY == 0:
        replaced |= {"project": stored["project"], "project_stage": spark.createDataFrame([], _STAGE)}
    store.commit(f"requests to {upto}, {len(store.commits())}", added, replaced, {"applied_to": upto, "largest_ids": ids})


def stream_requests(requests: DataFrame, tables: Tables, target: str, kinds: Sequence[str] = KINDS) -> TableStore:
    """Apply everything that the request stream holds now to the store at ``target``.

    Progress is kept beside the store's tables, so the next call goes on where this one ended.
    """
    store = open_store(requests.sparkSession, target, tables)
    run_available(requests.writeStream.option("checkpointLocation", f"{store.folder}/progress")
                  .foreachBatch(lambda batch, _: apply_requests(store, tables, batch, kinds)))
    return store


def outcomes(store: TableStore) -> DataFrame:
    """One row for each request applied so far."""
    return store.read("request_outcome", _OUTCOME)


def _run(spark: SparkSession, folder: str, names: Sequence[str], kinds: Sequence[str], target: str | None) -> DataFrame:
    tables = {n: read_table(spark, folder, n) for n in names}
    store = stream_requests(stream_table(spark, folder, "change_request"), tables, target or work_dir(spark, "live-tables"), kinds)
    apply_requests(store, tables, spark.createDataFrame([], CHANGE_REQUEST.schema), kinds, gaps=True)
    return outcomes(store)


def run_stream_change_requests(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream all requests into the live tables; stage updates and scores act on the same projects."""
    names = ("hackathon", "participant", "team", "mentor", "judge", *CHANGED)
    return _run(spark, folder, names, KINDS, target).select("seq", "kind", "outcome", "logged")


def run_stream_admission(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream membership and mentor requests under their quotas; admitted ones join the two bridge tables."""
    names, kinds = ("team", "hackathon", "participant", "team_participant", "mentor", "team_mentor"), KINDS[:2]
    return _run(spark, folder, names, kinds, target).where(F.col("kind").isin(*kinds)).select("seq", "kind", "team_id", "member_id", "outcome")


def run_stream_status_log(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream the stage updates; every real change becomes a history row."""
    return _run(spark, folder, ("project", "project_status_history"), KINDS[2:3], target).where("logged").select(
        "seq", "project_id", "status", F.col("requested_at").alias("changed_at"), "changed_by")


def run_stream_evaluation_submissions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream the score submissions; an accepted score is stored and moves its project to Evaluated."""
    return _run(spark, folder, ("project", "judge", "evaluation", "project_status_history"), KINDS[3:], target).where(
        "kind = 'submit_evaluation'").select("seq", "project_id", "judge_id", "score", "outcome")


# DuckDB statements of the final results: each stream must end where the batch rule applied to the whole log ends.

STREAM_STATUS_LOG_SQL = """
WITH v AS (SELECT DISTINCT seq, project_id, status, requested_at, changed_by FROM change_request
           WHERE kind = 'set_status' AND requested_at IS NOT NULL
             AND status IN ('Idea', 'Approved', 'In Development', 'Delivered', 'Evaluated')
             AND project_id IN (SELECT id FROM project)),
     a AS (SELECT v.*, LAG(status) OVER (PARTITION BY project_id ORDER BY seq) AS prev FROM v)
SELECT seq, project_id, status, requested_at AS changed_at, changed_by FROM a
WHERE (CASE WHEN prev IS NULL THEN (SELECT x.current_status FROM project x WHERE x.id = a.project_id)
            ELSE prev END) IS DISTINCT FROM status
"""

STREAM_EVALUATION_SUBMISSIONS_SQL = SUBMIT_EVALUATIONS_SQL

STREAM_ADMISSION_SQL = f"""
SELECT seq, 'join_team' AS kind, team_id, participant_id AS member_id, outcome FROM ({ADMIT_TEAM_MEMBERS_SQL})
UNION ALL
SELECT seq, 'assign_mentor' AS kind, team_id, mentor_id AS member_id, outcome FROM ({ADMIT_MENTOR_ASSIGNMENTS_SQL})
"""
