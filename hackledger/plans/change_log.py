"""The write path: every request of the log through its rule, in arrival order.

Membership and mentor requests go through their quotas (``write_path``).
Stage updates and score submissions both change a project's stage, so they
are applied together, in ``seq`` order per project, without processing
requests one by one:

* applied stage updates split each project's timeline into *segments*; a
  submission's segment is the last applied update before it (found with a
  running maximum), and the stage at the start of the segment is that
  update's stage, or the stored stage for the first segment;
* within a segment that starts at Delivered, the first fully valid
  submission is accepted and moves the project to Evaluated, so later
  submissions of the segment see Evaluated;
* a submission is a duplicate when its (project, judge) pair is stored or
  was accepted in an earlier segment. Acceptances of earlier segments are
  settled by a short fixed-point iteration: round k settles the k-th
  Delivered segment of every project, and the loop stops when a round
  changes nothing;
* a stage update is logged when it differs from the stage just before it:
  Evaluated if the previous segment accepted a submission, else that
  segment's starting stage.

The updated tables are written as a new version folder; the function returns
one outcome row per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackledger.functions.core import is_stage
from hackledger.operators.running import prefix_aggregates
from hackledger.plans.integrity import assign_ids
from hackledger.plans.write_path import (
    SEQ_BUCKET,
    admit_mentor_assignments,
    admit_team_members,
    parse_score,
    requests_of,
)
from hackledger.session import materialize, work_dir
from hackledger.sources.parquet import write_parquet
from hackledger.sources.tables import read_table, table_path

TABLES = ("change_request", "hackathon", "team", "participant", "team_participant", "mentor",
          "team_mentor", "project", "project_status_history", "judge", "evaluation")


def _events(change_request: DataFrame, project: DataFrame, judge: DataFrame,
            evaluation: DataFrame, distinct: bool) -> DataFrame:
    """Stage updates and submissions on one timeline: one row per request with its project."""
    stored = project.select(F.col("id").alias("project_id"),
                            F.col("current_status").alias("stored")).dropDuplicates(["project_id"])
    updates = (requests_of(change_request, "set_status", distinct)
               .select("seq", "project_id", "status", "requested_at", "changed_by")
               .join(stored.withColumn("known", F.lit(True)), "project_id", "left")
               .withColumn("outcome", F.when(~F.coalesce(is_stage("status"), F.lit(False))
                                             | F.col("requested_at").isNull(), F.lit("rejected"))
                           .when(F.col("known").isNull(), F.lit("ignored"))
                           .otherwise(F.lit("applied")))
               .select("seq", F.lit("set_status").alias("kind"), "project_id", "status", "requested_at",
                       "changed_by", "stored", "outcome",
                       *[F.lit(None).cast(t).alias(c) for c, t in
                         (("judge_id", "long"), ("score", "decimal(4,2)"), ("bad", "boolean"),
                          ("judge_ok", "boolean"), ("stored_pair", "boolean"), ("feedback", "string"))]))
    bad, score = parse_score("score")
    owner = project.groupBy("team_id").agg(
        F.min_by(F.struct(F.col("id").alias("project_id"), F.col("current_status").alias("stored")),
                 "id").alias("_p")).select("team_id", "_p.project_id", "_p.stored")
    judges = judge.select(F.col("id").alias("judge_id")).distinct().withColumn("judge_ok", F.lit(True))
    pairs = evaluation.select("project_id", "judge_id").dropna().distinct().withColumn("stored_pair", F.lit(True))
    subs = (requests_of(change_request, "submit_evaluation", distinct)
            .select("seq", "team_id", "judge_id", bad.alias("bad"), score.alias("score"), "feedback",
                    "requested_at", "changed_by")
            .join(owner, "team_id", "left").join(judges, "judge_id", "left")
            .join(pairs, ["project_id", "judge_id"], "left")
            .select("seq", F.lit("submit_evaluation").alias("kind"), "project_id",
                    F.lit(None).cast("string").alias("status"), "requested_at", "changed_by", "stored",
                    F.lit(None).cast("string").alias("outcome"), "judge_id", "score", "bad",
                    F.coalesce("judge_ok", F.lit(False)).alias("judge_ok"),
                    F.coalesce("stored_pair", F.lit(False)).alias("stored_pair"), "feedback"))
    return updates.unionByName(subs)


def stage_and_score_outcomes(change_request: DataFrame, project: DataFrame, judge: DataFrame,
                             evaluation: DataFrame, distinct: bool = False) -> DataFrame:
    """Outcomes of stage updates and submissions applied together in arrival order.

    Returns seq, kind, project_id, judge_id, status, score, outcome, logged
    (for updates), requested_at, changed_by and feedback. ``distinct``: no ``seq`` repeats.
    """
    # Several steps below read the timeline, so it is joined together and ordered once, and kept.
    ev = materialize(_events(change_request, project, judge, evaluation, distinct), "change-log-events")
    applied = F.col("outcome") == "applied"
    # Submissions have no outcome yet; those of a project are on its timeline.
    on_timeline = F.coalesce(applied, F.col("project_id").isNotNull())
    # Segment of each row: the last applied update before it (0 = before any), with the stage it set.
    timed = prefix_aggregates(ev.where(on_timeline), ["project_id"], "seq",
                              {"_last": ("max", F.when(applied, F.struct("seq", "status")))}, SEQ_BUCKET)
    timed = (timed.withColumn("segment", F.coalesce("_last.seq", F.lit(0).cast("long")))
             .withColumn("seg_status", F.when(F.col("segment") == 0, F.col("stored"))
                         .otherwise(F.col("_last.status"))).drop("_last"))
    basic = (~F.col("bad") & F.col("score").isNotNull() & (F.col("score") >= 0) & F.col("judge_ok")
             & ~F.col("stored_pair") & (F.col("seg_status") == "Delivered"))
    timed = materialize(timed.withColumn("basic", F.coalesce(basic, F.lit(False))), "change-log-timeline")

    # Fixed point over acceptances: a pair accepted in an earlier segment makes later ones duplicates.
    # Each round settles at least the next segment of every project, so the loop ends.
    tries = timed.where("basic").select("project_id", "judge_id", "segment", "seq")
    accepted = pairs = None
    while True:
        open_tries = tries
        if accepted is not None:
            open_tries = (tries.join(pairs, ["project_id", "judge_id"], "left")
                          .where(F.col("_pair_seg").isNull() | (F.col("_pair_seg") >= F.col("segment"))))
        nxt = materialize(open_tries.groupBy("project_id", "segment")
                          .agg(F.min(F.struct("seq", "judge_id")).alias("_first"))
                          .select("project_id", "segment", "_first.*"), "change-log-accepted")
        if accepted is not None and nxt.count() == accepted.count() and nxt.exceptAll(accepted).isEmpty():
            break
        accepted = nxt
        pairs = accepted.groupBy("project_id", "judge_id").agg(F.min("segment").alias("_pair_seg"))
    timed = timed.join(accepted.select("project_id", "segment", F.col("seq").alias("_acc_seq")),
                       ["project_id", "segment"], "left")
    subs = timed.where(F.col("kind") == "submit_evaluation").join(pairs, ["project_id", "judge_id"], "left")
    seen = F.when(F.col("_acc_seq") < F.col("seq"), F.lit("Evaluated")).otherwise(F.col("seg_status"))
    sub_outcome = (F.when(F.col("bad"), F.lit("bad_score"))
                   .when(~seen.eqNullSafe(F.lit("Delivered")), F.lit("wrong_status"))
                   .when(F.col("score").isNull() | (F.col("score") < 0), F.lit("invalid_score"))
                   .when(~F.col("judge_ok"), F.lit("unknown_judge"))
                   .when(F.col("stored_pair") | (F.col("_pair_seg") < F.col("segment")), F.lit("duplicate"))
                   .otherwise(F.lit("accepted")))
    subs = subs.withColumn("outcome", sub_outcome).withColumn("logged", F.col("outcome") == "accepted") \
        .withColumn("status", F.when(F.col("outcome") == "accepted", F.lit("Evaluated")))

    # Updates: the stage just before = Evaluated if the segment that they end accepted, else its start.
    before = F.when(F.col("_acc_seq").isNotNull(), F.lit("Evaluated")).otherwise(F.col("seg_status"))
    ups = timed.where(applied).withColumn("logged", ~F.col("status").eqNullSafe(before))
    rest = (ev.where(~on_timeline).withColumn("logged", F.lit(False))
            .withColumn("outcome", F.coalesce("outcome", F.when(F.col("bad"), F.lit("bad_score"))
                                              .otherwise(F.lit("no_project")))))
    cols = ["seq", "kind", "project_id", "judge_id", "status", "score", "outcome", "logged",
            "requested_at", "changed_by", "feedback"]
    return ups.select(*cols).unionByName(subs.select(*cols)).unionByName(rest.select(*cols))


def process_change_requests(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Route every request of ``source``'s log through its rule and write the updated tables.

    Writes team_participant, team_mentor, project, project_status_history and
    evaluation with the accepted changes applied under ``target`` and returns
    seq, kind and outcome per request (unknown kinds are ``unsupported``).
    """
    t = {n: read_table(spark, source, n) for n in TABLES}
    cr = t["change_request"]
    members = admit_team_members(cr, t["team_participant"], t["team"], t["hackathon"], t["participant"])
    mentors = admit_mentor_assignments(cr, t["team_mentor"], t["mentor"], t["team"])
    stages = materialize(stage_and_score_outcomes(cr, t["project"], t["judge"], t["evaluation"]),
                         "change-log-outcomes")

    write_parquet(t["team_participant"].select("team_id", "participant_id", "role").unionByName(
        members.where(F.col("outcome") == "admitted").select("team_id", "participant_id", "role")),
        table_path(target, "team_participant"))
    write_parquet(t["team_mentor"].select("team_id", "mentor_id").unionByName(
        mentors.where(F.col("outcome") == "admitted").select("team_id", "mentor_id")),
        table_path(target, "team_mentor"))
    logged = stages.where("logged").select("seq", "project_id", F.col("status"),
                                           F.col("requested_at").alias("changed_at"), "changed_by")
    new_history = assign_ids(logged, "seq", t["project_status_history"]).select(
        "id", "project_id", "status", "changed_at", "changed_by", F.lit(None).cast("string").alias("notes"))
    write_parquet(t["project_status_history"].unionByName(new_history),
                  table_path(target, "project_status_history"))
    accepted = stages.where((F.col("kind") == "submit_evaluation") & (F.col("outcome") == "accepted"))
    new_eval = assign_ids(accepted.select("seq", "project_id", "judge_id", "score", "feedback"), "seq",
                          t["evaluation"]).select("id", "project_id", "judge_id",
                                                  F.col("score").cast("decimal(5,2)"), "feedback")
    write_parquet(t["evaluation"].unionByName(new_eval), table_path(target, "evaluation"))
    changes = (stages.where(F.col("outcome").isin("applied", "accepted"))
               .withColumn("status", F.when(F.col("kind") == "submit_evaluation", F.lit("Evaluated"))
                           .otherwise(F.col("status")))
               .groupBy("project_id").agg(F.max_by(F.struct("status", "requested_at"), "seq").alias("_l")))
    snapshot = (t["project"].join(changes, t["project"]["id"] == changes["project_id"], "left")
                .withColumn("current_status", F.coalesce(F.col("_l.status"), F.col("current_status")))
                .withColumn("updated_at", F.col("_l.requested_at")).drop("_l", "project_id"))
    write_parquet(snapshot, table_path(target, "project"))

    known = ("join_team", "assign_mentor", "set_status", "submit_evaluation")
    other = (cr.where(~F.col("kind").isin(*known)).dropDuplicates(["seq"])
             .select("seq", "kind", F.lit("unsupported").alias("outcome")))
    return (members.select("seq", F.lit("join_team").alias("kind"), "outcome")
            .unionByName(mentors.select("seq", F.lit("assign_mentor").alias("kind"), "outcome"))
            .unionByName(stages.select("seq", "kind", "outcome"))
            .unionByName(other))


def run_process_change_requests(spark: SparkSession, folder: str) -> DataFrame:
    return process_change_requests(spark, folder, work_dir(spark, "change-log"))
