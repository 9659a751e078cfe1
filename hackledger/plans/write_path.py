"""Write-time rules applied to batches of requests in arrival order.

A database applies these rules per row, each row seeing the state left by
the rows before it. Here a batch of requests (the ``change_request`` log,
ordered by ``seq``) is applied at once with set operations, and the outcome
of every request equals that of applying them one by one:

* **quotas** (team size, mentor load): once a group is full it stays full,
  so the admitted requests of a group are exactly its first
  ``limit - stored`` new, valid pairs. A running count of first-time valid
  pairs per group decides capacity; no request has to wait for another;
* **stage updates**: a change is logged when it differs from the previous
  applied update of the project (a previous-row lookup), or from the stored
  stage for the first one;
* **score submissions**: only the first fully valid submission of a project
  stored as Delivered is accepted (after it the project is Evaluated), so a
  per-project minimum of ``seq`` decides every outcome.

Running counts and previous-row lookups are the bucketed operators of
``operators.running``, so a hot team, mentor or project is spread over many
tasks.

Each ``run_*`` job judges its requests once, writes what follows from the
outcomes to the folder ``target`` (a fresh one by default) and returns the
outcomes. New rows of a table are appended to ``<target>/<table>.parquet``; the
project table, whose rows change, is written there as a new table, so a batch
that changes projects needs a ``target`` without one. Rejected requests go to
``rejected_*`` tables beside them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackledger.functions.core import is_stage, utc_timestamp
from hackledger.operators.relational import is_distinct_from, lookup_flag
from hackledger.operators.running import prefix_aggregates, previous_row
from hackledger.plans.integrity import assign_ids
from hackledger.schema import MAX_SCORE
from hackledger.session import materialize, work_dir
from hackledger.sources.parquet import append_table, write_table
from hackledger.sources.tables import read_table

# Span of arrival numbers per bucket in the running operators.
SEQ_BUCKET = 1 << 14


def requests_of(change_request: DataFrame, kind: str, distinct: bool = False) -> DataFrame:
    """Requests of one kind, one row per ``seq`` (a redelivered request is a copy).

    ``distinct`` says that the copies are gone already, which saves a shuffle.
    """
    rows = change_request.where(F.col("kind") == kind)
    return rows if distinct else rows.dropDuplicates(["seq"])


# ---------------------------------------------------------------------------
# Quotas
# ---------------------------------------------------------------------------


def admit_in_order(requests: DataFrame, group: str, pair: Sequence[str], stored_pairs: DataFrame,
                   limits: DataFrame, parent_ok: Column) -> DataFrame:
    """Outcome of each request under a per-group quota, as if applied one by one by ``seq``.

    ``requests`` has ``seq`` and the ``pair`` columns (``group`` is one of
    them); ``stored_pairs`` the pairs already held; ``limits`` one row per
    group with ``_limit`` (NULL or absent: no limit); ``parent_ok`` is true
    when the request's ids are non-null and exist. First outcome that applies:
    ``capacity`` (stored plus earlier admitted >= limit), ``duplicate`` (pair
    stored or admitted earlier), ``missing_parent``, else ``admitted``.
    Adds ``outcome`` and ``_limit`` to the request rows.
    """
    pair = list(pair)
    stored = stored_pairs.select(*pair).dropna().distinct()
    held = stored.groupBy(group).agg(F.count(F.lit(1)).alias("_held"))
    r = (requests.withColumn("_ok", parent_ok)
         .join(stored.withColumn("_stored", F.lit(True)), pair, "left")
         .join(held, group, "left").join(limits, group, "left")
         .withColumn("_stored", F.coalesce("_stored", F.lit(False)))
         .withColumn("_cand", F.col("_ok") & ~F.col("_stored")))
    # The steps below read these rows several times, so the lookups are done once and kept.
    r = materialize(r, "quota-requests")
    firsts = (r.where("_cand").groupBy(*pair).agg(F.min("seq").alias("_first_seq")))
    r = (r.join(firsts, pair, "left")
         .withColumn("_first", F.col("_cand") & (F.col("seq") == F.col("_first_seq"))))
    # Earlier first-time valid pairs of the same group (strictly smaller seq).
    keyed = prefix_aggregates(
        r.where(F.col(group).isNotNull()), [group], "seq",
        {"_before": ("sum", F.col("_first").cast("long"))}, SEQ_BUCKET)
    r = keyed.unionByName(r.where(F.col(group).isNull()).withColumn("_before", F.lit(0).cast("long")))
    capacity = F.col("_limit").isNotNull() & (
        F.coalesce("_held", F.lit(0)) + F.col("_before") >= F.col("_limit"))
    outcome = (F.when(capacity, F.lit("capacity"))
               .when(F.col("_stored") | (F.col("_cand") & ~F.col("_first")), F.lit("duplicate"))
               .when(~F.col("_ok"), F.lit("missing_parent"))
               .otherwise(F.lit("admitted")))
    return r.withColumn("outcome", outcome).drop(
        "_ok", "_stored", "_cand", "_first_seq", "_first", "_before", "_held")


def _exists(df: DataFrame, column: str, ids: DataFrame, flag: str) -> DataFrame:
    return lookup_flag(df, ids, column, "id", flag)


def admit_team_members(change_request: DataFrame, team_participant: DataFrame, team: DataFrame,
                       hackathon: DataFrame, participant: DataFrame, distinct: bool = False) -> DataFrame:
    """Join requests under each event's team-size quota; adds ``outcome`` and ``_limit``."""
    req = requests_of(change_request, "join_team", distinct).select("seq", "team_id", "participant_id", "role")
    req = _exists(_exists(req, "team_id", team, "_t"), "participant_id", participant, "_p")
    limits = (team.select(F.col("id").alias("team_id"), "hackathon_id")
              .join(hackathon.select(F.col("id").alias("hackathon_id"),
                                     F.col("max_team_size").alias("_limit")), "hackathon_id", "left")
              .select("team_id", "_limit"))
    ok = F.col("_t") & F.col("_p")
    return admit_in_order(req, "team_id", ["team_id", "participant_id"], team_participant, limits,
                          ok).drop("_t", "_p")


def run_admit_team_members(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Judge join requests, append the admitted ones to ``team_participant`` and write the rejected ones."""
    t = [read_table(spark, folder, n) for n in
         ("change_request", "team_participant", "team", "hackathon", "participant")]
    out = materialize(admit_team_members(*t), "join-requests")
    target = target or work_dir(spark, "memberships")
    append_table(out.where("outcome <> 'admitted'"), target, "rejected_members")
    append_table(out.where("outcome = 'admitted'").select("team_id", "participant_id", "role"),
                 target, "team_participant")
    return out.select("seq", "team_id", "participant_id", "outcome")


def admit_mentor_assignments(change_request: DataFrame, team_mentor: DataFrame, mentor: DataFrame,
                             team: DataFrame, distinct: bool = False) -> DataFrame:
    """Assignment requests under each mentor's team quota; adds ``outcome`` and ``_limit``."""
    req = requests_of(change_request, "assign_mentor", distinct).select("seq", "team_id", "mentor_id")
    req = _exists(_exists(req, "team_id", team, "_t"), "mentor_id", mentor, "_m")
    limits = mentor.select(F.col("id").alias("mentor_id"), F.col("max_teams").alias("_limit"))
    ok = F.col("_t") & F.col("_m")
    return admit_in_order(req, "mentor_id", ["team_id", "mentor_id"], team_mentor, limits,
                          ok).drop("_t", "_m")


def run_admit_mentor_assignments(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Judge assignment requests, append the admitted ones to ``team_mentor`` and write the rejected ones."""
    t = [read_table(spark, folder, n) for n in ("change_request", "team_mentor", "mentor", "team")]
    out = materialize(admit_mentor_assignments(*t), "mentor-requests")
    target = target or work_dir(spark, "mentor-assignments")
    append_table(out.where("outcome <> 'admitted'"), target, "rejected_mentors")
    append_table(out.where("outcome = 'admitted'").select("team_id", "mentor_id"), target, "team_mentor")
    return out.select("seq", "team_id", "mentor_id", "outcome")


# ---------------------------------------------------------------------------
# Stage updates
# ---------------------------------------------------------------------------


def apply_status_updates(change_request: DataFrame, project: DataFrame) -> DataFrame:
    """Stage changes in arrival order: outcome, and whether each applied change is logged.

    ``rejected``: not exactly a stage label, or no request time; ``ignored``:
    unknown project; else ``applied``. An applied change is logged when it
    differs from the project's previous stage: the previous applied change,
    or the stored stage for the first one (NULL differs from everything).
    Keeps ``requested_at`` and ``changed_by`` for the log.
    """
    req = requests_of(change_request, "set_status").select(
        "seq", "project_id", "status", "requested_at", "changed_by")
    stored = project.select(F.col("id").alias("project_id"),
                            F.col("current_status").alias("_stored")).dropDuplicates(["project_id"])
    r = req.join(stored.withColumn("_known", F.lit(True)), "project_id", "left")
    valid = F.coalesce(is_stage("status"), F.lit(False)) & F.col("requested_at").isNotNull()
    r = r.withColumn("outcome", F.when(~valid, F.lit("rejected"))
                     .when(F.col("_known").isNull(), F.lit("ignored")).otherwise(F.lit("applied")))
    applied = previous_row(r.where(F.col("outcome") == "applied"), ["project_id"], ["seq"],
                           ["status"], SEQ_BUCKET)
    # Applied stages are never NULL, so a NULL previous stage marks a project's first update.
    previous = F.when(F.col("prev_status").isNull(), F.col("_stored")).otherwise(F.col("prev_status"))
    applied = applied.withColumn("logged", is_distinct_from("status", previous)).drop("prev_status")
    rest = r.where(F.col("outcome") != "applied").withColumn("logged", F.lit(False))
    return applied.unionByName(rest).drop("_stored", "_known")


def history_rows(logged: DataFrame, status: Column, history: DataFrame) -> DataFrame:
    """Log rows of applied requests, numbered on from the largest stored id in arrival order."""
    rows = logged.select("seq", "project_id", status.alias("status"),
                         F.col("requested_at").alias("changed_at"), "changed_by")
    return assign_ids(rows, "seq", history).select(
        "id", "project_id", "status", "changed_at", "changed_by", F.lit(None).cast("string").alias("notes"))


def _with_stages(project: DataFrame, last: DataFrame) -> DataFrame:
    """``project`` with the stages and times of ``last`` (project_id, status, requested_at).

    Projects not in ``last`` keep their stage and, where the table has one, their update time.
    """
    last = last.select(F.col("project_id").alias("_project"), F.col("status").alias("_status"),
                       F.col("requested_at").alias("_at"))
    before = F.col("updated_at") if "updated_at" in project.columns else F.lit(None).cast("timestamp")
    return (project.join(last, F.col("id") == F.col("_project"), "left")
            .withColumn("current_status", F.when(F.col("_project").isNull(), F.col("current_status"))
                        .otherwise(F.col("_status")))
            .withColumn("updated_at", F.when(F.col("_project").isNull(), before).otherwise(F.col("_at")))
            .drop("_project", "_status", "_at"))


def status_update_tables(outcomes: DataFrame, project: DataFrame,
                         history: DataFrame) -> dict[str, DataFrame]:
    """New history rows (ids above the stored maximum) and the new project table.

    ``outcomes`` is what ``apply_status_updates`` returned.
    """
    last = (outcomes.where(F.col("outcome") == "applied").groupBy("project_id")
            .agg(F.max_by(F.struct("status", "requested_at"), "seq").alias("_l"))
            .select("project_id", "_l.*"))
    return {"project_status_history": history_rows(outcomes.where("logged"), F.col("status"), history),
            "project": _with_stages(project, last)}


def run_apply_status_updates(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Apply stage changes; write the new project table, the log rows and the rejected requests."""
    project = read_table(spark, folder, "project")
    out = materialize(apply_status_updates(read_table(spark, folder, "change_request"), project),
                      "status-requests")
    tables = status_update_tables(out, project, read_table(spark, folder, "project_status_history"))
    target = target or work_dir(spark, "status-updates")
    write_table(tables["project"], target, "project")
    append_table(out.where("outcome = 'rejected'"), target, "rejected_updates")
    append_table(tables["project_status_history"], target, "project_status_history")
    return out.select("seq", "project_id", "status", "outcome", "logged")


def insert_projects(project: DataFrame, history: DataFrame, now: str, actor: str) -> DataFrame:
    """History rows recording the initial stage of newly inserted projects.

    Projects whose stage is exactly a stage label get one row each, numbered
    on from the largest stored history id in ascending project id.
    """
    rows = (project.where(is_stage("current_status"))
            .select(F.col("id").alias("project_id"), F.col("current_status").alias("status")))
    numbered = assign_ids(rows, "project_id", history)
    return numbered.select("id", "project_id", "status",
                           utc_timestamp(now).alias("changed_at"),
                           F.lit(actor).alias("changed_by"))


DEFAULT_NOW = "2026-01-01 00:00:00"
DEFAULT_ACTOR = "loader"


def run_insert_projects(spark: SparkSession, folder: str, now: str = DEFAULT_NOW,
                        actor: str = DEFAULT_ACTOR, target: str | None = None) -> DataFrame:
    """Append the initial stages of all projects to the status history; returns the new rows."""
    rows = materialize(insert_projects(read_table(spark, folder, "project"),
                                       read_table(spark, folder, "project_status_history"), now, actor),
                       "initial-stages")
    append_table(rows.withColumn("notes", F.lit(None).cast("string")),
                 target or work_dir(spark, "inserted-projects"), "project_status_history")
    return rows


INSERT_PROJECTS_SQL = f"""
SELECT (SELECT COALESCE(MAX(id), 0) FROM project_status_history) + ROW_NUMBER() OVER (ORDER BY id) AS id,
       id AS project_id, current_status AS status, TIMESTAMPTZ '{DEFAULT_NOW}+00' AS changed_at,
       '{DEFAULT_ACTOR}' AS changed_by
FROM project WHERE current_status IN ('Idea', 'Approved', 'In Development', 'Delivered', 'Evaluated')
"""

# ---------------------------------------------------------------------------
# Score submissions
# ---------------------------------------------------------------------------

_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_score(raw) -> tuple[Column, Column]:
    """(bad, score): bad when non-NULL text is not a plain decimal or rounds beyond 99.99.

    ``score`` is the value rounded half away from zero to two places as
    decimal(4,2), NULL when unreadable or NULL.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    text = F.regexp_replace(raw, r"^\s+|\s+$", "")
    value = F.round(text.try_cast("decimal(38,18)"), 2)
    readable = text.rlike(_PLAIN_DECIMAL) & value.isNotNull()
    bad = raw.isNotNull() & ~(readable & (F.abs(value) <= F.lit(MAX_SCORE).cast("decimal(4,2)")))
    return bad, F.when(~bad, value.cast("decimal(4,2)"))


def submit_evaluations(change_request: DataFrame, project: DataFrame, judge: DataFrame,
                       evaluation: DataFrame) -> DataFrame:
    """Score submissions in arrival order; adds ``outcome`` and the stage each request saw.

    Outcomes, first that applies: bad_score, no_project (no project on the
    team; several: the lowest id), wrong_status (not Delivered, counting
    earlier accepted submissions), invalid_score (NULL or negative),
    unknown_judge, duplicate (pair already scored), accepted.
    """
    req = requests_of(change_request, "submit_evaluation").select(
        "seq", "team_id", "judge_id", F.col("score").alias("_raw"), "feedback", "changed_by",
        "requested_at")
    bad, score = parse_score("_raw")
    req = req.withColumn("_bad", bad).withColumn("score", score)
    owner = project.groupBy("team_id").agg(
        F.min_by(F.struct(F.col("id").alias("project_id"),
                          F.col("current_status").alias("_stored")), "id").alias("_p"))
    owner = owner.select("team_id", "_p.project_id", "_p._stored")
    judges = judge.select(F.col("id").alias("judge_id")).distinct().withColumn("_j", F.lit(True))
    scored = (evaluation.select("project_id", "judge_id").distinct()
              .withColumn("_dup", F.lit(True)))
    r = (req.join(owner, "team_id", "left").join(judges, "judge_id", "left")
         .join(scored, ["project_id", "judge_id"], "left"))
    found = F.col("project_id").isNotNull()
    judge_ok = F.col("_j").isNotNull()
    dup = F.col("_dup").isNotNull()
    valid = (~F.col("_bad") & found & F.col("score").isNotNull() & (F.col("score") >= 0)
             & judge_ok & ~dup & (F.col("_stored") == "Delivered"))
    firsts = r.where(valid).groupBy("project_id").agg(F.min("seq").alias("_accepted_seq"))
    r = r.join(firsts, "project_id", "left")
    seen = (F.when(F.col("_accepted_seq") < F.col("seq"), F.lit("Evaluated"))
            .otherwise(F.col("_stored")))
    r = r.withColumn("status_seen", F.when(found, seen))
    outcome = (F.when(F.col("_bad"), F.lit("bad_score"))
               .when(~found, F.lit("no_project"))
               .when(~F.col("status_seen").eqNullSafe(F.lit("Delivered")), F.lit("wrong_status"))
               .when(F.col("score").isNull() | (F.col("score") < 0), F.lit("invalid_score"))
               .when(~judge_ok, F.lit("unknown_judge"))
               .when(dup, F.lit("duplicate"))
               .otherwise(F.lit("accepted")))
    return r.withColumn("outcome", outcome).drop("_raw", "_bad", "_stored", "_j", "_dup",
                                                 "_accepted_seq")


def evaluation_tables(outcomes: DataFrame, project: DataFrame, evaluation: DataFrame,
                      history: DataFrame) -> dict[str, DataFrame]:
    """Accepted scores with new ids, the log rows of their stage changes, and the new project table.

    ``outcomes`` is what ``submit_evaluations`` returned.
    """
    accepted = outcomes.where(F.col("outcome") == "accepted")
    scores = assign_ids(accepted.select("seq", "project_id", "judge_id", "score", "feedback"),
                        "seq", evaluation)
    done = accepted.select("project_id", F.lit("Evaluated").alias("status"), "requested_at")
    return {"evaluation": scores.select("id", "project_id", "judge_id", "score", "feedback"),
            "project_status_history": history_rows(accepted, F.lit("Evaluated"), history),
            "project": _with_stages(project, done)}


def run_submit_evaluations(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Apply score submissions; write scores, log rows, the new project table and rejected requests."""
    t = {n: read_table(spark, folder, n) for n in
         ("change_request", "project", "judge", "evaluation", "project_status_history")}
    out = materialize(submit_evaluations(t["change_request"], t["project"], t["judge"], t["evaluation"]),
                      "score-requests")
    tables = evaluation_tables(out, t["project"], t["evaluation"], t["project_status_history"])
    target = target or work_dir(spark, "scores")
    write_table(tables["project"], target, "project")
    append_table(out.where("outcome <> 'accepted'"), target, "rejected_scores")
    append_table(tables["project_status_history"], target, "project_status_history")
    append_table(tables["evaluation"], target, "evaluation")
    return out.select("seq", "project_id", "judge_id", "score", "outcome")


# ---------------------------------------------------------------------------
# Error codes and messages
# ---------------------------------------------------------------------------

# Error code of each rejection outcome, as the source database reports them.
ERROR_CODES = {
    "capacity": "check_violation",
    "duplicate": "unique_violation",
    "missing_parent": "foreign_key_violation",
    "unknown_judge": "foreign_key_violation",
    "no_project": "no_data_found",
    "wrong_status": "invalid_parameter_value",
    "bad_score": "numeric_value_out_of_range",
    "invalid_score": "check_violation",
}


def _code(outcome: Column) -> Column:
    expr = None
    for k, v in ERROR_CODES.items():
        expr = (F.when(outcome == k, F.lit(v)) if expr is None else expr.when(outcome == k, F.lit(v)))
    return expr


def rejection_messages(members: DataFrame, mentors: DataFrame, scores: DataFrame) -> DataFrame:
    """Every rejected request of the three rules with its error code and client message.

    Takes the detailed outputs of ``admit_team_members``,
    ``admit_mentor_assignments`` and ``submit_evaluations``. Ids that a kind
    of request does not have are NULL.
    """
    o = F.col("outcome")
    m = members.where(o != "admitted").select(
        "seq", "outcome", "team_id", "participant_id",
        F.when(o == "capacity", F.format_string(
            "Team %d has reached its maximum capacity of %d participants.", "team_id", "_limit"))
        .when(o == "duplicate", F.format_string(
            "Participant %d is already a member of team %d.", "participant_id", "team_id"))
        .otherwise(F.format_string("Team %s or participant %s does not exist.",
                                   F.coalesce(F.col("team_id").cast("string"), F.lit("<NULL>")),
                                   F.coalesce(F.col("participant_id").cast("string"), F.lit("<NULL>"))))
        .alias("message"))
    t = mentors.where(o != "admitted").select(
        "seq", "outcome", "team_id", "mentor_id",
        F.when(o == "capacity", F.format_string(
            "Mentor %d has reached their maximum capacity of %d teams.", "mentor_id", "_limit"))
        .when(o == "duplicate", F.format_string(
            "Mentor %d is already assigned to team %d.", "mentor_id", "team_id"))
        .otherwise(F.format_string("Team %s or mentor %s does not exist.",
                                   F.coalesce(F.col("team_id").cast("string"), F.lit("<NULL>")),
                                   F.coalesce(F.col("mentor_id").cast("string"), F.lit("<NULL>"))))
        .alias("message"))
    status = F.coalesce(F.col("status_seen"), F.lit("<NULL>"))
    s = scores.where(o != "accepted").select(
        "seq", "outcome", "team_id", "project_id", "judge_id", "score",
        F.when(o == "no_project", F.concat(F.lit("No project found for team_id = "),
                                           F.coalesce(F.col("team_id").cast("string"), F.lit("<NULL>"))))
        .when(o == "wrong_status", F.format_string(
            'Cannot evaluate project %d. Current status: "%s" - must be "Delivered".',
            "project_id", status))
        .when(o == "bad_score", F.lit("Score is not a number between -99.99 and 99.99."))
        .when(o == "invalid_score", F.lit("Score must be present and not negative."))
        .when(o == "unknown_judge", F.concat(F.lit("Unknown judge "),
                                             F.coalesce(F.col("judge_id").cast("string"), F.lit("<NULL>"))))
        .otherwise(F.format_string("Judge %d has already scored project %d.", "judge_id", "project_id"))
        .alias("message"))
    both = m.unionByName(t, allowMissingColumns=True)
    return both.unionByName(s, allowMissingColumns=True).withColumn("error_code", _code(o))


class RequestRejected(ValueError):
    """A request broke a rule in strict mode; holds its ``seq``, error ``code`` and message."""

    def __init__(self, seq: int, code: str, message: str):
        super().__init__(f"request {seq}: {code}: {message}")
        self.seq, self.code = seq, code


def run_rejection_messages(spark: SparkSession, folder: str, target: str | None = None,
                           strict: bool = False) -> DataFrame:
    """Write rejected requests with codes and messages; ``strict`` raises the first one by ``seq``."""
    r = {n: read_table(spark, folder, n) for n in
         ("change_request", "hackathon", "team", "participant", "team_participant", "mentor",
          "team_mentor", "project", "judge", "evaluation")}
    rejected = materialize(rejection_messages(
        admit_team_members(r["change_request"], r["team_participant"], r["team"], r["hackathon"],
                           r["participant"]),
        admit_mentor_assignments(r["change_request"], r["team_mentor"], r["mentor"], r["team"]),
        submit_evaluations(r["change_request"], r["project"], r["judge"], r["evaluation"])), "rejections")
    append_table(rejected, target or work_dir(spark, "rejected-requests"), "rejected_requests")
    first = rejected.orderBy("seq").first() if strict else None
    if first is not None:
        raise RequestRejected(first["seq"], first["error_code"], first["message"])
    return rejected.select("seq", "error_code", "message")


_STATUS_UPDATES_CTE = """
WITH r AS (SELECT DISTINCT seq, project_id, status, requested_at, changed_by FROM change_request
           WHERE kind = 'set_status'),
     o AS (SELECT r.*, CASE
             WHEN r.status IS NULL OR r.status NOT IN ('Idea', 'Approved', 'In Development', 'Delivered', 'Evaluated')
                  OR r.requested_at IS NULL THEN 'rejected'
             WHEN NOT EXISTS (SELECT 1 FROM project x WHERE x.id = r.project_id) THEN 'ignored'
             ELSE 'applied' END AS outcome FROM r),
     a AS (SELECT o.*, LAG(status) OVER (PARTITION BY project_id ORDER BY seq) AS prev FROM o
           WHERE outcome = 'applied'),
     l AS (SELECT a.*, (CASE WHEN a.prev IS NULL THEN (SELECT x.current_status FROM project x WHERE x.id = a.project_id)
                             ELSE a.prev END) IS DISTINCT FROM a.status AS logged FROM a)
"""

APPLY_STATUS_UPDATES_SQL = _STATUS_UPDATES_CTE + """
SELECT seq, project_id, status, outcome, logged FROM l
UNION ALL SELECT seq, project_id, status, outcome, FALSE FROM o WHERE outcome <> 'applied'
"""


def _admission_sql(kind: str, member: str, group: str, stored_table: str, limit_cte: str,
                   parent_ok: str) -> str:
    """Quota outcomes stated in SQL: a request is over capacity when the stored pairs of its group
    plus the earlier first-time valid pairs reach the limit."""
    return f"""
WITH r AS (SELECT DISTINCT seq, team_id, {member} FROM change_request WHERE kind = '{kind}'),
     stored AS (SELECT DISTINCT team_id, {member} FROM {stored_table}
                WHERE team_id IS NOT NULL AND {member} IS NOT NULL),
     held AS (SELECT {group}, COUNT(*) AS held FROM stored GROUP BY {group}),
     lim AS ({limit_cte}),
     x AS (SELECT r.*, COALESCE({parent_ok}, FALSE) AS ok,
                  EXISTS (SELECT 1 FROM stored s WHERE s.team_id = r.team_id AND s.{member} = r.{member}) AS is_stored,
                  COALESCE((SELECT h.held FROM held h WHERE h.{group} = r.{group}), 0) AS held,
                  (SELECT l.lim FROM lim l WHERE l.{group} = r.{group}) AS lim
           FROM r),
     c AS (SELECT x.*, ok AND NOT is_stored AS cand FROM x),
     f AS (SELECT c.*, cand AND seq = MIN(CASE WHEN cand THEN seq END)
                    OVER (PARTITION BY team_id, {member}) AS first_pair FROM c),
     b AS (SELECT f.*, COALESCE(SUM(CASE WHEN first_pair THEN 1 ELSE 0 END) OVER (
                    PARTITION BY {group} ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                    AS earlier FROM f)
SELECT seq, team_id, {member},
       CASE WHEN lim IS NOT NULL AND held + earlier >= lim THEN 'capacity'
            WHEN is_stored OR (cand AND NOT first_pair) THEN 'duplicate'
            WHEN NOT ok THEN 'missing_parent'
            ELSE 'admitted' END AS outcome
FROM b
"""


ADMIT_TEAM_MEMBERS_SQL = _admission_sql(
    "join_team", "participant_id", "team_id", "team_participant",
    "SELECT t.id AS team_id, h.max_team_size AS lim FROM team t LEFT JOIN hackathon h ON h.id = t.hackathon_id",
    "r.team_id IN (SELECT id FROM team) AND r.participant_id IN (SELECT id FROM participant)")

ADMIT_MENTOR_ASSIGNMENTS_SQL = _admission_sql(
    "assign_mentor", "mentor_id", "mentor_id", "team_mentor",
    "SELECT id AS mentor_id, max_teams AS lim FROM mentor",
    "r.team_id IN (SELECT id FROM team) AND r.mentor_id IN (SELECT id FROM mentor)")

SUBMIT_EVALUATIONS_SQL = r"""
WITH r AS (SELECT DISTINCT seq, team_id, judge_id, score AS raw FROM change_request WHERE kind = 'submit_evaluation'),
     t AS (SELECT r.*, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS txt FROM r),
     v AS (SELECT t.*, ROUND(TRY_CAST(txt AS DECIMAL(38,18)), 2) AS val,
                  regexp_matches(txt, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AS plain FROM t),
     s AS (SELECT v.*, raw IS NOT NULL AND NOT (COALESCE(plain, FALSE) AND val IS NOT NULL
                                                  AND abs(val) <= 99.99) AS bad FROM v),
     own AS (SELECT team_id, id AS project_id, current_status AS stored FROM (
               SELECT *, ROW_NUMBER() OVER (PARTITION BY team_id ORDER BY id) AS rn FROM project) WHERE rn = 1),
     j AS (SELECT s.seq, s.judge_id, s.bad, own.project_id, own.stored,
                  COALESCE(s.judge_id IN (SELECT id FROM judge), FALSE) AS judge_ok,
                  EXISTS (SELECT 1 FROM evaluation e WHERE e.project_id = own.project_id
                          AND e.judge_id = s.judge_id) AS dup,
                  CASE WHEN NOT s.bad THEN CAST(s.val AS DECIMAL(4,2)) END AS score
           FROM s LEFT JOIN own ON own.team_id = s.team_id),
     acc AS (SELECT project_id, MIN(seq) AS acc_seq FROM j
             WHERE NOT bad AND project_id IS NOT NULL AND score IS NOT NULL AND score >= 0 AND judge_ok
               AND NOT dup AND stored = 'Delivered' GROUP BY project_id)
SELECT j.seq, j.project_id, j.judge_id, j.score,
       CASE WHEN j.bad THEN 'bad_score'
            WHEN j.project_id IS NULL THEN 'no_project'
            WHEN (CASE WHEN acc.acc_seq < j.seq THEN 'Evaluated' ELSE j.stored END) IS DISTINCT FROM 'Delivered'
              THEN 'wrong_status'
            WHEN j.score IS NULL OR j.score < 0 THEN 'invalid_score'
            WHEN NOT j.judge_ok THEN 'unknown_judge'
            WHEN j.dup THEN 'duplicate'
            ELSE 'accepted' END AS outcome
FROM j LEFT JOIN acc ON acc.project_id = j.project_id
"""
