"""Event, participant, team, project and judge analytics.

Same shape as ``plans.reports``: DataFrame functions, ``run_*`` wrappers that
read a folder of Parquet tables, and ``*_SQL`` statements of the same results
in DuckDB, which the tests compare with.

Rows that share an id in ``evaluation`` and ``project_status_history`` are
copies of one record; jobs that count records deduplicate by id first (one
shuffle on the unique id, which is never skewed). Per-key results are
computed with aggregations, which combine map-side, so a hot key costs one
partial row per task rather than one task holding all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackledger.functions.arrays import decode_text_array
from hackledger.functions.core import (
    cents,
    epoch_micros,
    is_stage,
    mean_days as mean_days_of,
    micros_to_days,
    normalise_key,
    round_ratio,
    stage_order,
    utc_date,
    utc_month,
    utc_timestamp,
)
from hackledger.operators.graph import connected_components
from hackledger.operators.relational import is_distinct_from, share_of_total, top_k_with_ties
from hackledger.operators.ridge import fit_additive
from hackledger.operators.running import previous_row
from hackledger.plans import sqlfrag as q
from hackledger.schema import FINISHED_STAGES, STAGES
from hackledger.session import work_dir
from hackledger.sources.parquet import write_table
from hackledger.sources.tables import read_table

DEFAULT_AS_OF = "2026-07-01 00:00:00"


def _tables(spark, folder, *names):
    return [read_table(spark, folder, n) for n in names]


def distinct_evaluations(evaluation: DataFrame) -> DataFrame:
    """One row per evaluation id (rows sharing an id are copies)."""
    return evaluation.dropDuplicates(["id"])


def scored_by_project(evaluation: DataFrame) -> DataFrame:
    """Per project: distinct evaluation ids, and sum (hundredths) and count of non-null scores."""
    return distinct_evaluations(evaluation).groupBy("project_id").agg(
        F.count(F.lit(1)).alias("evaluations"),
        F.sum(cents("score")).alias("score_cents"),
        F.count("score").alias("scored"))


def _count_or_zero(c: str):
    """A count from an outer join: 0 where nothing matched."""
    return F.coalesce(c, F.lit(0)).cast("long").alias(c)


def _mean2(sum_cents="score_cents", n="scored", precision=5):
    return round_ratio(F.col(sum_cents), F.col(n) * 100, 2, precision)


# ---------------------------------------------------------------------------
# Status history
# ---------------------------------------------------------------------------


def latest_rows(history: DataFrame, as_of: str | None = None) -> DataFrame:
    """Per project, the latest row by changed_at (ties: greatest id), ignoring NULL times."""
    h = history.where(F.col("changed_at").isNotNull())
    if as_of is not None:
        h = h.where(F.col("changed_at") <= utc_timestamp(as_of))
    last = h.groupBy("project_id").agg(F.max(F.struct("changed_at", "id", "status")).alias("_l"))
    return last.select("project_id", F.col("_l.status").alias("status"),
                       F.col("_l.changed_at").alias("changed_at"), F.col("_l.id").alias("row_id"))


def history_as_of(history: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each project's stage as of ``as_of``: its latest history row at or before that moment."""
    return latest_rows(history, as_of)


def run_history_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return history_as_of(read_table(spark, folder, "project_status_history"), as_of)


HISTORY_AS_OF_SQL = f"""
SELECT project_id, status, changed_at, id AS row_id FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY project_id ORDER BY changed_at DESC, id DESC) AS rn
  FROM project_status_history
  WHERE changed_at IS NOT NULL AND changed_at <= TIMESTAMPTZ '{DEFAULT_AS_OF}+00')
WHERE rn = 1
"""


def stalled_projects(history: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Unfinished projects whose latest change at ``as_of`` is more than ``days`` days old."""
    last = latest_rows(history, as_of)
    as_of_ts = utc_timestamp(as_of)
    cutoff = epoch_micros(as_of_ts) - F.lit(days * 86_400_000_000)
    return (last.where(F.col("status").isin(*STAGES[:-1]) & (epoch_micros("changed_at") < cutoff))
            .select("project_id", "status", F.col("changed_at").alias("last_changed_at"),
                    micros_to_days(epoch_micros(as_of_ts) - epoch_micros("changed_at"))
                    .alias("idle_days")))


def run_stalled_projects(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF,
                         days: int = 30) -> DataFrame:
    return stalled_projects(read_table(spark, folder, "project_status_history"), as_of, days)


STALLED_PROJECTS_SQL = f"""
WITH l AS ({HISTORY_AS_OF_SQL})
SELECT project_id, status, changed_at AS last_changed_at,
       {q.days(f"epoch_us(TIMESTAMPTZ '{DEFAULT_AS_OF}+00') - epoch_us(changed_at)")} AS idle_days
FROM l WHERE status IN ('Idea', 'Approved', 'In Development', 'Delivered')
  AND epoch_us(changed_at) < epoch_us(TIMESTAMPTZ '{DEFAULT_AS_OF}+00') - 30 * 86400000000
"""


def rebuild_project_snapshot(history: DataFrame) -> DataFrame:
    """Each project's current stage and activity span, from its history alone."""
    timed = F.when(F.col("changed_at").isNotNull(), F.struct("changed_at", "id", "status"))
    g = history.groupBy("project_id").agg(
        F.max(timed).alias("_l"),
        F.min("changed_at").alias("first_changed_at"),
        F.max("changed_at").alias("last_changed_at"),
        F.count_distinct("id").alias("changes"))
    return g.select("project_id", F.col("_l.status").alias("current_status"),
                    "first_changed_at", "last_changed_at", "changes")


def run_rebuild_project_snapshot(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the rebuilt snapshot as a new table in ``target``; returns it read back."""
    target = target or work_dir(spark, "rebuilt-snapshot")
    write_table(rebuild_project_snapshot(read_table(spark, folder, "project_status_history")), target,
                "project_snapshot")
    return read_table(spark, target, "project_snapshot")


REBUILD_PROJECT_SNAPSHOT_SQL = """
SELECT project_id,
       arg_max(status, (changed_at, id)) FILTER (WHERE changed_at IS NOT NULL) AS current_status,
       MIN(changed_at) AS first_changed_at, MAX(changed_at) AS last_changed_at,
       COUNT(DISTINCT id) AS changes
FROM project_status_history GROUP BY project_id
"""


def reconcile_current_status(project: DataFrame, history: DataFrame) -> DataFrame:
    """Projects whose stored stage differs from their latest history row, or without history."""
    last = latest_rows(history).select(
        "project_id", F.col("status").alias("history_status"),
        F.col("changed_at").alias("last_changed_at"), F.lit(True).alias("_has"))
    j = project.select(F.col("id").alias("project_id"), "current_status").join(
        last, "project_id", "left")
    keep = F.col("_has").isNull() | is_distinct_from("current_status", "history_status")
    return j.where(keep).select("project_id", "current_status", "history_status", "last_changed_at")


def run_reconcile_current_status(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile_current_status(*_tables(spark, folder, "project", "project_status_history"))


RECONCILE_CURRENT_STATUS_SQL = """
WITH l AS (SELECT project_id, arg_max(status, (changed_at, id)) AS status, MAX(changed_at) AS t
           FROM project_status_history WHERE changed_at IS NOT NULL GROUP BY project_id)
SELECT p.id AS project_id, p.current_status, l.status AS history_status, l.t AS last_changed_at
FROM project p LEFT JOIN l ON l.project_id = p.id
WHERE l.project_id IS NULL OR p.current_status IS DISTINCT FROM l.status
"""


def dedupe_status_history(history: DataFrame) -> DataFrame:
    """Drop repeated log rows: one row per id (rows sharing an id are identical)."""
    return history.dropDuplicates(["id"])


def run_dedupe_status_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the history without repeated rows as a new table in ``target``; returns it read back."""
    target = target or work_dir(spark, "distinct-history")
    write_table(dedupe_status_history(read_table(spark, folder, "project_status_history")), target,
                "project_status_history")
    return read_table(spark, target, "project_status_history")


DEDUPE_STATUS_HISTORY_SQL = "SELECT DISTINCT * FROM project_status_history"


def status_regressions(history: DataFrame, bucket_width: int = 86_400_000_000) -> DataFrame:
    """Steps backwards: consecutive rows (by changed_at, then id) moving to an earlier stage."""
    rows = (history.where(F.col("changed_at").isNotNull() & is_stage("status"))
            .dropDuplicates(["id"])
            .select("project_id", "id", "status", "changed_at",
                    epoch_micros("changed_at").alias("_t")))
    prev = previous_row(rows, ["project_id"], ["_t", "id"], ["id", "status"], bucket_width)
    return (prev.where(stage_order("status") < stage_order("prev_status"))
            .select("project_id", F.col("prev_status").alias("from_status"),
                    F.col("status").alias("to_status"), F.col("prev_id").alias("from_id"),
                    F.col("id").alias("to_id"), "changed_at"))


def run_status_regressions(spark: SparkSession, folder: str) -> DataFrame:
    return status_regressions(read_table(spark, folder, "project_status_history"))


STATUS_REGRESSIONS_SQL = f"""
WITH h AS (SELECT DISTINCT id, project_id, status, changed_at FROM project_status_history
           WHERE changed_at IS NOT NULL AND status IN {q.STAGE_IN_SQL}),
     l AS (SELECT *, LAG(status) OVER w AS prev_status, LAG(id) OVER w AS prev_id FROM h
           WINDOW w AS (PARTITION BY project_id ORDER BY changed_at, id))
SELECT project_id, prev_status AS from_status, status AS to_status, prev_id AS from_id,
       id AS to_id, changed_at
FROM l WHERE {q.STAGE_ORDER_SQL.format(c='status')} < {q.STAGE_ORDER_SQL.format(c='prev_status')}
"""


def stage_entry_cohorts(history: DataFrame) -> DataFrame:
    """Projects grouped by the UTC month they entered Idea; how many reached each stage."""
    cohort = (history.where((F.col("status") == STAGES[0]) & F.col("changed_at").isNotNull())
              .groupBy("project_id").agg(F.min("changed_at").alias("_t"))
              .select("project_id", utc_month("_t").alias("cohort_month")))
    reached = (history.where(F.col("status").isin(*STAGES))
               .select("project_id", F.col("status").alias("stage")).distinct())
    return (reached.join(cohort, "project_id").groupBy("cohort_month", "stage")
            .agg(F.count(F.lit(1)).alias("projects"))
            .select("cohort_month", "stage", stage_order("stage").alias("stage_order"), "projects"))


def run_stage_entry_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return stage_entry_cohorts(read_table(spark, folder, "project_status_history"))


STAGE_ENTRY_COHORTS_SQL = f"""
WITH c AS (SELECT project_id, CAST(date_trunc('month', timezone('UTC', MIN(changed_at))) AS DATE) AS cohort_month
           FROM project_status_history WHERE status = 'Idea' AND changed_at IS NOT NULL
           GROUP BY project_id),
     r AS (SELECT DISTINCT project_id, status AS stage FROM project_status_history
           WHERE status IN {q.STAGE_IN_SQL})
SELECT cohort_month, stage, CAST({q.STAGE_ORDER_SQL.format(c='stage')} AS INTEGER) AS stage_order,
       COUNT(*) AS projects
FROM r JOIN c USING (project_id) GROUP BY cohort_month, stage
"""

# ---------------------------------------------------------------------------
# Scores
# ---------------------------------------------------------------------------


def evaluation_anomalies(project: DataFrame, evaluation: DataFrame) -> DataFrame:
    """Scores that disagree with the stage: too early, missing, or on unknown projects."""
    per = (distinct_evaluations(evaluation).groupBy("project_id")
           .agg(F.count(F.lit(1)).alias("evaluations")))
    p = project.select(F.col("id").alias("project_id"), "current_status").join(
        per, "project_id", "left").withColumn("evaluations", F.coalesce("evaluations", F.lit(0)))
    finished = F.coalesce(F.col("current_status").isin(*FINISHED_STAGES), F.lit(False))
    anomaly = (F.when((F.col("evaluations") > 0) & ~finished, F.lit("scored_too_early"))
               .when((F.col("current_status") == "Evaluated") & (F.col("evaluations") == 0),
                     F.lit("evaluated_without_score")))
    known = p.select("project_id", "current_status", F.col("evaluations").cast("long"),
                     anomaly.alias("anomaly")).where(F.col("anomaly").isNotNull())
    unknown = per.join(project.select(F.col("id").alias("project_id")), "project_id", "left_anti")
    unknown = unknown.select("project_id", F.lit(None).cast("string").alias("current_status"),
                             F.col("evaluations").cast("long"),
                             F.lit("unknown_project").alias("anomaly"))
    return known.unionByName(unknown)


def run_evaluation_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation_anomalies(*_tables(spark, folder, "project", "evaluation"))


EVALUATION_ANOMALIES_SQL = """
WITH e AS (SELECT project_id, COUNT(DISTINCT id) AS n FROM evaluation GROUP BY project_id),
     p AS (SELECT p.id AS project_id, p.current_status, COALESCE(e.n, 0) AS evaluations
           FROM project p LEFT JOIN e ON e.project_id = p.id)
SELECT project_id, current_status, evaluations, 'scored_too_early' AS anomaly FROM p
WHERE evaluations > 0 AND NOT COALESCE(current_status IN ('Delivered', 'Evaluated'), FALSE)
UNION ALL
SELECT project_id, current_status, evaluations, 'evaluated_without_score' FROM p
WHERE current_status = 'Evaluated' AND evaluations = 0
UNION ALL
SELECT project_id, NULL, n, 'unknown_project' FROM e
WHERE project_id NOT IN (SELECT id FROM project)
"""


def score_distribution(evaluation: DataFrame) -> DataFrame:
    """Histogram of scores in ten-point buckets with each bucket's share of scored evaluations."""
    e = distinct_evaluations(evaluation).where(F.col("score").isNotNull())
    g = e.groupBy((F.floor(F.col("score") / 10) * 10).cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("evaluations"))
    return g.select("bucket", "evaluations", share_of_total("evaluations", 4).alias("share"))


def run_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return score_distribution(read_table(spark, folder, "evaluation"))


SCORE_DISTRIBUTION_SQL = f"""
WITH e AS (SELECT DISTINCT id, score FROM evaluation WHERE score IS NOT NULL),
     g AS (SELECT CAST(floor(score / 10) * 10 AS INTEGER) AS bucket, COUNT(*) AS evaluations
           FROM e GROUP BY 1)
SELECT bucket, evaluations, CAST({q.rq('evaluations', 'SUM(evaluations) OVER ()', 4, 38)} AS DOUBLE) AS share
FROM g
"""


def judge_activity(judge: DataFrame, evaluation: DataFrame) -> DataFrame:
    """Per judge: evaluations, projects scored, mean, lowest and highest score."""
    per = distinct_evaluations(evaluation).groupBy("judge_id").agg(
        F.count(F.lit(1)).alias("evaluations"),
        F.count_distinct("project_id").alias("projects"),
        F.sum(cents("score")).alias("score_cents"), F.count("score").alias("scored"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"))
    j = judge.select(F.col("id").alias("judge_id"), "full_name").join(per, "judge_id", "left")
    return j.select("judge_id", "full_name",
                    F.coalesce("evaluations", F.lit(0)).cast("long").alias("evaluations"),
                    F.coalesce("projects", F.lit(0)).cast("long").alias("projects"),
                    _mean2().alias("avg_score"),
                    F.col("min_score").cast("decimal(5,2)").alias("min_score"),
                    F.col("max_score").cast("decimal(5,2)").alias("max_score"))


def run_judge_activity(spark: SparkSession, folder: str) -> DataFrame:
    return judge_activity(*_tables(spark, folder, "judge", "evaluation"))


JUDGE_ACTIVITY_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM evaluation),
     g AS (SELECT judge_id, COUNT(*) AS evaluations, COUNT(DISTINCT project_id) AS projects,
                  SUM({q.cents('score')}) AS s, COUNT(score) AS n, MIN(score) AS mn, MAX(score) AS mx
           FROM e GROUP BY judge_id)
SELECT j.id AS judge_id, j.full_name, COALESCE(g.evaluations, 0) AS evaluations,
       COALESCE(g.projects, 0) AS projects, {q.rq('s', 'n * 100', 2, 5)} AS avg_score,
       CAST(mn AS DECIMAL(5,2)) AS min_score, CAST(mx AS DECIMAL(5,2)) AS max_score
FROM judge j LEFT JOIN g ON g.judge_id = j.id
"""


def judge_normalized_scores(evaluation: DataFrame) -> DataFrame:
    """Projects by the mean of their judge-standardised scores (z-scores per judge)."""
    e = distinct_evaluations(evaluation).where(F.col("score").isNotNull()).select(
        "project_id", "judge_id", F.col("score").cast("double").alias("s"))
    stats = e.groupBy("judge_id").agg(F.avg("s").alias("_mu"), F.stddev_pop("s").alias("_sd"))
    z = e.join(stats, "judge_id").select(
        "project_id", F.when(F.col("_sd") > 0, (F.col("s") - F.col("_mu")) / F.col("_sd")).alias("z"))
    return (z.groupBy("project_id").agg(F.count("z").alias("evaluations"),
                                        F.avg("z").alias("normalized_score"))
            .where(F.col("evaluations") > 0))


def run_judge_normalized_scores(spark: SparkSession, folder: str) -> DataFrame:
    return judge_normalized_scores(read_table(spark, folder, "evaluation"))


JUDGE_NORMALIZED_SCORES_SQL = """
WITH e AS (SELECT DISTINCT id, project_id, judge_id, CAST(score AS DOUBLE) AS s FROM evaluation
           WHERE score IS NOT NULL),
     j AS (SELECT judge_id, AVG(s) AS mu, STDDEV_POP(s) AS sd FROM e GROUP BY judge_id),
     z AS (SELECT project_id, CASE WHEN sd > 0 THEN (s - mu) / sd END AS z FROM e JOIN j USING (judge_id))
SELECT project_id, COUNT(z) AS evaluations, AVG(z) AS normalized_score FROM z
GROUP BY project_id HAVING COUNT(z) > 0
"""


def project_leaderboard_by_hackathon(project: DataFrame, team: DataFrame, evaluation: DataFrame,
                                     k: int = 3) -> DataFrame:
    """The ``k`` best projects of each event by unrounded mean score, ties kept."""
    s = (distinct_evaluations(evaluation).where(F.col("score").isNotNull())
         .groupBy("project_id").agg(F.sum(cents("score")).alias("score_cents"),
                                    F.count(F.lit(1)).alias("scored")))
    p = (project.select(F.col("id").alias("project_id"), "team_id", "title")
         .join(team.select(F.col("id").alias("team_id"), "hackathon_id"), "team_id")
         .join(s, "project_id"))
    mean = F.col("score_cents").cast("decimal(20,0)") / F.col("scored").cast("decimal(17,0)")
    best = top_k_with_ties(p, mean.desc(), k, ["hackathon_id"])
    return best.select("hackathon_id", "project_id", "title",
                       F.col("scored").cast("long").alias("evaluations"),
                       _mean2().alias("avg_score"), "ranking")


def run_project_leaderboard_by_hackathon(spark: SparkSession, folder: str) -> DataFrame:
    return project_leaderboard_by_hackathon(*_tables(spark, folder, "project", "team", "evaluation"))


PROJECT_LEADERBOARD_BY_HACKATHON_SQL = f"""
WITH s AS (SELECT project_id, SUM({q.cents('score')}) AS s, COUNT(*) AS n, AVG(score) AS mean
           FROM (SELECT DISTINCT * FROM evaluation) WHERE score IS NOT NULL GROUP BY project_id),
     r AS (SELECT t.hackathon_id, p.id AS project_id, p.title, s.n AS evaluations,
                  {q.rq('s.s', 's.n * 100', 2, 5)} AS avg_score,
                  CAST(RANK() OVER (PARTITION BY t.hackathon_id ORDER BY s.mean DESC) AS INTEGER) AS ranking
           FROM project p JOIN team t ON t.id = p.team_id JOIN s ON s.project_id = p.id)
SELECT * FROM r WHERE ranking <= 3
"""


def mentor_effect(project: DataFrame, team: DataFrame, team_mentor: DataFrame,
                  evaluation: DataFrame) -> DataFrame:
    """Per event: mean project score of mentored teams against teams without a mentor."""
    s = (distinct_evaluations(evaluation).where(F.col("score").isNotNull())
         .groupBy("project_id").agg(F.sum(cents("score")).alias("score_cents"),
                                    F.count(F.lit(1)).alias("scored")))
    mentored = team_mentor.select("team_id").distinct().withColumn("mentored", F.lit(True))
    p = (project.select(F.col("id").alias("project_id"), "team_id")
         .join(team.select(F.col("id").alias("team_id"), "hackathon_id"), "team_id")
         .join(s, "project_id")
         .join(mentored, "team_id", "left")
         .withColumn("mentored", F.coalesce("mentored", F.lit(False))))
    # Each project's mean in hundredths with 18 decimals; their mean is then rounded once.
    mean = F.col("score_cents").cast("decimal(20,0)") / F.col("scored").cast("decimal(17,0)")
    g = p.groupBy("hackathon_id", "mentored").agg(
        F.count(F.lit(1)).alias("projects"), F.sum(mean).alias("_sum"))
    avg = F.round(F.col("_sum") / F.col("projects") / F.lit(100), 2).cast("decimal(5,2)")
    return g.select("hackathon_id", "mentored", "projects", avg.alias("avg_score"))


def run_mentor_effect(spark: SparkSession, folder: str) -> DataFrame:
    return mentor_effect(*_tables(spark, folder, "project", "team", "team_mentor", "evaluation"))


MENTOR_EFFECT_SQL = """
WITH s AS (SELECT project_id, AVG(CAST(score AS DECIMAL(38,10))) AS mean
           FROM (SELECT DISTINCT * FROM evaluation) WHERE score IS NOT NULL GROUP BY project_id),
     p AS (SELECT t.hackathon_id, p.team_id IN (SELECT team_id FROM team_mentor) AS mentored, s.mean
           FROM project p JOIN team t ON t.id = p.team_id JOIN s ON s.project_id = p.id)
SELECT hackathon_id, mentored, COUNT(*) AS projects,
       CAST(ROUND(SUM(mean) / COUNT(*), 2) AS DECIMAL(5,2)) AS avg_score
FROM p GROUP BY hackathon_id, mentored
"""


def project_scorecard(project: DataFrame, team: DataFrame, track: DataFrame,
                      team_participant: DataFrame, team_mentor: DataFrame,
                      evaluation: DataFrame, history: DataFrame) -> DataFrame:
    """One wide row per project: team, event, track, team size, mentors, scores, last activity."""
    members = team_participant.groupBy("team_id").agg(
        F.count_distinct("participant_id").alias("members"))
    mentors = team_mentor.groupBy("team_id").agg(F.count_distinct("mentor_id").alias("mentors"))
    scores = scored_by_project(evaluation)
    last = history.groupBy("project_id").agg(F.max("changed_at").alias("last_changed_at"))
    teams = team.select(F.col("id").alias("team_id"), F.col("name").alias("team_name"),
                        "hackathon_id", "track_id")
    tracks = track.select(F.col("id").alias("track_id"), F.col("name").alias("track_name"))
    p = (project.select(F.col("id").alias("project_id"), "title", "current_status", "team_id")
         .join(teams, "team_id", "left").join(tracks, "track_id", "left")
         .join(members, "team_id", "left").join(mentors, "team_id", "left")
         .join(scores, "project_id", "left").join(last, "project_id", "left"))
    return p.select("project_id", "title", "current_status", "team_id", "team_name",
                    "hackathon_id", "track_name",
                    F.coalesce("members", F.lit(0)).cast("long").alias("members"),
                    F.coalesce("mentors", F.lit(0)).cast("long").alias("mentors"),
                    F.coalesce("evaluations", F.lit(0)).cast("long").alias("evaluations"),
                    _mean2().alias("avg_score"), "last_changed_at")


def run_project_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return project_scorecard(*_tables(spark, folder, "project", "team", "track", "team_participant",
                                      "team_mentor", "evaluation", "project_status_history"))


PROJECT_SCORECARD_SQL = f"""
WITH m AS (SELECT team_id, COUNT(DISTINCT participant_id) AS members FROM team_participant GROUP BY 1),
     mt AS (SELECT team_id, COUNT(DISTINCT mentor_id) AS mentors FROM team_mentor GROUP BY 1),
     e AS (SELECT project_id, COUNT(*) AS evaluations, SUM({q.cents('score')}) AS s, COUNT(score) AS n
           FROM (SELECT DISTINCT * FROM evaluation) GROUP BY 1),
     h AS (SELECT project_id, MAX(changed_at) AS last_changed_at FROM project_status_history GROUP BY 1)
SELECT p.id AS project_id, p.title, p.current_status, p.team_id, t.name AS team_name, t.hackathon_id,
       tr.name AS track_name, COALESCE(m.members, 0) AS members, COALESCE(mt.mentors, 0) AS mentors,
       COALESCE(e.evaluations, 0) AS evaluations, {q.rq('e.s', 'e.n * 100', 2, 5)} AS avg_score,
       h.last_changed_at
FROM project p LEFT JOIN team t ON t.id = p.team_id LEFT JOIN track tr ON tr.id = t.track_id
LEFT JOIN m ON m.team_id = p.team_id LEFT JOIN mt ON mt.team_id = p.team_id
LEFT JOIN e ON e.project_id = p.id LEFT JOIN h ON h.project_id = p.id
"""

# ---------------------------------------------------------------------------
# Events, people, teams
# ---------------------------------------------------------------------------


def hackathon_summary(hackathon: DataFrame, participant: DataFrame, team: DataFrame,
                      project: DataFrame, evaluation: DataFrame) -> DataFrame:
    """Per event: registrations, distinct people, teams, projects, finished projects, mean score."""
    regs = participant.groupBy("hackathon_id").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.count_distinct(normalise_key("email")).alias("people"))
    teams = team.groupBy("hackathon_id").agg(F.count(F.lit(1)).alias("teams"))
    projects = (project.select(F.col("id").alias("project_id"), "team_id", "current_status")
                .join(team.select(F.col("id").alias("team_id"), "hackathon_id"), "team_id"))
    pcount = projects.groupBy("hackathon_id").agg(
        F.count(F.lit(1)).alias("projects"),
        F.count(F.when(F.col("current_status").isin(*FINISHED_STAGES), 1)).alias("finished"))
    scores = (distinct_evaluations(evaluation).where(F.col("score").isNotNull())
              .groupBy("project_id").agg(F.sum(cents("score")).alias("c"), F.count(F.lit(1)).alias("n"))
              .join(projects.select("project_id", "hackathon_id"), "project_id")
              .groupBy("hackathon_id").agg(F.sum("c").alias("score_cents"), F.sum("n").alias("scored")))
    h = (hackathon.select(F.col("id").alias("hackathon_id"), "name")
         .join(regs, "hackathon_id", "left").join(teams, "hackathon_id", "left")
         .join(pcount, "hackathon_id", "left").join(scores, "hackathon_id", "left"))
    return h.select("hackathon_id", "name", _count_or_zero("registrations"), _count_or_zero("people"),
                    _count_or_zero("teams"), _count_or_zero("projects"), _count_or_zero("finished"),
                    _mean2().alias("avg_score"))


def run_hackathon_summary(spark: SparkSession, folder: str) -> DataFrame:
    return hackathon_summary(*_tables(spark, folder, "hackathon", "participant", "team", "project",
                                      "evaluation"))


HACKATHON_SUMMARY_SQL = f"""
WITH r AS (SELECT hackathon_id, COUNT(*) AS registrations, COUNT(DISTINCT {q.norm('email')}) AS people
           FROM participant GROUP BY 1),
     t AS (SELECT hackathon_id, COUNT(*) AS teams FROM team GROUP BY 1),
     p AS (SELECT p.id, t.hackathon_id, p.current_status FROM project p JOIN team t ON t.id = p.team_id),
     pc AS (SELECT hackathon_id, COUNT(*) AS projects,
                   COUNT(*) FILTER (WHERE current_status IN ('Delivered', 'Evaluated')) AS finished
            FROM p GROUP BY 1),
     s AS (SELECT p.hackathon_id, SUM({q.cents('e.score')}) AS s, COUNT(*) AS n
           FROM (SELECT DISTINCT * FROM evaluation) e JOIN p ON p.id = e.project_id
           WHERE e.score IS NOT NULL GROUP BY 1)
SELECT h.id AS hackathon_id, h.name, COALESCE(r.registrations, 0) AS registrations,
       COALESCE(r.people, 0) AS people, COALESCE(t.teams, 0) AS teams,
       COALESCE(pc.projects, 0) AS projects, COALESCE(pc.finished, 0) AS finished,
       {q.rq('s.s', 's.n * 100', 2, 5)} AS avg_score
FROM hackathon h LEFT JOIN r ON r.hackathon_id = h.id LEFT JOIN t ON t.hackathon_id = h.id
LEFT JOIN pc ON pc.hackathon_id = h.id LEFT JOIN s ON s.hackathon_id = h.id
"""


def registration_timeline(hackathon: DataFrame, participant: DataFrame) -> DataFrame:
    """Registrations per day before each event's start, with the running total by that day."""
    r = (participant.where(F.col("registered_at").isNotNull())
         .select("hackathon_id", "registered_at")
         .join(hackathon.select(F.col("id").alias("hackathon_id"), "start_date"), "hackathon_id")
         .select("hackathon_id",
                 F.datediff("start_date", utc_date("registered_at")).alias("days_before_start")))
    g = r.groupBy("hackathon_id", "days_before_start").agg(F.count(F.lit(1)).alias("registrations"))
    w = (Window.partitionBy("hackathon_id").orderBy(F.col("days_before_start").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return g.withColumn("cumulative", F.sum("registrations").over(w))


def run_registration_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return registration_timeline(*_tables(spark, folder, "hackathon", "participant"))


REGISTRATION_TIMELINE_SQL = """
WITH r AS (SELECT p.hackathon_id,
                  CAST(h.start_date - CAST(timezone('UTC', p.registered_at) AS DATE) AS INTEGER) AS days_before_start
           FROM participant p JOIN hackathon h ON h.id = p.hackathon_id
           WHERE p.registered_at IS NOT NULL),
     g AS (SELECT hackathon_id, days_before_start, COUNT(*) AS registrations FROM r GROUP BY 1, 2)
SELECT *, SUM(registrations) OVER (PARTITION BY hackathon_id ORDER BY days_before_start DESC) AS cumulative
FROM g
"""


def country_distribution(participant: DataFrame) -> DataFrame:
    """Registrations and distinct people per country, country compared trimmed and lower-cased."""
    return participant.groupBy(normalise_key("country").alias("country_key")).agg(
        F.count(F.lit(1)).alias("registrations"),
        F.count_distinct(normalise_key("email")).alias("people"))


def run_country_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return country_distribution(read_table(spark, folder, "participant"))


COUNTRY_DISTRIBUTION_SQL = f"""
SELECT {q.norm('country')} AS country_key, COUNT(*) AS registrations,
       COUNT(DISTINCT {q.norm('email')}) AS people
FROM participant GROUP BY 1
"""


def repeat_participants(participant: DataFrame) -> DataFrame:
    """People (by trimmed, lower-cased e-mail) registered for two or more events."""
    g = participant.groupBy(normalise_key("email").alias("email_key")).agg(
        F.count_distinct("hackathon_id").alias("events"),
        F.count(F.lit(1)).alias("registrations"),
        F.min("registered_at").alias("first_registered_at"))
    return g.where(F.col("events") >= 2)


def run_repeat_participants(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_participants(read_table(spark, folder, "participant"))


REPEAT_PARTICIPANTS_SQL = f"""
SELECT {q.norm('email')} AS email_key, COUNT(DISTINCT hackathon_id) AS events,
       COUNT(*) AS registrations, MIN(registered_at) AS first_registered_at
FROM participant GROUP BY 1 HAVING COUNT(DISTINCT hackathon_id) >= 2
"""


def approx_distinct_people(participant: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct people per event, plus a NULL-event row for all."""
    return (participant.rollup("hackathon_id")
            .agg(F.approx_count_distinct(normalise_key("email"), rsd).cast("long")
                 .alias("approx_people")))


def run_approx_distinct_people(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_people(read_table(spark, folder, "participant"))


def participant_multi_team(team_participant: DataFrame, team: DataFrame,
                           track: DataFrame) -> DataFrame:
    """Participants in two or more teams, with the events and track names those teams span."""
    j = (team_participant.select("participant_id", "team_id").distinct()
         .join(team.select(F.col("id").alias("team_id"), "hackathon_id", "track_id"), "team_id", "left")
         .join(track.select(F.col("id").alias("track_id"), F.col("name").alias("track_name")),
               "track_id", "left"))
    g = j.groupBy("participant_id").agg(
        F.count_distinct("team_id").alias("teams"),
        F.count_distinct("hackathon_id").alias("hackathons"),
        F.count_distinct("track_name").alias("tracks"))
    return g.where(F.col("teams") >= 2)


def run_participant_multi_team(spark: SparkSession, folder: str) -> DataFrame:
    return participant_multi_team(*_tables(spark, folder, "team_participant", "team", "track"))


PARTICIPANT_MULTI_TEAM_SQL = """
SELECT tp.participant_id, COUNT(DISTINCT tp.team_id) AS teams,
       COUNT(DISTINCT t.hackathon_id) AS hackathons, COUNT(DISTINCT tr.name) AS tracks
FROM team_participant tp LEFT JOIN team t ON t.id = tp.team_id LEFT JOIN track tr ON tr.id = t.track_id
GROUP BY tp.participant_id HAVING COUNT(DISTINCT tp.team_id) >= 2
"""


def team_size_audit(team_participant: DataFrame, team: DataFrame, hackathon: DataFrame) -> DataFrame:
    """Teams holding more distinct members than their event's team-size quota."""
    members = team_participant.groupBy("team_id").agg(
        F.count_distinct("participant_id").alias("members"))
    t = (team.select(F.col("id").alias("team_id"), "hackathon_id")
         .join(hackathon.select(F.col("id").alias("hackathon_id"), "max_team_size"), "hackathon_id")
         .join(members, "team_id"))
    return (t.where(F.col("max_team_size").isNotNull() & (F.col("members") > F.col("max_team_size")))
            .select("team_id", "hackathon_id", "members", "max_team_size",
                    (F.col("members") - F.col("max_team_size")).cast("long").alias("excess")))


def run_team_size_audit(spark: SparkSession, folder: str) -> DataFrame:
    return team_size_audit(*_tables(spark, folder, "team_participant", "team", "hackathon"))


TEAM_SIZE_AUDIT_SQL = """
WITH m AS (SELECT team_id, COUNT(DISTINCT participant_id) AS members FROM team_participant GROUP BY 1)
SELECT t.id AS team_id, t.hackathon_id, m.members, h.max_team_size,
       CAST(m.members - h.max_team_size AS BIGINT) AS excess
FROM team t JOIN hackathon h ON h.id = t.hackathon_id JOIN m ON m.team_id = t.id
WHERE h.max_team_size IS NOT NULL AND m.members > h.max_team_size
"""


def mentor_load(mentor: DataFrame, team_mentor: DataFrame) -> DataFrame:
    """Teams held by each mentor against their quota, with utilisation and an over-quota flag."""
    teams = team_mentor.groupBy("mentor_id").agg(F.count_distinct("team_id").alias("teams"))
    m = (mentor.select(F.col("id").alias("mentor_id"), "full_name", "max_teams")
         .join(teams, "mentor_id", "left").withColumn("teams", F.coalesce("teams", F.lit(0))))
    util = F.when(F.col("max_teams") > 0, round_ratio(F.col("teams"), F.col("max_teams"), 4))
    return m.select("mentor_id", "full_name", "max_teams", F.col("teams").cast("long"),
                    util.cast("double").alias("utilization"),
                    (F.col("teams") > F.col("max_teams")).alias("over_quota"))


def run_mentor_load(spark: SparkSession, folder: str) -> DataFrame:
    return mentor_load(*_tables(spark, folder, "mentor", "team_mentor"))


MENTOR_LOAD_SQL = f"""
WITH t AS (SELECT mentor_id, COUNT(DISTINCT team_id) AS teams FROM team_mentor GROUP BY 1)
SELECT m.id AS mentor_id, m.full_name, m.max_teams, COALESCE(t.teams, 0) AS teams,
       CASE WHEN m.max_teams > 0 THEN CAST({q.rq('COALESCE(t.teams, 0)', 'm.max_teams', 4, 38)} AS DOUBLE) END
         AS utilization,
       COALESCE(t.teams, 0) > m.max_teams AS over_quota
FROM mentor m LEFT JOIN t ON t.mentor_id = m.id
"""


def team_roster(team: DataFrame, team_participant: DataFrame, team_mentor: DataFrame) -> DataFrame:
    """One nested row per team: sorted lead, member and mentor ids (empty arrays, never NULL)."""
    pairs = team_participant.select("team_id", "participant_id", "role").distinct()
    members = pairs.groupBy("team_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("role") == "Lead", F.col("participant_id"))))
        .alias("lead_ids"),
        F.sort_array(F.collect_set("participant_id")).alias("member_ids"))
    mentors = (team_mentor.select("team_id", "mentor_id").distinct().groupBy("team_id")
               .agg(F.sort_array(F.collect_set("mentor_id")).alias("mentor_ids")))
    empty = F.array().cast("array<bigint>")
    t = (team.select(F.col("id").alias("team_id"), F.col("name").alias("team_name"), "hackathon_id")
         .join(members, "team_id", "left").join(mentors, "team_id", "left"))
    return t.select("team_id", "team_name", "hackathon_id",
                    *[F.coalesce(c, empty).alias(c) for c in ("lead_ids", "member_ids", "mentor_ids")])


def run_team_roster(spark: SparkSession, folder: str) -> DataFrame:
    return team_roster(*_tables(spark, folder, "team", "team_participant", "team_mentor"))


TEAM_ROSTER_SQL = """
WITH m AS (SELECT team_id,
                  list_sort(list_distinct(list(participant_id) FILTER (WHERE role = 'Lead'))) AS lead_ids,
                  list_sort(list_distinct(list(participant_id))) AS member_ids
           FROM team_participant GROUP BY 1),
     mt AS (SELECT team_id, list_sort(list_distinct(list(mentor_id))) AS mentor_ids FROM team_mentor GROUP BY 1)
SELECT t.id AS team_id, t.name AS team_name, t.hackathon_id,
       COALESCE(m.lead_ids, []::BIGINT[]) AS lead_ids, COALESCE(m.member_ids, []::BIGINT[]) AS member_ids,
       COALESCE(mt.mentor_ids, []::BIGINT[]) AS mentor_ids
FROM team t LEFT JOIN m ON m.team_id = t.id LEFT JOIN mt ON mt.team_id = t.id
"""


def skill_demand_by_track(participant: DataFrame, team_participant: DataFrame, team: DataFrame,
                          track: DataFrame) -> DataFrame:
    """Distinct members per track name and decoded skill (exact text)."""
    skills = (participant.select(F.col("id").alias("participant_id"),
                                 decode_text_array("skills").alias("_s"))
              .select("participant_id", F.explode("_s.items").alias("skill"))
              .where(F.col("skill").isNotNull()).distinct())
    tracks = (team_participant.select("participant_id", "team_id").distinct()
              .join(team.select(F.col("id").alias("team_id"), "track_id"), "team_id")
              .join(track.select(F.col("id").alias("track_id"), F.col("name").alias("track_name")),
                    "track_id")
              .join(participant.select(F.col("id").alias("participant_id")), "participant_id",
                    "left_semi")
              .select("participant_id", "track_name").distinct())
    return (tracks.join(skills, "participant_id").groupBy("track_name", "skill")
            .agg(F.count(F.lit(1)).alias("members")))


def run_skill_demand_by_track(spark: SparkSession, folder: str) -> DataFrame:
    return skill_demand_by_track(*_tables(spark, folder, "participant", "team_participant", "team",
                                          "track"))


# ---------------------------------------------------------------------------
# Models over scores and memberships
# ---------------------------------------------------------------------------


def judge_leniency_fit(evaluation: DataFrame, lam: float = 1.0) -> DataFrame:
    """Judge effects of the model score = mu + project effect + judge effect, ridge penalty ``lam``.

    Trained on one row per evaluation id with a score between 0 and 100.
    ``leniency`` is the judge's effect; ``mean_score`` is mu plus it,
    rounded to two places.
    """
    rows = (distinct_evaluations(evaluation)
            .where(F.col("score").isNotNull() & F.col("score").between(0, 100))
            .select("project_id", "judge_id", "score"))
    mu, _, judges, _ = fit_additive(rows, "project_id", "judge_id", "score", lam)
    counts = rows.groupBy("judge_id").agg(F.count(F.lit(1)).alias("evaluations"))
    return (judges.join(counts, "judge_id")
            .select("judge_id", "evaluations", F.col("b").alias("leniency"),
                    F.round(F.lit(mu) + F.col("b"), 2).alias("mean_score")))


def run_judge_leniency_fit(spark: SparkSession, folder: str) -> DataFrame:
    return judge_leniency_fit(read_table(spark, folder, "evaluation"))


def collaboration_components(team_participant: DataFrame) -> DataFrame:
    """Participants grouped into clusters linked directly or through chains of shared teams.

    Each team links its members to its smallest member (a star, not every
    pair), which connects the same people; components then come from
    ``operators.graph.connected_components``.
    """
    m = team_participant.select("team_id", "participant_id").dropna().distinct()
    first = m.groupBy("team_id").agg(F.min("participant_id").alias("_first"))
    edges = m.join(first, "team_id").select(F.col("participant_id").alias("src"),
                                            F.col("_first").alias("dst"))
    comp = connected_components(edges, "src", "dst")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("participant_id"), F.col("component").alias("component_id"),
        "component_size")


def run_collaboration_components(spark: SparkSession, folder: str) -> DataFrame:
    return collaboration_components(read_table(spark, folder, "team_participant"))


# ---------------------------------------------------------------------------
# Further checks on scores, stages and memberships
# ---------------------------------------------------------------------------


def judge_agreement(evaluation: DataFrame) -> DataFrame:
    """How far apart the judges of each project are: projects scored by two or more judges.

    Over one row per evaluation id with a score: judges (distinct), evaluations,
    lowest and highest score, their range and the population standard
    deviation of the scores.
    """
    e = distinct_evaluations(evaluation).where(F.col("score").isNotNull())
    g = e.groupBy("project_id").agg(
        F.count_distinct("judge_id").alias("judges"), F.count(F.lit(1)).alias("evaluations"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"),
        F.stddev_pop(F.col("score").cast("double")).alias("score_stddev"))
    return (g.where(F.col("judges") >= 2)
            .select("project_id", "judges", "evaluations",
                    F.col("min_score").cast("decimal(5,2)"), F.col("max_score").cast("decimal(5,2)"),
                    (F.col("max_score") - F.col("min_score")).cast("decimal(6,2)").alias("score_range"),
                    "score_stddev"))


def run_judge_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return judge_agreement(read_table(spark, folder, "evaluation"))


JUDGE_AGREEMENT_SQL = """
SELECT project_id, COUNT(DISTINCT judge_id) AS judges, COUNT(*) AS evaluations,
       CAST(MIN(score) AS DECIMAL(5,2)) AS min_score, CAST(MAX(score) AS DECIMAL(5,2)) AS max_score,
       CAST(MAX(score) - MIN(score) AS DECIMAL(6,2)) AS score_range,
       STDDEV_POP(CAST(score AS DOUBLE)) AS score_stddev
FROM (SELECT DISTINCT * FROM evaluation) WHERE score IS NOT NULL
GROUP BY project_id HAVING COUNT(DISTINCT judge_id) >= 2
"""


def stage_dwell_times(history: DataFrame, bucket_width: int = 86_400_000_000) -> DataFrame:
    """Time projects spend in each stage: from a change to the project's next change.

    Uses rows with a time and an exact stage label, one per id, ordered by
    time then id within each project. Each row but a project's last gives one
    dwell: the gap to the next row. Per stage: dwells, mean and longest days,
    rounded half away from zero to two places.
    """
    rows = (history.where(F.col("changed_at").isNotNull() & is_stage("status"))
            .dropDuplicates(["id"])
            .select("project_id", "id", "status", epoch_micros("changed_at").alias("_t")))
    prev = previous_row(rows, ["project_id"], ["_t", "id"], ["status", "_t"], bucket_width)
    gaps = prev.where(F.col("prev_status").isNotNull()).select(
        F.col("prev_status").alias("stage"), (F.col("_t") - F.col("prev__t")).alias("_gap"))
    g = gaps.groupBy("stage").agg(F.count(F.lit(1)).alias("dwells"),
                                  F.sum(F.col("_gap").cast("decimal(38,0)")).alias("_sum"),
                                  F.max("_gap").alias("_max"))
    return g.select("stage", stage_order("stage").alias("stage_order"), "dwells",
                    mean_days_of("_sum", "dwells").alias("avg_days"),
                    micros_to_days("_max").alias("max_days"))


def run_stage_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    return stage_dwell_times(read_table(spark, folder, "project_status_history"))


STAGE_DWELL_TIMES_SQL = f"""
WITH h AS (SELECT DISTINCT id, project_id, status, epoch_us(changed_at) AS t FROM project_status_history
           WHERE changed_at IS NOT NULL AND status IN {q.STAGE_IN_SQL}),
     l AS (SELECT status, LEAD(t) OVER (PARTITION BY project_id ORDER BY t, id) - t AS gap FROM h)
SELECT status AS stage, CAST({q.STAGE_ORDER_SQL.format(c='status')} AS INTEGER) AS stage_order,
       COUNT(*) AS dwells, {q.mean_days('SUM(gap)', 'COUNT(*)')} AS avg_days, {q.days('MAX(gap)')} AS max_days
FROM l WHERE gap IS NOT NULL GROUP BY status
"""


def membership_event_mismatch(team_participant: DataFrame, team: DataFrame,
                              participant: DataFrame) -> DataFrame:
    """Memberships whose participant registered for another event than the team's."""
    pairs = team_participant.select("team_id", "participant_id").dropna().distinct()
    return (pairs.join(team.select(F.col("id").alias("team_id"),
                                   F.col("hackathon_id").alias("team_hackathon_id")), "team_id")
            .join(participant.select(F.col("id").alias("participant_id"),
                                     F.col("hackathon_id").alias("participant_hackathon_id")),
                  "participant_id")
            .where(F.col("team_hackathon_id") != F.col("participant_hackathon_id"))
            .select("team_id", "participant_id", "team_hackathon_id", "participant_hackathon_id"))


def run_membership_event_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return membership_event_mismatch(*_tables(spark, folder, "team_participant", "team", "participant"))


MEMBERSHIP_EVENT_MISMATCH_SQL = """
SELECT DISTINCT tp.team_id, tp.participant_id, t.hackathon_id AS team_hackathon_id,
       p.hackathon_id AS participant_hackathon_id
FROM team_participant tp JOIN team t ON t.id = tp.team_id JOIN participant p ON p.id = tp.participant_id
WHERE t.hackathon_id <> p.hackathon_id
"""


def track_event_mismatch(team: DataFrame, track: DataFrame, hackathon: DataFrame) -> DataFrame:
    """Teams whose track is unknown, belongs to no known event, or belongs to another event than the team's."""
    tracks = track.select(F.col("id").alias("track_id"), F.col("hackathon_id").alias("track_hackathon_id"),
                          F.lit(True).alias("_track")).dropDuplicates(["track_id"])
    events = hackathon.select(F.col("id").alias("track_hackathon_id"), F.lit(True).alias("_event")).distinct()
    problem = (F.when(F.col("_track").isNull(), "unknown_track").when(F.col("_event").isNull(), "no_event")
               .when(F.col("track_hackathon_id") != F.col("hackathon_id"), "other_event"))
    return (team.select(F.col("id").alias("team_id"), "hackathon_id", "track_id")
            .join(tracks, "track_id", "left").join(events, "track_hackathon_id", "left")
            .select("team_id", "hackathon_id", "track_id", "track_hackathon_id", problem.alias("problem"))
            .where("problem IS NOT NULL"))


def run_track_event_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return track_event_mismatch(*_tables(spark, folder, "team", "track", "hackathon"))


TRACK_EVENT_MISMATCH_SQL = """
SELECT * FROM (
  SELECT t.id AS team_id, t.hackathon_id, t.track_id, k.hackathon_id AS track_hackathon_id,
         CASE WHEN k.id IS NULL THEN 'unknown_track'
              WHEN k.hackathon_id IS NULL OR k.hackathon_id NOT IN (SELECT id FROM hackathon WHERE id IS NOT NULL) THEN 'no_event'
              WHEN k.hackathon_id <> t.hackathon_id THEN 'other_event' END AS problem
  FROM team t LEFT JOIN track k ON k.id = t.track_id)
WHERE problem IS NOT NULL
"""
