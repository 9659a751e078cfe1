"""Stage, funnel and leaderboard reports over the record tables.

Each report is a DataFrame function (tables in, lazy result out) plus a
``run_*`` wrapper that reads the tables from a folder of Parquet datasets.
Beside each report is ``*_SQL``: the same report as DuckDB SQL over views
named after the tables, used by the tests as an independent statement of
what the report returns.

Plan choices that Catalyst will not make by itself:

* stage pairs are never listed; ``operators.pairs`` derives counts, sums and
  extremes from running aggregates, so a project with a huge history costs
  linear work spread over many tasks;
* score reports reduce evaluations to (rows, sum, count, max) per project
  before joining the bridge tables, so joins carry one row per project and
  averages are formed from summed sums and counts, never from averages;
* unpartitioned windows (shares, global ranks) run only on aggregated rows
  or under a rank limit, which Spark plans as a per-partition group limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackledger.functions.core import (
    cents,
    epoch_micros,
    mean_days,
    micros_to_days,
    round_ratio,
    stage_order,
)
from hackledger.operators.pairs import pair_gap_quantiles, pair_gap_totals, pair_gaps_per_end
from hackledger.operators.relational import share_of_total, sort_by_list, top_k_with_ties, top_n
from hackledger.plans import sqlfrag as q
from hackledger.schema import STAGES
from hackledger.sources.tables import read_table

# ---------------------------------------------------------------------------
# Stage pairs
# ---------------------------------------------------------------------------


def _stage_events(history: DataFrame, labels) -> DataFrame:
    return (history.where(F.col("status").isin(*labels) & F.col("changed_at").isNotNull())
            .select("project_id", "status", epoch_micros("changed_at").alias("_t")))


def stage_pair_gaps(history: DataFrame, start: str = "Approved", end: str = "Delivered") -> DataFrame:
    """Per end row of each project: pairs with earlier start rows and their gap statistics."""
    events = _stage_events(history, [start, end])
    return pair_gaps_per_end(events, ["project_id"], "_t",
                             F.col("status") == start, F.col("status") == end)


def stage_duration(history: DataFrame, start: str = "Approved", end: str = "Delivered") -> DataFrame:
    """Bottleneck report: start-to-end stage pairs and their mean, shortest and longest days.

    A pair is a ``start`` row and a strictly later ``end`` row of the same
    project; every combination counts. ``projects_analyzed`` is the number of
    pairs. With no pairs the single row is 0 and three NULLs.
    """
    t = pair_gap_totals(stage_pair_gaps(history, start, end))
    return t.select(
        F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("projects_analyzed"),
        mean_days("gap_sum", "pairs").alias("avg_days"),
        micros_to_days("gap_min").alias("min_days"),
        micros_to_days("gap_max").alias("max_days"),
    )


def run_stage_duration(spark: SparkSession, folder: str) -> DataFrame:
    return stage_duration(read_table(spark, folder, "project_status_history"))


_PAIRS_SQL = """
WITH a AS (SELECT project_id, epoch_us(changed_at) AS t FROM project_status_history
           WHERE status = 'Approved' AND changed_at IS NOT NULL),
     d AS (SELECT project_id, epoch_us(changed_at) AS t FROM project_status_history
           WHERE status = 'Delivered' AND changed_at IS NOT NULL),
     p AS (SELECT a.project_id, d.t - a.t AS gap FROM a JOIN d
           ON a.project_id = d.project_id AND d.t > a.t)
"""

STAGE_DURATION_SQL = _PAIRS_SQL + f"""
SELECT COUNT(*) AS projects_analyzed,
       {q.mean_days('SUM(gap)', 'COUNT(*)')} AS avg_days,
       {q.days('MIN(gap)')} AS min_days,
       {q.days('MAX(gap)')} AS max_days
FROM p
"""


def stage_duration_by_hackathon(history: DataFrame, project: DataFrame, team: DataFrame,
                                start: str = "Approved", end: str = "Delivered") -> DataFrame:
    """The bottleneck report split by the event of each project's team."""
    per_project = pair_gap_totals(stage_pair_gaps(history, start, end), ["project_id"])
    owner = (project.select(F.col("id").alias("project_id"), "team_id")
             .join(team.select(F.col("id").alias("team_id"), "hackathon_id"), "team_id"))
    t = pair_gap_totals(per_project.join(owner, "project_id"), ["hackathon_id"])
    return t.select(
        "hackathon_id",
        F.col("pairs").cast("long").alias("pairs"),
        mean_days("gap_sum", "pairs").alias("avg_days"),
        micros_to_days("gap_min").alias("min_days"),
        micros_to_days("gap_max").alias("max_days"),
    )


def run_stage_duration_by_hackathon(spark: SparkSession, folder: str) -> DataFrame:
    return stage_duration_by_hackathon(read_table(spark, folder, "project_status_history"),
                                       read_table(spark, folder, "project"),
                                       read_table(spark, folder, "team"))


STAGE_DURATION_BY_HACKATHON_SQL = _PAIRS_SQL + f"""
SELECT t.hackathon_id, COUNT(*) AS pairs,
       {q.mean_days('SUM(gap)', 'COUNT(*)')} AS avg_days,
       {q.days('MIN(gap)')} AS min_days,
       {q.days('MAX(gap)')} AS max_days
FROM p JOIN project pr ON pr.id = p.project_id JOIN team t ON t.id = pr.team_id
GROUP BY t.hackathon_id
"""


def transition_gaps(history: DataFrame) -> DataFrame:
    """Per end row and consecutive stage pair: pairs with earlier rows of the previous stage.

    A row at stage k is a start of transition k and an end of transition k-1,
    so each history row is tagged with at most two transitions.
    """
    events = _stage_events(history, STAGES).withColumn("_k", stage_order("status"))
    tags = F.array(
        F.struct(F.col("_k").alias("step"), F.lit(True).alias("st"), F.lit(False).alias("en")),
        F.struct((F.col("_k") - 1).alias("step"), F.lit(False).alias("st"), F.lit(True).alias("en")))
    tagged = (events.select("project_id", "_t", F.explode(
        F.filter(tags, lambda x: x["step"].between(1, len(STAGES) - 1))).alias("_tag"))
        .select("project_id", "_t", F.col("_tag.step").alias("step"),
                F.col("_tag.st").alias("_st"), F.col("_tag.en").alias("_en")))
    return pair_gaps_per_end(tagged, ["project_id", "step"], "_t", F.col("_st"), F.col("_en"))


def _step_labels(step: Column):
    labels = F.array(*[F.lit(s) for s in STAGES])
    return (F.element_at(labels, step.cast("int")).alias("from_status"),
            F.element_at(labels, (step + 1).cast("int")).alias("to_status"))


def transition_times(history: DataFrame) -> DataFrame:
    """Mean days per consecutive stage transition over all ordered row pairs, slowest first."""
    t = pair_gap_totals(transition_gaps(history), ["step"])
    return (t.select(*_step_labels(F.col("step")),
                     mean_days("gap_sum", "pairs", scale=1).alias("avg_days"))
            .orderBy(F.col("avg_days").desc(), "from_status"))


def run_transition_times(spark: SparkSession, folder: str) -> DataFrame:
    return transition_times(read_table(spark, folder, "project_status_history"))


_TRANSITION_PAIRS_SQL = """
WITH h AS (SELECT project_id, status, epoch_us(changed_at) AS t FROM project_status_history
           WHERE changed_at IS NOT NULL),
     p AS (SELECT h.project_id, h.status AS from_status, d.status AS to_status, d.t - h.t AS gap
           FROM h JOIN h AS d ON h.project_id = d.project_id AND d.t > h.t
           WHERE (h.status, d.status) IN (('Idea', 'Approved'), ('Approved', 'In Development'),
                                          ('In Development', 'Delivered'), ('Delivered', 'Evaluated')))
"""

TRANSITION_TIMES_SQL = _TRANSITION_PAIRS_SQL + f"""
SELECT from_status, to_status, {q.mean_days('SUM(gap)', 'COUNT(*)', 1)} AS avg_days
FROM p GROUP BY from_status, to_status ORDER BY avg_days DESC
"""


def transition_times_by_track(history: DataFrame, project: DataFrame, team: DataFrame,
                              track: DataFrame) -> DataFrame:
    """Mean days per stage transition, split by the track name of each project's team."""
    per_project = pair_gap_totals(transition_gaps(history), ["project_id", "step"])
    owner = (project.select(F.col("id").alias("project_id"), "team_id")
             .join(team.select(F.col("id").alias("team_id"), "track_id"), "team_id")
             .join(track.select(F.col("id").alias("track_id"), F.col("name").alias("track_name")),
                   "track_id"))
    t = pair_gap_totals(per_project.join(owner, "project_id"), ["track_name", "step"])
    return t.select("track_name", *_step_labels(F.col("step")),
                    F.col("pairs").cast("long").alias("pairs"),
                    mean_days("gap_sum", "pairs", scale=1).alias("avg_days"))


def run_transition_times_by_track(spark: SparkSession, folder: str) -> DataFrame:
    return transition_times_by_track(*[read_table(spark, folder, n) for n in
                                       ("project_status_history", "project", "team", "track")])


TRANSITION_TIMES_BY_TRACK_SQL = _TRANSITION_PAIRS_SQL + f"""
SELECT tr.name AS track_name, from_status, to_status, COUNT(*) AS pairs,
       {q.mean_days('SUM(gap)', 'COUNT(*)', 1)} AS avg_days
FROM p JOIN project pr ON pr.id = p.project_id JOIN team t ON t.id = pr.team_id
JOIN track tr ON tr.id = t.track_id
GROUP BY tr.name, from_status, to_status
"""

# ---------------------------------------------------------------------------
# Funnels
# ---------------------------------------------------------------------------


def status_funnel(project: DataFrame) -> DataFrame:
    """Projects per current stage as stored (NULL is a group), in stage order, others last."""
    return sort_by_list(project.groupBy("current_status").agg(F.count(F.lit(1)).alias("total")),
                        "current_status", STAGES, "current_status")


def run_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return status_funnel(read_table(spark, folder, "project"))


STATUS_FUNNEL_SQL = f"""
SELECT current_status, COUNT(*) AS total FROM project GROUP BY current_status
ORDER BY {q.STAGE_ORDER_SQL.format(c='current_status')} NULLS LAST, current_status
"""


def status_funnel_by_hackathon(project: DataFrame, team: DataFrame) -> DataFrame:
    """Projects at each of the five exact stage labels, per event of the project's team."""
    return (project.where(F.col("current_status").isin(*STAGES))
            .join(team.select(F.col("id").alias("team_id"), "hackathon_id"), "team_id")
            .groupBy("hackathon_id", "current_status").agg(F.count(F.lit(1)).alias("total")))


def run_status_funnel_by_hackathon(spark: SparkSession, folder: str) -> DataFrame:
    return status_funnel_by_hackathon(read_table(spark, folder, "project"),
                                      read_table(spark, folder, "team"))


STATUS_FUNNEL_BY_HACKATHON_SQL = f"""
SELECT t.hackathon_id, p.current_status, COUNT(*) AS total
FROM project p JOIN team t ON t.id = p.team_id
WHERE p.current_status IN {q.STAGE_IN_SQL}
GROUP BY t.hackathon_id, p.current_status
"""


def stage_table(spark: SparkSession) -> DataFrame:
    """The five stages with their 1-based order, as a five-row DataFrame."""
    return spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.lit(i).cast("int").alias("stage_order"))
        for i, s in enumerate(STAGES, 1)])))


def cumulative_stage_reach(history: DataFrame) -> DataFrame:
    """Projects that ever reached each stage, and the share that moved on from the one before."""
    reached = (history.where(F.col("status").isin(*STAGES))
               .groupBy(F.col("status").alias("stage"))
               .agg(F.count_distinct("project_id").alias("reached")))
    stages = stage_table(history.sparkSession)
    rows = stages.join(reached, "stage", "left").withColumn(
        "reached", F.coalesce("reached", F.lit(0)).cast("long"))
    prev = F.lag("reached").over(Window.orderBy("stage_order"))
    return rows.select("stage", "stage_order", "reached",
                       round_ratio(F.col("reached"), prev, 4).cast("double").alias("conversion"))


def run_cumulative_stage_reach(spark: SparkSession, folder: str) -> DataFrame:
    return cumulative_stage_reach(read_table(spark, folder, "project_status_history"))


CUMULATIVE_STAGE_REACH_SQL = f"""
WITH s AS (SELECT unnest({q.STAGE_LIST_SQL}) AS stage, unnest([1, 2, 3, 4, 5]) AS stage_order),
     r AS (SELECT status, COUNT(DISTINCT project_id) AS n FROM project_status_history GROUP BY status),
     j AS (SELECT s.stage, s.stage_order, COALESCE(r.n, 0) AS reached FROM s LEFT JOIN r ON r.status = s.stage)
SELECT stage, CAST(stage_order AS INTEGER) AS stage_order, reached,
       CAST({q.rq('reached', 'LAG(reached) OVER (ORDER BY stage_order)', 4, 38)} AS DOUBLE) AS conversion
FROM j
"""

# ---------------------------------------------------------------------------
# Participants and tracks
# ---------------------------------------------------------------------------


def _memberships_by_track(track: DataFrame, team: DataFrame, team_participant: DataFrame):
    return (team_participant.select("team_id", "participant_id")
            .join(team.select(F.col("id").alias("team_id"), "track_id"), "team_id")
            .join(track.select(F.col("id").alias("track_id"), F.col("name").alias("track_name")),
                  "track_id"))


def participant_distribution(track: DataFrame, team: DataFrame,
                             team_participant: DataFrame) -> DataFrame:
    """Distinct participants and teams per track name, with each name's share of participants."""
    g = (_memberships_by_track(track, team, team_participant).groupBy("track_name")
         .agg(F.count_distinct("participant_id").alias("total_participants"),
              F.count_distinct("team_id").alias("total_teams")))
    return (g.select("track_name", "total_participants", "total_teams",
                     share_of_total("total_participants", 2, percent=True).alias("pct_total"))
            .orderBy(F.col("total_participants").desc(), "track_name"))


def run_participant_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return participant_distribution(*[read_table(spark, folder, n) for n in
                                      ("track", "team", "team_participant")])


PARTICIPANT_DISTRIBUTION_SQL = f"""
WITH g AS (
  SELECT t.name AS track_name, COUNT(DISTINCT tp.participant_id) AS total_participants,
         COUNT(DISTINCT tm.id) AS total_teams
  FROM track t JOIN team tm ON tm.track_id = t.id JOIN team_participant tp ON tp.team_id = tm.id
  GROUP BY t.name)
SELECT track_name, total_participants, total_teams,
       CAST({q.rq('total_participants * 100', 'SUM(total_participants) OVER ()', 2, 38)} AS DOUBLE)
         AS pct_total
FROM g ORDER BY total_participants DESC
"""


def approx_distinct_participants_by_track(track: DataFrame, team: DataFrame,
                                          team_participant: DataFrame,
                                          rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct participants per track name (relative error ``rsd``)."""
    return (_memberships_by_track(track, team, team_participant).groupBy("track_name")
            .agg(F.approx_count_distinct("participant_id", rsd).cast("long")
                 .alias("approx_participants")))


def run_approx_distinct_participants_by_track(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_participants_by_track(*[read_table(spark, folder, n) for n in
                                                   ("track", "team", "team_participant")])


# ---------------------------------------------------------------------------
# Mentors and scores
# ---------------------------------------------------------------------------


def evaluation_totals_by_project(evaluation: DataFrame) -> DataFrame:
    """Evaluation rows reduced per project: rows, score sum in hundredths, scored rows, best score."""
    return evaluation.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(cents("score")).alias("score_cents"),
        F.count("score").alias("scored"),
        F.max("score").alias("best"),
    )


def mentor_scores(mentor: DataFrame, team_mentor: DataFrame, project: DataFrame,
                  evaluation: DataFrame) -> DataFrame:
    """Per mentor id, over mentor x assignment x project x evaluation rows (repeats multiply).

    Evaluations are reduced per project and projects per team before the
    assignment join, so the join carries one row per team, not per score.
    """
    per_team = (project.select(F.col("id").alias("project_id"), "team_id")
                .join(evaluation_totals_by_project(evaluation), "project_id")
                .groupBy("team_id").agg(F.sum("rows").alias("rows"),
                                        F.sum("score_cents").alias("score_cents"),
                                        F.sum("scored").alias("scored"),
                                        F.max("best").alias("best")))
    per_mentor = (team_mentor.select("team_id", "mentor_id").join(per_team, "team_id")
                  .groupBy("mentor_id").agg(F.count_distinct("team_id").alias("teams_mentored"),
                                            F.sum("rows").alias("total_evaluations"),
                                            F.sum("score_cents").alias("score_cents"),
                                            F.sum("scored").alias("scored"),
                                            F.max("best").alias("best")))
    return (mentor.select(F.col("id").alias("mentor_id"), "full_name", "company")
            .join(per_mentor, "mentor_id"))


def _exact_mean_key(sum_cents: str, count: str) -> Column:
    """Mean in hundredths with 18 decimals: orders and ties means exactly for counts below 10^8."""
    return (F.col(sum_cents).cast("decimal(20,0)") / F.col(count).cast("decimal(17,0)"))


def top_mentors(mentor: DataFrame, team_mentor: DataFrame, project: DataFrame,
                evaluation: DataFrame, k: int = 3) -> DataFrame:
    """Mentors ranked by the unrounded mean score of their teams' evaluations; rank <= k, ties kept."""
    m = mentor_scores(mentor, team_mentor, project, evaluation)
    best = top_k_with_ties(m, _exact_mean_key("score_cents", "scored").desc_nulls_last(), k)
    return best.select(F.col("full_name").alias("mentor_name"), "company",
                       F.col("teams_mentored").cast("long").alias("teams_mentored"),
                       F.col("total_evaluations").cast("long").alias("total_evaluations"),
                       round_ratio(F.col("score_cents"), F.col("scored") * 100, 2, 5)
                       .alias("avg_team_score"),
                       F.col("best").cast("decimal(5,2)").alias("best_score"), "ranking")


def run_top_mentors(spark: SparkSession, folder: str) -> DataFrame:
    return top_mentors(*[read_table(spark, folder, n) for n in
                         ("mentor", "team_mentor", "project", "evaluation")])


_MENTOR_ROWS_SQL = """
WITH j AS (SELECT m.id, m.full_name, m.company, tm.team_id, e.score
           FROM mentor m JOIN team_mentor tm ON tm.mentor_id = m.id
           JOIN project p ON p.team_id = tm.team_id JOIN evaluation e ON e.project_id = p.id),
     g AS (SELECT id, full_name, company, COUNT(DISTINCT team_id) AS teams_mentored,
                  COUNT(*) AS total_evaluations, SUM(CAST(score * 100 AS BIGINT)) AS s,
                  COUNT(score) AS n, MAX(score) AS best, AVG(score) AS mean
           FROM j GROUP BY id, full_name, company)
"""

TOP_MENTORS_SQL = _MENTOR_ROWS_SQL + f"""
SELECT * FROM (
  SELECT full_name AS mentor_name, company, teams_mentored, total_evaluations,
         {q.rq('s', 'n * 100', 2, 5)} AS avg_team_score,
         CAST(best AS DECIMAL(5,2)) AS best_score,
         CAST(RANK() OVER (ORDER BY mean DESC NULLS LAST) AS INTEGER) AS ranking
  FROM g) WHERE ranking <= 3
"""


def mentor_leaderboard(mentor: DataFrame, team_mentor: DataFrame, project: DataFrame,
                       evaluation: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` mentors with the highest rounded mean score (NULLs first, then by mentor id)."""
    m = mentor_scores(mentor, team_mentor, project, evaluation).select(
        "mentor_id", "full_name", "company",
        F.col("teams_mentored").cast("long").alias("teams_mentored"),
        round_ratio(F.col("score_cents"), F.col("scored") * 100, 2, 5).alias("avg_score"))
    return top_n(m, n, F.col("avg_score").desc_nulls_first(), F.col("mentor_id").asc()).drop("mentor_id")


def run_mentor_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return mentor_leaderboard(*[read_table(spark, folder, n) for n in
                                ("mentor", "team_mentor", "project", "evaluation")])


MENTOR_LEADERBOARD_SQL = _MENTOR_ROWS_SQL + f"""
SELECT full_name, company, teams_mentored, avg_score FROM (
  SELECT id, full_name, company, teams_mentored, {q.rq('s', 'n * 100', 2, 5)} AS avg_score FROM g)
ORDER BY avg_score DESC NULLS FIRST, id LIMIT 10
"""


def approx_stage_duration_quantiles(history: DataFrame, start: str = "Approved",
                                    end: str = "Delivered",
                                    quantiles=(0.5, 0.9, 0.99), rank_error: float = 0.01) -> DataFrame:
    """Median and upper quantiles of start-to-end pair days, each within ``rank_error`` in rank."""
    events = _stage_events(history, [start, end])
    found = pair_gap_quantiles(events, ["project_id"], "_t", F.col("status") == start,
                               F.col("status") == end, quantiles, rank_error)
    spark = history.sparkSession
    rows = [(float(q), found[q] / 86_400_000_000) for q in quantiles if q in found]
    return spark.createDataFrame(rows, "quantile double, days double")


def run_approx_stage_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_stage_duration_quantiles(read_table(spark, folder, "project_status_history"))
