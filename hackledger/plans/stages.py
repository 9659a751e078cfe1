"""Where projects stood at a moment, and how long they stay in a stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hackledger.functions.core import MICROS_PER_DAY, epoch_micros, is_stage
from hackledger.operators.running import as_of
from hackledger.schema import STAGES
from hackledger.sources.tables import read_table


def stage_at_request(change_request: DataFrame, project: DataFrame, history: DataFrame) -> DataFrame:
    """The stage a project was in when a stage update or score for it was sent.

    Returns ``seq``, ``kind``, ``project_id``, and the ``status`` and
    ``changed_at`` of the project's latest history row at that time; of equal
    times the row with the greatest id counts. A score is about its team's
    project with the smallest id. Requests without a time are left out.
    """
    owner = project.groupBy("team_id").agg(F.min("id").alias("owned"))
    requests = (change_request.where(F.col("kind").isin("set_status", "submit_evaluation") & F.col("requested_at").isNotNull())
                .dropDuplicates(["seq"]).join(owner, "team_id", "left")
                .select("seq", "kind", "requested_at",
                        F.when(F.col("kind") == "set_status", F.col("project_id")).otherwise(F.col("owned")).alias("project_id")))
    found = as_of(requests, history.where("changed_at is not null"), "project_id", "requested_at", "changed_at", ["id"],
                  ["status", "changed_at"], MICROS_PER_DAY)
    return found.select("seq", "kind", "project_id", "status", "changed_at")


def run_stage_at_request(spark: SparkSession, folder: str) -> DataFrame:
    return stage_at_request(*[read_table(spark, folder, n) for n in ("change_request", "project", "project_status_history")])


STAGE_AT_REQUEST_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) seq, kind, requested_at, CASE WHEN kind = 'set_status' THEN project_id
             ELSE (SELECT MIN(id) FROM project p WHERE p.team_id = c.team_id) END AS project_id
           FROM change_request c WHERE kind IN ('set_status', 'submit_evaluation') AND requested_at IS NOT NULL),
     f AS (SELECT r.seq, arg_max(h.status, (h.changed_at, h.id)) AS status, MAX(h.changed_at) AS changed_at
           FROM r JOIN project_status_history h ON h.project_id = r.project_id AND h.changed_at <= r.requested_at GROUP BY r.seq)
SELECT seq, kind, project_id, status, changed_at FROM r LEFT JOIN f USING (seq)
"""


def stage_survival(history: DataFrame) -> DataFrame:
    """Share of projects still in a stage after so many days (product-limit estimate).

    A project enters a stage with its first row of it and leaves with its next
    row of another stage. One that never leaves counts as long as it was
    watched: up to the latest change of the whole history. There is a row for
    each stage (but the last) and number of full days after which some project
    left: ``at_risk`` projects stayed at least that long, ``departures`` of
    them left then, and ``share_left`` is what remains.
    """
    rows = history.where(F.col("changed_at").isNotNull() & is_stage("status")).select(
        "project_id", "status", F.struct(epoch_micros("changed_at").alias("at"), "id").alias("place"))
    # One entry for each stage side by side, so that every history row is joined and aggregated once.
    entered = rows.groupBy("project_id").agg(*[F.min(F.when(F.col("status") == s, F.col("place"))).alias(f"in{i}")
                                               for i, s in enumerate(STAGES[:-1])])
    left = rows.join(entered, "project_id").groupBy("project_id").agg(
        *[F.first(f"in{i}").alias(f"in{i}") for i in range(len(STAGES) - 1)],
        *[F.min(F.when((F.col("status") != s) & (F.col("place") > F.col(f"in{i}")), F.col("place.at"))).alias(f"out{i}")
          for i, s in enumerate(STAGES[:-1])])
    stays = left.select(F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(f"in{i}.at").alias("start"), F.col(f"out{i}").alias("end"))
                                            for i, s in enumerate(STAGES[:-1])])).alias("s")).select("s.*").where("start is not null")
    last = rows.agg(F.max("place.at")).scalar()
    days = F.floor((F.coalesce("end", last) - F.col("start")) / F.lit(MICROS_PER_DAY)).cast("long")
    counts = stays.select("stage", days.alias("days"), "end").groupBy("stage", "days").agg(
        F.count("*").alias("stayed"), F.count("end").alias("departures"))
    # One row for each stage and day from here on.
    longer, upto = Window.partitionBy("stage").orderBy(F.desc("days")), Window.partitionBy("stage").orderBy("days")
    return (counts.withColumn("at_risk", F.sum("stayed").over(longer)).where("departures > 0")
            .withColumn("share_left", F.product(1 - F.col("departures") / F.col("at_risk")).over(upto))
            .select("stage", "days", "at_risk", "departures", "share_left"))


def run_stage_survival(spark: SparkSession, folder: str) -> DataFrame:
    return stage_survival(read_table(spark, folder, "project_status_history"))


STAGE_SURVIVAL_SQL = """
WITH h AS (SELECT DISTINCT project_id, status, changed_at, id FROM project_status_history WHERE changed_at IS NOT NULL
             AND status IN ('Idea', 'Approved', 'In Development', 'Delivered', 'Evaluated')),
     e AS (SELECT project_id, status, MIN((changed_at, id)) AS place FROM h WHERE status <> 'Evaluated' GROUP BY ALL),
     o AS (SELECT e.project_id, e.status, MIN(h.changed_at) AS left_at FROM e JOIN h ON h.project_id = e.project_id
             AND h.status <> e.status AND (h.changed_at, h.id) > e.place GROUP BY ALL),
     d AS (SELECT status AS stage, left_at, CAST(floor((epoch_us(COALESCE(left_at, (SELECT MAX(changed_at) FROM h)))
             - epoch_us(place[1])) / 86400000000) AS BIGINT) AS days FROM e LEFT JOIN o USING (project_id, status)),
     c AS (SELECT stage, days, COUNT(*) AS n, COUNT(left_at) AS departures FROM d GROUP BY ALL),
     r AS (SELECT *, CAST(SUM(n) OVER (PARTITION BY stage ORDER BY days DESC) AS BIGINT) AS at_risk FROM c)
SELECT stage, days, at_risk, departures, product(1 - departures / at_risk) OVER (PARTITION BY stage ORDER BY days) AS share_left
FROM r WHERE departures > 0
"""
