"""Reports for running the events day to day: where work piles up, and how late requests come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackledger.functions.core import epoch_micros, utc_date
from hackledger.operators.running import prefix_aggregates
from hackledger.sources.tables import read_table

# Arrival numbers per bucket when one order runs over all requests.
ARRIVAL_BUCKET = 1 << 20
# Span of lags, in microseconds, per bucket when lags are ranked: one minute.
LAG_BUCKET = 60_000_000


def cumulative_flow(history: DataFrame) -> DataFrame:
    """Projects at each stage at the end of every UTC day from the first change to the last.

    The history is first reduced to the last stage of each project and day, so
    what is ordered for each project is bounded by the calendar. Each of those
    rows moves a project from one stage to another; the running sum of the
    moves holds until the stage's next move.
    """
    timed = history.where(F.col("changed_at").isNotNull()).withColumn("day", utc_date("changed_at"))
    last = (timed.groupBy("project_id", "day")
            .agg(F.max(F.struct("changed_at", "id", "status")).alias("l"))
            .select("project_id", "day", F.col("l.status").alias("status")))
    before = F.lag(F.struct("status")).over(Window.partitionBy("project_id").orderBy("day"))
    moves = (last.withColumn("before", before)
             .select("day", F.explode(F.array(
                 F.struct("status", F.lit(1).alias("n")),
                 F.struct(F.col("before.status").alias("status"),
                          F.when(F.col("before").isNotNull(), -1).otherwise(0).alias("n")))).alias("m"))
             .where("m.n <> 0").groupBy("day", "m.status").agg(F.sum("m.n").alias("n")))
    end = timed.agg(F.date_add(F.max("day"), 1)).scalar()
    stage = Window.partitionBy("status").orderBy("day")
    held = moves.select("day", "status", F.sum("n").over(stage).alias("projects"),
                        F.coalesce(F.lead("day").over(stage), end).alias("next"))
    return (held.where("projects > 0")
            .select(F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "status", "projects"))


def run_cumulative_flow(spark: SparkSession, folder: str) -> DataFrame:
    return cumulative_flow(read_table(spark, folder, "project_status_history"))


CUMULATIVE_FLOW_SQL = """
WITH h AS (SELECT DISTINCT id, project_id, status, changed_at, CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day
           FROM project_status_history WHERE changed_at IS NOT NULL),
     d AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM h),
     p AS (SELECT project_id, day, arg_max(status, (changed_at, id)) AS status FROM h GROUP BY project_id, day),
     s AS (SELECT *, LEAD(day) OVER (PARTITION BY project_id ORDER BY day) AS next FROM p)
SELECT d.day, s.status, COUNT(*) AS projects
FROM d JOIN s ON s.day <= d.day AND (s.next IS NULL OR s.next > d.day) GROUP BY d.day, s.status
"""


def request_lateness(change_request: DataFrame) -> DataFrame:
    """How far requests lag behind the newest one received before them, per kind and UTC day.

    The 99th percentile is exact: lags are counted per value, and the running
    count over the values finds the smallest lag that covers 99 of 100 requests.
    """
    requests = (change_request.where(F.col("requested_at").isNotNull()).dropDuplicates(["seq"])
                .select("seq", "kind", utc_date("requested_at").alias("day"),
                        epoch_micros("requested_at").alias("at")))
    newest = prefix_aggregates(requests, [], "seq", {"newest": ("max", F.col("at"))}, ARRIVAL_BUCKET,
                               inclusive=True)
    lags = (newest.groupBy("kind", "day", (F.col("newest") - F.col("at")).alias("lag"))
            .agg(F.count(F.lit(1)).alias("n")))
    totals = lags.groupBy("kind", "day").agg(
        F.sum("n").alias("requests"), F.sum(F.when(F.col("lag") > 0, F.col("n")).otherwise(0)).alias("late_requests"),
        F.max("lag").alias("max_lag_us"))
    covered = prefix_aggregates(lags, ["kind", "day"], "lag", {"upto": ("sum", F.col("n"))}, LAG_BUCKET,
                                inclusive=True)
    p99 = (covered.join(totals.select("kind", "day", "requests"), ["kind", "day"])
           .where(F.col("upto") * 100 >= F.col("requests") * 99)
           .groupBy("kind", "day").agg(F.min("lag").alias("p99_lag_us")))
    return totals.join(p99, ["kind", "day"]).select(
        "kind", "day", "requests", "late_requests", "p99_lag_us", "max_lag_us")


def run_request_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return request_lateness(read_table(spark, folder, "change_request"))


REQUEST_LATENESS_SQL = """
WITH r AS (SELECT DISTINCT seq, kind, epoch_us(requested_at) AS t, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day
           FROM change_request WHERE requested_at IS NOT NULL),
     l AS (SELECT kind, day, MAX(t) OVER (ORDER BY seq) - t AS lag FROM r),
     c AS (SELECT kind, day, lag, COUNT(*) OVER (PARTITION BY kind, day ORDER BY lag) AS upto,
                  COUNT(*) OVER (PARTITION BY kind, day) AS total FROM l)
SELECT kind, day, COUNT(*) AS requests, COUNT(*) FILTER (WHERE lag > 0) AS late_requests,
       MIN(lag) FILTER (WHERE upto * 100 >= total * 99) AS p99_lag_us, MAX(lag) AS max_lag_us
FROM c GROUP BY kind, day
"""
