"""Structured Streaming versions of the live reports, and what all streams share.

Every job reads the request log (or the stage history) as a stream of Parquet
files, and keeps its progress in a checkpoint, so a stopped query restarted on the same checkpoint
neither loses nor repeats output. The final result after the whole stream
equals the batch result however the input is split into micro-batches.

Redelivered requests repeat a ``seq`` and are dropped. The write rules over the
request stream are in ``streaming.live``.

Sinks:

* the copy of the request log uses the Parquet file sink, whose commit log
  makes each micro-batch visible exactly once;
* keyed tables (daily counts, latest stage, project snapshot) are upserted
  with ``foreachBatch`` into versioned folders: batch ``n`` writes version
  ``n`` from the last committed version, so a replayed batch rewrites the
  same version.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackledger.functions.core import is_stage, utc_date
from hackledger.session import work_dir
from hackledger.sources.tables import read_table, table_path

# ---------------------------------------------------------------------------
# Plumbing
# ---------------------------------------------------------------------------


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of ``folder`` read as a stream of Parquet files (schema taken from the table).

    A table stored as a directory of files is streamed as it is; a table
    stored as a single file is streamed from its folder, filtered by name.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    if where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isFile():
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(folder)
    return reader.parquet(path)


def run_available(writer) -> None:
    """Process everything available now, in as many micro-batches as the source allows, then stop."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _committed_versions(spark: SparkSession, base: str) -> list[int]:
    try:
        marks = spark.read.parquet(f"{base}/_commits").select("version").collect()
    except AnalysisException:
        return []
    return sorted(int(r.version) for r in marks)


def latest_version(spark: SparkSession, base: str) -> DataFrame | None:
    """The last committed version of a table upserted by ``upsert_into``, or None."""
    done = _committed_versions(spark, base)
    return spark.read.parquet(f"{base}/v={done[-1]}") if done else None


def upsert_into(base: str, keys: Sequence[str], initial: Callable[[SparkSession], DataFrame] | None = None):
    """A ``foreachBatch`` function merging each micro-batch into a versioned table by ``keys``.

    Rows of the batch replace the rows with the same keys; version ``epoch``
    is written from the last committed earlier version (or ``initial``), then
    committed. Replaying an epoch rewrites the same version.
    """
    keys = list(keys)

    def merge(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        earlier = [v for v in _committed_versions(spark, base) if v < epoch]
        if earlier:
            prev = spark.read.parquet(f"{base}/v={earlier[-1]}")
        elif initial is not None:
            prev = initial(spark)
        else:
            prev = None
        merged = batch if prev is None else (
            prev.join(batch.select(*keys), keys, "left_anti").unionByName(batch.select(*prev.columns)))
        merged.write.mode("overwrite").parquet(f"{base}/v={epoch}")
        spark.createDataFrame([(int(epoch),)], "version long").write.mode("append").parquet(
            f"{base}/_commits")

    return merge


def valid_stage_updates(stream: DataFrame, project: DataFrame) -> DataFrame:
    """Stage updates that apply: exact label, request time present, known project."""
    known = project.select(F.col("id").alias("project_id")).distinct()
    return (stream.where((F.col("kind") == "set_status") & is_stage("status")
                         & F.col("requested_at").isNotNull())
            .join(known, "project_id", "left_semi"))


# ---------------------------------------------------------------------------
# Exactly-once copy of the request log
# ---------------------------------------------------------------------------


def stream_request_dedup(requests: DataFrame, target: str, checkpoint: str) -> None:
    """Copy the request stream to Parquet at ``target``, each ``seq`` written once.

    The set of written ``seq`` values is kept in the state store, so a
    redelivery is dropped whether it arrives in the same micro-batch, a later
    one, or after a restart.
    """
    out = requests.dropDuplicates(["seq"])
    run_available(out.writeStream.format("parquet").option("path", target)
                  .option("checkpointLocation", checkpoint).outputMode("append"))


def run_stream_request_dedup(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "request-dedup")
    stream_request_dedup(stream_table(spark, folder, "change_request"), f"{base}/data", f"{base}/ck")
    return spark.read.parquet(f"{base}/data")


# ---------------------------------------------------------------------------
# Daily stage changes
# ---------------------------------------------------------------------------


def stream_daily_status_changes(history: DataFrame, target: str, checkpoint: str) -> None:
    """Count stage changes per UTC day and label; late rows update their own day's count.

    No watermark: state holds one row per (day, label), which grows with the
    calendar, not with the data, so nothing has to be dropped for lateness.
    """
    counts = (history.where(F.col("changed_at").isNotNull())
              .groupBy(utc_date("changed_at").alias("day"), "status")
              .agg(F.count(F.lit(1)).alias("changes")))
    run_available(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(upsert_into(target, ["day", "status"])))


def run_stream_daily_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "daily-changes")
    stream_daily_status_changes(stream_table(spark, folder, "project_status_history"),
                                f"{base}/table", f"{base}/ck")
    out = latest_version(spark, f"{base}/table")
    return out.select("day", "status", F.col("changes").cast("long"))


# ---------------------------------------------------------------------------
# Latest stage per project: live funnel and snapshot
# ---------------------------------------------------------------------------


def stream_latest_stages(requests: DataFrame, project: DataFrame, target: str, checkpoint: str) -> None:
    """Keep, per project, the stage and time of its valid update with the highest ``seq``.

    The state holds one row per updated project; each micro-batch upserts the
    projects it changed into the versioned table at ``target``.
    """
    latest = (valid_stage_updates(requests, project).dropDuplicates(["seq"])
              .groupBy("project_id")
              .agg(F.max_by(F.struct("status", "requested_at"), "seq").alias("_l"),
                   F.count(F.lit(1)).alias("updates"))
              .select("project_id", F.col("_l.status").alias("status"),
                      F.col("_l.requested_at").alias("updated_at"), "updates"))
    run_available(latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(upsert_into(target, ["project_id"])))


def funnel_from_latest(project: DataFrame, latest: DataFrame | None) -> DataFrame:
    """Projects per current stage: the latest streamed stage, else the stored one (NULL a group)."""
    p = project.select(F.col("id").alias("project_id"), "current_status")
    if latest is not None:
        p = p.join(latest.select("project_id", F.col("status").alias("_s")), "project_id", "left")
        p = p.withColumn("current_status", F.coalesce("_s", "current_status"))
    return p.groupBy("current_status").agg(F.count(F.lit(1)).alias("total"))


def run_stream_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "status-funnel")
    project = read_table(spark, folder, "project")
    stream_latest_stages(stream_table(spark, folder, "change_request"), project,
                         f"{base}/latest", f"{base}/ck")
    return funnel_from_latest(project, latest_version(spark, f"{base}/latest"))


def stream_project_snapshot(requests: DataFrame, project: DataFrame, target: str,
                            checkpoint: str) -> None:
    """Merge the stream of stage updates into a project snapshot table, one row per project.

    The snapshot starts as the stored projects (no update time, zero updates);
    each micro-batch upserts the projects whose updates it carried.
    """
    latest = (valid_stage_updates(requests, project).dropDuplicates(["seq"])
              .groupBy("project_id")
              .agg(F.max_by(F.struct("status", "requested_at"), "seq").alias("_l"),
                   F.count(F.lit(1)).alias("updates")))
    teams = project.select(F.col("id"), "team_id")
    changed = (latest.join(teams, latest["project_id"] == teams["id"])
               .select("id", "team_id", F.col("_l.status").alias("current_status"),
                       F.col("_l.requested_at").alias("updated_at"),
                       F.col("updates").cast("long").alias("updates")))

    def initial(_: SparkSession) -> DataFrame:
        return project.select("id", "team_id", "current_status",
                              F.lit(None).cast("timestamp").alias("updated_at"),
                              F.lit(0).cast("long").alias("updates"))

    run_available(changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(upsert_into(target, ["id"], initial)))


def run_stream_project_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "project-snapshot")
    project = read_table(spark, folder, "project")
    stream_project_snapshot(stream_table(spark, folder, "change_request"), project,
                            f"{base}/snapshot", f"{base}/ck")
    snap = latest_version(spark, f"{base}/snapshot")
    if snap is None:
        snap = project.select("id", "team_id", "current_status",
                              F.lit(None).cast("timestamp").alias("updated_at"),
                              F.lit(0).cast("long").alias("updates"))
    return snap.select("id", "team_id", "current_status", "updated_at", "updates")


# DuckDB statements of the final results, for the tests: each stream must end
# where the batch rule applied to the whole log ends.

STREAM_REQUEST_DEDUP_SQL = "SELECT DISTINCT * FROM change_request"

STREAM_DAILY_STATUS_CHANGES_SQL = """
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS day, status, COUNT(*) AS changes
FROM project_status_history WHERE changed_at IS NOT NULL GROUP BY 1, 2
"""

_VALID_UPDATES_CTE = """
WITH v AS (SELECT DISTINCT seq, project_id, status, requested_at FROM change_request
           WHERE kind = 'set_status' AND requested_at IS NOT NULL
             AND status IN ('Idea', 'Approved', 'In Development', 'Delivered', 'Evaluated')
             AND project_id IN (SELECT id FROM project)),
     latest AS (SELECT project_id, arg_max(status, seq) AS status, arg_max(requested_at, seq) AS updated_at,
                       COUNT(*) AS updates FROM v GROUP BY project_id)
"""

STREAM_STATUS_FUNNEL_SQL = _VALID_UPDATES_CTE + """
SELECT COALESCE(l.status, p.current_status) AS current_status, COUNT(*) AS total
FROM project p LEFT JOIN latest l ON l.project_id = p.id GROUP BY 1
"""

STREAM_PROJECT_SNAPSHOT_SQL = _VALID_UPDATES_CTE + """
SELECT p.id, p.team_id, COALESCE(l.status, p.current_status) AS current_status, l.updated_at,
       COALESCE(l.updates, 0) AS updates
FROM project p LEFT JOIN latest l ON l.project_id = p.id
"""
