"""Streaming jobs equal their batch counterparts over several micro-batches and a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hackledger.plans import write_path as W
from hackledger.streaming import jobs as S
from hackledger.sources.tables import read_table
from tests.helpers import rows_of


def _split(df, folder, order, parts):
    """Write ``df`` as ``parts`` files in ``folder``, one write per file, in ``order``."""
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    step = (hi - lo) // parts + 1
    for k in range(parts):
        chunk = df.where((F.col(order) >= lo + k * step) & (F.col(order) < lo + (k + 1) * step))
        chunk.coalesce(1).write.mode("append").parquet(folder)


def _run_twice(spark, data_dir, name, table, job):
    """Feed the first two of three files, stop, add the third, restart on the same checkpoint."""
    src = os.path.join(data_dir, f"{name}.parquet")
    lo, hi = table.agg(F.min(_ORDER[name]), F.max(_ORDER[name])).first()
    cut1, cut2 = lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3
    table.where(F.col(_ORDER[name]) <= cut1).coalesce(1).write.mode("append").parquet(src)
    table.where((F.col(_ORDER[name]) > cut1) & (F.col(_ORDER[name]) <= cut2)).coalesce(1) \
        .write.mode("append").parquet(src)
    job(S.stream_table(spark, data_dir, name, max_files_per_trigger=1))
    table.where(F.col(_ORDER[name]) > cut2).coalesce(1).write.mode("append").parquet(src)
    job(S.stream_table(spark, data_dir, name, max_files_per_trigger=1))


_ORDER = {"change_request": "seq", "project_status_history": "id"}


@pytest.fixture()
def streams(spark, odd, scratch):
    base = scratch

    def run(name, job):
        table = read_table(spark, odd, name)
        _run_twice(spark, os.path.join(base, "in"), name, table, job)
        return os.path.join(base, "out"), os.path.join(base, "ck")

    return run


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


out_dir = [None, None]


@pytest.fixture(autouse=True)
def _dirs(scratch):
    out_dir[0], out_dir[1] = os.path.join(scratch, "out"), os.path.join(scratch, "ck")


def test_request_dedup_equals_batch(spark, odd, streams):
    streams("change_request", lambda s: S.stream_request_dedup(s, out_dir[0], out_dir[1]))
    got = spark.read.parquet(out_dir[0])
    want = read_table(spark, odd, "change_request").dropDuplicates(["seq"])
    assert _sorted(rows_of(got.select(*want.columns))) == _sorted(rows_of(want))


def test_daily_status_changes_equals_batch(spark, odd, streams):
    streams("project_status_history",
            lambda s: S.stream_daily_status_changes(s, out_dir[0], out_dir[1]))
    got = S.latest_version(spark, out_dir[0])
    h = read_table(spark, odd, "project_status_history").where("changed_at IS NOT NULL")
    want = h.groupBy(F.to_date("changed_at").alias("day"), "status").agg(F.count("*").alias("changes"))
    assert _sorted(rows_of(got.select("day", "status", "changes"))) == _sorted(rows_of(want))


def test_status_funnel_equals_batch(spark, odd, streams):
    project = read_table(spark, odd, "project")
    streams("change_request", lambda s: S.stream_latest_stages(s, project, out_dir[0], out_dir[1]))
    got = S.funnel_from_latest(project, S.latest_version(spark, out_dir[0]))
    outcomes = W.apply_status_updates(read_table(spark, odd, "change_request"), project)
    snap = W.status_update_tables(outcomes, project, read_table(spark, odd, "project_status_history"))["project"]
    want = snap.groupBy("current_status").agg(F.count("*").alias("total"))
    assert _sorted(rows_of(got)) == _sorted(rows_of(want))


def test_project_snapshot_equals_batch(spark, odd, streams):
    project = read_table(spark, odd, "project")
    streams("change_request", lambda s: S.stream_project_snapshot(s, project, out_dir[0], out_dir[1]))
    got = S.latest_version(spark, out_dir[0])
    outcomes = W.apply_status_updates(read_table(spark, odd, "change_request"), project)
    out = W.status_update_tables(outcomes, project, read_table(spark, odd, "project_status_history"))
    applied = (outcomes.where("outcome = 'applied'").groupBy("project_id")
               .agg(F.count("*").alias("updates")))
    want = (out["project"].join(applied, out["project"]["id"] == applied["project_id"], "left")
            .select("id", "team_id", "current_status", "updated_at",
                    F.coalesce("updates", F.lit(0)).alias("updates")))
    assert _sorted(rows_of(got.select(*want.columns))) == _sorted(rows_of(want))
