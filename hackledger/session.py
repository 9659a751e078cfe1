"""Session-level helpers: the shared work folder for checkpoints and job outputs."""

from __future__ import annotations

import tempfile
import uuid

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there by writing each step as a table;
    it must be visible to every executor (HDFS, object store or a shared
    mount), never a machine-local folder. Only a local-mode session, where
    the driver is the only executor, gets a folder of its own when none is
    set; a cluster session without the setting is an error.
    """
    d = spark.sparkContext.getCheckpointDir()
    if d is None:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d is None:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
            d = tempfile.mkdtemp(prefix="hackledger-checkpoints-")
        spark.sparkContext.setCheckpointDir(d)
    return d


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder, for a job's own intermediate output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/hackledger-{name}-{uuid.uuid4().hex[:12]}"


def run_together(jobs: Iterable[Callable[[], T]], most: int = 6) -> list[T]:
    """Results of independent jobs, up to ``most`` of them running at a time, so small ones share the executors."""
    with ThreadPoolExecutor(most) as pool:
        return [f.result() for f in [pool.submit(job) for job in jobs]]


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder in the shared checkpoint folder and read it back.

    Iterative jobs use it to cut lineage between rounds: the result is a plain
    file scan, so neither the plan nor its statistics carry earlier rounds,
    and a lost executor costs at most the current round.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


class Rounds:
    """The rounds of an iterative job, each written like ``materialize`` does, keeping only the newest.

    ``put`` writes a round and then removes the one before, which nothing
    but the new round may have been read from.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.count = spark, work_dir(spark, name), 0

    def put(self, df: DataFrame) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{self.folder}/{self.count}")
        if self.count:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{self.count - 1}")
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
        self.count += 1
        return self.spark.read.parquet(f"{self.folder}/{self.count - 1}")
