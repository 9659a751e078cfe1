"""A folder of tables that change together.

Every change is a commit: new rows for any number of tables, or new versions of
whole tables. The rows are written first, to folders of their own; then one
small file names those folders and makes them visible all at once. A job that
stops in between leaves nothing visible, and a rerun that finds its commit done
does nothing, so rows are neither lost nor repeated.

Readers see the commits that were there when they asked for a table. A store
has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hackledger.session import run_together
from hackledger.sources.parquet import write_parquet


class TableStore:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def commits(self) -> list[dict]:
        """All commits, oldest first: ``batch``, ``added`` and ``replaced`` (folder by table), and ``notes``."""
        path, files = self._path("commits")
        if not files.exists(path):
            return []
        texts = self.spark.read.text(f"{self.folder}/commits", wholetext=True).collect()
        return sorted((json.loads(r["value"]) for r in texts), key=lambda c: c["number"])

    def commit(self, batch: str, added: Mapping[str, DataFrame] | None = None,
               replaced: Mapping[str, DataFrame] | None = None, notes: Mapping[str, object] | None = None) -> bool:
        """Add rows to tables and replace others in one step; False if ``batch`` was committed before."""
        done = self.commits()
        if any(c["batch"] == batch for c in done):
            return False
        record: dict = {"number": len(done), "batch": batch, "added": {}, "replaced": {}, "notes": dict(notes or {})}
        writes = []
        for kind, tables in (("added", added or {}), ("replaced", replaced or {})):
            for name, rows in tables.items():
                record[kind][name] = f"{name}/{len(done):08d}-{uuid.uuid4().hex[:8]}"
                writes.append(partial(write_parquet, rows, f"{self.folder}/{record[kind][name]}", "errorifexists"))
        run_together(writes)
        # A file that is still being written starts with a dot, which readers skip.
        draft, files = self._path(f"commits/.{uuid.uuid4().hex}")
        out = files.create(draft, False)
        out.write(bytearray(json.dumps(record), "utf-8"))
        out.close()
        if not files.rename(draft, self._path(f"commits/{len(done):08d}.json")[0]):
            raise RuntimeError(f"another writer has changed {self.folder}")
        return True

    def read(self, name: str, schema: T.StructType | str) -> DataFrame:
        """All visible rows of a table; none, in the given schema, before anything was stored."""
        parts: list[str] = []
        for c in self.commits():
            parts = [c["replaced"][name]] if name in c["replaced"] else parts
            parts += [c["added"][name]] if name in c["added"] else []
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.folder}/{p}" for p in parts])
