"""The whole run in one go: load the files handed in, export the tables, compute the reports.

``<target>/store`` holds the loaded tables, ``<target>/export`` their Parquet
export, and ``<target>/reports`` the three reports and ``rejected_loads``, which
says why loads were rejected. A later run with the same target loads what is
new and replaces export and reports. A step that fails stops the run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackledger.plans.io_jobs import insight_reports
from hackledger.plans.load_files import FAILURE, load_event_files
from hackledger.schema import SPECS, TABLE_NAMES
from hackledger.session import work_dir
from hackledger.sources.parquet import export_tables, write_parquet
from hackledger.sources.store import TableStore
from hackledger.sources.tables import read_table, table_path

#: The saved reports with the column that names what a row is about.
_SUBJECTS = {"insight_bottleneck": None, "insight_participant_distribution": "track_name", "insight_top_mentors": "mentor_name"}


def report_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Every number of the saved reports as a row: ``report``, ``subject``, ``measure`` and ``value`` to two places."""
    parts = []
    for name, subject in _SUBJECTS.items():
        report = read_table(spark, folder, name)
        measures = [c for c, kind in report.dtypes if kind != "string"]
        about = F.col(subject) if subject else F.lit(None).cast("string")
        figures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(20,2)").alias("value")) for m in measures])
        parts.append(report.select(F.lit(name).alias("report"), about.alias("subject"), F.inline(figures)))
    return reduce(DataFrame.unionByName, parts)


def refresh_from_load_files(records: DataFrame, target: str, now: str | None = None) -> DataFrame:
    """Load CSV ``records`` as ``load_event_files`` does, export all tables, save the reports and return their figures."""
    spark = records.sparkSession
    load_event_files(records, f"{target}/store", now)
    store = TableStore(spark, f"{target}/store")
    write_parquet(store.read("load_failure", FAILURE), table_path(f"{target}/reports", "rejected_loads"))
    export_tables(spark, {n: store.read(n, SPECS[n].schema) for n in TABLE_NAMES}, f"{target}/export")
    insight_reports(spark, f"{target}/export", f"{target}/reports")
    return report_figures(spark, f"{target}/reports")


def run_refresh_from_load_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run everything for the files handed in, into a new folder by default."""
    return refresh_from_load_files(read_table(spark, folder, "load_record"), target or work_dir(spark, "refresh"))
