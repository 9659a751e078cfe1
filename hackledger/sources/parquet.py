"""Parquet sinks: ZSTD table exports, clustered history, incremental appends, source resolution."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackledger.sources.csv import read_csv_inferred, write_csv
from hackledger.sources.tables import read_table, table_path


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Save ``df`` as ZSTD-compressed Parquet, replacing an earlier dataset at ``path``."""
    df.write.mode(mode).option("compression", "zstd").parquet(path)


def write_table(df: DataFrame, target: str, name: str) -> None:
    """Write ``df`` as the new table ``name`` of ``target``; an existing one is an error, never replaced."""
    write_parquet(df, table_path(target, name), "errorifexists")


def append_table(rows: DataFrame, target: str, name: str) -> None:
    """Add ``rows`` to the table ``name`` of ``target``, which is created when absent."""
    write_parquet(rows, table_path(target, name), "append")


def export_tables(spark: SparkSession, tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write every table to ``<target>/<name>.parquet`` and count the rows of each written dataset.

    Counts come from reading the written files back, so they report what was
    stored, not what was read from the source.
    """
    for name, df in tables.items():
        write_parquet(df, table_path(target, name))
    counts = [read_table(spark, target, name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in tables]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def dataset_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether ``path`` holds a readable dataset of the format (listing only, no data read)."""
    reader = spark.read.parquet if fmt == "parquet" else spark.read.option("header", "true").csv
    try:
        reader(path)
        return True
    except AnalysisException:
        return False


def csv_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.csv"


def seed_parquet_from_csv(spark: SparkSession, source: str, target: str,
                          names: Sequence[str]) -> DataFrame:
    """Convert ``<source>/<name>.csv`` files to ZSTD Parquet under their table names.

    Fails before writing anything if any CSV is missing. Column types are
    inferred from every row. Returns table_name, row_count (rows written) and
    column_names (header order).
    """
    missing = [n for n in names if not dataset_exists(spark, csv_path(source, n), "csv")]
    if missing:
        raise FileNotFoundError(f"missing CSV inputs: {', '.join(missing)}")
    rows = []
    for n in names:
        df = read_csv_inferred(spark, csv_path(source, n))
        write_parquet(df, table_path(target, n))
        rows.append((n, ",".join(df.columns)))
    counts = None
    for n, cols in rows:
        c = read_table(spark, target, n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count", F.lit(cols).alias("column_names"))
        counts = c if counts is None else counts.unionByName(c)
    return counts


def resolve_sources(spark: SparkSession, folder: str, names: Sequence[str],
                    rebuilt: str | None = None) -> tuple[dict[str, DataFrame], str]:
    """Use the Parquet set in ``folder`` when every table exists, else rebuild all from CSV.

    The CSV fallback converts ``<folder>/<name>.csv`` into ``rebuilt`` (and
    fails if any CSV is missing). Freshness is not checked. Returns the
    tables by name and the source kind, ``parquet`` or ``csv``.
    """
    if all(dataset_exists(spark, table_path(folder, n)) for n in names):
        return {n: read_table(spark, folder, n) for n in names}, "parquet"
    if rebuilt is None:
        raise ValueError("a folder for the rebuilt Parquet tables is required")
    seed_parquet_from_csv(spark, folder, rebuilt, names)
    return {n: read_table(spark, rebuilt, n) for n in names}, "csv"


def source_summary(tables: Mapping[str, DataFrame], source: str) -> DataFrame:
    """table_name, source and row_count of each resolved table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), F.lit(source).alias("source"), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_views(tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def write_clustered_history(history: DataFrame, path: str, files_per_stage: int = 0) -> None:
    """Write the history with one folder per stage label, rows sorted by time within files.

    The folder key is the label prefixed with ``v`` (NULL stays NULL), so the
    empty string, NULL and labels differing only in spaces get distinct
    folders; the label itself is stored unchanged inside the files. Rows are
    range-partitioned on (stage, time), so a large stage is split over several
    tasks and each written file covers a narrow, sorted time range, which lets
    readers skip files and row groups on stage and time filters.
    """
    keyed = history.withColumn("status_key", F.concat(F.lit("v"), F.col("status")))
    n = files_per_stage or history.sparkSession.conf.get("spark.sql.shuffle.partitions")
    clustered = (keyed.repartitionByRange(int(n), "status_key", "changed_at", "project_id")
                 .sortWithinPartitions("status_key", "changed_at", "project_id"))
    (clustered.write.mode("overwrite").option("compression", "zstd")
     .partitionBy("status_key").parquet(path))


def read_clustered_history(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.option("basePath", path).parquet(path)
    return df.drop("status_key")


def incremental_export(source: DataFrame, target: str, id_column: str = "id") -> int:
    """Append to ``target`` the rows whose id is above the highest id already exported.

    Each run writes its rows to ``<target>/data/batch_from=<mark>`` (replacing that
    folder if a previous attempt stopped midway) and only then records the new
    mark in ``<target>/marks``. A rerun after a stop starts from the last
    recorded mark, so it rewrites the interrupted batch: no gap, no repeat.
    Rows sharing an id are copies; one per id is written. Returns the new mark.
    """
    spark = source.sparkSession
    marks_path = f"{target.rstrip('/')}/marks"
    if dataset_exists(spark, marks_path):
        mark = spark.read.parquet(marks_path).agg(F.max("mark")).first()[0]
    else:
        lowest = source.agg(F.min(id_column)).first()[0]
        mark = 0 if lowest is None else lowest - 1
    fresh = source.where(F.col(id_column) > F.lit(mark)).dropDuplicates([id_column])
    top = fresh.agg(F.max(id_column)).first()[0]
    if top is None:
        return mark
    write_parquet(fresh.where(F.col(id_column) <= F.lit(top)),
                  f"{target.rstrip('/')}/data/batch_from={mark}")
    spark.createDataFrame([(int(top),)], "mark long").write.mode("append").parquet(marks_path)
    return int(top)


def read_incremental_export(spark: SparkSession, target: str) -> DataFrame:
    """Everything exported so far, from batches up to the last recorded mark."""
    marks = spark.read.parquet(f"{target.rstrip('/')}/marks")
    top = marks.agg(F.max("mark")).first()[0]
    data = spark.read.parquet(f"{target.rstrip('/')}/data")
    return data.where(F.col("batch_from") < F.lit(top)).drop("batch_from")


def write_csv_tables(tables: Mapping[str, DataFrame], folder: str, line_sep: str = "\n") -> None:
    """Write each table as one CSV dataset ``<folder>/<name>.csv`` in the load dialect."""
    for name, df in tables.items():
        write_csv(df, csv_path(folder, name), line_sep=line_sep)


__all__ = [
    "export_tables", "incremental_export", "read_clustered_history",
    "read_incremental_export", "resolve_sources", "seed_parquet_from_csv", "write_clustered_history",
    "write_parquet",
]
