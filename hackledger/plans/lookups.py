"""Finding the rows that belong to one parent without scanning their table.

Teams of an event, changes of a project, scores by a judge: reports and apps
ask for these all the time. The tables are stored in a layout that serves each
such foreign key, and a lookup opens only the files that can hold its rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackledger.session import run_together, work_dir
from hackledger.sources.keyed import files_by_value, read_by_key, write_by_keys
from hackledger.sources.tables import read_table, table_path

#: The foreign keys that lookups use, by table.
LOOKUP_KEYS = {
    "participant": ["hackathon_id"], "team": ["hackathon_id", "track_id"], "team_participant": ["team_id"], "team_mentor": ["mentor_id"],
    "project": ["team_id"], "project_status_history": ["project_id"], "evaluation": ["project_id", "judge_id"],
}


def store_for_lookups(tables: dict[str, DataFrame], target: str, **layout: int) -> None:
    """Write each table to ``target`` in the layout for its foreign keys; ``layout`` goes to ``write_by_keys``."""
    run_together([partial(write_by_keys, df, table_path(target, n), LOOKUP_KEYS[n], **layout) for n, df in tables.items()])


def extreme_lookups(tables: dict[str, DataFrame]) -> list[tuple[str, int]]:
    """For each foreign key, the value that most rows hold and the one that fewest hold; ties go to the lowest value."""
    parts = []
    for name, keys in LOOKUP_KEYS.items():
        for key in keys:
            counts = tables[name].where(F.col(key).isNotNull()).groupBy(F.col(key).alias("value")).agg(F.count("*").alias("n"))
            parts.append(counts.agg(F.min_by("value", F.struct(-F.col("n"), "value")).alias("most"), F.min_by("value", F.struct("n", "value")).alias("fewest"))
                         .select(F.lit(f"{name}.{key}").alias("foreign_key"), F.explode(F.array("most", "fewest")).alias("value")))
    found = reduce(DataFrame.unionByName, parts).where("value is not null").distinct()
    return [tuple(r) for r in found.collect()]


def foreign_key_lookups(spark: SparkSession, target: str, lookups: Sequence[tuple[str, int]]) -> DataFrame:
    """Answer lookups, each a foreign key such as ``team.track_id`` and a value, from the tables in ``target``.

    One row per distinct lookup: ``row_count``, ``files_read`` (files it has
    to open) and ``files_total`` (files of the table).
    """
    asked: dict[str, set[int]] = {}
    for foreign_key, value in lookups:
        asked.setdefault(foreign_key, set()).add(value)
    unknown = set(asked) - {f"{n}.{k}" for n, keys in LOOKUP_KEYS.items() for k in keys}
    if unknown:
        raise ValueError(f"no layout serves {', '.join(sorted(unknown))}")

    def answer(foreign_key: str, values: list[int]) -> DataFrame:
        name, key = foreign_key.split(".")
        path = table_path(target, name)
        rows = read_by_key(spark, path, key, values).groupBy(F.col(key).alias("value")).agg(F.count("*").alias("row_count"))
        files = files_by_value(spark, path, key, values).groupBy("value").agg(F.count("*").alias("files_read"))
        return (spark.createDataFrame([(v,) for v in values], "value long").join(rows, "value", "left").join(files, "value", "left")
                .select(F.lit(foreign_key).alias("foreign_key"), "value", F.coalesce("row_count", F.lit(0)).alias("row_count"),
                        F.coalesce("files_read", F.lit(0)).alias("files_read"),
                        F.lit(len(spark.read.parquet(path).inputFiles())).cast("long").alias("files_total")))

    answers = run_together([partial(answer, k, sorted(v)) for k, v in asked.items()])
    none = spark.createDataFrame([], "foreign_key string, value long, row_count long, files_read long, files_total long")
    return reduce(DataFrame.unionByName, answers, none)


def run_foreign_key_lookups(spark: SparkSession, folder: str, lookups: Sequence[tuple[str, int]] | None = None,
                            target: str | None = None) -> DataFrame:
    """Store the seven tables for lookups and answer some, by default the largest and smallest of each foreign key."""
    tables, target = {n: read_table(spark, folder, n) for n in LOOKUP_KEYS}, target or work_dir(spark, "lookups")
    store_for_lookups(tables, target)
    return foreign_key_lookups(spark, target, extreme_lookups(tables) if lookups is None else lookups)
