"""Loading the eleven record tables as one all-or-nothing version.

Tables come as Parquet or as CSV files with a header and are loaded parents
first. Each row is tagged with the first rule it breaks -- declared types,
length limits and labels, required columns, row checks, references to the rows
already accepted into the parents, keys -- after omitted columns got their
defaults; the two bridge tables then go through their quotas. Accepted rows are
staged under ``<target>/versions/<version>/<table>.parquet`` (which also cuts
lineage between tables); rejected rows of all tables, with a reason, in
``quarantine.parquet`` beside them. Only when no row of any table was rejected is the
version published, by appending it to ``<target>/_published`` last. Readers
take the latest published version, so a failed load leaves what they see
unchanged.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackledger.plans.integrity import (
    apply_defaults,
    mark_repeats,
    split_repeats,
    tag_references,
    type_rules,
    write_quarantine,
)
from hackledger.plans.write_path import admit_in_order
from hackledger.schema import TABLES, TableSpec
from hackledger.session import materialize, work_dir
from hackledger.sources.csv import read_csv_text
from hackledger.sources.parquet import csv_path, dataset_exists, write_table
from hackledger.sources.tables import read_table, table_path


def read_raw(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Table ``name`` of ``source``: the Parquet dataset if there is one, else the CSV file as text columns."""
    if dataset_exists(spark, table_path(source, name)):
        return read_table(spark, source, name)
    return read_csv_text(spark, csv_path(source, name))


def _conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Columns in their declared types; ``reason`` names the first value that does not fit its type.

    Times given as text are in UTC.
    """
    types = dict(spec.columns)
    columns, reasons = [], [F.lit(None).cast("string")]
    for name, given in df.dtypes:
        if name in types:
            declared = types[name]
            utc = given == "string" and declared.typeName() == "timestamp"
            value = (F.concat(F.col(name), F.lit("Z")) if utc else F.col(name)).try_cast(declared)
            reasons.append(F.when(F.col(name).isNotNull() & value.isNull(), F.lit(f"type:{name}")))
            columns.append(value.alias(name))
        else:
            columns.append(F.col(name))
    return df.select(*columns, F.coalesce(*reasons).alias("reason"))


def tag_rows(raw: DataFrame, spec: TableSpec, accepted: dict[str, DataFrame], now: str) -> DataFrame:
    """Distinct rows of one raw table, in declared types, with ``copies`` and the first rule they break."""
    df = apply_defaults(_conform(raw, spec), spec, now)
    rules = [(f"{reason}:{c}", failed) for c, reason, failed in type_rules(spec) if c in df.columns]
    rules += [(f"not_null:{c}", F.col(c).isNull() if c in df.columns else F.lit(True)) for c in spec.required]
    rules += [(f"check:{c.name}", ~F.coalesce(F.expr(c.sql), F.lit(True))) for c in spec.checks]
    df = tag_references(df, spec, accepted)
    reason = F.coalesce("reason", *[F.when(failed, F.lit(name)) for name, failed in rules], "dangling")
    tagged = materialize(df.withColumn("reason", reason).drop("dangling"), f"load-{spec.name}")
    return mark_repeats(tagged, spec.keys, spec.primary_key)


def split_by_quota(df: DataFrame, spec: TableSpec, accepted: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Bridge rows admitted in key order under the team-size or mentor quota.

    Within a group the rows arrive in the order of the pair's other id, which
    is unique there, so it serves as the arrival number directly.
    """
    if spec.name == "team_participant":
        group, pair, other = "team_id", ["team_id", "participant_id"], "participant_id"
        limits = (accepted["team"].select(F.col("id").alias("team_id"), "hackathon_id")
                  .join(accepted["hackathon"].select(F.col("id").alias("hackathon_id"),
                                                     F.col("max_team_size").alias("_limit")),
                        "hackathon_id", "left").select("team_id", "_limit"))
    else:
        group, pair, other = "mentor_id", ["team_id", "mentor_id"], "team_id"
        limits = accepted["mentor"].select(F.col("id").alias("mentor_id"),
                                           F.col("max_teams").alias("_limit"))
    spark = df.sparkSession
    empty = spark.createDataFrame([], ", ".join(f"{c} long" for c in pair))
    numbered = df.withColumn("seq", F.col(other))
    out = admit_in_order(numbered, group, pair, empty, limits, F.lit(True))
    ok = out.where(F.col("outcome") == "admitted").drop("seq", "outcome", "_limit")
    bad = (out.where(F.col("outcome") != "admitted")
           .withColumn("reason", F.concat(F.lit("quota:"), F.col("outcome")))
           .drop("seq", "outcome", "_limit"))
    return ok, bad


def published_version(spark: SparkSession, target: str) -> str | None:
    """Folder of the latest published version under ``target``, or None."""
    try:
        marks = spark.read.parquet(f"{target}/_published")
    except AnalysisException:
        return None
    last = marks.orderBy(F.col("published_at").desc()).first()
    return None if last is None else f"{target}/versions/{last['version']}"


def load_dataset(spark: SparkSession, source: str, target: str, now: str | None = None) -> DataFrame:
    """Load the eleven tables of ``source`` parents first; publish only if nothing is rejected.

    Returns one row per table: table_name, rows read, accepted, rejected, and
    whether the version was published.
    """
    now = now or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    base = f"{target.rstrip('/')}/versions/{version}"
    accepted: dict[str, DataFrame] = {}
    rejected, counts = [], []
    for spec in TABLES:
        tagged = tag_rows(read_raw(spark, source, spec.name), spec, accepted, now)
        ok, bad = split_repeats(tagged, spec.primary_key)
        rejected.append((spec.name, bad))
        if spec.name in ("team_participant", "team_mentor"):
            ok, bad = split_by_quota(ok, spec, accepted)
            rejected.append((spec.name, bad))
        write_table(ok, base, spec.name)
        accepted[spec.name] = read_table(spark, base, spec.name)
        read = tagged.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
        kept = accepted[spec.name].count()
        counts.append((spec.name, read, kept, read - kept))
    write_quarantine(rejected, base)
    clean = all(c[3] == 0 for c in counts)
    if clean:
        spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                              "version string, published_at timestamp") \
            .write.mode("append").parquet(f"{target.rstrip('/')}/_published")
    return spark.createDataFrame(
        [(n, r, a, b, clean) for n, r, a, b in counts],
        "table_name string, rows long, accepted long, rejected long, published boolean")


def run_load_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return load_dataset(spark, folder, work_dir(spark, "load"))


__all__ = ["load_dataset", "published_version", "run_load_dataset"]
