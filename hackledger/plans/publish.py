"""Publishing the clean part of the eleven record tables and setting the rest aside.

Where ``load_dataset`` refuses a whole dataset for one bad row, this job keeps
every row that satisfies the schema together with the other kept rows. Parents
are settled before their children, so a row that refers to a dropped parent is
dropped as well. A row that isn't kept gets the first outcome that applies:

* ``invalid``: a required value is missing, a value doesn't fit its type, a row
  check fails, or an array literal doesn't read;
* ``orphan``: it refers to a row that isn't kept;
* ``repeated``: another kept row has its key; the one with the lowest id stays;
* ``over_quota``: its team or mentor is full.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackledger.functions.arrays import decode_text_array
from hackledger.plans.integrity import mark_repeats, read_record_tables, split_repeats, tag_references, type_rules
from hackledger.plans.load import split_by_quota
from hackledger.schema import TABLES, TableSpec
from hackledger.session import materialize, run_together, work_dir
from hackledger.sources.store import TableStore

KEPT = "kept"
_ARRAYS = ("skills", "expertise")
_BRIDGES = ("team_participant", "team_mentor")


class RowRejected(ValueError):
    """In strict mode: a row that can't be kept."""


def judge_rows(rows: DataFrame, spec: TableSpec, kept: Mapping[str, DataFrame]) -> DataFrame:
    """All rows of a table with ``copies`` (equal rows that one stands for), ``outcome`` and the ``rule`` broken.

    ``kept`` has the kept rows of the table's parents.
    """
    faults = [(f"not_null:{c}", F.col(c).isNull()) for c in spec.required]
    faults += [(f"{reason}:{c}", failed) for c, reason, failed in type_rules(spec)]
    faults += [(f"check:{c.name}", ~F.coalesce(F.expr(c.sql), F.lit(True))) for c in spec.checks]
    faults += [(f"array:{c}", decode_text_array(c)["malformed"]) for c in _ARRAYS if c in rows.columns]
    tagged = tag_references(rows, spec, kept).withColumn("reason", F.coalesce(*[F.when(failed, F.lit(rule)) for rule, failed in faults], "dangling"))
    tagged = materialize(tagged.drop("dangling"), f"publish-{spec.name}")
    stay, others = split_repeats(mark_repeats(tagged, spec.keys, spec.primary_key), spec.primary_key)
    parts = [others]
    if spec.name in _BRIDGES:
        stay, full = split_by_quota(stay, spec, kept)
        parts.append(full.withColumn("copies", F.lit(1).cast("long")))
    parts.append(stay.withColumns({"copies": F.lit(1).cast("long"), "reason": F.lit(None).cast("string")}))
    kind = F.substring_index("reason", ":", 1)
    outcome = (F.when(kind.isNull(), KEPT).when(kind == "reference", "orphan").when(kind == "unique", "repeated")
               .when(kind == "quota", "over_quota").otherwise("invalid"))
    judged = reduce(DataFrame.unionByName, parts).select(*rows.columns, "copies", outcome.alias("outcome"), F.col("reason").alias("rule"))
    return materialize(judged, f"publish-{spec.name}-quota") if spec.name in _BRIDGES else judged


def publish_clean_tables(tables: Mapping[str, DataFrame], target: str, strict: bool = False) -> DataFrame:
    """Publish the rows that satisfy the schema to the store ``target``; ``row_count`` by ``table_name`` and ``outcome``.

    The eleven tables replace those of the store in one commit, together with
    ``<table>_quarantine``, which holds every other row unchanged with its
    ``outcome``, the ``rule`` it broke and its number of ``copies``. With
    ``strict``, the first table with a row that isn't kept raises
    ``RowRejected`` and nothing is published.
    """
    judged: dict[str, DataFrame] = {}
    kept: dict[str, DataFrame] = {}
    while len(kept) < len(TABLES):
        ready = [s for s in TABLES if s.name not in kept and all(fk.parent in kept for fk in s.foreign_keys)]
        done = run_together([partial(judge_rows, tables[s.name], s, dict(kept)) for s in ready])
        for spec, rows in zip(ready, done):
            bad = rows.where(F.col("outcome") != KEPT).first() if strict else None
            if bad is not None:
                key = ", ".join(f"{c} {bad[c]}" for c in spec.primary_key)
                raise RowRejected(f"{spec.name} row with {key} is {bad['outcome']} ({bad['rule']}); nothing is published")
            judged[spec.name] = rows
            kept[spec.name] = rows.where(F.col("outcome") == KEPT).select(*tables[spec.name].columns)
    aside = {f"{n}_quarantine": df.where(F.col("outcome") != KEPT) for n, df in judged.items()}
    store = TableStore(next(iter(kept.values())).sparkSession, target)
    store.commit(f"clean tables {uuid.uuid4().hex}", replaced={**kept, **aside})
    return reduce(DataFrame.unionByName, [
        df.groupBy(F.lit(n).alias("table_name"), "outcome").agg(F.sum("copies").alias("row_count")) for n, df in judged.items()])


def run_publish_clean_tables(spark: SparkSession, folder: str, target: str | None = None, strict: bool = False) -> DataFrame:
    """Publish the clean rows of a folder's eleven tables, to a new store by default."""
    return publish_clean_tables(read_record_tables(spark, folder), target or work_dir(spark, "clean-tables"), strict)
