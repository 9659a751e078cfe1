"""Loading sets of CSV files into stored tables, each set whole or not at all.

A load brings files for some of the eleven tables. It is published if all its
records read, keep the row rules, repeat no key, refer to rows that exist and
keep the quotas, where rows of earlier published loads count as stored. So a
load's fate depends on loads before it, yet few of them touch the same rows.

All records are therefore read and judged at once for everything that doesn't
depend on other loads. What does is reduced to small facts: the keys a load
takes, the keys it refers to but doesn't bring, and the places it uses under
quotas. Loads are then decided in rounds: a load is settled as soon as no
undecided earlier load could change its outcome. The number of rounds is the
length of the longest chain of loads that wait for each other, not the number
of loads.

Stored keys are kept in a table of their own (``stored_key``), so that a later
run looks up the keys of its new records there and does not read the tables.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from hackledger.functions.arrays import decode_text_array
from hackledger.functions.core import utc_timestamp
from hackledger.plans.integrity import type_rules
from hackledger.schema import SPECS, TABLE_NAMES, TABLES, TableSpec
from hackledger.session import Rounds, materialize, run_together, work_dir
from hackledger.sources.store import TableStore
from hackledger.sources.tables import read_table

# A field of a CSV record: quoted, with inner quotes doubled, or plain, or empty.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|'
_ARRAYS = {"participant": "skills", "mentor": "expertise", "judge": "expertise"}
_FORMATS = {
    "bigint": r"[+-]?\d+", "int": r"[+-]?\d+", "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", "decimal(5,2)": r"[+-]?(\d+(\.\d*)?|\.\d+)",
}
_KEY = "kind string, value string, load_id long"
_OUTCOME = "load_id long, outcome string, failed_table string, row_count long"
FAILURE = "load_id long, table_name string, reason string, records long"
PUBLISHED, REJECTED = "published", "rejected"


class LoadRejected(ValueError):
    """In strict mode: the first load that has a failing record."""


def csv_fields(text: Column) -> Column:
    """Fields of one CSV record, an empty unquoted one being null; null if the record doesn't read."""
    given = F.concat(F.lit(","), text)
    fields = F.transform(F.regexp_extract_all(given, F.lit(f",({_FIELD})"), 1), lambda f: F.when(
        f.startswith('"'), F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"'))).when(f != "", f))
    return F.when(given.rlike(rf"\A(?:,(?:{_FIELD}))*+\z"), fields)


def _typed(text: Column, kind: T.DataType) -> Column:
    """A field in its declared type; null if it doesn't follow the type's format or doesn't exist, like 31 February."""
    name = kind.simpleString()
    if name == "string":
        return text
    value = F.when(text.rlike(rf"\A{_FORMATS[name]}\z"), text)
    return (F.concat(value, F.lit("Z")) if name == "timestamp" else value).try_cast(kind)


def table_rows(records: DataFrame, spec: TableSpec, now: str) -> DataFrame:
    """One table's records in declared types, with ``load_id``, ``record_id`` and the first rule broken as ``reason``.

    ``records`` has ``fields`` and ``header``. Columns that the header omits get their defaults.
    """
    columns, misfits = [], []
    for name, kind in spec.columns:
        at = F.array_position("header", name).cast("int")
        text = F.get("fields", at - 1)
        default = utc_timestamp(now) if name in spec.now_defaults else F.lit(spec.defaults.get(name)).cast(kind)
        columns.append(F.when(at > 0, _typed(text, kind)).otherwise(default).alias(name))
        misfits.append(F.when(text.isNotNull() & _typed(text, kind).isNull(), f"type:{name}"))
    width = F.when(F.col("fields").isNull() | (F.size("fields") != F.size("header")), "fields")
    rows = records.select("load_id", "record_id", *columns, F.coalesce(width, *misfits).alias("misfit"))
    rules = [F.when(F.col(c).isNull(), f"not_null:{c}") for c in spec.required]
    rules += [F.when(~F.coalesce(F.expr(c.sql), F.lit(True)), f"check:{c.name}") for c in spec.checks]
    rules += [F.when(failed, f"{reason}:{c}") for c, reason, failed in type_rules(spec)]
    if spec.name in _ARRAYS:
        rules.append(F.when(decode_text_array(_ARRAYS[spec.name])["malformed"], f"array:{_ARRAYS[spec.name]}"))
    return rows.withColumn("reason", F.coalesce("misfit", *rules)).drop("misfit")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _keyed(rows: DataFrame, kind: str, columns: list[str], names: list[str]) -> DataFrame:
    """``kind`` and ``value`` of a key, for rows that have all its columns."""
    value = F.to_json(F.struct(*[F.col(c).alias(n) for c, n in zip(columns, names)]))
    return rows.dropna(subset=columns).select("load_id", F.lit(kind).alias("kind"), value.alias("value"))


def keys_taken(tables: dict[str, DataFrame]) -> DataFrame:
    """Every key value that a load's rows take, with the number of ``rows`` that take it."""
    parts = [_keyed(df, f"{name}:{','.join(key)}", list(key), list(key)) for name, df in tables.items() for key in SPECS[name].keys]
    return _union(parts).groupBy("kind", "value", "load_id").agg(F.count("*").alias("rows"))


def keys_needed(tables: dict[str, DataFrame], taken: DataFrame) -> DataFrame:
    """References that a load makes to rows it doesn't bring itself, by referring table."""
    parts = [_keyed(df, f"{fk.parent}:{fk.parent_column}", [fk.column], [fk.parent_column]).withColumn("table_name", F.lit(name))
             for name, df in tables.items() for fk in SPECS[name].foreign_keys]
    return _union(parts).distinct().join(taken, ["kind", "value", "load_id"], "left_anti")


def places_offered(tables: dict[str, DataFrame]) -> DataFrame:
    """Teams and mentors with the number of places they have (``most``) or the event that says so (``event_id``)."""
    none = F.lit(None).cast("long")
    return tables["team"].select("load_id", F.lit("team_participant").alias("table_name"), F.col("id").alias("group_id"),
                                 none.alias("most"), F.col("hackathon_id").alias("event_id")).unionByName(
        tables["mentor"].select("load_id", F.lit("team_mentor").alias("table_name"), F.col("id").alias("group_id"),
                                F.col("max_teams").cast("long").alias("most"), none.alias("event_id")))


def event_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """Members that each event allows a team: ``load_id``, ``event_id`` and ``size``."""
    return tables["hackathon"].select("load_id", F.col("id").alias("event_id"), F.col("max_team_size").cast("long").alias("size"))


def places_used(tables: dict[str, DataFrame]) -> DataFrame:
    """How many members a load adds to each team and teams to each mentor: ``table_name``, ``group_id`` and ``used``."""
    groups = (("team_participant", "team_id"), ("team_mentor", "mentor_id"))
    return _union([tables[name].dropna(subset=[c]).groupBy("load_id", F.col(c).alias("group_id")).agg(F.count("*").alias("used"))
                   .withColumn("table_name", F.lit(name)) for name, c in groups])


def judge_loads(status: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """What speaks against undecided loads now: ``load_id``, ``table_name``, ``reason`` and ``waits``.

    ``status`` has every load's ``outcome``, null while it is undecided. A row
    with ``waits`` says that an earlier undecided load may still break the
    rule; the others are final.
    """
    known, open_ = F.col("outcome") == PUBLISHED, F.col("outcome").isNull()
    taken = facts["taken"].join(status, "load_id")
    held = taken.groupBy("kind", "value").agg(F.min(F.when(known, F.col("load_id"))).alias("holder"),
                                              F.min(F.when(open_, F.col("load_id"))).alias("rival"))
    repeats = facts["taken"].join(held, ["kind", "value"]).select(
        "load_id", F.substring_index("kind", ":", 1).alias("table_name"), F.concat(F.lit("unique:"), F.substring_index("kind", ":", -1)).alias("reason"),
        F.when(F.col("holder") < F.col("load_id"), False).when(F.col("rival") < F.col("load_id"), True).alias("waits"))
    absent = facts["needed"].join(held, ["kind", "value"], "left").where("holder is null or holder > load_id").select(
        "load_id", "table_name", F.concat(F.lit("reference:"), F.substring_index("kind", ":", 1)).alias("reason"),
        F.coalesce(F.col("rival") < F.col("load_id"), F.lit(False)).alias("waits"))
    # Places: those that earlier published loads use count, those of earlier undecided ones may.
    earlier = Window.partitionBy("table_name", "group_id").orderBy("load_id").rowsBetween(Window.unboundedPreceding, -1)
    stored = status.where(known).select("load_id")
    offered = facts["offered"].join(stored, "load_id").groupBy("table_name", "group_id").agg(
        F.max("most").alias("stored_most"), F.max("event_id").alias("stored_event"))
    sizes = facts["sizes"].join(stored, "load_id").groupBy("event_id").agg(F.max("size").alias("size"))
    used = (facts["places"].join(status, "load_id").withColumn("sure", F.coalesce(F.sum(F.when(known, F.col("used"))).over(earlier), F.lit(0)))
            .withColumn("maybe", F.coalesce(F.sum(F.when(open_, F.col("used"))).over(earlier), F.lit(0)))
            .join(offered, ["table_name", "group_id"], "left").withColumn("event_id", F.coalesce("event_id", "stored_event"))
            .join(sizes, "event_id", "left").withColumn("most", F.coalesce("most", "stored_most", "size")))
    full = used.select("load_id", "table_name", F.lit("quota").alias("reason"), F.when(
        F.col("used") + F.col("sure") > F.col("most"), False).when(F.col("used") + F.col("sure") + F.col("maybe") > F.col("most"), True).alias("waits"))
    return _union([repeats, absent, full]).where("waits is not null")


def decide_loads(loads: DataFrame, broken: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """Outcome of every load. ``broken`` names loads that fail by themselves; stored loads come with their outcome."""
    rounds = Rounds(loads.sparkSession, "load-outcomes")
    fails = broken.select("load_id").distinct().withColumn("fails", F.lit(True))
    status = rounds.put(loads.join(fails, "load_id", "left").select(
        "load_id", F.coalesce("outcome", F.when(F.col("fails"), REJECTED)).alias("outcome")))
    while not status.where("outcome is null").isEmpty():
        against = judge_loads(status, facts).groupBy("load_id").agg(F.min("waits").alias("waits"))
        status = rounds.put(status.join(against, "load_id", "left").select("load_id", F.coalesce(
            "outcome", F.when(F.col("waits").isNull(), PUBLISHED).when(~F.col("waits"), REJECTED)).alias("outcome")))
    return status


def load_event_files(records: DataFrame, target: str, now: str | None = None, strict: bool = False) -> DataFrame:
    """Load CSV records into the store ``target``: ``load_id``, ``outcome``, ``failed_table`` and ``row_count`` by load.

    ``records`` has ``load_id``, ``table_name``, ``record_id`` and ``text``;
    the first record of a file is its header. The store's tables, its keys, the
    outcomes and the reasons for rejections (table ``load_failure``) become
    visible in one commit, with each table's largest id in its notes. Loads
    that the store knows already are left out, so a rerun repeats nothing; new
    ones need larger ids than those. With ``strict``, loads before the first
    rejected one are published, and then ``LoadRejected`` is raised.
    """
    spark, store = records.sparkSession, TableStore(records.sparkSession, target)
    now = now or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    before = store.read("load_outcome", _OUTCOME).select("load_id", "outcome")
    fields = records.join(before, "load_id", "left_anti").select("load_id", "table_name", "record_id", csv_fields(F.col("text")).alias("fields"))
    fields = materialize(fields, "load-fields")
    heads = materialize(fields.groupBy("load_id", "table_name").agg(
        F.min("record_id").alias("head"), F.min_by("fields", "record_id").alias("header")), "load-headers")
    data = fields.join(heads, ["load_id", "table_name"]).where("record_id > head")

    tables = dict(zip(TABLE_NAMES, run_together([
        partial(lambda spec: materialize(table_rows(data.where(F.col("table_name") == spec.name), spec, now), f"load-{spec.name}"), spec)
        for spec in TABLES])))
    known = reduce(lambda c, s: c.when(F.col("table_name") == s.name, F.array(*map(F.lit, s.column_names))), TABLES, F)
    bad_heads = heads.withColumn("known", known).where(
        "header is null or known is null or size(array_except(header, known)) > 0 or size(array_distinct(header)) < size(header)")
    taken = materialize(keys_taken(tables), "load-keys")
    broken = materialize(_union([
        bad_heads.select("load_id", "table_name", F.lit("header").alias("reason")),
        *[df.where("reason is not null").select("load_id", F.lit(name).alias("table_name"), "reason") for name, df in tables.items()],
        taken.where("rows > 1").select("load_id", F.substring_index("kind", ":", 1).alias("table_name"),
                                       F.concat(F.lit("unique:"), F.substring_index("kind", ":", -1)).alias("reason"))]), "load-faults")

    # Of the keys, only those matter that another load also takes or needs; of the stored ones, those that new loads name.
    needed = materialize(keys_needed(tables, taken), "load-references")
    named = taken.select("kind", "value").union(needed.select("kind", "value")).distinct()
    every = taken.drop("rows").unionByName(store.read("stored_key", _KEY).join(named, ["kind", "value"], "left_semi"))
    shared = every.groupBy("kind", "value").agg(F.count("*").alias("n")).where("n > 1").select("kind", "value").union(
        needed.select("kind", "value")).distinct()
    places = places_used(tables)
    groups = places.select("table_name", "group_id").distinct()
    stored = {n: store.read(n, SPECS[n].schema.add("load_id", "long")) for n in ("hackathon", "team", "mentor", "team_participant", "team_mentor")}
    offered, sizes = places_offered(tables), event_sizes(tables)
    own = offered.join(sizes, ["load_id", "event_id"], "left").groupBy("load_id", "table_name", "group_id").agg(
        F.max(F.coalesce("most", "size")).alias("most"), F.max("event_id").alias("event_id"))
    facts = {
        "taken": every.join(shared, ["kind", "value"], "left_semi"), "needed": needed,
        "places": places.unionByName(places_used(stored).join(groups, ["table_name", "group_id"], "left_semi")).join(
            own, ["load_id", "table_name", "group_id"], "left"),
        "offered": offered.unionByName(places_offered(stored)).join(groups, ["table_name", "group_id"], "left_semi"),
        "sizes": sizes.unionByName(event_sizes(stored)),
    }
    facts = dict(zip(facts, run_together([partial(materialize, df, f"load-facts-{name}") for name, df in facts.items()])))

    loads = heads.select("load_id").distinct().withColumn("outcome", F.lit(None).cast("string")).unionByName(before)
    status = decide_loads(loads, broken, facts)
    new = status.join(before.select("load_id"), "load_id", "left_anti")
    final = judge_loads(status, facts).select("load_id", "table_name", "reason").unionByName(broken)
    failures = materialize(final.join(new.where(F.col("outcome") == REJECTED), "load_id", "left_semi")
                           .groupBy("load_id", "table_name", "reason").agg(F.count("*").alias("records")), "load-failures")
    first_rejected = failures.agg(F.min("load_id")).first()[0] if strict else None
    if first_rejected is not None:
        new, failures = new.where(F.col("load_id") < first_rejected), failures.where(F.lit(False))
    return _publish(store, tables, taken, new, failures, first_rejected)


def _publish(store: TableStore, tables: dict[str, DataFrame], taken: DataFrame, new: DataFrame, failures: DataFrame,
             first_rejected: int | None) -> DataFrame:
    """Commit the rows of published loads and the outcomes of all new ones."""
    good = new.where(F.col("outcome") == PUBLISHED).select("load_id")
    rows = {n: df.join(good, "load_id", "left_semi").drop("record_id", "reason") for n, df in tables.items()}
    counts = _union([df.groupBy("load_id").agg(F.count("*").alias("n")) for df in rows.values()]).groupBy("load_id").agg(F.sum("n").alias("n"))
    place = F.array_position(F.array(*map(F.lit, TABLE_NAMES)), F.col("table_name"))
    failed = failures.groupBy("load_id").agg(F.min_by("table_name", F.when(place > 0, place).otherwise(len(TABLE_NAMES) + 1)).alias("failed_table"))
    outcomes = materialize(new.join(counts, "load_id", "left").join(failed, "load_id", "left").select(
        "load_id", "outcome", "failed_table", F.coalesce("n", F.lit(0)).cast("long").alias("row_count")), "load-results")
    if not outcomes.isEmpty():
        largest = _union([df.agg(F.max("id").alias("id")).select(F.lit(n).alias("name"), "id") for n, df in rows.items() if "id" in df.columns])
        known = next((c["notes"]["largest_ids"] for c in reversed(store.commits())), {})
        ids = {r["name"]: max(r["id"] or 0, known.get(r["name"], 0)) for r in largest.collect()}
        span = outcomes.agg(F.min("load_id"), F.max("load_id")).first()
        store.commit(f"loads {span[0]} to {span[1]}", {
            **rows, "stored_key": taken.drop("rows").join(good, "load_id", "left_semi"), "load_outcome": outcomes, "load_failure": failures},
            notes={"largest_ids": ids})
    if first_rejected is not None:
        raise LoadRejected(f"load {first_rejected} has failing records; earlier loads are published")
    return outcomes


def run_load_event_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load all files handed in, into a new store by default."""
    return load_event_files(read_table(spark, folder, "load_record"), target or work_dir(spark, "event-store"))
