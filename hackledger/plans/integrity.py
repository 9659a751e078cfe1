"""Schema enforcement as set-based jobs: types, required columns, checks, keys, references.

A database enforces these one row at a time as rows arrive. Here each rule is
one pass over a table: a filter, an aggregation or a join, driven by the
``TableSpec`` declarations in ``hackledger.schema``. Every rule has two forms:

* a *report* that counts or lists violations (one small row per rule);
* a *quarantine* that splits a table into accepted rows and rejected rows
  carrying the rule name as ``reason``, for the load job.

The ``run_*`` jobs of the rules return the report and write the offending rows
to ``<target>/quarantine.parquet`` (a fresh folder by default): table_name,
reason, the row as JSON and how many copies of it there are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackledger.functions.core import is_stage, utc_timestamp
from hackledger.operators.running import global_row_number
from hackledger.plans import sqlfrag as q
from hackledger.schema import MAX_SCORE, SPECS, TABLE_NAMES, TableSpec
from hackledger.session import materialize, run_together, work_dir
from hackledger.sources.parquet import write_table
from hackledger.sources.tables import read_table

Tables = Mapping[str, DataFrame]


def read_record_tables(spark: SparkSession, folder: str, names=TABLE_NAMES) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_key(spec: TableSpec) -> Column:
    """Text identifying a row: its id, or its composite key joined by commas."""
    if spec.primary_key == ("id",):
        return F.col("id").cast("string")
    return F.concat_ws(",", *[F.col(c).cast("string") for c in spec.primary_key])


def write_quarantine(rejected: Sequence[tuple[str, DataFrame]], target: str) -> None:
    """Write rejected rows, given as (table name, rows with ``reason``), as one dataset in ``target``.

    A ``copies`` column says how many equal rows one row stands for (absent: one).
    """
    parts = []
    for name, df in rejected:
        columns = [c for c in df.columns if c not in ("reason", "copies")]
        parts.append(df.select(
            F.lit(name).alias("table_name"), "reason",
            F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row"),
            (F.col("copies") if "copies" in df.columns else F.lit(1)).cast("long").alias("copies")))
    write_table(_union_all(parts), target, "quarantine")


def failing_rows(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Rows for which any rule's condition is true; ``reason`` lists the names of those rules."""
    reason = F.concat_ws(",", *[F.when(failed, F.lit(name)) for name, failed in rules])
    return df.withColumn("reason", reason).where(F.col("reason") != "")


# ---------------------------------------------------------------------------
# Required columns
# ---------------------------------------------------------------------------


def check_not_null(tables: Tables) -> DataFrame:
    """Rows holding NULL in each required column: one row per (table, column), zeros included."""
    parts = []
    for name in TABLE_NAMES:
        spec = SPECS[name]
        counts = tables[name].agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c)
                                    for c in spec.required])
        stack = ", ".join(f"'{c}', `{c}`" for c in spec.required)
        parts.append(counts.selectExpr(
            f"'{name}' AS table_name",
            f"stack({len(spec.required)}, {stack}) AS (column_name, null_rows)"))
    return _union_all(parts).select("table_name", "column_name",
                                    F.col("null_rows").cast("long"))


def run_check_not_null(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Count NULLs in required columns; rows holding one are quarantined with the column names."""
    tables = read_record_tables(spark, folder)
    write_quarantine([(n, failing_rows(df, [(c, F.col(c).isNull()) for c in SPECS[n].required]))
                      for n, df in tables.items()], target or work_dir(spark, "not-null"))
    return check_not_null(tables)


def _not_null_sql() -> str:
    parts = []
    for name in TABLE_NAMES:
        for c in SPECS[name].required:
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, "
                         f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {name}")
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()

# ---------------------------------------------------------------------------
# Row checks
# ---------------------------------------------------------------------------


def check_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows failing each declared check (a NULL check result passes), tagged with the check name."""
    parts = [df.where(~F.coalesce(F.expr(c.sql), F.lit(True))).withColumn("reason", F.lit(c.name))
             for c in spec.checks]
    return _union_all(parts)


def check_predicates(tables: Tables) -> DataFrame:
    """Distinct (table, row id, check) for every failed row check of the schema."""
    parts = []
    for name in ("hackathon", "mentor", "evaluation"):
        v = check_violations(tables[name], SPECS[name])
        parts.append(v.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"),
                              F.col("reason").alias("check_name")))
    return _union_all(parts).distinct()


def run_check_predicates(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """List failed row checks; the failing rows are quarantined with the check names."""
    tables = read_record_tables(spark, folder, ("hackathon", "mentor", "evaluation"))
    write_quarantine([(n, failing_rows(df, [(c.name, ~F.coalesce(F.expr(c.sql), F.lit(True)))
                                            for c in SPECS[n].checks]))
                      for n, df in tables.items()], target or work_dir(spark, "row-checks"))
    return check_predicates(tables)


CHECK_PREDICATES_SQL = """
SELECT DISTINCT 'hackathon' AS table_name, id AS row_id, 'team_size_range' AS check_name FROM hackathon
WHERE NOT COALESCE(max_team_size BETWEEN 2 AND 10, TRUE)
UNION SELECT DISTINCT 'hackathon', id, 'date_order' FROM hackathon WHERE NOT COALESCE(end_date > start_date, TRUE)
UNION SELECT DISTINCT 'mentor', id, 'max_teams_positive' FROM mentor WHERE NOT COALESCE(max_teams > 0, TRUE)
UNION SELECT DISTINCT 'evaluation', id, 'score_range' FROM evaluation WHERE NOT COALESCE(score BETWEEN 0 AND 100, TRUE)
"""

# ---------------------------------------------------------------------------
# Declared types
# ---------------------------------------------------------------------------

_CONFORM_TABLES = ("hackathon", "track", "participant", "team", "team_participant", "mentor",
                   "project", "project_status_history", "judge", "evaluation")


def type_rules(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """(column, reason, condition that a value does not fit its declared type) for one table."""
    rules = [(c, "too_long", F.length(c) > limit) for c, limit in spec.max_length.items()]
    if spec.name == "evaluation":
        rules.append(("score", "overflow",
                      F.abs(F.col("score")) > F.lit(MAX_SCORE).cast("decimal(4,2)")))
    return rules + [(c, "bad_label", F.col(c).isNotNull() & ~is_stage(c)) for c in spec.stage_columns]


def type_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Values that do not fit the declared types: one row per (row, column) with a reason."""
    items = F.array_compact(F.array(*[
        F.when(failed, F.struct(F.lit(c).alias("column_name"), F.lit(reason).alias("reason")))
        for c, reason, failed in type_rules(spec)]))
    return (df.select(row_key(spec).alias("row_key"), F.explode(items).alias("_v"))
            .select("row_key", "_v.column_name", "_v.reason"))


def conform_types(tables: Tables) -> DataFrame:
    """Distinct (table, row key, column, reason) for over-long text, score overflow, bad labels."""
    parts = [type_violations(tables[n], SPECS[n]).select(F.lit(n).alias("table_name"), "*")
             for n in _CONFORM_TABLES]
    return _union_all(parts).distinct()


def run_conform_types(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """List values that do not fit their types; their rows are quarantined as ``reason:column``."""
    tables = read_record_tables(spark, folder, _CONFORM_TABLES)
    write_quarantine([(n, failing_rows(df, [(f"{reason}:{c}", failed)
                                            for c, reason, failed in type_rules(SPECS[n])]))
                      for n, df in tables.items() if type_rules(SPECS[n])],
                     target or work_dir(spark, "types"))
    return conform_types(tables)


def _conform_sql() -> str:
    parts = []
    for n in _CONFORM_TABLES:
        spec = SPECS[n]
        key = ("CAST(id AS VARCHAR)" if spec.primary_key == ("id",) else
               "concat_ws(',', " + ", ".join(f"CAST({c} AS VARCHAR)" for c in spec.primary_key) + ")")
        for c, limit in spec.max_length.items():
            parts.append(f"SELECT DISTINCT '{n}' AS table_name, {key} AS row_key, '{c}' AS column_name, "
                         f"'too_long' AS reason FROM {n} WHERE length({c}) > {limit}")
        for c in spec.stage_columns:
            parts.append(f"SELECT DISTINCT '{n}', {key}, '{c}', 'bad_label' FROM {n} "
                         f"WHERE {c} IS NOT NULL AND {c} NOT IN {q.STAGE_IN_SQL}")
    parts.append("SELECT DISTINCT 'evaluation', CAST(id AS VARCHAR), 'score', 'overflow' "
                 "FROM evaluation WHERE abs(score) > 99.99")
    return "\nUNION\n".join(parts)


CONFORM_TYPES_SQL = _conform_sql()

# ---------------------------------------------------------------------------
# Keys
# ---------------------------------------------------------------------------


def mark_shared(df: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """``df`` with ``_shared``: for each key, whether other rows may have its value; NULL if the key has a NULL.

    Values are compared by their hashes, so only hashes are shuffled and not
    whole rows. Two values with one hash count as shared: whoever needs to know
    compares the values themselves, which are few.
    """
    if "_shared" in df.columns:
        return df
    hashes = [F.when(reduce(Column.__and__, [F.col(c).isNotNull() for c in key]), F.xxhash64(*key)) for key in keys]
    shared = materialize(df.select(F.posexplode(F.array(*hashes)).alias("_key", "_hash")).where("_hash IS NOT NULL")
                         .groupBy("_key", "_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"), "shared-keys")
    out = df
    for i, value in enumerate(hashes):
        out = out.join(shared.where(F.col("_key") == i).select(F.col("_hash").alias(f"_hash{i}")), value == F.col(f"_hash{i}"), "left")
    return out.select(*df.columns, F.array(*[F.when(value.isNotNull(), F.col(f"_hash{i}").isNotNull())
                                             for i, value in enumerate(hashes)]).alias("_shared"))


def _any_key(shared: bool) -> Column:
    return F.coalesce(F.array_contains("_shared", F.lit(shared)), F.lit(False))


def check_unique(tables: Tables) -> DataFrame:
    """Rows repeating a key value, for every primary and unique key; NULL keys never collide."""
    def count(name: str) -> DataFrame:
        spec = SPECS[name]
        aggs = []
        for i, key in enumerate(spec.keys):
            tup, shared = F.struct(*key) if len(key) > 1 else F.col(key[0]), F.col("_shared")[i]
            aggs.append((F.count(F.when(shared, 1)) - F.count_distinct(F.when(shared, tup))).alias(f"k{i}"))
        counts = mark_shared(tables[name], spec.keys).where(_any_key(True)).agg(*aggs)
        stack = ", ".join(f"'{','.join(k)}', k{i}" for i, k in enumerate(spec.keys))
        return counts.selectExpr(
            f"'{name}' AS table_name",
            f"stack({len(spec.keys)}, {stack}) AS (key_columns, duplicate_rows)")

    return _union_all(run_together([partial(count, name) for name in TABLE_NAMES])).select(
        "table_name", "key_columns", F.col("duplicate_rows").cast("long"))


def mark_repeats(df: DataFrame, keys: Sequence[Sequence[str]], order: Sequence[str]) -> DataFrame:
    """Distinct rows with their number of ``copies`` and a ``reason`` (NULL: first arrival of all keys).

    Rows arrive by ``order``, ties by their other columns. Keys with a NULL never
    collide. Rows that already have a ``reason`` keep it and don't take a key.
    Keys are taken in turn: a row rejected for one key doesn't hold the next.
    Equal rows are counted, and only the keys that repeat are joined back, so a
    value with very many rows is never gathered in one task. Rows that share no
    key value are accepted where they are, without being shuffled. ``df`` is
    read several times.
    """
    if "reason" not in df.columns:
        df = df.withColumn("reason", F.lit(None).cast("string"))
    df = mark_shared(df, keys)
    columns = [c for c in df.columns if c not in ("reason", "_shared")]
    alone = F.col("reason").isNull() & _any_key(False) & ~_any_key(True)
    rows = df.where(~alone).groupBy(*columns, "reason").agg(F.count(F.lit(1)).alias("copies"))
    place = F.struct(*order, *[c for c in columns if c not in order])
    out = rows
    accepted = F.col("reason").isNull()
    for i, key in enumerate(keys):
        firsts = (out.where("reason IS NULL").dropna(subset=list(key))
                  .groupBy(*[F.col(c).alias(f"_{i}_{c}") for c in key])
                  .agg(F.min(F.when(accepted, place)).alias(f"_first{i}"), F.count(F.lit(1)).alias("_rows"))
                  .where("_rows > 1").drop("_rows"))
        same = [F.col(c) == F.col(f"_{i}_{c}") for c in key]
        out = (out.join(firsts, same, "left")
               .withColumn(f"_later{i}", F.when(place > F.col(f"_first{i}"), F.lit("unique:" + ",".join(key))))
               .drop(f"_first{i}", *[f"_{i}_{c}" for c in key]))
        accepted = accepted & F.col(f"_later{i}").isNull()
    repeated = F.nullif(F.concat_ws(";", *[f"_later{i}" for i in range(len(keys))]), F.lit(""))
    marked = materialize(out.select(*columns, "copies", F.coalesce("reason", repeated).alias("reason")), "repeats")
    return marked.unionByName(df.where(alone).select(*columns, F.lit(1).cast("long").alias("copies"), "reason"))


def split_repeats(marked: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Accepted rows, and rejected ones with ``reason`` and ``copies``, of what ``mark_repeats`` returned.

    Of equal rows one is accepted and the others are rejected for repeating
    ``key``, unless the key has a NULL: then all of them are accepted.
    """
    columns = [c for c in marked.columns if c not in ("reason", "copies")]
    complete = F.lit(True)
    for c in key:
        complete = complete & F.col(c).isNotNull()
    first = F.col("reason").isNull()
    kept = marked.where(first).select(*columns, F.explode(F.sequence(
        F.lit(1), F.when(complete, 1).otherwise(F.col("copies").cast("int")))).alias("_copy")).drop("_copy")
    rejected = (marked.where(~first | (complete & (F.col("copies") > 1)))
                .withColumn("copies", F.col("copies") - first.cast("int"))
                .withColumn("reason", F.coalesce("reason", F.lit("unique:" + ",".join(key)))))
    return kept, rejected


def run_check_unique(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Count repeated keys; write each table with only first arrivals, and quarantine the other rows.

    A row stays if it is the first arrival, by primary key, of all its keys.
    """
    target = target or work_dir(spark, "unique")
    tables = read_record_tables(spark, folder)

    def split(name: str) -> tuple[DataFrame, DataFrame]:
        spec = SPECS[name]
        shared = mark_shared(tables[name], spec.keys)
        kept, others = split_repeats(mark_repeats(shared, spec.keys, spec.primary_key), spec.primary_key)
        write_table(kept, target, name)
        return shared, others

    done = dict(zip(tables, run_together([partial(split, name) for name in tables])))
    write_quarantine([(name, others) for name, (_, others) in done.items()], target)
    return check_unique({name: shared for name, (shared, _) in done.items()})


def _unique_sql() -> str:
    parts = []
    for name in TABLE_NAMES:
        for key in SPECS[name].keys:
            cond = " AND ".join(f"{c} IS NOT NULL" for c in key)
            parts.append(f"SELECT '{name}' AS table_name, '{','.join(key)}' AS key_columns, "
                         f"(SELECT COUNT(*) FROM {name} WHERE {cond}) - "
                         f"(SELECT COUNT(*) FROM (SELECT DISTINCT {', '.join(key)} FROM {name} "
                         f"WHERE {cond})) AS duplicate_rows")
    return "\nUNION ALL\n".join(parts)


CHECK_UNIQUE_SQL = _unique_sql()


def unique_violations(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Keep the first arrival (by ``order``) of each complete key value; reject the others."""
    return split_repeats(mark_repeats(df, [key], order), key)


# ---------------------------------------------------------------------------
# References
# ---------------------------------------------------------------------------

REFERENCES = tuple((child.name, fk) for child in SPECS.values() if child.name in TABLE_NAMES
                   for fk in child.foreign_keys)


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str = "id") -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row (an anti join)."""
    keys = parent.select(F.col(parent_column).alias("_ref"))
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_ref"), "left_anti"))


def check_foreign_keys(tables: Tables) -> DataFrame:
    """Orphan child rows for each of the schema's references, zeros included."""
    parts = []
    for child, fk in REFERENCES:
        n = orphans(tables[child], fk.column, tables[fk.parent], fk.parent_column).agg(
            F.count(F.lit(1)).alias("orphan_rows"))
        parts.append(n.select(F.lit(f"{child}.{fk.column}").alias("child"),
                              F.lit(f"{fk.parent}.{fk.parent_column}").alias("parent"),
                              F.col("orphan_rows").cast("long")))
    return _union_all(parts)


def run_check_foreign_keys(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Count orphans; each is quarantined once for every reference that matches no parent."""
    tables = read_record_tables(spark, folder)
    write_quarantine([(child, orphans(tables[child], fk.column, tables[fk.parent], fk.parent_column)
                       .withColumn("reason", F.lit(fk.column))) for child, fk in REFERENCES],
                     target or work_dir(spark, "references"))
    return check_foreign_keys(tables)


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{fk.column}' AS child, '{fk.parent}.{fk.parent_column}' AS parent, "
    f"COUNT(*) AS orphan_rows FROM {c} WHERE {fk.column} IS NOT NULL AND {fk.column} NOT IN "
    f"(SELECT {fk.parent_column} FROM {fk.parent} WHERE {fk.parent_column} IS NOT NULL)"
    for c, fk in REFERENCES)


def tag_references(df: DataFrame, spec: TableSpec, parents: Tables) -> DataFrame:
    """``df`` with ``dangling``: the first reference that matches no parent row (NULL references pass)."""
    refs = [F.lit(None).cast("string")]
    tagged = df
    for i, fk in enumerate(spec.foreign_keys):
        keys = (parents[fk.parent].select(F.col(fk.parent_column).alias(f"_ref{i}")).distinct()
                .withColumn(f"_hit{i}", F.lit(True)))
        tagged = tagged.join(keys, F.col(fk.column) == F.col(f"_ref{i}"), "left").drop(f"_ref{i}")
        refs.append(F.when(F.col(fk.column).isNotNull() & F.col(f"_hit{i}").isNull(),
                           F.lit(f"reference:{fk.column}")))
    return tagged.select(*df.columns, F.coalesce(*refs).alias("dangling"))


def reference_violations(df: DataFrame, spec: TableSpec, parents: Tables) -> tuple[DataFrame, DataFrame]:
    """Split into (accepted, rejected) by the table's references to the given parent tables."""
    tagged = tag_references(df, spec, parents).withColumnRenamed("dangling", "reason")
    return (tagged.where(F.col("reason").isNull()).drop("reason"),
            tagged.where(F.col("reason").isNotNull()))


# ---------------------------------------------------------------------------
# Defaults, cascading delete, ids
# ---------------------------------------------------------------------------


def apply_defaults(df: DataFrame, spec: TableSpec, now: str) -> DataFrame:
    """Add the columns a load file omits, with their declared defaults; present columns are kept.

    An explicit NULL in a present column stays NULL: defaults apply only to
    columns missing from the input altogether. ``now`` is one timestamp for the
    whole run, used for every load-time default.
    """
    out = df
    types = dict(spec.columns)
    for c, value in spec.defaults.items():
        if c not in out.columns:
            out = out.withColumn(c, F.lit(value).cast(types[c]))
    ts = utc_timestamp(now)
    for c in spec.now_defaults:
        if c not in out.columns:
            out = out.withColumn(c, ts)
    ordered = [c for c in spec.column_names if c in out.columns]
    return out.select(*ordered, *[c for c in out.columns if c not in ordered])


DEFAULT_NOW = "2026-01-01 00:00:00"


def run_apply_defaults(spark: SparkSession, folder: str, now: str = DEFAULT_NOW) -> DataFrame:
    return apply_defaults(read_table(spark, folder, "project"), SPECS["project"], now)


APPLY_DEFAULTS_SQL = f"""
SELECT id, team_id, title, description, repo_url, current_status,
       TIMESTAMPTZ '{DEFAULT_NOW}+00' AS created_at, TIMESTAMPTZ '{DEFAULT_NOW}+00' AS updated_at
FROM project
"""


def delete_cascade(team: DataFrame, team_participant: DataFrame, team_mentor: DataFrame,
                   project: DataFrame, team_ids: Sequence[int]) -> dict[str, DataFrame]:
    """Delete teams with their memberships and mentor links; refuse teams that have a project.

    Returns ``outcome`` (team_id, outcome, memberships_removed,
    mentor_links_removed) and the three tables after the deletion.
    """
    spark = team.sparkSession
    req = spark.createDataFrame([(int(t),) for t in dict.fromkeys(team_ids)], "team_id long")
    exists = team.select(F.col("id").alias("team_id")).distinct().withColumn("_exists", F.lit(True))
    owned = project.select("team_id").distinct().withColumn("_owned", F.lit(True))
    mem = team_participant.groupBy("team_id").agg(F.count(F.lit(1)).alias("_m"))
    men = team_mentor.groupBy("team_id").agg(F.count(F.lit(1)).alias("_t"))
    r = (req.join(exists, "team_id", "left").join(owned, "team_id", "left")
         .join(mem, "team_id", "left").join(men, "team_id", "left"))
    outcome = (F.when(F.col("_exists").isNull(), F.lit("not_found"))
               .when(F.col("_owned").isNotNull(), F.lit("refused")).otherwise(F.lit("deleted")))
    deleted = F.col("outcome") == "deleted"
    out = r.withColumn("outcome", outcome).select(
        "team_id", "outcome",
        F.when(deleted, F.coalesce("_m", F.lit(0))).otherwise(F.lit(0)).cast("long")
        .alias("memberships_removed"),
        F.when(deleted, F.coalesce("_t", F.lit(0))).otherwise(F.lit(0)).cast("long")
        .alias("mentor_links_removed"))
    gone = out.where(deleted).select(F.col("team_id").alias("_gone"))
    return {
        "outcome": out,
        "team": team.join(gone, F.col("id") == F.col("_gone"), "left_anti"),
        "team_participant": team_participant.join(gone, F.col("team_id") == F.col("_gone"), "left_anti"),
        "team_mentor": team_mentor.join(gone, F.col("team_id") == F.col("_gone"), "left_anti"),
    }


# Teams asked to be deleted by the registered job: ordinary, busy and unknown ids.
DEFAULT_DELETE_TEAMS = (1, 2, 3, 7, 11, 12, 13, 40, 41, 999_999_999)


def run_delete_cascade(spark: SparkSession, folder: str, team_ids: Sequence[int] = DEFAULT_DELETE_TEAMS,
                       target: str | None = None) -> DataFrame:
    """Delete teams and write the three tables without the deleted rows to ``target``."""
    t = read_record_tables(spark, folder, ("team", "team_participant", "team_mentor", "project"))
    out = delete_cascade(t["team"], t["team_participant"], t["team_mentor"], t["project"], team_ids)
    target = target or work_dir(spark, "deleted-teams")
    for name in ("team", "team_participant", "team_mentor"):
        write_table(out[name], target, name)
    return out["outcome"]


DELETE_CASCADE_SQL = f"""
WITH r AS (SELECT DISTINCT unnest({list(DEFAULT_DELETE_TEAMS)}::BIGINT[]) AS team_id),
     o AS (SELECT r.team_id,
                  CASE WHEN NOT EXISTS (SELECT 1 FROM team t WHERE t.id = r.team_id) THEN 'not_found'
                       WHEN EXISTS (SELECT 1 FROM project p WHERE p.team_id = r.team_id) THEN 'refused'
                       ELSE 'deleted' END AS outcome FROM r)
SELECT team_id, outcome,
       CASE WHEN outcome = 'deleted' THEN (SELECT COUNT(*) FROM team_participant x WHERE x.team_id = o.team_id) ELSE 0 END
         AS memberships_removed,
       CASE WHEN outcome = 'deleted' THEN (SELECT COUNT(*) FROM team_mentor x WHERE x.team_id = o.team_id) ELSE 0 END
         AS mentor_links_removed
FROM o
"""


def delete_records(tables: Tables, requests: DataFrame) -> dict[str, DataFrame]:
    """Delete events, tracks and projects with their tracks or history, unless other rows refer to them.

    ``requests`` has ``table_name`` and ``id``; each is judged alone. Returns
    ``outcome`` (not_found, refused or deleted, and the dependent rows removed)
    and the four tables after the deletion. A participant or team holds its
    event, a team holds its track and that track's event, a score its project.
    """
    def named(df: DataFrame, table: str, column: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.col(column).alias("id")).where("id IS NOT NULL")

    team, track = tables["team"], tables["track"]
    used_tracks = track.join(team.select(F.col("track_id").alias("_used")), F.col("id") == F.col("_used"), "left_semi")
    key = ["table_name", "id"]
    found = _union_all([named(tables[n], n, "id") for n in ("hackathon", "track", "project")]).distinct()
    held = _union_all([named(tables["participant"], "hackathon", "hackathon_id"),
                       named(team, "hackathon", "hackathon_id"), named(used_tracks, "hackathon", "hackathon_id"),
                       named(team, "track", "track_id"), named(tables["evaluation"], "project", "project_id")]).distinct()
    dependents = _union_all([named(track, "hackathon", "hackathon_id"),
                             named(tables["project_status_history"], "project", "project_id")])
    r = (requests.select(*key).distinct()
         .join(found.withColumn("_found", F.lit(True)), key, "left")
         .join(held.withColumn("_held", F.lit(True)), key, "left")
         .join(dependents.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")), key, "left"))
    outcome = (F.when(F.col("_found").isNull(), "not_found").when(F.col("_held").isNotNull(), "refused")
               .otherwise("deleted"))
    removed = F.when(F.col("outcome") == "deleted", F.coalesce("_rows", F.lit(0))).otherwise(0).cast("long")
    out = materialize(r.withColumn("outcome", outcome).select(*key, "outcome", removed.alias("dependents_removed")),
                      "deletions")

    def without(name: str, column: str, parent: str) -> DataFrame:
        gone = out.where((F.col("outcome") == "deleted") & (F.col("table_name") == parent)).select(
            F.col("id").alias("_gone"))
        df = after.get(name, tables[name])
        return df.join(gone, F.col(column) == F.col("_gone"), "left_anti")

    after: dict[str, DataFrame] = {}
    for name, column, parent in (("hackathon", "id", "hackathon"), ("track", "id", "track"),
                                 ("track", "hackathon_id", "hackathon"), ("project", "id", "project"),
                                 ("project_status_history", "project_id", "project")):
        after[name] = without(name, column, parent)
    return {"outcome": out} | after


def run_delete_events_and_projects(spark: SparkSession, folder: str, requests: DataFrame | None = None,
                                   target: str | None = None) -> DataFrame:
    """Delete the requested records (all events, tracks and projects by default) and write the four tables."""
    tables = read_record_tables(spark, folder, ("hackathon", "track", "project", "project_status_history",
                                                "participant", "team", "evaluation"))
    if requests is None:
        requests = _union_all([tables[n].select(F.lit(n).alias("table_name"), "id")
                               for n in ("hackathon", "track", "project")])
    out = delete_records(tables, requests)
    target = target or work_dir(spark, "deleted-records")
    for name in ("hackathon", "track", "project", "project_status_history"):
        write_table(out[name], target, name)
    return out["outcome"]


DELETE_EVENTS_AND_PROJECTS_SQL = """
SELECT 'hackathon' AS table_name, h.id,
       CASE WHEN held THEN 'refused' ELSE 'deleted' END AS outcome,
       CASE WHEN held THEN 0 ELSE (SELECT COUNT(*) FROM track k WHERE k.hackathon_id = h.id) END AS dependents_removed
FROM (SELECT DISTINCT id, EXISTS (SELECT 1 FROM participant p WHERE p.hackathon_id = x.id)
        OR EXISTS (SELECT 1 FROM team t WHERE t.hackathon_id = x.id)
        OR EXISTS (SELECT 1 FROM team t JOIN track k ON k.id = t.track_id WHERE k.hackathon_id = x.id) AS held
      FROM hackathon x) h
UNION ALL
SELECT DISTINCT 'track', k.id,
       CASE WHEN EXISTS (SELECT 1 FROM team t WHERE t.track_id = k.id) THEN 'refused' ELSE 'deleted' END, 0
FROM track k
UNION ALL
SELECT 'project', p.id, CASE WHEN held THEN 'refused' ELSE 'deleted' END,
       CASE WHEN held THEN 0 ELSE (SELECT COUNT(*) FROM project_status_history s WHERE s.project_id = p.id) END
FROM (SELECT DISTINCT id, EXISTS (SELECT 1 FROM evaluation e WHERE e.project_id = x.id) AS held FROM project x) p
"""


def assign_ids(new_rows: DataFrame, order: str, existing: DataFrame, id_column: str = "id",
               bucket_width: int = 1 << 16) -> DataFrame:
    """Number ``new_rows`` upward from the largest stored id, in ``order`` (unique), gap-free.

    The row with the k-th smallest ``order`` gets ``max(existing.id) + k``
    (0 + k when nothing is stored). Numbering uses bucketed counts, not a
    single-partition window, so it scales with the number of rows.
    """
    top = existing.agg(F.coalesce(F.max(id_column), F.lit(0)).cast("long")).scalar()
    numbered = global_row_number(new_rows, order, bucket_width, "_k")
    return numbered.withColumn(id_column, top + F.col("_k")).drop("_k")


def run_assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    cr = read_table(spark, folder, "change_request")
    new = cr.where(F.col("kind") == "submit_evaluation").select("seq").distinct()
    return assign_ids(new, "seq", read_table(spark, folder, "evaluation")).select("seq", "id")


ASSIGN_IDS_SQL = """
SELECT seq, (SELECT COALESCE(MAX(id), 0) FROM evaluation) + ROW_NUMBER() OVER (ORDER BY seq) AS id
FROM (SELECT DISTINCT seq FROM change_request WHERE kind = 'submit_evaluation')
"""
