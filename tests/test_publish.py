"""Publishing clean rows: outcomes against a row-by-row model, and the laws of what is kept."""

from __future__ import annotations

from collections import Counter

import pytest

from hackledger.plans.load import load_dataset
from hackledger.plans.publish import RowRejected, judge_rows, publish_clean_tables, run_publish_clean_tables
from hackledger.schema import SPECS, STAGES, TABLES
from hackledger.sources.parquet import export_tables
from hackledger.sources.store import TableStore
from hackledger.sources.tables import read_table
from tests.helpers import array_items


def _valid(row, spec):
    text = [row[c] for c in ("skills", "expertise") if c in row and row[c] is not None]
    return (all(row[c] is not None for c in spec.required) and all(len(row[c] or "") <= n for c, n in spec.max_length.items())
            and all(row[c] in STAGES for c in spec.stage_columns)
            and (spec.name != "hackathon" or 2 <= row["max_team_size"] <= 10 and row["end_date"] > row["start_date"])
            and (spec.name != "mentor" or row["max_teams"] > 0) and (spec.name != "evaluation" or 0 <= row["score"] <= 99.99)
            and all(array_items(t) or t.strip().strip("{}").strip().upper() in ("", "NULL") and t.strip()[:1] == "{" for t in text))


def one_by_one(tables):
    """Number of rows by table and outcome, taking one row after another in order of ids."""
    counts, kept = Counter(), {}
    for spec in TABLES:
        taken, places, rows = [set() for _ in spec.keys], Counter(), []
        for row in sorted(tables[spec.name], key=lambda r: [(r[c] is not None, r[c]) for c in spec.primary_key]):
            keys = [tuple(row[c] for c in key) for key in spec.keys]
            group = {"team_participant": "team_id", "team_mentor": "mentor_id"}.get(spec.name)
            if not _valid(row, spec):
                outcome = "invalid"
            elif any(row[fk.column] is not None and row[fk.column] not in kept[fk.parent] for fk in spec.foreign_keys):
                outcome = "orphan"
            elif any(None not in k and k in t for k, t in zip(keys, taken)):
                outcome = "repeated"
            else:
                outcome = "kept"
                for k, t in zip(keys, taken):
                    t.add(k)
                if group:
                    places[row[group]] += 1
                    most = (kept["mentor"][row[group]]["max_teams"] if group == "mentor_id" else
                            kept["hackathon"][kept["team"][row[group]]["hackathon_id"]]["max_team_size"])
                    outcome = "kept" if places[row[group]] <= most else "over_quota"
            counts[spec.name, outcome] += 1
            if outcome == "kept":
                rows.append(row)
        kept[spec.name] = {r.get("id", i): r for i, r in enumerate(rows)}
    return counts


@pytest.mark.parametrize("which", ["odd", "sf0001"])
def test_outcomes_and_laws(spark, request, scratch, which):
    folder = request.getfixturevalue(which)
    got = {(r.table_name, r.outcome): r.row_count for r in run_publish_clean_tables(spark, folder, f"{scratch}/store").collect()}
    raw = {s.name: read_table(spark, folder, s.name) for s in TABLES}
    assert got == one_by_one({n: [r.asDict() for r in df.collect()] for n, df in raw.items()})

    store = TableStore(spark, f"{scratch}/store")
    clean = {n: store.read(n, df.schema) for n, df in raw.items()}
    for name, df in raw.items():
        aside = store.read(f"{name}_quarantine", df.schema.add("copies", "long").add("outcome", "string").add("rule", "string"))
        every = Counter(tuple(r) for r in clean[name].collect())
        for r in aside.collect():
            assert r.rule and r.outcome != "kept"
            every[tuple(r)[:-3]] += r.copies
        assert every == Counter(tuple(r) for r in df.collect()), name
    if which == "sf0001":
        export_tables(spark, clean, f"{scratch}/clean")
        assert all(r.published for r in load_dataset(spark, f"{scratch}/clean", f"{scratch}/loaded").collect())
        again = publish_clean_tables(clean, f"{scratch}/again", strict=True).collect()
        assert {(r.table_name, r.outcome): r.row_count for r in again} == {k: n for k, n in got.items() if k[1] == "kept"}


def test_strict_mode_publishes_nothing(spark, sf0001, scratch):
    with pytest.raises(RowRejected, match="nothing is published"):
        run_publish_clean_tables(spark, sf0001, scratch, strict=True)
    assert TableStore(spark, scratch).commits() == []


def test_empty_tables(spark, scratch):
    none = {s.name: spark.createDataFrame([], SPECS[s.name].schema) for s in TABLES}
    assert publish_clean_tables(none, scratch).isEmpty()
    assert TableStore(spark, scratch).read("team", SPECS["team"].schema).isEmpty()


def test_judged_rows_are_not_shuffled_again(spark):
    rows = spark.range(1000).selectExpr("id", "concat('Judge ', id) AS full_name", "concat(id, '@example.com') AS email")
    judged = judge_rows(rows, SPECS["judge"], {})
    assert "hashpartitioning" not in judged._jdf.queryExecution().executedPlan().toString()
    assert judged.where("outcome = 'kept'").count() == 1000
