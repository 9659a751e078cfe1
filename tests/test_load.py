"""The all-or-nothing load: a clean made-up dataset is published, one bad row blocks publishing."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from hackledger.plans.load import load_dataset, published_version, tag_rows
from hackledger.schema import SPECS
from hackledger.sources.parquet import write_csv_tables, write_parquet
from hackledger.sources.tables import read_table, table_path


def _clean_tables(spark):
    # A small made-up dataset that satisfies every rule of the schema.
    t = dt.datetime(2024, 1, 1, 12, 0, 0)
    rows = {
        "hackathon": [(1, "Spring Jam", 1, dt.date(2024, 3, 1), dt.date(2024, 3, 3), "Lisbon", 3)],
        "track": [(1, 1, "AI", None), (2, 1, "Web", "sites")],
        "participant": [(1, 1, "Ann", "ann@x.io", '{"Go"}', None, "PT", t),
                        (2, 1, "Bo", "bo@x.io", "{}", None, "PT", t),
                        (3, 1, "Cy", "cy@x.io", None, None, None, t)],
        "team": [(1, 1, 1, "Alpha"), (2, 1, 2, "Beta")],
        "team_participant": [(1, 1, "Lead"), (1, 2, "Member"), (2, 3, "Lead")],
        "mentor": [(1, "Mo", "mo@x.io", None, "Acme", 2)],
        "team_mentor": [(1, 1), (2, 1)],
        "project": [(1, 1, "Bot", None, None, "Delivered"), (2, 2, "Site", None, None, "Idea")],
        "project_status_history": [(1, 1, "Idea", t, "system", None), (2, 1, "Delivered", t, "system", None)],
        "judge": [(1, "Jo", "jo@x.io", None)],
        "evaluation": [(1, 1, 1, Decimal("88.50"), "good")],
    }
    return {n: spark.createDataFrame(r, SPECS[n].schema) for n, r in rows.items()}


def _write(spark, tables, folder):
    for n, df in tables.items():
        write_parquet(df, table_path(folder, n))


def test_clean_load_is_published(spark, scratch):
    src, target = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    _write(spark, _clean_tables(spark), src)
    out = {r.table_name: r for r in load_dataset(spark, src, target, "2024-05-01 00:00:00").collect()}
    assert all(r.published and r.rejected == 0 and r.accepted == r.rows for r in out.values())
    version = published_version(spark, target)
    assert read_table(spark, version, "evaluation").count() == 1
    assert "created_at" in read_table(spark, version, "project").columns


def test_one_bad_row_blocks_publishing(spark, scratch):
    src, target = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    tables = _clean_tables(spark)
    _write(spark, tables, src)
    load_dataset(spark, src, target, "2024-05-01 00:00:00")
    first = published_version(spark, target)
    bad = tables["evaluation"].union(spark.createDataFrame(
        [(2, 2, 1, Decimal("100.00"), None)], SPECS["evaluation"].schema))
    src2 = os.path.join(scratch, "src2")
    _write(spark, dict(tables, evaluation=bad), src2)
    out = {r.table_name: r for r in load_dataset(spark, src2, target, "2024-05-02 00:00:00").collect()}
    assert out["evaluation"].rejected == 1 and not out["evaluation"].published
    assert published_version(spark, target) == first


def test_quota_and_reference_rejections(spark, scratch):
    src, target = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    tables = _clean_tables(spark)
    extra = spark.createDataFrame([(1, 3, "Member"), (1, 99, "Member")], SPECS["team_participant"].schema)
    _write(spark, dict(tables, team_participant=tables["team_participant"].union(extra)), src)
    out = {r.table_name: r for r in load_dataset(spark, src, target, "2024-05-01 00:00:00").collect()}
    # Team 1 holds 2 of 3 places: participant 3 fills it, participant 99 does not exist.
    assert out["team_participant"].accepted == 4 and out["team_participant"].rejected == 1


def test_load_real_tables_rejects_dirt(spark, sf0001, scratch):
    out = {r.table_name: r for r in load_dataset(spark, sf0001, os.path.join(scratch, "o")).collect()}
    assert len(out) == 11
    assert not any(r.published for r in out.values())
    assert all(r.accepted + r.rejected == r.rows == read_table(spark, sf0001, n).count() for n, r in out.items())


def test_csv_files_load_and_an_unparsable_value_blocks_publishing(spark, scratch):
    src, target = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    tables = _clean_tables(spark)
    write_csv_tables(tables, src)
    assert all(r.published for r in load_dataset(spark, src, target, "2024-05-01 00:00:00").collect())
    first = published_version(spark, target)
    for name, df in tables.items():
        loaded = read_table(spark, first, name).select(*df.columns)
        assert loaded.exceptAll(df).count() == 0 and loaded.count() == df.count(), name
    # A made-up judge whose id is not a number.
    broken = tables["judge"].selectExpr("CAST(id AS STRING) AS id", "* EXCEPT (id)").union(
        spark.createDataFrame([("two", "Al", "al@x.io", None)], "id string, full_name string, email string, c string"))
    src2 = os.path.join(scratch, "src2")
    write_csv_tables(dict(tables, judge=broken), src2)
    out = {r.table_name: r for r in load_dataset(spark, src2, target, "2024-05-02 00:00:00").collect()}
    assert out["judge"].rejected == 1 and published_version(spark, target) == first
    bad = spark.read.parquet(f"{target}/versions/*/quarantine.parquet").collect()
    assert [(r.table_name, r.reason) for r in bad] == [("judge", "type:id")]


def test_tagged_rows_are_not_shuffled_again(spark):
    rows = spark.range(1000).selectExpr("id", "concat('Judge ', id) AS full_name", "concat(id, '@example.com') AS email")
    tagged = tag_rows(rows, SPECS["judge"], {}, "2026-01-01 00:00:00")
    assert "hashpartitioning" not in tagged._jdf.queryExecution().executedPlan().toString()
    assert tagged.where("reason IS NULL AND copies = 1").count() == 1000
