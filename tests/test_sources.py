"""Sources and sinks: exact round trips on hand-made rows, and the folder jobs on sample tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from hackledger.functions.arrays import decode_text_array
from hackledger.schema import REPORT_TABLES, SPECS
from hackledger.sources import csv as C
from hackledger.sources import parquet as P
from hackledger.sources.tables import read_table
from tests.helpers import rows_of


def _history(spark):
    # Made-up log rows with awkward text: padding, empty strings, quotes, commas and line breaks.
    rows = [
        (1, 7, " Idea", dt.datetime(2024, 1, 1, 0, 0, 0, 123456), "system", None),
        (2, 7, "", dt.datetime(2024, 1, 2, 3, 4, 5, 1), "", 'said "hi", then\nleft'),
        (3, 8, None, None, None, "crlf\r\ninside"),
        (3, 8, None, None, None, "crlf\r\ninside"),
        (4, 9, "In  Development", dt.datetime(2024, 2, 1), "a,b", "  "),
    ]
    return spark.createDataFrame(rows, SPECS["project_status_history"].schema)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_csv_round_trip_is_exact(spark, scratch):
    h = _history(spark)
    back = C.write_csv_export(h, os.path.join(scratch, "h"))
    assert _sorted(rows_of(back)) == _sorted(rows_of(h))


def test_csv_crlf_file_reads(spark, scratch):
    path = os.path.join(scratch, "m.csv")
    # A made-up mentor file in the load dialect: padded name, quoted array, comma and quotes in the company.
    with open(path, "w", newline="") as f:
        f.write('id,full_name,email,expertise,company,max_teams\r\n'
                '1, Ann ,a@x,"{""Go"",""Data Viz""}","Acme, ""Inc""",3\r\n'
                '2,"",b@x,,,\r\n')
    df = C.read_csv_typed(spark, path, SPECS["mentor"].schema)
    assert [tuple(r) for r in df.orderBy("id").collect()] == [
        (1, " Ann ", "a@x", '{"Go","Data Viz"}', 'Acme, "Inc"', 3),
        (2, "", "b@x", None, None, None)]


def test_csv_inferred_types(spark, scratch):
    ev = spark.createDataFrame([(1, 2, 3, Decimal("99.50"), None), (2, 2, 4, Decimal("100.00"), "")],
                               "id long, project_id long, judge_id long, score decimal(5,2), feedback string")
    C.write_csv(ev, os.path.join(scratch, "e"))
    back = C.read_csv_inferred(spark, os.path.join(scratch, "e"))
    assert dict(back.dtypes) == {"id": "bigint", "project_id": "bigint", "judge_id": "bigint",
                                 "score": "double", "feedback": "string"}
    assert sorted(tuple(r) for r in back.collect()) == [(1, 2, 3, 99.5, None), (2, 2, 4, 100.0, "")]


def test_clustered_history_keeps_labels_apart(spark, scratch):
    h = _history(spark)
    target = os.path.join(scratch, "c")
    P.write_clustered_history(h, target)
    back = P.read_clustered_history(spark, target)
    assert _sorted(rows_of(back.select(*h.columns))) == _sorted(rows_of(h))
    folders = [d for d in os.listdir(target) if d.startswith("status_key=")]
    assert len(folders) == 4


def test_incremental_export_resumes(spark, scratch):
    h = _history(spark)
    target = os.path.join(scratch, "inc")
    assert P.incremental_export(h.where("id <= 2"), target) == 2
    assert P.incremental_export(h.where("id <= 2"), target) == 2
    # A run that stopped after writing its batch but before recording the mark.
    P.write_parquet(h.where("id > 2").dropDuplicates(["id"]), os.path.join(target, "data", "batch_from=2"))
    assert P.incremental_export(h, target) == 4
    got = P.read_incremental_export(spark, target)
    assert sorted(r.id for r in got.collect()) == [1, 2, 3, 4]


def test_seed_and_resolve_from_csv(spark, sf0001, scratch):
    src = os.path.join(scratch, "csv")
    P.write_csv_tables({n: read_table(spark, sf0001, n) for n in REPORT_TABLES}, src)
    tables, source = P.resolve_sources(spark, src, REPORT_TABLES, os.path.join(scratch, "pq"))
    assert source == "csv"
    assert tables["evaluation"].count() == read_table(spark, sf0001, "evaluation").count()
    with pytest.raises(FileNotFoundError):
        P.seed_parquet_from_csv(spark, src, os.path.join(scratch, "x"), list(REPORT_TABLES) + ["nope"])
    assert not os.path.exists(os.path.join(scratch, "x"))


def test_long_array_elements_and_arrays_are_decoded(spark):
    """Made-up literals: one element of 100,000 characters, 100,000 elements, and a backslash before a line break."""
    texts = ['{"' + "a b" * 33_334 + '"}', "{" + ",".join(["x y"] * 100_000) + "}", '{"a\\\nb"}', "{" + "w" * 100_000 + "}"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = {r["i"]: r["d"] for r in df.select("i", decode_text_array("t").alias("d")).collect()}
    assert rows[0]["items"] == ["a b" * 33_334] and rows[1]["items"] == ["x y"] * 100_000
    assert rows[2]["items"] == ["a\nb"] and rows[3]["items"] == ["w" * 100_000]
