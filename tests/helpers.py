"""Comparison helpers: Spark results against DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import re
from decimal import Decimal

import duckdb


def duck(folder: str, sql: str):
    """Run ``sql`` in DuckDB with every ``<folder>/<name>.parquet`` as a view ``name``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def array_items(text):
    """Elements of an array literal without null ones; none if it does not read."""
    token = r'(?:"(?:[^"\\]|\\.)*"|[^",{}\\\s]+(?:\s+[^",{}\\\s]+)*)'
    if text is None or not re.fullmatch(rf"\s*\{{\s*(?:{token}\s*(?:,\s*{token}\s*)*)?\}}\s*", text, re.S):
        return []
    found = re.findall(token, text.strip()[1:-1], re.S)
    return [re.sub(r"\\(.)", r"\1", t[1:-1], flags=re.S) if t[0] == '"' else t for t in found if t.upper() != "NULL"]


def norm_value(v, places: int | None = None):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) if places is not None else v
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x, places) for x in v)
    return v


def rows_of(df):
    return [tuple(norm_value(v) for v in r) for r in df.collect()]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, duck_result, float_places: int = 9, ordered: bool = False):
    cols, expected = duck_result
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(norm_value(v, float_places) for v in r) for r in spark_df.collect()]
    want = [tuple(norm_value(v, float_places) for v in r) for r in expected]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
