"""Pair-gap quantiles against the full list of pairs computed by DuckDB."""

from __future__ import annotations

import pytest

from hackledger.operators import pairs
from hackledger.plans import reports as R
from tests.helpers import duck

PAIRS = R._PAIRS_SQL + "SELECT gap FROM p"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantiles_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    gaps = [r[0] for r in duck(folder, PAIRS)[1]]
    out = {r.quantile: r.days for r in R.run_approx_stage_duration_quantiles(spark, folder).collect()}
    assert set(out) == {0.5, 0.9, 0.99}
    n = len(gaps)
    for q, days in out.items():
        x = days * 86_400_000_000
        below = sum(1 for g in gaps if g < x - 0.5)
        above = sum(1 for g in gaps if g > x + 0.5)
        assert below <= (q + 0.01) * n and above <= (1 - q + 0.01) * n, (q, below, above, n)


def test_no_pairs_gives_no_rows(spark):
    h = spark.createDataFrame([(1, 1, "Delivered", "2024-01-01 00:00:00"), (2, 1, "Approved", "2024-02-01 00:00:00")],
                              "id long, project_id long, status string, changed_at string") \
        .selectExpr("id", "project_id", "status", "CAST(changed_at AS timestamp) AS changed_at")
    assert R.approx_stage_duration_quantiles(h).count() == 0


def test_ends_with_one_start_need_no_probes(spark, monkeypatch):
    times = "timestamp_seconds(1700000000 + id + {} * 3600 * (1 + id % 97)) AS changed_at"
    h = spark.range(300).selectExpr("id", "id AS project_id", "'Approved' AS status", times.format(0)).unionByName(
        spark.range(300).selectExpr("id + 300 AS id", "id AS project_id", "'Delivered' AS status", times.format(1)))
    sizes, count = [], pairs.prefix_aggregates
    monkeypatch.setattr(pairs, "prefix_aggregates", lambda df, *a, **k: sizes.append(df.count()) or count(df, *a, **k))
    assert R.approx_stage_duration_quantiles(h).count() == 3
    assert sizes[0] == 600 and sum(sizes[1:]) == 0
