"""Operational reports against their DuckDB statements, and record deletion on hand-made rows."""

from __future__ import annotations

import pytest

from hackledger.plans import integrity as I
from hackledger.plans import operations as O
from hackledger.sources.tables import read_table
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("job,sql", [(O.run_cumulative_flow, O.CUMULATIVE_FLOW_SQL),
                                     (O.run_request_lateness, O.REQUEST_LATENESS_SQL)])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck(folder, sql))


def test_deleted_records_are_gone(spark, scratch):
    # Made-up records: event 1 has one unused track, event 2 a team on track 20; project 5 has a score.
    rows = {"hackathon": ("id long", [(1,), (2,)]), "track": ("id long, hackathon_id long", [(10, 1), (20, 2)]),
            "project": ("id long", [(5,), (6,)]),
            "project_status_history": ("id long, project_id long", [(1, 5), (2, 6), (2, 6)]),
            "participant": ("hackathon_id long", []), "team": ("hackathon_id long, track_id long", [(None, 20)]),
            "evaluation": ("project_id long", [(5,)])}
    for name, (schema, data) in rows.items():
        spark.createDataFrame(data, schema).write.parquet(f"{scratch}/in/{name}.parquet")
    asked = spark.createDataFrame([("hackathon", 1), ("hackathon", 2), ("hackathon", 2), ("hackathon", 3),
                                   ("track", 20), ("project", 5), ("project", 6)], "table_name string, id long")
    out = I.run_delete_events_and_projects(spark, f"{scratch}/in", asked, f"{scratch}/out")
    assert {(r.table_name, r.id): (r.outcome, r.dependents_removed) for r in out.collect()} == {
        ("hackathon", 1): ("deleted", 1), ("hackathon", 2): ("refused", 0), ("hackathon", 3): ("not_found", 0),
        ("track", 20): ("refused", 0), ("project", 5): ("refused", 0), ("project", 6): ("deleted", 2)}
    left = {n: [r.id for r in read_table(spark, f"{scratch}/out", n).collect()]
            for n in ("hackathon", "track", "project", "project_status_history")}
    assert left == {"hackathon": [2], "track": [20], "project": [5], "project_status_history": [1]}
