"""Stages at a moment, stage survival, and people per range of days."""

from __future__ import annotations

import datetime as dt

import pytest

from hackledger.plans import people, stages
from hackledger.sources.store import TableStore
from hackledger.sources.tables import read_table
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("which", ["odd", "sf001"])
@pytest.mark.parametrize("job,sql", [(stages.run_stage_at_request, stages.STAGE_AT_REQUEST_SQL),
                                     (stages.run_stage_survival, stages.STAGE_SURVIVAL_SQL)], ids=["at_request", "survival"])
def test_equals_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck(folder, sql))


def test_survival_of_made_up_projects(spark):
    """Four projects: two leave Idea after one and three days, one is watched for two, one for five."""
    day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n, hours=1)
    rows = [(1, 1, "Idea", day(0)), (2, 1, "Idea", day(0.5)), (3, 1, "Approved", day(1)), (4, 2, "Idea", day(0)), (5, 2, "Delivered", day(3)),
            (5, 2, "Delivered", day(3)), (6, 2, "Idea", day(4)), (7, 3, "Idea", day(3)), (8, 4, "Idea", day(0)), (9, 4, "Idea", day(5)),
            (10, 4, "idea", day(9)), (11, 4, "Approved", None)]
    got = stages.stage_survival(spark.createDataFrame(rows, "id long, project_id long, status string, changed_at timestamp"))
    assert [tuple(r) for r in got.where("stage = 'Idea'").orderBy("days").collect()] == [
        ("Idea", 1, 4, 1, 0.75), ("Idea", 3, 2, 1, 0.375)]


def _people(rows, first, last):
    return len({r["email"].strip().lower() for r in rows if r["registered_at"] and first <= r["registered_at"].date() <= last})


def test_people_of_any_range(spark, sf001, scratch):
    rows = read_table(spark, sf001, "participant").select("email", "registered_at").collect()
    found = people.run_people_by_date_range(spark, sf001, target=scratch).collect()
    months = {r["registered_at"].date().replace(day=1) for r in rows if r["registered_at"]}
    assert {r["last_day"].replace(day=1) for r in found} == months and len(found) == len(months)
    for r in found:
        exact = _people(rows, r["first_day"], r["last_day"])
        assert abs(r["approx_people"] - exact) <= 0.03 * exact and (r["last_day"] - r["first_day"]).days in (364, 365)
    empty = people.run_people_by_date_range(spark, sf001, [(dt.date(1990, 1, 1), dt.date(1990, 2, 1)), (dt.date(2025, 2, 1), dt.date(2025, 1, 1))])
    assert [r["approx_people"] for r in empty.collect()] == [0, 0]


def test_new_registrations_join_the_summaries(spark, sf001, scratch):
    store, participant = TableStore(spark, scratch), read_table(spark, sf001, "participant")
    parts = [participant.where(f"id % 3 <> {i}") for i in range(2)]
    assert [people.add_registrations(store, f"part {i}", p) for i, p in enumerate(parts)] == [True, True]
    assert not people.add_registrations(store, "part 1", parts[1])
    span = spark.createDataFrame([(dt.date(2000, 1, 1), dt.date(2030, 1, 1))], "first_day date, last_day date")
    exact = _people(participant.collect(), dt.date(2000, 1, 1), dt.date(2030, 1, 1))
    assert abs(people.people_in_ranges(store, span).first()["approx_people"] - exact) <= 0.03 * exact
