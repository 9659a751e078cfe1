"""The whole run: figures against DuckDB over the exported files, repeated deliveries, and nothing to load."""

from __future__ import annotations

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from hackledger.plans.refresh import refresh_from_load_files, run_refresh_from_load_files
from hackledger.plans.reports import PARTICIPANT_DISTRIBUTION_SQL, STAGE_DURATION_SQL, TOP_MENTORS_SQL
from hackledger.schema import TABLE_NAMES
from hackledger.sources.store import TableStore
from hackledger.sources.tables import read_table
from tests.helpers import duck

NOW = "2026-01-01 00:00:00"


def _figures(folder):
    """Figures of the three reports as DuckDB computes them from the exported files."""
    out = Counter()
    for report, sql, subject in (("insight_bottleneck", STAGE_DURATION_SQL, None),
                                 ("insight_participant_distribution", PARTICIPANT_DISTRIBUTION_SQL, "track_name"),
                                 ("insight_top_mentors", TOP_MENTORS_SQL, "mentor_name")):
        names, rows = duck(folder, sql)
        for row in (dict(zip(names, r)) for r in rows):
            for measure in row.keys() - {subject, "company"}:
                value = row[measure]
                if value is not None:
                    value = Decimal(str(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
                out[report, row.get(subject), measure, value] += 1
    return out


def _export_for_duck(spark, target, scratch):
    """DuckDB reads single files, so the exported datasets are gathered into one file each."""
    for name in TABLE_NAMES:
        read_table(spark, f"{target}/export", name).toPandas().to_parquet(f"{scratch}/{name}.parquet")


def test_figures_follow_from_the_export(spark, sf0001, scratch, tmp_path):
    got = run_refresh_from_load_files(spark, sf0001, scratch).collect()
    _export_for_duck(spark, scratch, tmp_path)
    assert Counter(tuple(r) for r in got) == _figures(str(tmp_path))
    assert len({r.report for r in got}) == 3 and sum(r.report == "insight_bottleneck" for r in got) == 4

    store = TableStore(spark, f"{scratch}/store")
    outcomes = {r.load_id: r.outcome for r in store.read("load_outcome", "load_id long, outcome string").collect()}
    why = read_table(spark, f"{scratch}/reports", "rejected_loads").collect()
    assert {r.load_id for r in why} == {i for i, o in outcomes.items() if o == "rejected"} and all(r.reason for r in why)

    # A published load handed in once more under a new number changes no figure.
    records = read_table(spark, sf0001, "load_record")
    twice = min(i for i, o in outcomes.items() if o == "published")
    again = records.where(F.col("load_id") == twice).withColumn("load_id", F.lit(max(outcomes) + 1).cast("long"))
    assert Counter(tuple(r) for r in refresh_from_load_files(records.unionByName(again), scratch, NOW).collect()) == Counter(map(tuple, got))


def test_nothing_to_load(spark, sf0001, scratch):
    got = refresh_from_load_files(read_table(spark, sf0001, "load_record").limit(0), scratch, NOW).collect()
    assert sorted((r.report, r.measure, r.value) for r in got if r.value is not None) == [("insight_bottleneck", "projects_analyzed", 0)]
    assert len(got) == 4
