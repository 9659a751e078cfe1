"""Tables stored for lookups: nothing is lost, counts are right, and each key skips files."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from hackledger.plans.lookups import LOOKUP_KEYS, foreign_key_lookups, run_foreign_key_lookups, store_for_lookups
from hackledger.sources.keyed import files_by_value, read_by_key, write_by_keys
from hackledger.sources.tables import read_table


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_lookups_of_the_largest_and_smallest_parents(spark, request, scratch, which):
    folder = request.getfixturevalue(which)
    got = {(r.foreign_key, r.value): r for r in run_foreign_key_lookups(spark, folder, target=scratch).collect()}
    want = {}
    for name, keys in LOOKUP_KEYS.items():
        rows = read_table(spark, folder, name)
        stored = read_table(spark, scratch, name)
        assert stored.columns == rows.columns and stored.exceptAll(rows).isEmpty() and rows.exceptAll(stored).isEmpty(), name
        for key in keys:
            counts = Counter(r[0] for r in rows.select(key).collect() if r[0] is not None)
            for value in (min(counts, key=lambda v: (-counts[v], v)), min(counts, key=lambda v: (counts[v], v))):
                want[f"{name}.{key}", value] = counts[value]
    assert {k: r.row_count for k, r in got.items()} == want
    assert all(1 <= r.files_read <= r.files_total for r in got.values())


def test_both_keys_skip_files_even_beside_a_hot_value(spark, scratch):
    """A third of the rows share one value of the first key; a few keys are null."""
    rows = spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 1000 != 1, F.xxhash64("id") % 5000).alias("a"),
        (F.xxhash64("id", F.lit(1)) % 5000).alias("b"), "id")
    path = f"{scratch}/pairs"
    write_by_keys(rows, path, ["a", "b"], rows_per_file=1000)
    total = len(spark.read.parquet(path).inputFiles())
    assert total >= 55 and spark.read.parquet(path).exceptAll(rows).isEmpty()
    for key in "ab":
        values = [r[0] for r in rows.where("a <> 7").select(key).distinct().orderBy(F.xxhash64(key)).limit(40).collect()]
        files = files_by_value(spark, path, key, values).groupBy("value").count().agg(F.avg("count")).first()[0]
        assert files < total / 3, (key, files)
        found = read_by_key(spark, path, key, values)
        assert found.count() == rows.where(F.col(key).isin(values)).count()
    assert files_by_value(spark, path, "a", [7]).count() > total / 4


def test_absent_values_repeated_lookups_and_empty_tables(spark, sf0001, scratch):
    tables = {n: read_table(spark, sf0001, n) for n in LOOKUP_KEYS}
    store_for_lookups({**tables, "team": tables["team"].limit(0)}, scratch)
    got = foreign_key_lookups(spark, scratch, [("project.team_id", -5), ("project.team_id", -5), ("team.track_id", 1)]).collect()
    assert sorted(tuple(r)[:4] for r in got) == [("project.team_id", -5, 0, 0), ("team.track_id", 1, 0, 0)]
    assert foreign_key_lookups(spark, scratch, []).isEmpty()
    with pytest.raises(ValueError, match="team.name"):
        foreign_key_lookups(spark, scratch, [("team.name", 1)])
