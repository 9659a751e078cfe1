"""Connected components against a union-find, and the additive score model against a dense solve."""

from __future__ import annotations

import numpy as np
import pytest

from hackledger.operators import ridge
from hackledger.plans import analytics as A
from hackledger.sources.tables import read_table


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    teams = {}
    for t, p in pairs:
        find(p)
        teams.setdefault(t, []).append(p)
    for members in teams.values():
        for p in members[1:]:
            a, b = find(members[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {p: find(p) for p in parent}
    groups = {}
    for p, c in comp.items():
        groups.setdefault(c, []).append(p)
    return {p: (min(groups[c]), len(groups[c])) for p, c in comp.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_components_match_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    tp = read_table(spark, folder, "team_participant")
    pairs = [(r.team_id, r.participant_id) for r in tp.collect()]
    want = _union_find(pairs)
    got = {r.participant_id: (r.component_id, r.component_size)
           for r in A.run_collaboration_components(spark, folder).collect()}
    assert got == want


def test_components_long_chain(spark):
    # A chain of 40 two-person teams: people linked only through long paths.
    rows = [(t, t) for t in range(40)] + [(t, t + 1) for t in range(40)] + [(99, 500)]
    tp = spark.createDataFrame(rows, "team_id long, participant_id long")
    got = {r.participant_id: (r.component_id, r.component_size)
           for r in A.collaboration_components(tp).collect()}
    assert got[40] == (0, 41) and got[0] == (0, 41) and got[500] == (500, 1)


def test_leniency_matches_dense_solution(spark, sf001):
    ev = read_table(spark, sf001, "evaluation")
    rows = {r.id: r for r in ev.collect()}
    data = [(r.project_id, r.judge_id, float(r.score)) for r in rows.values()
            if r.score is not None and 0 <= r.score <= 100]
    projects = sorted({p for p, _, _ in data})
    judges = sorted({j for _, j, _ in data})
    pi = {p: i for i, p in enumerate(projects)}
    ji = {j: len(projects) + i for i, j in enumerate(judges)}
    n = 1 + len(projects) + len(judges)
    X = np.zeros((len(data), n))
    y = np.zeros(len(data))
    for k, (p, j, s) in enumerate(data):
        X[k, 0] = 1
        X[k, 1 + pi[p]] = 1
        X[k, 1 + ji[j]] = 1
        y[k] = s
    pen = np.eye(n)
    pen[0, 0] = 0
    beta = np.linalg.solve(X.T @ X + pen, X.T @ y)
    got = {r.judge_id: r for r in A.judge_leniency_fit(ev).collect()}
    assert set(got) == set(judges)
    for j in judges:
        lenient = beta[1 + ji[j]]
        assert abs(got[j].leniency - lenient) < 0.01
        assert abs(got[j].mean_score - (beta[0] + lenient)) <= 0.01 + 1e-9


def test_parameters_are_not_broadcast(spark):
    obs = spark.range(100).selectExpr("id % 10 AS a", "id % 7 AS b")
    v = spark.range(10).selectExpr("'a' AS kind", "id", "1.0D AS p").union(
        spark.range(7).selectExpr("'b'", "id", "2.0D")).union(spark.range(1).selectExpr("'mu'", "id", "3.0D"))
    out = ridge._product(obs, v, "a", "b", 1.0)
    assert "BroadcastHashJoin" not in out._jdf.queryExecution().executedPlan().toString()
    assert {(r.kind, r.ap) for r in out.collect()} >= {("a", 61.0), ("mu", 600.0)}
