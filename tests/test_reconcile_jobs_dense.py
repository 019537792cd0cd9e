"""OLS and WLS jobs on real tables equal a dense per-date solve with the summing matrix."""

import os

import numpy as np
import pytest

from hiercast.plans.common import frame, grid_and_tree, tree_weights
from hiercast.plans.inputs import Inputs
from hiercast.plans.reconciliation import reconcile_ols_job, reconcile_wls_job


def _dense(grid, tree, weights):
    nodes = sorted(tree["node"])
    parent = dict(zip(tree["node"], tree["parent"]))
    leaves = sorted(tree.loc[tree["is_leaf"], "node"])
    index = {n: i for i, n in enumerate(nodes)}
    s = np.zeros((len(nodes), len(leaves)))
    for j, leaf in enumerate(leaves):
        n = leaf
        while n is not None:
            s[index[n], j] = 1.0
            n = parent.get(n)
    w_inv = np.diag([1.0 / weights[n] for n in nodes])
    g = np.linalg.solve(s.T @ w_inv @ s, s.T @ w_inv)
    out = {}
    for date, rows in grid.groupby("date"):
        y = np.zeros(len(nodes))
        for level, base in zip(rows["level"], rows["base"]):
            y[index[level]] = base
        x = s @ (g @ y)
        for n in nodes:
            out[(date, n)] = x[index[n]]
    return out


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("method", ["ols", "wls"])
def test_matches_dense_solve(spark, data_root, method, folder_name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder_name} tables are not present")
    f = frame(Inputs(spark, folder))
    grid, tree = grid_and_tree(f)
    g, t = grid.toPandas(), tree.toPandas()
    t["parent"] = t["parent"].where(t["parent"].notna(), None)
    if method == "ols":
        weights = {n: 1.0 for n in t["node"]}
        job = reconcile_ols_job
    else:
        weights = {r["node"]: r["w"] for r in tree_weights(f).collect()}
        job = reconcile_wls_job
    want = _dense(g, t, weights)
    got = job(spark, folder).toPandas()
    assert len(got) == len(g) == len(want)
    for date, level, value in zip(got["date"], got["level"], got["predicted_reconcil"]):
        assert value == pytest.approx(want[(date, level)], rel=1e-6, abs=1e-6)
