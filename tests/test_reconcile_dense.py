"""Reconciliation operators against brute-force dense matrix formulas.

Inputs are small random trees and crossed structures built by the test; the
dense results come from NumPy on the full summing matrix.
"""

import numpy as np
import pytest

from hiercast.operators import reconcile


def random_tree(rng, n_nodes):
    """Ragged random tree: node 0 is the root, each later node picks an earlier parent."""
    parents = [None] + [int(rng.integers(0, i)) for i in range(1, n_nodes)]
    children = {i: [] for i in range(n_nodes)}
    for i, p in enumerate(parents):
        if p is not None:
            children[p].append(i)
    leaves = [i for i in range(n_nodes) if not children[i]]
    s = np.zeros((n_nodes, len(leaves)))
    for j, leaf in enumerate(leaves):
        node = leaf
        while node is not None:
            s[node, j] = 1.0
            node = parents[node]
    return parents, leaves, s


def dense_wls(s, w, yhat):
    winv = np.diag(1.0 / w)
    g = np.linalg.solve(s.T @ winv @ s, s.T @ winv)
    return s @ g @ yhat, np.diag(s @ g @ np.diag(w) @ g.T @ s.T)


def tree_frames(spark, parents, leaves, w, yhat_by_key):
    nodes = spark.createDataFrame(
        [(f"n{i}", None if p is None else f"n{p}", i in leaves) for i, p in enumerate(parents)],
        "node string, parent string, is_leaf boolean")
    tree = reconcile.with_depth(nodes)
    weights = spark.createDataFrame([(f"n{i}", float(w[i])) for i in range(len(parents))],
                                    "node string, w double")
    rows = [(k, f"n{i}", float(v)) for k, vec in yhat_by_key.items() for i, v in enumerate(vec)]
    values = spark.createDataFrame(rows, "k int, node string, base double")
    return tree, weights, values


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_tree_passes_match_dense_wls(spark, seed):
    rng = np.random.default_rng(seed)
    parents, leaves, s = random_tree(rng, 12)
    w = rng.uniform(0.2, 5.0, len(parents))
    yhat = {k: rng.normal(10, 5, len(parents)) for k in range(3)}
    tree, weights, values = tree_frames(spark, parents, leaves, w, yhat)
    got = {(r["k"], r["node"]): r for r in
           reconcile.reconcile_tree(values, tree, weights, keys=("k",)).collect()}
    for k, vec in yhat.items():
        x, var = dense_wls(s, w, vec)
        for i in range(len(parents)):
            assert got[(k, f"n{i}")]["x"] == pytest.approx(x[i], abs=1e-8)
            assert got[(k, f"n{i}")]["variance"] == pytest.approx(var[i], abs=1e-8)


def test_equal_weights_give_ols_and_output_is_coherent(spark):
    rng = np.random.default_rng(7)
    parents, leaves, s = random_tree(rng, 10)
    yhat = {0: rng.normal(0, 3, len(parents))}
    tree, _, values = tree_frames(spark, parents, leaves, np.ones(len(parents)), yhat)
    ones = spark.createDataFrame([(f"n{i}", 2.5) for i in range(len(parents))], "node string, w double")
    ols = {r["node"]: r["x"] for r in reconcile.reconcile_tree(values, tree, keys=("k",)).collect()}
    wls = {r["node"]: r["x"] for r in reconcile.reconcile_tree(values, tree, ones, keys=("k",)).collect()}
    for n in ols:
        assert ols[n] == pytest.approx(wls[n], abs=1e-9)
    for i, p in enumerate(parents):
        kids = [j for j, q in enumerate(parents) if q == i]
        if kids:
            assert ols[f"n{i}"] == pytest.approx(sum(ols[f"n{j}"] for j in kids), abs=1e-8)


def test_coherent_input_is_unchanged_and_idempotent(spark):
    rng = np.random.default_rng(11)
    parents, leaves, s = random_tree(rng, 9)
    leaf_vals = rng.normal(5, 2, len(leaves))
    coherent = s @ leaf_vals
    tree, weights, values = tree_frames(spark, parents, leaves, rng.uniform(1, 3, len(parents)),
                                        {0: coherent})
    out = reconcile.reconcile_tree(values, tree, weights, keys=("k",))
    got = {r["node"]: r["x"] for r in out.collect()}
    for i in range(len(parents)):
        assert got[f"n{i}"] == pytest.approx(coherent[i], abs=1e-8)
    bu = {r["node"]: r["x"] for r in reconcile.reconcile_bottom_up(values, tree, keys=("k",)).collect()}
    for i in range(len(parents)):
        assert bu[f"n{i}"] == pytest.approx(coherent[i], abs=1e-9)


def crossed_structure(spark, n_a, n_b, missing=()):
    """Total, n_a classes, n_b types and their cells without ``missing``; rows of S in that order."""
    names = ["total"] + [f"a{i}" for i in range(n_a)] + [f"b{j}" for j in range(n_b)]
    cells = [(i, j) for i in range(n_a) for j in range(n_b) if (i, j) not in missing]
    s = np.zeros((len(names) + len(cells), len(cells)))
    for col, (i, j) in enumerate(cells):
        s[0, col] = s[1 + i, col] = s[1 + n_a + j, col] = s[len(names) + col, col] = 1.0
    members = spark.createDataFrame([(f"c{i}-{j}", f"a{i}", f"b{j}") for i, j in cells],
                                    "node string, row string, column string")
    return names + [f"c{i}-{j}" for i, j in cells], s, members


@pytest.mark.parametrize("missing", [(), ((0, 1), (2, 0)), ((1, 0), (1, 1))])
def test_crossed_ols_matches_dense(spark, missing):
    rng = np.random.default_rng(5)
    names, s, members = crossed_structure(spark, 3, 2, missing)
    yhat = {d: rng.normal(20, 6, len(names)) for d in range(4)}
    values = spark.createDataFrame([(d, n, float(v)) for d, vec in yhat.items()
                                    for n, v in zip(names, vec)], "d int, node string, base double")
    got = {(r["d"], r["node"]): r["x"] for r in
           reconcile.reconcile_crossed(values, members, "total", time="d").collect()}
    for d, vec in yhat.items():
        x = s @ np.linalg.solve(s.T @ s, s.T @ vec)
        for n, v in zip(names, x):
            assert got[(d, n)] == pytest.approx(v, abs=1e-8)


def test_crossed_ols_takes_thousands_of_classes(spark):
    rng = np.random.default_rng(6)
    names, s, members = crossed_structure(spark, 2500, 2)
    leaves = rng.normal(20, 6, s.shape[1])
    values = spark.createDataFrame([(0, n, float(v)) for n, v in zip(names, s @ leaves)],
                                   "d int, node string, base double")
    got = {r["node"]: r["x"] for r in reconcile.reconcile_crossed(values, members, "total", time="d").collect()}
    assert [got[n] for n in names] == pytest.approx(list(s @ leaves), abs=1e-5)  # coherent values stay


@pytest.mark.parametrize("block", [3, 500])
def test_mint_matches_dense_shrunk_covariance(spark, monkeypatch, block):
    rng = np.random.default_rng(9)
    parents, leaves, s = random_tree(rng, 8)
    n = len(parents)
    dates = 6
    yhat = {d: rng.normal(10, 4, n) for d in range(dates)}
    resid = {d: rng.normal(0, 2, n) for d in range(dates)}
    e = np.array([resid[d] for d in range(dates)]).T
    sigma = e @ e.T / dates
    w = 0.5 * sigma
    np.fill_diagonal(w, np.maximum(np.diag(sigma), 1e-6))
    tree, _, values = tree_frames(spark, parents, leaves, np.ones(n), yhat)
    res_df = spark.createDataFrame([(d, f"n{i}", float(resid[d][i])) for d in range(dates)
                                    for i in range(n)], "k int, node string, e double")
    monkeypatch.setattr(reconcile, "BLOCK_SERIES", block)
    got = {(r["k"], r["node"]): r["x"] for r in
           reconcile.reconcile_mint(values, tree, res_df, time="k").collect()}
    winv = np.linalg.inv(w)
    for d in range(dates):
        x = s @ np.linalg.solve(s.T @ winv @ s, s.T @ winv @ yhat[d])
        for i in range(n):
            assert got[(d, f"n{i}")] == pytest.approx(x[i], abs=1e-7)


def test_mint_with_the_sample_covariance_and_few_dates(spark):
    rng = np.random.default_rng(12)
    parents, leaves, s = random_tree(rng, 8)
    n, dates = len(parents), 4
    yhat = {d: rng.normal(1000, 400, n) for d in range(dates)}
    e = rng.normal(0, 200, (n, dates))
    sigma = e @ e.T / dates
    w = sigma + 1e-9 * np.diag(np.diag(sigma))
    tree, _, values = tree_frames(spark, parents, leaves, np.ones(n), yhat)
    errors = spark.createDataFrame([(d, f"n{i}", float(e[i, d])) for d in range(dates) for i in range(n)], "k int, node string, e double")
    got = {(r["k"], r["node"]): r["x"] for r in reconcile.reconcile_mint(values, tree, errors, time="k", ridge=1e-9).collect()}
    inner = [i for i in range(n) if i not in leaves]
    gaps = np.eye(n)[inner] - np.array([[float(parents[j] == i) for j in range(n)] for i in inner])
    for d in range(dates):
        x = yhat[d] - w @ gaps.T @ np.linalg.solve(gaps @ w @ gaps.T, gaps @ yhat[d])
        assert [got[(d, f"n{i}")] for i in range(n)] == pytest.approx(list(x), abs=0.05)


@pytest.mark.parametrize("left_out", [(), ("total",), ("a1", "b0")])
def test_crossed_wls_matches_dense_even_without_some_groups(spark, left_out):
    rng = np.random.default_rng(8)
    names, s, members = crossed_structure(spark, 4, 3, ((0, 1), (3, 0), (3, 1), (3, 2)))
    w = rng.uniform(0.1, 9.0, len(names))
    kept = [i for i, name in enumerate(names) if name not in left_out]
    yhat = {d: rng.normal(20, 6, len(names)) for d in range(3)}
    values = spark.createDataFrame([(d, names[i], float(vec[i])) for d, vec in yhat.items() for i in kept],
                                   "d int, node string, base double")
    weights = spark.createDataFrame([(n, float(v)) for n, v in zip(names, w)], "node string, w double")
    got = {(r["d"], r["node"]): r["x"] for r in
           reconcile.reconcile_crossed(values, members, "total", weights, time="d").collect()}
    part, winv = s[kept], np.diag(1.0 / w[kept])
    for d, vec in yhat.items():
        x = part @ np.linalg.solve(part.T @ winv @ part, part.T @ winv @ vec[kept])
        assert [got[(d, names[i])] for i in kept] == pytest.approx(list(x), abs=1e-8)
    assert len(got) == 3 * len(kept)
