"""Forecast reconciliation without dense matrices.

Trees (bottom-up, OLS, WLS and the reconciled variance) use an exact
two-pass solution of

    minimise  sum_n (x_n - yhat_n)^2 / w_n   subject to  parent = sum(children)

per time value. The upward pass combines each node's own forecast with the
sum of its children's estimates, weighting by variance; the downward pass
distributes each parent's final value back to its children in proportion to
their variances. Each tier is one ``groupBy(time, parent)`` and one join, so
the work is linear in (time values × nodes).

Minimum trace (MinT) runs the same passes on the forecasts and on their past errors, and then solves a
system with one row per date. Crossed groupings are solved by group-bys, down to a system with one row per
group of the smaller side. Neither grows with the number of series.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiercast.functions.labels import TOTAL, class_of_label, tier_of_label
from hiercast.operators.joins import broadcast_if_small
from hiercast.session import materialize

WEIGHT_FLOOR = 1e-6
# Series that one task holds at once when past errors are multiplied.
BLOCK_SERIES = 500


# ---------------------------------------------------------------------------
# Node tables


def with_depth(nodes: DataFrame) -> DataFrame:
    """Add ``depth`` (0 at roots, i.e. rows with a null parent) to (node, parent, is_leaf).

    One join per tree level until a level is empty; the node count bounds
    the loop, since no valid tree is deeper.
    """
    nodes = materialize(nodes)
    n_nodes = nodes.count()
    frontier = nodes.filter(F.col("parent").isNull()).withColumn("depth", F.lit(0))
    parts = [frontier]
    for depth in range(1, n_nodes + 1):
        nxt = materialize(nodes.join(frontier.select(F.col("node").alias("parent")), "parent", "inner")
                          .withColumn("depth", F.lit(depth)))
        if nxt.limit(1).count() == 0:
            break
        parts.append(nxt)
        frontier = nxt
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("node", "parent", "is_leaf", "depth")


def product_tree(levels: DataFrame) -> DataFrame:
    """Node table of the product hierarchy from labels, by key value.

    Items hang under ``class_<code>`` of their parsed code, classes under
    ``total``. Items whose class is absent are dropped; a parent that is absent
    becomes a null parent (the node is then a root). Depth follows the tier.
    """
    lv = levels.select("level").distinct().withColumn("tier", tier_of_label("level"))
    parent = (F.when(F.col("tier") == "item", F.concat(F.lit("class_"),
                                                        class_of_label("level").cast("string")))
              .when(F.col("tier") == "class", F.lit(TOTAL)))
    lv = lv.withColumn("_parent", parent)
    present = lv.select(F.col("level").alias("_parent"), F.lit(True).alias("_present"))
    joined = lv.join(present, "_parent", "left")
    kept = joined.filter((F.col("tier") != "item") | F.col("_present").isNotNull())
    has_total = lv.select(F.max((F.col("tier") == "total").cast("int"))).scalar()
    depth = (F.when(F.col("tier") == "total", F.lit(0))
             .when(F.col("tier") == "class", has_total)
             .otherwise(has_total + F.lit(1)))
    return kept.select(F.col("level").alias("node"),
                       F.when(F.col("_present"), F.col("_parent")).alias("parent"),
                       (F.col("tier") == "item").alias("is_leaf"),
                       depth.cast("int").alias("depth"))


def leaf_membership(tree: DataFrame) -> DataFrame:
    """(node, leaf) for every leaf under (or equal to) each node of a depth table."""
    max_depth = tree.agg(F.max("depth")).first()[0] or 0
    leaves = tree.filter(F.col("is_leaf")).select(F.col("node").alias("leaf"),
                                                   F.col("node").alias("node"), "parent")
    edges = broadcast_if_small(tree.select(F.col("node").alias("_n"),
                                           F.col("parent").alias("_p")))
    out = leaves.select("node", "leaf")
    step = leaves.select("leaf", F.col("parent").alias("node"))
    for _ in range(max_depth):
        step = step.filter(F.col("node").isNotNull())
        out = out.unionByName(step.select("node", "leaf"))
        step = (step.join(edges, step["node"] == edges["_n"], "inner")
                .select("leaf", F.col("_p").alias("node")))
    return materialize(out)


# ---------------------------------------------------------------------------
# Tree methods


def reconcile_tree(values: DataFrame, tree: DataFrame, weights: DataFrame | None = None,
                   keys: tuple[str, ...] = ("date",), value_col: str = "base",
                   checkpoint: bool = True) -> DataFrame:
    """Weighted least-squares reconciliation over a tree, per ``keys`` value.

    ``values``: (*keys, node, value_col) on a dense grid; ``tree``: (node,
    parent, is_leaf, depth); ``weights``: (node, w), w > 0, or None for OLS.
    Returns (*keys, node, x, variance): ``x`` the reconciled value and
    ``variance`` its error variance when diag(w) is the true covariance.
    """
    keys = list(keys)
    max_depth = tree.agg(F.max("depth")).first()[0] or 0
    w = weights if weights is not None else tree.select("node", F.lit(1.0).alias("w"))
    base = (values.select(*keys, "node", F.col(value_col).alias("yhat"))
            .join(broadcast_if_small(tree), "node", "inner")
            .join(broadcast_if_small(w), "node", "inner"))
    ups = []
    prev = None
    for depth in range(max_depth, -1, -1):
        cur = base.filter(F.col("depth") == depth)
        if prev is not None:
            kids = (prev.groupBy(*keys, "parent")
                    .agg(F.sum("est").alias("kid_sum"), F.sum("est_var").alias("kid_var"))
                    .withColumnRenamed("parent", "node"))
            cur = cur.join(kids, [*keys, "node"], "left")
        else:
            cur = (cur.withColumn("kid_sum", F.lit(None).cast("double"))
                   .withColumn("kid_var", F.lit(None).cast("double")))
        cur = (cur.withColumn("kid_sum", F.coalesce("kid_sum", F.lit(0.0)))
               .withColumn("kid_var", F.coalesce("kid_var", F.lit(0.0))))
        denom = F.col("kid_var") + F.col("w")
        cur = (cur.withColumn("est", F.when(F.col("is_leaf"), F.col("yhat"))
                              .otherwise((F.col("yhat") * F.col("kid_var") + F.col("kid_sum") * F.col("w")) / denom))
               .withColumn("est_var", F.when(F.col("is_leaf"), F.col("w"))
                           .otherwise(F.col("kid_var") * F.col("w") / denom)))
        cur = cur.select(*keys, "node", "parent", "depth", "kid_sum", "kid_var", "est", "est_var")
        ups.append(cur)
        prev = cur
    up = ups[0]
    for u in ups[1:]:
        up = up.unionByName(u)
    if checkpoint:
        up = materialize(up)
    parent_final = None
    down = []
    for depth in range(0, max_depth + 1):
        cur = up.filter(F.col("depth") == depth)
        roots = (cur.filter(F.col("parent").isNull())
                 .select(*keys, "node", F.col("est").alias("x"), F.col("est_var").alias("variance"),
                         "kid_sum", "kid_var"))
        if parent_final is None:
            level_out = roots
        else:
            pf = parent_final.select(*keys, F.col("node").alias("parent"), F.col("x").alias("p_x"),
                                     F.col("variance").alias("p_var"), F.col("kid_sum").alias("p_kid_sum"),
                                     F.col("kid_var").alias("p_kid_var"))
            kids = cur.filter(F.col("parent").isNotNull()).join(pf, [*keys, "parent"], "inner")
            k = F.when(F.col("p_kid_var") > 0, F.col("est_var") / F.col("p_kid_var")).otherwise(F.lit(0.0))
            kids = (kids.withColumn("_gain", k)
                    .select(*keys, "node",
                            (F.col("est") + F.col("_gain") * (F.col("p_x") - F.col("p_kid_sum"))).alias("x"),
                            (F.col("est_var") * (F.lit(1.0) - F.col("_gain"))
                             + F.col("_gain") * F.col("_gain") * F.col("p_var")).alias("variance"),
                            "kid_sum", "kid_var"))
            level_out = roots.unionByName(kids)
        down.append(level_out.select(*keys, "node", "x", "variance"))
        parent_final = level_out
    out = down[0]
    for d in down[1:]:
        out = out.unionByName(d)
    return out


def reconcile_bottom_up(values: DataFrame, tree: DataFrame, keys: tuple[str, ...] = ("date",),
                        value_col: str = "base") -> DataFrame:
    """Leaves keep their value; every other node becomes the sum of its leaves (0 if none)."""
    keys = list(keys)
    members = broadcast_if_small(leaf_membership(tree))
    leaf_vals = (values.select(*keys, F.col("node").alias("leaf"), F.col(value_col).alias("v"))
                 .join(members, "leaf", "inner")
                 .groupBy(*keys, "node").agg(F.sum("v").alias("x")))
    return (values.select(*keys, "node").join(leaf_vals, [*keys, "node"], "left")
            .select(*keys, "node", F.coalesce(F.col("x"), F.lit(0.0)).alias("x")))


def historical_shares(history: DataFrame, tree: DataFrame, within: str = "total") -> DataFrame:
    """Share of each leaf in its class (``within='parent'``) or in all leaves (``'total'``).

    ``history``: (node, hist) summed sales of leaves. Equal shares apply where
    the denominator is 0.
    """
    leaves = tree.filter(F.col("is_leaf")).select("node", "parent")
    h = leaves.join(history, "node", "left").withColumn("hist", F.coalesce("hist", F.lit(0.0)))
    group = "parent" if within == "parent" else None
    if group:
        sums = h.groupBy(group).agg(F.sum("hist").alias("den"), F.count("*").alias("cnt"))
        h = h.join(sums, group, "inner")
    else:
        den = h.select(F.sum("hist")).scalar()
        cnt = h.select(F.count("*")).scalar()
        h = h.withColumn("den", den).withColumn("cnt", cnt)
    share = F.when(F.col("den") != 0, F.col("hist") / F.col("den")).otherwise(F.lit(1.0) / F.col("cnt"))
    return h.select("node", "parent", share.alias("share"))


def reconcile_top_down(values: DataFrame, tree: DataFrame, history: DataFrame,
                       keys: tuple[str, ...] = ("date",), value_col: str = "base") -> DataFrame:
    """Leaves get the root's value times their share of all leaves; other nodes sum their leaves."""
    keys = list(keys)
    shares = historical_shares(history, tree, within="total")
    root = (values.join(broadcast_if_small(tree.filter(F.col("parent").isNull()).select("node")), "node")
            .select(*keys, F.col(value_col).alias("top")))
    leaf_vals = (values.join(broadcast_if_small(shares), "node", "inner")
                 .join(root, keys, "inner")
                 .select(*keys, "node", (F.col("top") * F.col("share")).alias("v")))
    return reconcile_bottom_up(_replace_leaves(values, leaf_vals, keys, value_col), tree,
                               tuple(keys), value_col)


def reconcile_middle_out(values: DataFrame, tree: DataFrame, history: DataFrame,
                         keys: tuple[str, ...] = ("date",), value_col: str = "base") -> DataFrame:
    """Middle nodes keep their value, leaves split it by share within it, the root sums middles.

    Written for three-tier trees (root, middle, leaves), as the product hierarchy.
    """
    keys = list(keys)
    shares = historical_shares(history, tree, within="parent")
    mids = values.select(*keys, F.col("node").alias("parent"), F.col(value_col).alias("mid"))
    leaf_vals = (shares.join(mids, "parent", "inner")
                 .select(*keys, "node", (F.col("mid") * F.col("share")).alias("v")))
    middle_nodes = tree.filter((F.col("depth") == 1) & ~F.col("is_leaf")).select("node")
    mid_vals = values.join(broadcast_if_small(middle_nodes), "node", "inner")
    root_vals = (mid_vals.groupBy(*keys).agg(F.sum(value_col).alias("x"))
                 .join(values.join(broadcast_if_small(tree.filter(F.col("depth") == 0).select("node")),
                                   "node").select(*keys, "node"), keys, "inner"))
    out = (leaf_vals.select(*keys, "node", F.col("v").alias("x"))
           .unionByName(mid_vals.select(*keys, "node", F.col(value_col).alias("x")))
           .unionByName(root_vals.select(*keys, "node", "x")))
    # Middle nodes without leaves keep their own value; leaves of absent middles drop.
    return values.select(*keys, "node").join(out, [*keys, "node"], "inner")


def _replace_leaves(values: DataFrame, leaf_vals: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    repl = leaf_vals.select(*keys, "node", F.col("v").alias("_v"))
    return (values.select(*keys, "node", value_col).join(repl, [*keys, "node"], "left")
            .select(*keys, "node", F.coalesce(F.col("_v"), F.col(value_col)).alias(value_col)))


# ---------------------------------------------------------------------------
# Correlated errors


def _by_time(rows: pd.DataFrame, series: str, column: str, time: str) -> pd.DataFrame:
    return rows[rows["series"] == series].pivot(index="node", columns=time, values=column).fillna(0.0)


def _entries(rows, columns, values: np.ndarray, names: tuple[str, str, str]) -> pd.DataFrame:
    """A matrix as one row per entry."""
    return pd.DataFrame({names[0]: np.repeat(np.array(rows, dtype=object), len(columns)),
                         names[1]: np.tile(np.array(columns, dtype=object), len(rows)),
                         names[2]: np.asarray(values, dtype=float).ravel()})


def reconcile_mint(values: DataFrame, tree: DataFrame, residuals: DataFrame, time: str = "date",
                   value_col: str = "base", shrink: float = 0.5, ridge: float = 0.0) -> DataFrame:
    """Minimum-trace reconciliation over a tree with the shrunk covariance of ``residuals``.

    ``values`` (time, node, value_col) and ``residuals`` (time, node, e) lie on dense grids. With
    Sigma = E E' / T, the covariance W has ``(1 - shrink) * Sigma`` off its diagonal and
    ``max(Sigma_nn, floor)`` on it. With a ``ridge``, W is Sigma itself plus that share of its floored diagonal,
    and ``shrink`` has no effect. So W is a diagonal D plus the product of a matrix with one column
    per past date, and W's solution follows from D's. The tree passes solve D for the forecasts
    and for the errors of each date; what is left is a system with one row per date of ``residuals``.
    Returns (time, node, x).
    """
    times = residuals.select(time).distinct().count()
    shrink = 0.0 if ridge else shrink
    scale = (1.0 - shrink) / max(times, 1)
    own = residuals.groupBy("node").agg((F.sum(F.col("e") * F.col("e")) / max(times, 1)).alias("own"))
    known = F.coalesce("own", F.lit(0.0))
    floored = F.greatest(known, F.lit(WEIGHT_FLOOR))
    weights = materialize(tree.select("node").join(own, "node", "left").select(
        "node", (ridge * floored if ridge else floored - (1.0 - shrink) * known).alias("w")))
    stacked = materialize(
        values.select(F.lit("base").alias("series"), time, "node", F.col(value_col).alias("value"))
        .unionByName(residuals.select(F.lit("error").alias("series"), time, "node", F.col("e").alias("value"))))
    fitted = reconcile_tree(stacked, tree, weights, keys=("series", time), value_col="value")
    blocks = max(1, math.ceil(weights.count() / BLOCK_SERIES))
    rows = materialize(
        stacked.join(fitted.select("series", time, "node", "x"), ["series", time, "node"]).join(weights, "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int")))

    kind = values.schema[time].dataType.simpleString()
    matrix = f"series string, a {kind}, b {kind}, v double"

    def products(part: pd.DataFrame) -> pd.DataFrame:
        part = part.assign(pull=(part["value"] - part["x"]) / part["w"])
        errors = _by_time(part, "error", "value", time)
        out = []
        for series in ("error", "base"):
            pull = _by_time(part, series, "pull", time).reindex(errors.index, fill_value=0.0)
            out.append(_entries(errors.columns, pull.columns, errors.to_numpy().T @ pull.to_numpy(), ("a", "b", "v"))
                       .assign(series=series))
        return pd.concat(out)[["series", "a", "b", "v"]]

    def solve(part: pd.DataFrame) -> pd.DataFrame:
        left, right = (part[part["series"] == series].pivot(index="a", columns="b", values="v")
                       for series in ("error", "base"))
        # The right side lies in the space that the errors span. Rounding beyond it would swell with a small ridge.
        square = left.reindex(columns=left.index).to_numpy()
        size, axes = np.linalg.eigh((square + square.T) / 2)
        spanned = size > 10 * len(size) * np.finfo(float).eps * size[-1]
        size, axes = size[spanned], axes[:, spanned]
        solved = axes @ ((axes.T @ right.reindex(left.index).to_numpy()) / (1 + scale * size)[:, None])
        return _entries(left.index, right.columns, solved, ("a", "b", "v"))

    def correct(part: pd.DataFrame, solved: pd.DataFrame) -> pd.DataFrame:
        base = _by_time(part, "base", "x", time)
        solved = solved.pivot(index="a", columns="b", values="v").reindex(columns=base.columns)
        errors = _by_time(part, "error", "x", time).reindex(index=base.index, columns=solved.index, fill_value=0.0)
        x = base.to_numpy() - scale * errors.to_numpy() @ solved.to_numpy()
        return _entries(base.index, base.columns, x, ("node", time, "x"))[[time, "node", "x"]]

    system = (rows.groupBy("block").applyInPandas(products, matrix)
              .groupBy("series", "a", "b").agg(F.sum("v").alias("v")))
    solved = materialize(system.groupBy().applyInPandas(solve, f"a {kind}, b {kind}, v double"))
    for_blocks = (solved.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
                  .join(rows.select("block").distinct(), "block", "left_semi"))
    return (rows.groupBy("block").cogroup(for_blocks.groupBy("block"))
            .applyInPandas(correct, f"{time} {kind}, node string, x double"))


# ---------------------------------------------------------------------------
# Crossed groupings


def inverse(matrix: DataFrame) -> DataFrame:
    """Inverse of a small square matrix of entries (a, b, v), in one task."""
    def invert(part: pd.DataFrame) -> pd.DataFrame:
        square = part.pivot(index="a", columns="b", values="v").fillna(0.0)
        square = square.reindex(columns=square.index, fill_value=0.0)
        return _entries(square.index, square.index, np.linalg.inv(square.to_numpy()), ("a", "b", "v"))

    return matrix.groupBy().applyInPandas(invert, "a string, b string, v double")


def reconcile_crossed(values: DataFrame, cells: DataFrame, total: str, weights: DataFrame | None = None,
                      time: str = "date", value_col: str = "base") -> DataFrame:
    """Weighted least squares where each cell adds to a row group and a column group, and all cells to ``total``.

    ``values``: (time, node, value_col) on a dense grid; ``cells``: (node, row, column) with the nodes of
    each cell's groups; ``weights``: (node, w) with w > 0, or None for OLS. A group that has no values of its
    own sets no condition; one without cells becomes 0.

    Each group pulls its cells by one number per date. The pull of a row group follows from those of the columns
    and the total by a group-by, so there may be any number of rows. What is left to solve is one equation per
    column group and one for the total; columns should be the few groups, such as store types.
    Returns (time, node, x).
    """
    own = values.select(time, "node", F.col(value_col).alias("own"))
    nodes = own.select("node").distinct()
    nodes = materialize(nodes.withColumn("w", F.lit(1.0)) if weights is None else nodes.join(weights.select("node", "w"), "node"))
    named = lambda name, w: nodes.select(F.col("node").alias(name), F.col("w").alias(w))
    sized = materialize(cells.join(nodes, "node"))
    # The column group and the total of each cell, as far as they have values.
    ends = (sized.select("node", "row", "w", F.explode(F.array("column", F.lit(total))).alias("a"))
            .join(nodes.select(F.col("node").alias("a")), "a", "left_semi"))
    shared = ends.groupBy("row", "a").agg(F.sum("w").alias("shared"))
    rows = sized.groupBy("row").agg(F.sum("w").alias("of_cells")).join(named("row", "row_w"), "row")
    rows = materialize(rows.select("row", "row_w", (1.0 / (F.col("row_w") + F.col("of_cells"))).alias("k")))
    shared = materialize(shared)

    other = lambda frame, value: frame.withColumnsRenamed({"a": "b", value: "other"})
    matrix = (ends.join(other(ends, "w").select("node", "b"), "node").select("a", "b", F.col("w").alias("v"))
              .unionAll(shared.join(other(shared, "shared"), "row").join(rows, "row")
                        .select("a", "b", (-F.col("k") * F.col("shared") * F.col("other")).alias("v")))
              .unionAll(ends.select("a").distinct().join(named("a", "w"), "a").select("a", "a", "w"))
              .groupBy("a", "b").agg(F.sum("v").alias("v")))

    inner = materialize(own.join(sized, "node"))
    row_sums = inner.groupBy(time, "row").agg(F.sum("own").alias("cell_sum"))
    gap = (row_sums.join(own.withColumnsRenamed({"node": "row", "own": "row_own"}), [time, "row"]).join(rows, "row")
           .select(time, "row", "row_w", "k", ((F.col("cell_sum") - F.col("row_own")) * F.col("k")).alias("gap")))
    gap = materialize(gap)
    right = (own.join(ends.select("node", "a"), "node").select(time, "a", "own")
             .unionAll(own.join(ends.select(F.col("a").alias("node")).distinct(), "node").select(time, "node", -F.col("own")))
             .unionAll(gap.join(shared, "row").select(time, "a", -F.col("shared") * F.col("gap")))
             .groupBy(time, F.col("a").alias("b")).agg(F.sum("own").alias("right")))
    pulls = materialize(right.join(inverse(matrix), "b").groupBy(time, F.col("a").alias("node"))
                        .agg(F.sum(F.col("v") * F.col("right")).alias("pull")))

    on_rows = (shared.join(pulls.withColumnRenamed("node", "a"), "a")
               .groupBy(time, "row").agg(F.sum(F.col("shared") * F.col("pull")).alias("held")))
    on_rows = (gap.join(on_rows, [time, "row"], "left")
               .select(time, F.col("row").alias("node"), (F.col("gap") - F.col("k") * F.coalesce("held", F.lit(0.0))).alias("pull")))
    pulls = materialize(pulls.unionByName(on_rows))
    pull_of = lambda name: pulls.withColumnsRenamed({"node": name, "pull": f"{name}_pull"})
    of_total = pulls.where(F.col("node") == total).select(time, F.col("pull").alias("total_pull"))
    pulled = (inner.join(pull_of("row"), [time, "row"], "left").join(pull_of("column"), [time, "column"], "left")
              .join(of_total, time, "left"))
    together = sum((F.coalesce(f"{name}_pull", F.lit(0.0)) for name in ("row", "column", "total")), F.lit(0.0))
    found = pulled.select(time, "node", (F.col("own") - F.col("w") * together).alias("x")).unionByName(
        own.join(pulls, [time, "node"]).join(nodes, "node").select(time, "node", (F.col("own") + F.col("w") * F.col("pull")).alias("x")))
    return (own.select(time, "node").join(found, [time, "node"], "left")
            .select(time, "node", F.coalesce("x", F.lit(0.0)).alias("x")))


# ---------------------------------------------------------------------------
# Trees that differ by date


def reconcile_present(nodes: DataFrame, keys: tuple[str, ...] = ("date",), max_depth: int = 2) -> DataFrame:
    """OLS over the nodes that each ``keys`` value has, some of them without a forecast of their own.

    ``nodes``: (*keys, node, parent, depth, base), one row per node and ``keys`` value. A node without children
    there is a leaf and needs a base. Others may have a null base: they then take the sum of their children. A
    ``parent`` without a row of its own sets no condition. Returns (*keys, node, x).
    """
    keys = list(keys)
    nodes = nodes.select(*keys, "node", "parent", "depth", "base")
    ups, below = [], None
    for depth in range(max_depth, -1, -1):
        here = nodes.where(F.col("depth") == depth)
        if below is None:
            here = here.withColumns({"kid_sum": F.lit(None).cast("double"), "kid_var": F.lit(None).cast("double")})
        else:
            here = here.join(below.groupBy(*keys, F.col("parent").alias("node")).agg(
                F.sum("est").alias("kid_sum"), F.sum("est_var").alias("kid_var")), [*keys, "node"], "left")
        # Own forecasts have variance 1. Two estimates of one value combine by the inverse of their variances.
        leaf, silent = F.col("kid_var").isNull(), F.col("base").isNull()
        both = F.col("kid_var") + 1.0
        below = materialize(here.select(
            "*", F.when(leaf, F.col("base")).when(silent, F.col("kid_sum"))
            .otherwise((F.col("base") * F.col("kid_var") + F.col("kid_sum")) / both).alias("est"),
            F.when(leaf, 1.0).when(silent, F.col("kid_var")).otherwise(F.col("kid_var") / both).alias("est_var")))
        ups.append(below)

    above, found = None, []
    for here in reversed(ups):
        if above is None:
            x = here.withColumn("x", F.col("est"))
        else:
            parents = above.select(*keys, F.col("node").alias("parent"), ((F.col("x") - F.col("kid_sum")) / F.col("kid_var")).alias("share"))
            x = here.join(parents, [*keys, "parent"], "left").withColumn(
                "x", F.col("est") + F.col("est_var") * F.coalesce("share", F.lit(0.0)))
        above = materialize(x.select(*keys, "node", "kid_sum", "kid_var", "x"))
        found.append(above.select(*keys, "node", "x"))
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out
