"""Hierarchies: the product panel rollup and trees of any depth given as edges.

A hierarchy is kept as rows, never as an in-memory tree or matrix:

* a node table ``(node, parent, depth, is_leaf)``;
* a membership table ``(node, leaf)``, the sparse summing matrix S.

A tree is walked once: each node then carries its ancestors, which give depth, leaves and membership.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiercast.functions.labels import TOTAL, class_label, item_label
from hiercast.operators.joins import broadcast_if_small
from hiercast.session import materialize, scratch_table

PANEL_COLUMNS = ["date", "level", "tier", "class", "unit_sales", "onpromotion", "perishable",
                 "dcoilwtico", "type", "locale", "locale_name", "transferred"]
DATE_ATTRIBUTES = ["dcoilwtico", "type", "locale", "locale_name", "transferred"]


def hierarchy_panel(master: DataFrame, time_col: str = "date") -> DataFrame:
    """Stack item, class and total series into one long panel.

    Item rows are the master rows relabelled. Class and total rows come from
    a single grouping-sets aggregation (one Expand, one shuffle with partial
    aggregation): sums of ``unit_sales`` and unweighted means of
    ``onpromotion`` and ``perishable`` over the item rows. Date attributes are
    identical on all rows of a date, so their max is that value.
    """
    items = master.select(
        time_col,
        item_label("class", "item_nbr").alias("level"),
        F.lit("item").alias("tier"),
        F.col("class"),
        F.col("unit_sales"),
        F.col("onpromotion"),
        F.col("perishable").cast("double").alias("perishable"),
        *DATE_ATTRIBUTES,
    )
    rolled = (master.groupingSets([[time_col, "class"], [time_col]], time_col, "class")
              .agg(F.grouping_id().alias("_gid"),
                   F.coalesce(F.sum("unit_sales"), F.lit(0.0)).alias("unit_sales"),
                   F.avg("onpromotion").alias("onpromotion"),
                   F.avg(F.col("perishable").cast("double")).alias("perishable"),
                   *[F.max(c).alias(c) for c in DATE_ATTRIBUTES]))
    upper = rolled.select(
        time_col,
        F.when(F.col("_gid") == 0, class_label("class")).otherwise(F.lit(TOTAL)).alias("level"),
        F.when(F.col("_gid") == 0, F.lit("class")).otherwise(F.lit("total")).alias("tier"),
        F.lit(None).cast("int").alias("class"),
        "unit_sales", "onpromotion", "perishable", *DATE_ATTRIBUTES,
    )
    cols = [time_col] + PANEL_COLUMNS[1:]
    return items.select(*cols).unionByName(upper.select(*cols))


def sales_panel(master: DataFrame, time_col: str = "date") -> DataFrame:
    """Only (time, level, tier, unit_sales) of the panel: the actuals of every node."""
    items = master.select(time_col, item_label("class", "item_nbr").alias("level"),
                          F.lit("item").alias("tier"), "unit_sales")
    rolled = (master.groupingSets([[time_col, "class"], [time_col]], time_col, "class")
              .agg(F.grouping_id().alias("_gid"),
                   F.coalesce(F.sum("unit_sales"), F.lit(0.0)).alias("unit_sales")))
    upper = rolled.select(
        time_col,
        F.when(F.col("_gid") == 0, class_label("class")).otherwise(F.lit(TOTAL)).alias("level"),
        F.when(F.col("_gid") == 0, F.lit("class")).otherwise(F.lit("total")).alias("tier"),
        "unit_sales")
    return items.unionByName(upper)


def monthly_hierarchy_panel(master: DataFrame) -> DataFrame:
    """Monthly sums per item, class and total node with the number of contributing days."""
    monthly = master.withColumn("month", F.trunc("date", "month"))
    items = (monthly.groupBy("month", "class", "item_nbr")
             .agg(F.sum("unit_sales").alias("unit_sales"), F.countDistinct("date").alias("days"))
             .select("month", item_label("class", "item_nbr").alias("level"),
                     F.lit("item").alias("tier"), "unit_sales", "days"))
    rolled = (monthly.groupingSets([["month", "class"], ["month"]], "month", "class")
              .agg(F.grouping_id().alias("_gid"), F.sum("unit_sales").alias("unit_sales"),
                   F.countDistinct("date").alias("days")))
    upper = rolled.select(
        "month",
        F.when(F.col("_gid") == 0, class_label("class")).otherwise(F.lit(TOTAL)).alias("level"),
        F.when(F.col("_gid") == 0, F.lit("class")).otherwise(F.lit("total")).alias("tier"),
        "unit_sales", "days")
    return items.unionByName(upper)


def product_node_table(master: DataFrame) -> DataFrame:
    """One row per product-hierarchy node, derived from key values.

    Columns: level, tier, parent, class, item_nbr, is_leaf, depth.
    """
    keys = master.select("class", "item_nbr").distinct()
    items = keys.select(item_label("class", "item_nbr").alias("level"), F.lit("item").alias("tier"),
                        class_label("class").alias("parent"), "class", "item_nbr",
                        F.lit(True).alias("is_leaf"), F.lit(2).alias("depth"))
    classes = (keys.select("class").distinct()
               .select(class_label("class").alias("level"), F.lit("class").alias("tier"),
                       F.lit(TOTAL).alias("parent"), "class",
                       F.lit(None).cast("bigint").alias("item_nbr"),
                       F.lit(False).alias("is_leaf"), F.lit(1).alias("depth")))
    total = (master.select(F.lit(1).alias("_one")).limit(1)
             .select(F.lit(TOTAL).alias("level"), F.lit("total").alias("tier"),
                     F.lit(None).cast("string").alias("parent"), F.lit(None).cast("int").alias("class"),
                     F.lit(None).cast("bigint").alias("item_nbr"), F.lit(False).alias("is_leaf"),
                     F.lit(0).alias("depth")))
    return items.unionByName(classes).unionByName(total)


def summing_membership(nodes: DataFrame) -> DataFrame:
    """(level, leaf, tier) for every leaf adding into a node of a three-tier product table.

    ``nodes`` is :func:`product_node_table` output. Each item pairs with
    itself, its class and the total: three rows per leaf, no pair explosion.
    """
    items = nodes.filter(F.col("is_leaf")).select(F.col("level").alias("leaf"), "parent")
    return (items.select(F.col("leaf").alias("level"), "leaf", F.lit("item").alias("tier"))
            .unionByName(items.select(F.col("parent").alias("level"), "leaf",
                                      F.lit("class").alias("tier")))
            .unionByName(items.select(F.lit(TOTAL).alias("level"), "leaf",
                                      F.lit("total").alias("tier"))))


# ---------------------------------------------------------------------------
# Trees of any depth, given as (node, parent) edges.


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Each (node, parent) edge once."""
    return edges.select("node", "parent").distinct()


def tree_paths(edges: DataFrame, root: str = TOTAL) -> DataFrame:
    """Every node below ``root`` with its path: node, parent, ancestors (parent first), depth, is_leaf.

    One walk gives all that later steps ask of a tree. Each round appends the path of a node's topmost known
    ancestor, so paths double in length and a chain of depth d takes about log2(d) rounds. Nodes on or below a
    cycle, or below a parent that is no node, are left out (:func:`tree_validation` finds them).
    """
    known = distinct_edges(edges)
    parents = known.where("parent IS NOT NULL").select(F.col("parent").alias("node"), F.lit(False).alias("is_leaf")).distinct()
    paths = scratch_table(known.join(parents, "node", "left").select(
        "node", "parent", F.coalesce("is_leaf", F.lit(True)).alias("is_leaf"),
        F.array_compact(F.array("parent")).alias("ancestors")), "tree-paths")
    top = F.try_element_at("ancestors", F.lit(-1))
    longest = 1
    while (paths.select(F.max(F.size("ancestors"))).first()[0] or 0) >= longest:
        upper = paths.select(F.col("node").alias("top"), F.col("ancestors").alias("further"))
        longer = paths.withColumn("top", top).join(upper, "top", "left").select(
            "node", "parent", "is_leaf",
            F.concat("ancestors", F.coalesce("further", F.array().cast("array<string>"))).alias("ancestors"))
        line = F.concat(F.array("node"), "ancestors")
        paths = scratch_table(longer.where(F.size(F.array_distinct(line)) == F.size(line)), "tree-paths")
        longest *= 2
    return (paths.where((F.col("node") == root) | (top == root))
            .select("node", "parent", "ancestors", F.size("ancestors").alias("depth"), "is_leaf"))


def leaf_and_ancestors() -> Column:
    """For a row of :func:`tree_paths`, one row for the node itself and one for each of its ancestors."""
    return F.explode(F.concat(F.array("node"), "ancestors"))


def tree_nodes(edges: DataFrame, root: str = TOTAL) -> DataFrame:
    """Node table of a valid tree: node, parent, depth, is_leaf, leaves (leaf descendants, 1 for a leaf)."""
    tree = tree_paths(edges, root)
    leaves = (tree.where("is_leaf").select(leaf_and_ancestors().alias("node"))
              .groupBy("node").agg(F.count("*").alias("leaves")))
    return tree.join(leaves, "node").select("node", "parent", "depth", "is_leaf", "leaves")


def tree_validation(edges: DataFrame) -> DataFrame:
    """Every defect of an edge list as (node, problem).

    Problems: repeated_edge, two_parents, missing_parent, cycle, extra_root.
    Cycles are found by growing (node, ancestor) pairs until no new pair
    appears, which happens after at most as many steps as the longest chain
    of distinct ancestors; a node that reaches itself is on a cycle.
    """
    e = edges.select("node", "parent")
    repeated = (e.groupBy("node", "parent").count().filter(F.col("count") > 1)
                .select("node", F.lit("repeated_edge").alias("problem")).distinct())
    two_parents = (e.groupBy("node")
                   .agg(F.count_distinct(F.coalesce(F.col("parent"), F.lit("\u0000null"))).alias("n"))
                   .filter(F.col("n") > 1).select("node", F.lit("two_parents").alias("problem")))
    names = e.select(F.col("node").alias("parent")).distinct()
    missing = (e.filter(F.col("parent").isNotNull()).join(names, "parent", "left_anti")
               .select("node", F.lit("missing_parent").alias("problem")).distinct())
    roots = e.filter(F.col("parent").isNull()).select("node").distinct()
    n_roots = roots.select(F.count("*")).scalar()
    extra_root = (roots.filter(n_roots > 1)
                  .select("node", F.lit("extra_root").alias("problem")))
    de = broadcast_if_small(e.filter(F.col("parent").isNotNull()).distinct()).cache()
    reach = materialize(de.select("node", F.col("parent").alias("anc")).distinct())
    frontier = reach
    while True:
        # Stored each step, so the plans stay flat however long the chains are.
        nxt = materialize(
            frontier.join(de.select(F.col("node").alias("anc"), F.col("parent").alias("up")), "anc")
            .select("node", F.col("up").alias("anc"))
            .join(reach, ["node", "anc"], "left_anti").distinct())
        if nxt.limit(1).count() == 0:
            break
        reach = materialize(reach.unionByName(nxt))
        frontier = nxt
    cycle = (reach.filter(F.col("node") == F.col("anc"))
             .select("node", F.lit("cycle").alias("problem")).distinct())
    return (repeated.unionByName(two_parents).unionByName(missing)
            .unionByName(cycle).unionByName(extra_root))
