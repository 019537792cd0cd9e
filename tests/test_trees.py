"""Tree node tables and tree validation on small made-up edge lists."""

from hiercast.operators.hierarchy import tree_nodes, tree_paths, tree_validation

SCHEMA = "node string, parent string"


def test_deep_chain_keeps_every_level(spark):
    depth = 70
    edges = [("total", None)] + [(f"n{i}", "total" if i == 1 else f"n{i - 1}")
                                 for i in range(1, depth + 1)]
    nodes = {r["node"]: r for r in tree_nodes(spark.createDataFrame(edges, SCHEMA)).collect()}
    assert len(nodes) == depth + 1
    assert nodes[f"n{depth}"]["depth"] == depth
    assert nodes[f"n{depth}"]["is_leaf"] and nodes["total"]["leaves"] == 1


def test_ragged_tree_leaf_counts(spark):
    edges = [("total", None), ("a", "total"), ("b", "total"), ("a1", "a"), ("a2", "a"),
             ("a21", "a2"), ("a21", "a2")]  # the repeated edge counts once
    got = {r["node"]: (r["depth"], r["is_leaf"], r["leaves"])
           for r in tree_nodes(spark.createDataFrame(edges, SCHEMA)).collect()}
    assert got == {"total": (0, False, 3), "a": (1, False, 2), "b": (1, True, 1),
                   "a1": (2, True, 1), "a2": (2, False, 1), "a21": (3, True, 1)}


def test_validation_finds_every_defect(spark):
    edges = [
        ("total", None),
        ("a", "total"), ("a", "total"),     # repeated edge
        ("b", "total"), ("b", "a"),         # two parents
        ("c", "ghost"),                     # parent never a node
        ("x", "y"), ("y", "z"), ("z", "x"),  # cycle of three
        ("r2", None),                       # second root
        ("d", None), ("d", "total"),        # null counts as a parent value
    ]
    got = {(r["node"], r["problem"]) for r in tree_validation(spark.createDataFrame(edges, SCHEMA)).collect()}
    assert got == {
        ("a", "repeated_edge"), ("b", "two_parents"), ("d", "two_parents"),
        ("c", "missing_parent"), ("x", "cycle"), ("y", "cycle"), ("z", "cycle"),
        ("total", "extra_root"), ("r2", "extra_root"), ("d", "extra_root"),
    }


def test_valid_tree_has_no_defects(spark):
    edges = [("total", None), ("a", "total"), ("a1", "a"), ("b", "total")]
    assert tree_validation(spark.createDataFrame(edges, SCHEMA)).count() == 0


def test_paths_leave_out_what_hangs_elsewhere(spark):
    edges = [("total", None), ("a", "total"), ("a1", "a"), ("x", "y"), ("y", "x"), ("below", "x"), ("lost", "ghost"),
             ("other", None), ("o1", "other")]
    got = {r["node"]: r["ancestors"] for r in tree_paths(spark.createDataFrame(edges, SCHEMA)).collect()}
    assert got == {"total": [], "a": ["total"], "a1": ["a", "total"]}
    assert tree_paths(spark.createDataFrame([], SCHEMA)).count() == 0
