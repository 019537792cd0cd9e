"""Jobs over submitted team forecasts: current versions, accuracy and reconciliation.

The scored frame F holds, per (level, date) from the test start, the latest
non-null submission joined to that node's actual sales. The grid completes F
to levels × dates with zero-filled, unobserved cells; reconciliation runs on
the grid, scoring only on observed cells.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiercast.functions.labels import tier_of_label
from hiercast.operators import evaluate, wide
from hiercast.operators import forecasts as fc
from hiercast.operators import reconcile
from hiercast.operators.forecasts import TEST_START
from hiercast.plans.common import actuals, frame, grid_and_tree, save, tree_weights
from hiercast.plans.inputs import Inputs
from hiercast.session import materialize, run_folder, table_folder
from hiercast.sources.replaced import read_current, replace_table
from hiercast.sources.schemas import FORECASTS

#: Share of its diagonal added to a sample covariance, so that it can be inverted with fewer dates than series.
SAMPLE_RIDGE = 1e-9


def forecast_submissions_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the submissions into the current-forecast table of this data and return it."""
    return upsert_current(Inputs(spark, data_dir).team_forecasts, table_folder(spark, data_dir, "current_forecasts"))


def upsert_current(submissions: DataFrame, table: str) -> DataFrame:
    """Merge ``submissions`` into the current-forecast table at ``table``.

    A merge that stops half-way leaves the table as it was. Merging is associative, commutative and idempotent,
    so batch order and repeats do not matter.
    """
    return replace_table(fc.merge_current(read_current(submissions.sparkSession, table), submissions), table)


def forecast_key_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_key_violations(Inputs(spark, data_dir).team_forecasts)


def late_forecast_submissions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.late_forecast_submissions(Inputs(spark, data_dir).team_forecasts)


def coherence_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap between each current class/total forecast and the sum of its children's forecasts."""
    current = fc.current_forecasts(Inputs(spark, data_dir).team_forecasts) \
        .select("date", "level", "predictions")
    return coherence_gaps(current)


def coherence_gaps(current: DataFrame) -> DataFrame:
    labelled = current.withColumn("tier", tier_of_label("level"))
    parent = (F.when(F.col("tier") == "item",
                     F.concat(F.lit("class_"), reconcile.class_of_label("level").cast("string")))
              .when(F.col("tier") == "class", F.lit("total")))
    kids = (labelled.withColumn("parent", parent).filter(F.col("parent").isNotNull())
            .groupBy("date", F.col("parent").alias("level"))
            .agg(F.count("*").alias("children"), F.sum("predictions").alias("children_sum")))
    parents = labelled.filter(F.col("tier") != "item")
    return (parents.join(kids, ["date", "level"], "left")
            .select("date", "level",
                    F.coalesce("children", F.lit(0)).cast("bigint").alias("children"),
                    F.col("predictions").alias("parent_value"),
                    F.coalesce("children_sum", F.lit(0.0)).alias("children_sum"))
            .withColumn("gap", F.col("parent_value") - F.col("children_sum")))


def rmse_by_tier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.rmse_by(frame(Inputs(spark, data_dir)), ["tier"])


def monthly_rmse_by_tier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = frame(Inputs(spark, data_dir)).withColumn("month", F.trunc("date", "month"))
    return evaluate.rmse_by(f, ["month", "tier"])


def worst_nodes_by_rmse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.worst_nodes(frame(Inputs(spark, data_dir)))


def residual_quantiles_by_tier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.residual_quantiles(frame(Inputs(spark, data_dir)))


def node_mse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.node_mse(frame(Inputs(spark, data_dir)))


def forecast_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    g = fc.forecast_grid(frame(Inputs(spark, data_dir)))
    return g.select("date", "level", "tier", "observed", "actual",
                    F.col("base").alias("predictions"))


def forecast_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    act = actuals(inp, F.col("date") >= F.lit(TEST_START))
    fcst = inp.team_forecasts.filter(F.col("predictions").isNotNull())
    return evaluate.coverage(act, fcst)


def _reconciled_all(frame_df: DataFrame) -> DataFrame:
    """Grid rows with bu, ols and wlsv columns."""
    grid, tree = grid_and_tree(frame_df)
    grid = grid.cache()
    values = grid.select("date", F.col("level").alias("node"), "base")
    bu = reconcile.reconcile_bottom_up(values, tree).withColumnRenamed("x", "bu")
    ols = reconcile.reconcile_tree(values, tree).select("date", "node", F.col("x").alias("ols"))
    wls = (reconcile.reconcile_tree(values, tree, tree_weights(frame_df))
           .select("date", "node", F.col("x").alias("wlsv")))
    out = (grid.withColumnRenamed("level", "node")
           .join(bu, ["date", "node"]).join(ols, ["date", "node"]).join(wls, ["date", "node"]))
    return out.select("date", F.col("node").alias("level"), "tier", "observed", "actual", "base",
                      "bu", "ols", "wlsv")


def reconciled_forecast_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three reconciliations for every grid cell, saved over the last ones."""
    return replace_table(_reconciled_all(frame(Inputs(spark, data_dir))), table_folder(spark, data_dir, "reconciled_forecasts"))


def _single_method(spark, data_dir, method: str) -> DataFrame:
    f = frame(Inputs(spark, data_dir))
    grid, tree = grid_and_tree(f)
    values = grid.select("date", F.col("level").alias("node"), "base")
    if method == "bu":
        x = reconcile.reconcile_bottom_up(values, tree)
    elif method == "ols":
        x = reconcile.reconcile_tree(values, tree).select("date", "node", "x")
    elif method == "wls":
        x = reconcile.reconcile_tree(values, tree, tree_weights(f)).select("date", "node", "x")
    else:
        history = (actuals(Inputs(spark, data_dir), F.col("date") < F.lit(TEST_START))
                   .groupBy(F.col("level").alias("node")).agg(F.sum("unit_sales").alias("hist")))
        if method == "top_down":
            x = reconcile.reconcile_top_down(values, tree, history)
        else:
            x = reconcile.reconcile_middle_out(values, tree, history)
    out = grid.withColumnRenamed("level", "node").join(x, ["date", "node"], "inner")
    return out.select("date", F.col("node").alias("level"), "tier", "observed",
                      F.col("x").alias("predicted_reconcil"))


def reconcile_bottom_up_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_method(spark, data_dir, "bu")


def reconcile_ols_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_method(spark, data_dir, "ols")


def reconcile_wls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_method(spark, data_dir, "wls")


def reconcile_top_down_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_method(spark, data_dir, "top_down")


def reconcile_middle_out_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_method(spark, data_dir, "middle_out")


def best_method_per_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = _reconciled_all(frame(Inputs(spark, data_dir)))
    return evaluate.best_method(rec, ["base", "bu", "ols", "wlsv"])


def reconciled_variance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance of each node's WLS-reconciled forecast under independent base errors."""
    f = frame(Inputs(spark, data_dir))
    tree = reconcile.product_tree(f.select("level")).cache()
    weights = tree_weights(f)
    values = tree.select(F.lit(0).alias("_k"), "node", F.lit(0.0).alias("base"))
    var = reconcile.reconcile_tree(values, tree, weights, keys=("_k",))
    return (var.join(weights, "node").select(F.col("node").alias("level"),
                                            tier_of_label("node").alias("tier"),
                                            F.col("w").alias("weight"), "variance"))


def _grid_and_errors(frame_df: DataFrame):
    """The stored grid, the product tree, and the grid's base forecasts and errors by node."""
    grid, tree = grid_and_tree(frame_df)
    values = grid.select("date", F.col("level").alias("node"), "base")
    errors = grid.select("date", F.col("level").alias("node"), (F.col("actual") - F.col("base")).alias("e"))
    return grid, tree, values, errors


def reconcile_mint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum-trace reconciliation with the shrunk sample covariance of grid residuals."""
    grid, tree, values, errors = _grid_and_errors(frame(Inputs(spark, data_dir)))
    x = reconcile.reconcile_mint(values, tree, errors)
    out = grid.withColumnRenamed("level", "node").join(x, ["date", "node"], "inner")
    return out.select("date", F.col("node").alias("level"), "tier", "observed",
                      F.col("x").alias("predicted_reconcil"))


def reconcile_mint_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum-trace reconciliation with the sample covariance as it is, beside the shrunk one: what does shrinkage buy?"""
    grid, tree, values, errors = _grid_and_errors(frame(Inputs(spark, data_dir)))
    shrunk = reconcile.reconcile_mint(values, tree, errors).withColumnRenamed("x", "shrunk")
    sample = reconcile.reconcile_mint(values, tree, errors, ridge=SAMPLE_RIDGE).withColumnRenamed("x", "predicted_reconcil")
    both = shrunk.join(sample, ["date", "node"]).withColumnRenamed("node", "level")
    return grid.join(both, ["date", "level"]).select("date", "level", "tier", "observed", "actual", "shrunk", "predicted_reconcil")


def compare_methods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save F as a forecasts table, restart from it and report RMSE per method and tier."""
    f = frame(Inputs(spark, data_dir))
    saved = table_folder(spark, data_dir, "scored_forecasts")
    replace_table(f.select("date", "level", F.col("actual").alias("unit_sales"), F.col("base").alias("predictions")), saved)
    return compare_saved_forecasts(spark, saved, table_folder(spark, data_dir, "accuracy"))


def load_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved forecasts table with its explicit schema and reject repeated keys."""
    saved = read_current(spark, path, FORECASTS)
    if saved is None:
        raise ValueError(f"no forecasts are saved at {path}")
    dup = saved.groupBy("date", "level").count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"key (date, level) occurs more than once: {dup[0]['date']}, {dup[0]['level']}")
    return saved


def compare_saved_forecasts(spark: SparkSession, forecasts_path: str, report_path: str,
                            reconciled_path: str | None = None) -> DataFrame:
    """Reconcile saved forecasts three ways and save the RMSE table (method × tier)."""
    saved = load_forecasts(spark, forecasts_path)
    rec = _reconciled_all(saved.select("date", "level", tier_of_label("level").alias("tier"),
                                       F.col("unit_sales").alias("actual"), F.col("predictions").alias("base")))
    if reconciled_path:
        rec = replace_table(rec, reconciled_path)
    return replace_table(evaluate.method_rmse_table(rec, {"normal_rmse": "base", "BU_rmse": "bu", "OLS_rmse": "ols",
                                                          "WLSV_rmse": "wlsv"}), report_path)


def reconciled_rmse_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error per calendar month, method and tier, pooled over the observed cells."""
    rec = _reconciled_all(frame(Inputs(spark, data_dir))).filter("observed")
    methods = {"base": "base", "bu": "bu", "ols": "ols", "wlsv": "wlsv"}
    values = F.explode(F.create_map(*[part for name, column in methods.items()
                                      for part in (F.lit(name), F.col(column))])).alias("method", "value")
    long = rec.select(F.trunc("date", "month").alias("month"), "tier", "actual", values)
    return evaluate.rmse_by(long, ["month", "method", "tier"], value="value")


def reconciled_prediction_intervals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """80% and 95% intervals around the variance-weighted forecasts, and how many actuals they hold."""
    f = frame(Inputs(spark, data_dir))
    grid, tree = grid_and_tree(f)
    weights = tree_weights(f)
    values = grid.select("date", F.col("level").alias("node"), "base")
    x = reconcile.reconcile_tree(values, tree, weights).withColumnRenamed("node", "level")
    rows = grid.join(x, ["date", "level"]).withColumnRenamed("x", "predicted_reconcil")
    return evaluate.prediction_intervals(rows)


def wide_forecast_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast, actual and residual per date with one column per level (three wide tables)."""
    f = frame(Inputs(spark, data_dir))
    f = f.withColumn("residual", F.col("actual") - F.col("base")).cache()
    levels = [r[0] for r in f.select("level").distinct().orderBy("level").collect()]
    root = run_folder(spark, "wide_forecasts")
    tables = {}
    for name, col in (("predictions", "base"), ("actuals", "actual"), ("residuals", "residual")):
        table = fc.wide_by_key(f, col, keys=levels)
        tables[name] = save(spark, table, name, path=os.path.join(root, name))
    return tables["predictions"]


def wide_forecasts_to_long_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts, actuals and residuals laid out with one column per series, saved, and turned back to rows."""
    values = ["unit_sales", "predictions", "residuals"]
    rows = frame(Inputs(spark, data_dir)).select("date", "level", F.col("actual").alias("unit_sales"), F.col("base").alias("predictions"),
                                                 (F.col("actual") - F.col("base")).alias("residuals"))
    columns = replace_table(wide.column_map(rows), table_folder(spark, data_dir, "wide_columns"))
    laid_out = replace_table(wide.to_wide(rows, columns, values), table_folder(spark, data_dir, "wide_forecasts"))
    return wide.to_long(laid_out, columns, values)


def reconcile_grouped_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS reconciliation over crossed class × store-type groupings of daily sales.

    Base forecast: each group's previous value. The grid crosses the groups
    and dates from the test start that have a base; cells (class × store
    type) are the leaves, and total, classes and store types are aggregates.
    """
    from hiercast.operators.features import previous_value
    from hiercast.plans.etl import grouped_sales_panel

    panel = materialize(grouped_sales_panel(Inputs(spark, data_dir)))
    node = F.concat_ws("|", "grouping", F.coalesce(F.col("class").cast("string"), F.lit("")),
                       F.coalesce("store_type", F.lit("")))
    keyed = panel.withColumn("node", node)
    based = previous_value(keyed, by="node", out="base")
    test = based.filter((F.col("date") >= F.lit(TEST_START)) & F.col("base").isNotNull())
    frame_df = materialize(test.select("date", "node", F.col("unit_sales").alias("actual"), "base"))
    groups = materialize(keyed.select("node", "grouping", "class", "store_type").distinct()
                         .join(frame_df.select("node").distinct(), "node", "left_semi"))
    grid = materialize(fc.dense_grid(frame_df, key="node"))
    cells = groups.filter(F.col("grouping") == "cell").select(
        "node", F.concat_ws("|", F.lit("class"), F.col("class").cast("string"), F.lit("")).alias("row"),
        F.concat_ws("|", F.lit("store_type"), F.lit(""), F.coalesce("store_type", F.lit(""))).alias("column"))
    x = reconcile.reconcile_crossed(grid.select("date", "node", "base"), cells, total="total||")
    return (grid.join(x, ["date", "node"], "inner").join(groups, "node", "inner")
            .select("date", "grouping", "class", "store_type", "observed", "actual",
                    F.col("x").alias("predicted_reconcil")))
