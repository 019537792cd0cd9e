"""Jobs over till readings and the store tree: resampling, rollups, forecasts, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiercast.operators import hierarchy, reconcile, timeseries
from hiercast.operators.forecasts import WEIGHT_FLOOR
from hiercast.plans.inputs import Inputs
from hiercast.session import materialize


def hourly_resample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.hourly_resample(Inputs(spark, data_dir).readings)


def tree_nodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.tree_nodes(Inputs(spark, data_dir).series_tree)


def tree_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.tree_validation(Inputs(spark, data_dir).series_tree)


def _tree_and_rollup(spark: SparkSession, data_dir: str):
    inp = Inputs(spark, data_dir)
    tree = hierarchy.tree_paths(inp.series_tree)
    rollup = materialize(timeseries.tree_hourly_rollup(inp.readings, tree))
    return tree, rollup


def tree_hourly_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tree_and_rollup(spark, data_dir)[1]


def reconcile_tree_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """WLS reconciliation of same-hour-yesterday forecasts over the ragged store tree."""
    tree, rollup = _tree_and_rollup(spark, data_dir)
    based = materialize(timeseries.same_hour_yesterday(rollup))
    err = F.col("amount") - F.col("base")
    weights = materialize(based.groupBy("node").agg(
        F.greatest(F.avg(err * err), F.lit(WEIGHT_FLOOR)).alias("w")))
    x = reconcile.reconcile_tree(based.select("hour", "node", "base"), tree.select(
        "node", "parent", "is_leaf", "depth"), weights, keys=("hour",))
    return (based.join(x, ["hour", "node"], "inner")
            .select("node", "hour", "amount", "base", F.col("x").alias("predicted_reconcil")))


def forecast_additive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rollup = _tree_and_rollup(spark, data_dir)
    return timeseries.forecast_additive(rollup)


def hourly_hierarchy_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample, forecast every tree node 10 hours ahead and reconcile by OLS per hour."""
    tree, rollup = _tree_and_rollup(spark, data_dir)
    fc = materialize(timeseries.forecast_additive(rollup))
    x = reconcile.reconcile_tree(fc.select("ts", "node", F.col("predictions").alias("base")),
                                 tree.select("node", "parent", "is_leaf", "depth"), keys=("ts",))
    return (fc.join(x, ["ts", "node"], "inner")
            .select("node", "ts", "step", F.col("x").alias("predictions")))
