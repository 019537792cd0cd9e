"""Jobs that make forecasts before the day comes, and make them add up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiercast.functions.labels import TOTAL
from hiercast.operators import evaluate, horizon, reconcile
from hiercast.operators import forecasts as fc
from hiercast.plans.common import actuals
from hiercast.plans.etl import grouped_sales_panel
from hiercast.plans.inputs import Inputs
from hiercast.session import materialize, table_folder
from hiercast.sources.replaced import replace_table


def coherent_submissions(submissions: DataFrame) -> DataFrame:
    """The latest forecasts submitted before their day, with every class and the total equal to the sum of its parts.

    A class or total that nobody submitted in time, but that has parts, is filled in from these. Other labels than
    those of the product hierarchy are left out.
    """
    item, group = r"\A(class_\d+)-item_\d+\z", r"\Aclass_\d+\z"
    level = F.col("level")
    in_time = submissions.where(F.col("submitted_at") < F.col("date").cast("timestamp_ntz"))
    in_time = in_time.where((level == TOTAL) | level.rlike(group) | level.rlike(item))
    own = fc.current_forecasts(in_time).select("date", "level", F.col("predictions").alias("base"))
    parent_class = F.regexp_extract("level", item, 1)
    above = (F.when(level == TOTAL, F.array("level")).when(level.rlike(group), F.array("level", F.lit(TOTAL)))
             .otherwise(F.array("level", parent_class, F.lit(TOTAL))))
    own = materialize(own)
    nodes = own.select("date", F.explode(above).alias("level")).distinct().join(own, ["date", "level"], "left")
    depth = F.when(level == TOTAL, 0).when(level.rlike(group), 1).otherwise(2)
    parent = F.when(depth == 2, parent_class).when(depth == 1, TOTAL)
    nodes = materialize(nodes.select("date", F.col("level").alias("node"), parent.alias("parent"), depth.alias("depth"), "base"))
    tier = F.element_at(F.array(*map(F.lit, ("total", "class", "item"))), F.col("depth") + 1)
    return nodes.join(reconcile.reconcile_present(nodes), ["date", "node"]).select(
        "date", F.col("node").alias("level"), tier.alias("tier"), F.col("base").isNotNull().alias("submitted"), "base",
        F.col("x").alias("predicted_reconcil"))


def publish_coherent_forecasts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The teams' forecasts made coherent without knowing any sales, saved over the last publication."""
    found = coherent_submissions(Inputs(spark, data_dir).team_forecasts)
    return replace_table(found, table_folder(spark, data_dir, "coherent_forecasts"))


def reconcile_submitted_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of classes, store types and their cells, reconciled by OLS and weighted least squares.

    Saves the result, and the RMSE per method and grouping beside it.
    """
    inp = Inputs(spark, data_dir)
    groups = grouped_sales_panel(inp, F.col("date") >= F.lit(fc.TEST_START))
    type_label = F.concat(F.lit("type_"), "store_type")
    class_label = F.concat(F.lit("class_"), F.col("class").cast("string"))
    label = (F.when(F.col("grouping") == "total", TOTAL).when(F.col("grouping") == "class", class_label)
             .when(F.col("grouping") == "store_type", type_label).otherwise(F.concat(class_label, F.lit("-"), type_label)))
    by_type = F.col("grouping").isin("store_type", "cell")
    submitted = lambda table, flag: fc.current_forecasts(table).select("date", F.col("level").alias("node"), F.lit(flag).alias("by_type"), F.col("predictions").alias("base"))
    forecasts = submitted(inp.team_forecasts, False).unionByName(submitted(inp.store_type_forecasts, True))
    scored = materialize(groups.select("*", label.alias("node"), by_type.alias("by_type")).join(forecasts, ["date", "node", "by_type"])
                         .select("date", "node", "grouping", "class", "store_type", F.col("unit_sales").alias("actual"), "base"))

    nodes = materialize(scored.select("node", "grouping", "class", "store_type").distinct())
    grid = materialize(fc.dense_grid(scored.select("date", "node", "actual", "base"), key="node"))
    cells = nodes.where(F.col("grouping") == "cell").select("node", class_label.alias("row"), type_label.alias("column"))
    error = F.col("actual") - F.col("base")
    weights = scored.groupBy("node").agg(F.greatest(F.avg(error * error), F.lit(fc.WEIGHT_FLOOR)).alias("w"))
    values = grid.select("date", "node", "base")
    ols = reconcile.reconcile_crossed(values, cells, TOTAL).withColumnRenamed("x", "ols")
    wls = reconcile.reconcile_crossed(values, cells, TOTAL, weights).withColumnRenamed("x", "wlsv")
    found = grid.join(ols, ["date", "node"]).join(wls, ["date", "node"]).join(nodes, "node").select(
        "date", "grouping", "class", "store_type", "observed", "actual", "base", "ols", "wlsv")
    saved = replace_table(found, table_folder(spark, data_dir, "reconciled_groups"))

    methods = F.explode(F.create_map(*[part for name in ("base", "ols", "wlsv") for part in (F.lit(name), F.col(name))])).alias("method", "value")
    errors = evaluate.rmse_by(saved.where("observed").select("grouping", "actual", methods), ["method", "grouping"], value="value")
    replace_table(errors, table_folder(spark, data_dir, "reconciled_groups_rmse"))
    return saved


def forecast_horizon_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product series 1 to 14 days past the data, reconciled."""
    panel = materialize(actuals(Inputs(spark, data_dir)))
    last = panel.agg(F.max("date")).first()[0]
    origins = [last + dt.timedelta(days=1)] if last else [fc.TEST_START]
    tiers = panel.select("level", "tier").distinct()
    return horizon.coherent_forecasts_ahead(panel, origins).join(tiers, "level").select(
        "date", "level", "tier", "step", "base", "predicted_reconcil")


def horizon_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of 14-day forecasts made at the start of every test month."""
    panel = materialize(actuals(Inputs(spark, data_dir)))
    last = panel.agg(F.max("date")).first()[0] or fc.TEST_START
    months = (last.year - fc.TEST_START.year) * 12 + last.month - fc.TEST_START.month + 1
    origins = [dt.date(fc.TEST_START.year + month // 12, month % 12 + 1, 1) for month in range(max(months, 1))]
    return horizon.accuracy_ahead(panel, origins)
