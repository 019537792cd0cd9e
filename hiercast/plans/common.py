"""Shared building blocks of the jobs: saving tables and the scored forecast frame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiercast.operators import forecasts as fc
from hiercast.operators import hierarchy, prepare, reconcile
from hiercast.operators.joins import broadcast_if_small
from hiercast.plans.inputs import Inputs
from hiercast.session import materialize, run_folder
from hiercast.sources.tables import write_table


def save(spark: SparkSession, df: DataFrame, name: str, path: str | None = None,
         partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table (a fresh run folder unless ``path`` is given) and read it back.

    Reading back serves the result from storage, which also cuts lineage.
    """
    target = path or run_folder(spark, name)
    write_table(df, target, partition_by=partition_by)
    return spark.read.schema(df.schema).parquet(target)


def master(inp: Inputs, store_nbr: int | None = None) -> DataFrame:
    return prepare.master_table(inp.sales, inp.products, inp.oil, inp.holidays, store_nbr=store_nbr)


def panel(inp: Inputs) -> DataFrame:
    return hierarchy.hierarchy_panel(master(inp))


def actuals(inp: Inputs, during=None) -> DataFrame:
    """(date, level, tier, unit_sales) of every panel node; date attributes are not needed.

    ``during`` is a condition on ``date``. It applies to the sales before they are rolled up, so that
    the scan skips other days.
    """
    items = prepare.family_items(inp.products)
    sales = inp.sales.select("id", "date", "item_nbr", "unit_sales", "onpromotion")
    if during is not None:
        sales = sales.filter(during)
    b = broadcast_if_small(items)
    per_day = prepare.aggregate_sales(sales.join(b.select("item_nbr"), "item_nbr", "left_semi"))
    return hierarchy.sales_panel(per_day.join(b, "item_nbr", "inner"))


def frame(inp: Inputs) -> DataFrame:
    """Scored forecasts F: current team forecasts joined to test-period actuals."""
    current = fc.current_forecasts(inp.team_forecasts)
    scored = fc.forecast_frame(current, actuals(inp, F.col("date") >= F.lit(fc.TEST_START)))
    return materialize(scored)


def grid_and_tree(frame_df: DataFrame):
    """The dense grid restricted to levels of the product tree, and that tree."""
    tree = materialize(reconcile.product_tree(frame_df.select("level")))
    grid = fc.forecast_grid(frame_df)
    kept = grid.join(tree.select(F.col("node").alias("level")), "level", "left_semi")
    return materialize(kept), tree


def tree_weights(frame_df: DataFrame) -> DataFrame:
    return materialize(fc.node_mse(frame_df).select(F.col("level").alias("node"),
                                                    F.col("weight").alias("w")))
