"""Jobs that fit forecasters: one model per tier, and the whole run from raw tables to accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hiercast.operators import features, hierarchy, learn
from hiercast.plans.common import master
from hiercast.plans.etl import feature_panel
from hiercast.plans.inputs import Inputs
from hiercast.plans.reconciliation import compare_saved_forecasts
from hiercast.session import materialize, table_folder
from hiercast.sources.replaced import replace_table

CALENDAR = ("day_of_week", "day_of_month", "week_of_year", "month", "year", "is_weekend")


def forecast_per_tier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One step ahead for every test row, from one model per tier."""
    return learn.forecast_per_tier(materialize(feature_panel(spark, data_dir)))


def save_tier_forecasts(spark: SparkSession, data_dir: str, patience: int = learn.PATIENCE) -> str:
    """Raw tables → master table → features with the calendar → one model per tier. Returns the folder of its forecasts."""
    whole = replace_table(master(Inputs(spark, data_dir)), table_folder(spark, data_dir, "master_table"))
    panel = features.lag_features(features.time_split(hierarchy.hierarchy_panel(whole)))
    calendar = features.calendar_features(whole.select("date").distinct())
    calendar = calendar.withColumn("is_weekend", calendar["is_weekend"].cast("int"))
    forecasts = learn.forecast_per_tier(materialize(panel.join(calendar, "date")), CALENDAR, patience)
    folder = table_folder(spark, data_dir, "tier_forecasts")
    replace_table(forecasts.select("date", "level", "unit_sales", "predictions"), folder)
    return folder


def tier_forecast_and_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run. Its second half starts from the saved forecasts, so it can be repeated without fitting again."""
    folder = save_tier_forecasts(spark, data_dir)
    return compare_saved_forecasts(spark, folder, table_folder(spark, data_dir, "tier_accuracy"),
                                   table_folder(spark, data_dir, "tier_forecasts_reconciled"))
