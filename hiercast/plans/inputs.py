"""Loading the input tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hiercast.sources.tables import read_table


class Inputs:
    """Lazily read tables of ``base_dir`` with their explicit schemas."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str, with_order: bool = False) -> DataFrame:
        return read_table(self.spark, self.base_dir, name, with_order=with_order)

    @property
    def sales(self) -> DataFrame:
        return self.table("daily_sales")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def stores(self) -> DataFrame:
        return self.table("stores")

    @property
    def oil(self) -> DataFrame:
        return self.table("oil_prices")

    @property
    def holidays(self) -> DataFrame:
        return self.table("holiday_events", with_order=True)

    @property
    def team_forecasts(self) -> DataFrame:
        return self.table("team_forecasts")

    @property
    def store_type_forecasts(self) -> DataFrame:
        return self.table("store_type_forecasts")

    @property
    def readings(self) -> DataFrame:
        return self.table("till_readings")

    @property
    def series_tree(self) -> DataFrame:
        return self.table("series_tree")
