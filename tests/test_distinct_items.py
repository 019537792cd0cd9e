"""Estimated distinct items per store-day stay within the stated error of the exact count."""

import os

from pyspark.sql import functions as F

from hiercast.plans.etl import distinct_items_per_store_day_job
from hiercast.plans.inputs import Inputs


def test_within_error_bounds(spark, data_root):
    for folder in (os.path.join(data_root, "sf0.001"), os.path.join(data_root, "odd")):
        if not os.path.isdir(folder):
            continue
        sales = Inputs(spark, folder).sales
        exact = sales.groupBy("date", "store_nbr").agg(
            F.countDistinct("item_nbr").alias("exact_items"), F.countDistinct("id").alias("exact_records"))
        got = distinct_items_per_store_day_job(spark, folder)
        assert got.columns == ["date", "store_nbr", "items", "records"]
        joined = exact.join(got, ["date", "store_nbr"], "full")
        stats = joined.select(
            F.count("*").alias("n"),
            F.count_if(F.col("items").isNull() | F.col("exact_items").isNull()).alias("unmatched"),
            F.count_if(F.col("records") != F.col("exact_records")).alias("bad_records"),
            F.max(F.abs(F.col("items") - F.col("exact_items")) / F.col("exact_items")).alias("max_err"),
            F.avg((F.abs(F.col("items") - F.col("exact_items")) > 0.05 * F.col("exact_items")).cast("int"))
            .alias("share_over_5pct"),
        ).first()
        assert stats["n"] > 0 and stats["unmatched"] == 0 and stats["bad_records"] == 0
        assert stats["max_err"] <= 0.10 and stats["share_over_5pct"] <= 0.01
