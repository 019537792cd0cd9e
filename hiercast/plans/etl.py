"""Jobs over the raw sales tables: cleaning, the master table and panel views.

Each job takes (spark, data_folder) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiercast.operators import features, hierarchy, prepare
from hiercast.operators.forecasts import TEST_START
from hiercast.plans.common import master, panel
from hiercast.plans.inputs import Inputs
from hiercast.session import table_folder
from hiercast.sources.replaced import replace_table


def store_sales_aggregate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregated sales per day and item over all stores, saved over the last ones."""
    return replace_table(prepare.store_sales_aggregate(Inputs(spark, data_dir).sales),
                         table_folder(spark, data_dir, "store_sales_aggregate"))


def master_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched CLEANING master table, saved over the last one."""
    return replace_table(master(Inputs(spark, data_dir)), table_folder(spark, data_dir, "master_table"))


def store_master_table_job(spark: SparkSession, data_dir: str, store_nbr: int = 12) -> DataFrame:
    """The master table computed from one store's sales rows only."""
    return master(Inputs(spark, data_dir), store_nbr=store_nbr)


def master_complete_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows without any null column."""
    return prepare.master_complete_rows(master(Inputs(spark, data_dir)))


def holiday_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One holiday row per date, first non-null value per column in stored order."""
    return prepare.holiday_per_day(Inputs(spark, data_dir).holidays)


def sales_ingest_validated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sales records with a quarantine reason; valid and rejected rows are saved apart."""
    inp = Inputs(spark, data_dir)
    save = lambda table, name: replace_table(table, table_folder(spark, data_dir, name))
    checked = save(prepare.sales_ingest_validated(inp.sales, inp.products, inp.stores), "sales_checked")
    save(checked.filter(F.col("reason").isNull()).drop("reason"), "sales_clean")
    save(checked.filter(F.col("reason").isNotNull()), "sales_quarantine")
    return checked


def orphan_item_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return prepare.orphan_item_sales(inp.sales, inp.products)


def oil_price_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return prepare.oil_price_gaps(inp.sales, inp.oil)


def distinct_items_per_store_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.distinct_items_per_store_day(Inputs(spark, data_dir).sales)


def ordinal_encode_holidays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master table with the four holiday columns replaced by ordinal codes."""
    m = master(Inputs(spark, data_dir)).cache()
    return features.ordinal_encode(m, ["type", "locale", "locale_name", "transferred"])


def calendar_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = master(Inputs(spark, data_dir)).select("date").distinct()
    return features.calendar_features(dates)


def hierarchy_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel(Inputs(spark, data_dir))


def monthly_hierarchy_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.monthly_hierarchy_panel(master(Inputs(spark, data_dir)))


def categorical_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(Inputs(spark, data_dir))
    return features.category_codes(p, features.categorical_columns(p))


def feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows with their split and lags 1, 2 and 7 restarting in each split."""
    p = features.time_split(panel(Inputs(spark, data_dir)))
    return features.lag_features(p)


def feature_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_panel(spark, data_dir)


def forecastable_nodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per level: rows per split and whether a model can be fitted and scored."""
    p = features.time_split(panel(Inputs(spark, data_dir)).select("date", "level", "tier"))
    counts = p.groupBy("level", "tier").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "validation").alias("validation_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"))
    status = (F.when((F.col("train_rows") > 0) & (F.col("test_rows") > 0), "forecast")
              .when(F.col("test_rows") > 0, "skipped").otherwise("no_test"))
    return counts.withColumn("status", status)


def product_node_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.product_node_table(master(Inputs(spark, data_dir)))


def summing_membership_job(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes = hierarchy.product_node_table(master(Inputs(spark, data_dir)))
    return hierarchy.summing_membership(nodes)


def panel_preview_job(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` panel rows by level, then date (a top-k, not a sample)."""
    return panel(Inputs(spark, data_dir)).select("date", "level", "unit_sales") \
        .orderBy("level", "date").limit(n)


def naive_lag_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous observed value of each series as its forecast for test-period rows."""
    p = panel(Inputs(spark, data_dir)).select("date", "level", "tier", "unit_sales")
    lagged = features.previous_value(p)
    return lagged.filter((F.col("date") >= F.lit(TEST_START)) & F.col("predictions").isNotNull())


def item_sales_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical share of each item in its class and in the total (pre-test rows)."""
    m = master(Inputs(spark, data_dir)).filter(F.col("date") < F.lit(TEST_START))
    items = m.groupBy("item_nbr", "class").agg(F.sum("unit_sales").alias("item_sales")).cache()
    classes = items.groupBy("class").agg(F.sum("item_sales").alias("class_sales"))
    total = items.select(F.sum("item_sales")).scalar()
    out = (items.join(classes, "class", "inner").withColumn("total_sales", total))

    def ratio(num, den):
        return F.when(F.col(den) != 0, F.col(num) / F.col(den))

    return out.select("item_nbr", "class", "item_sales", "class_sales", "total_sales",
                      ratio("item_sales", "class_sales").alias("share_of_class"),
                      ratio("item_sales", "total_sales").alias("share_of_total"))


def grouped_sales_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return grouped_sales_panel(Inputs(spark, data_dir))


def grouped_sales_panel(inp: Inputs, during=None) -> DataFrame:
    """Daily CLEANING sales by total, class, store type and class × store type cell, on all dates or those ``during``.

    Records are deduplicated by id (a uniform hash, safe for hot groups), then
    one grouping-sets aggregation with map-side partial sums covers all four
    groupings.
    """
    from hiercast.operators.joins import broadcast_if_small
    items = broadcast_if_small(prepare.family_items(inp.products).select("item_nbr", "class"))
    stores = broadcast_if_small(inp.stores.select("store_nbr", F.col("type").alias("store_type")))
    sales = inp.sales if during is None else inp.sales.filter(during)
    recs = (sales.select("id", "date", "store_nbr", "item_nbr", "unit_sales")
            .join(items, "item_nbr", "inner").join(stores, "store_nbr", "inner")
            .dropDuplicates(["id"]))
    g = (recs.groupingSets([["date"], ["date", "class"], ["date", "store_type"],
                            ["date", "class", "store_type"]], "date", "class", "store_type")
         .agg(F.grouping_id().alias("_gid"),
              F.coalesce(F.sum("unit_sales"), F.lit(0.0)).alias("unit_sales")))
    grouping = (F.when(F.col("_gid") == 3, "total").when(F.col("_gid") == 1, "class")
                .when(F.col("_gid") == 2, "store_type").otherwise("cell"))
    return g.select("date", grouping.alias("grouping"), "class", "store_type", "unit_sales")


def store_geo_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily CLEANING sales of each store, city, state and all stores together.

    A city belongs to its state, so one name in two states is two cities. Place names lose outer spaces.
    """
    inp = Inputs(spark, data_dir)
    places = inp.stores.select("store_nbr", F.trim("state").alias("state"), F.trim("city").alias("city"))
    items = prepare.family_items(inp.products).select("item_nbr")
    sales = inp.sales.select("id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion")
    per_store = prepare.aggregate_sales(sales.join(items, "item_nbr", "left_semi"), ("date", "store_nbr"))
    tiers = [["date"], ["date", "state"], ["date", "state", "city"], ["date", "state", "city", "store_nbr"]]
    rolled = (per_store.join(places, "store_nbr")
              .groupingSets(tiers, "date", "state", "city", "store_nbr")
              .agg(F.grouping_id().alias("left_out"), F.sum("unit_sales").alias("unit_sales")))
    tier = (F.when(F.col("left_out") == 0, "store").when(F.col("left_out") == 1, "city")
            .when(F.col("left_out") == 3, "state").otherwise("total"))
    return rolled.select("date", tier.alias("tier"), "state", "city", "store_nbr", "unit_sales")
