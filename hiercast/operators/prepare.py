"""Cleaning and enrichment of raw sales: the master table and its checks.

Raw ``daily_sales`` may repeat a record (same ``id``); every operator here
counts a record once. Copies are collapsed by a group-by that includes
``id``, so hot keys spread over tasks by record id, and the per-key aggregate
that follows combines map-side before its own shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiercast.operators.joins import broadcast_if_small
from hiercast.operators.records import spread_records
from hiercast.sources.tables import ORDER_COL

HOLIDAY_COLUMNS = ["type", "locale", "locale_name", "description", "transferred"]
MASTER_COLUMNS = ["date", "item_nbr", "unit_sales", "onpromotion", "class", "perishable",
                  "dcoilwtico", "type", "locale", "locale_name", "transferred"]


def aggregate_sales(sales: DataFrame, keys: tuple[str, ...] = ("date", "item_nbr")) -> DataFrame:
    """Collapse records to one row per ``keys``.

    ``unit_sales`` is the sum of non-null values (0.0 if none), ``onpromotion``
    the mean of non-null flags as 1.0/0.0 (null if none). A record is counted
    once however often it repeats.

    Copies are collapsed first, grouped by (keys, id): that shuffle is spread
    by record id, so a key holding a large share of all rows still splits
    over many tasks. The per-key sums then combine map-side, and the second
    shuffle moves one partial row per key and task.
    """
    keys = list(keys)
    records = (sales.groupBy(*keys, "id")
               .agg(F.max("unit_sales").alias("unit_sales"),
                    F.max("onpromotion").alias("onpromotion")))
    return records.groupBy(*keys).agg(
        F.coalesce(F.sum("unit_sales"), F.lit(0.0)).alias("unit_sales"),
        F.avg(F.col("onpromotion").cast("double")).alias("onpromotion"),
    )


def store_sales_aggregate(sales: DataFrame) -> DataFrame:
    """Sales per (date, item_nbr) over all stores and items."""
    records = sales.select("id", "date", "item_nbr", "unit_sales", "onpromotion")
    return aggregate_sales(spread_records(records, "id"))


def holiday_per_day(holidays: DataFrame) -> DataFrame:
    """One holiday row per date: each column's first non-null value in stored order.

    ``holidays`` must carry the ``_row_order`` column
    (``read_table(..., with_order=True)``). Values of one output row may come
    from different input rows.
    """
    order = F.col(ORDER_COL)
    return holidays.groupBy("date").agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in HOLIDAY_COLUMNS])


def family_items(products: DataFrame, family: str = "CLEANING") -> DataFrame:
    """Items of one product family (exact, case-sensitive match)."""
    return (products.filter(F.col("family") == F.lit(family))
            .select("item_nbr", "class", "perishable"))


def master_table(sales: DataFrame, products: DataFrame, oil: DataFrame, holidays: DataFrame,
                 family: str = "CLEANING", store_nbr: int | None = None) -> DataFrame:
    """The enriched master table: one row per (date, item_nbr) of the family.

    Items outside the family, and items missing from ``products``, are removed
    before the shuffle by a semi-join with the (size-checked) item list. Oil
    price and the per-date holiday row are joined after aggregation, so they
    never multiply rows. ``store_nbr`` restricts the input to one store.
    """
    if store_nbr is not None:
        sales = sales.filter(F.col("store_nbr") == F.lit(store_nbr))
    items = broadcast_if_small(family_items(products, family))
    kept = (sales.select("id", "date", "item_nbr", "unit_sales", "onpromotion")
            .join(items.select("item_nbr"), "item_nbr", "left_semi"))
    return enriched(aggregate_sales(kept), products, oil, holidays, family)


def enriched(per_day: DataFrame, products: DataFrame, oil: DataFrame, holidays: DataFrame,
             family: str = "CLEANING") -> DataFrame:
    """The master table from sales that are already aggregated to one row per (date, item_nbr)."""
    items = broadcast_if_small(family_items(products, family))
    oil_day = broadcast_if_small(oil.select("date", "dcoilwtico"))
    hol_day = broadcast_if_small(holiday_per_day(holidays).drop("description"))
    return (per_day.join(items, "item_nbr", "inner")
            .join(oil_day, "date", "left")
            .join(hol_day, "date", "left")
            .select(*MASTER_COLUMNS))


def master_complete_rows(master: DataFrame) -> DataFrame:
    """Master rows in which no column is null."""
    return master.dropna(how="any")


def sales_ingest_validated(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per distinct record with ``reason`` null when valid.

    Otherwise ``reason`` is the first that applies of 'null_unit_sales',
    'unknown_item' and 'unknown_store'.
    """
    known_items = broadcast_if_small(products.select("item_nbr").distinct()
                                     .withColumn("_known_item", F.lit(True)))
    known_stores = broadcast_if_small(stores.select("store_nbr").distinct()
                                      .withColumn("_known_store", F.lit(True)))
    records = spread_records(sales, "id").dropDuplicates(["id"])
    return (records.join(known_items, "item_nbr", "left")
            .join(known_stores, "store_nbr", "left")
            .withColumn("reason",
                        F.when(F.col("unit_sales").isNull(), F.lit("null_unit_sales"))
                        .when(F.col("_known_item").isNull(), F.lit("unknown_item"))
                        .when(F.col("_known_store").isNull(), F.lit("unknown_store")))
            .select("id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion", "reason"))


def orphan_item_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Items sold but missing from the item master, with their record statistics."""
    known = broadcast_if_small(products.select("item_nbr").distinct())
    orphans = (sales.select("id", "date", "store_nbr", "item_nbr", "unit_sales")
               .join(known, "item_nbr", "left_anti")
               .dropDuplicates(["id"]))
    return orphans.groupBy("item_nbr").agg(
        F.count("*").alias("records"),
        F.coalesce(F.sum("unit_sales"), F.lit(0.0)).alias("unit_sales"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.countDistinct("store_nbr").alias("stores"),
    )


def oil_price_gaps(sales: DataFrame, oil: DataFrame) -> DataFrame:
    """Sales dates without a usable oil price, with the number of records that day."""
    per_date = sales.groupBy("date").agg(F.countDistinct("id").alias("records"))
    prices = broadcast_if_small(oil.select("date", "dcoilwtico").withColumn("_has_row", F.lit(True)))
    return (per_date.join(prices, "date", "left")
            .withColumn("reason", F.when(F.col("_has_row").isNull(), F.lit("no_row"))
                        .when(F.col("dcoilwtico").isNull(), F.lit("null_price")))
            .filter(F.col("reason").isNotNull())
            .select("date", "reason", "records"))


def distinct_items_per_store_day(sales: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct items and exact distinct records per store and day.

    Copies of a record are collapsed first on (date, store_nbr, id), spread by
    id so that a store-day holding a large share of the rows still splits over
    many tasks. The items estimate is a DataSketches HLL sketch with 2**lg_k
    buckets: it keeps an exact list of hashed values while a group is small
    (no bucket collisions, so small store-days count exactly) and switches to
    bucket registers (relative error about 1.04 / sqrt(2**lg_k)) only when the
    group is large. Sketches combine map-side, so the second shuffle moves one
    bounded-size sketch per store-day and task.
    """
    records = spread_records(sales.select("id", "date", "store_nbr", "item_nbr"), "id")
    per_record = records.groupBy("date", "store_nbr", "id").agg(F.min("item_nbr").alias("item_nbr"))
    return per_record.groupBy("date", "store_nbr").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("item_nbr", lg_k)).alias("items"),
        F.count(F.lit(1)).alias("records"),
    )
