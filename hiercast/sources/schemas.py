"""Explicit schemas of the input tables; nothing is inferred at read time."""

from pyspark.sql import types as T

DAILY_SALES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.IntegerType()),
    T.StructField("item_nbr", T.LongType()),
    T.StructField("unit_sales", T.DoubleType()),
    T.StructField("onpromotion", T.BooleanType()),
])

PRODUCTS = T.StructType([
    T.StructField("item_nbr", T.LongType()),
    T.StructField("family", T.StringType()),
    T.StructField("class", T.IntegerType()),
    T.StructField("perishable", T.IntegerType()),
])

STORES = T.StructType([
    T.StructField("store_nbr", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
])

OIL_PRICES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("dcoilwtico", T.DoubleType()),
])

HOLIDAY_EVENTS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("type", T.StringType()),
    T.StructField("locale", T.StringType()),
    T.StructField("locale_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("transferred", T.BooleanType()),
])

TEAM_FORECASTS = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("team", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("predictions", T.DoubleType()),
    T.StructField("model", T.StringType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
])

TILL_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("node", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("amount", T.DoubleType()),
])

SERIES_TREE = T.StructType([
    T.StructField("node", T.StringType()),
    T.StructField("parent", T.StringType()),
])

# Saved base forecasts: the hand-off between fitting and reconciliation.
FORECASTS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("level", T.StringType()),
    T.StructField("unit_sales", T.DoubleType()),
    T.StructField("predictions", T.DoubleType()),
])

SCHEMAS = {
    "daily_sales": DAILY_SALES,
    "products": PRODUCTS,
    "stores": STORES,
    "oil_prices": OIL_PRICES,
    "holiday_events": HOLIDAY_EVENTS,
    "team_forecasts": TEAM_FORECASTS,
    "store_type_forecasts": TEAM_FORECASTS,
    "till_readings": TILL_READINGS,
    "series_tree": SERIES_TREE,
    "forecasts": FORECASTS,
}
