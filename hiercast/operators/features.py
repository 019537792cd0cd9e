"""Feature engineering on the long panel: splits, lags, calendar and category codes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiercast.operators.joins import broadcast_if_small

TRAIN_END = dt.date(2016, 1, 1)
TEST_START = dt.date(2017, 1, 1)
LAGS = (1, 2, 7)


def time_split(df: DataFrame, train_end=TRAIN_END, test_start=TEST_START,
               closed: str = "left", time_col: str = "date") -> DataFrame:
    """Label rows 'train', 'validation' or 'test' by two cut dates.

    ``closed='left'``: train < train_end <= validation < test_start <= test.
    ``closed='right'``: train <= train_end < validation <= test_start < test.
    """
    t = F.col(time_col)
    if closed == "left":
        label = (F.when(t < F.lit(train_end), "train").when(t < F.lit(test_start), "validation")
                 .otherwise("test"))
    elif closed == "right":
        label = (F.when(t <= F.lit(train_end), "train").when(t <= F.lit(test_start), "validation")
                 .otherwise("test"))
    else:
        raise ValueError("closed must be 'left' or 'right'")
    return df.withColumn("split", label)


def lag_features(df: DataFrame, value_col: str = "unit_sales", lags=LAGS,
                 by: tuple[str, ...] = ("level", "split"), time_col: str = "date") -> DataFrame:
    """Values ``k`` rows earlier within ``by`` ordered by time (rows, not days).

    All lags share one window specification, so Spark sorts once.
    """
    w = Window.partitionBy(*by).orderBy(time_col)
    for k in lags:
        df = df.withColumn(f"{value_col}_shift{k}", F.lag(value_col, k).over(w))
    return df


def previous_value(df: DataFrame, value_col: str = "unit_sales", by: str = "level",
                   time_col: str = "date", out: str = "predictions") -> DataFrame:
    """Each row's previous value within its series over the whole history."""
    w = Window.partitionBy(by).orderBy(time_col)
    return df.withColumn(out, F.lag(value_col, 1).over(w))


def calendar_features(dates: DataFrame, time_col: str = "date") -> DataFrame:
    """ISO day of week (Monday 1), day of month, ISO week, month, year and weekend flag."""
    d = F.col(time_col)
    iso_dow = ((F.dayofweek(d) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")
    return dates.select(
        d.alias(time_col),
        iso_dow.alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        (iso_dow >= 6).alias("is_weekend"),
    )


def categorical_columns(df: DataFrame) -> list[str]:
    """String and boolean columns of ``df``, in schema order."""
    return [f.name for f in df.schema.fields if f.dataType.typeName() in ("string", "boolean")]


def category_codes(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, code): distinct non-null values numbered 0.. in code-point order.

    Booleans appear as 'false'/'true'. One shared coding serves every split.
    The ranking window is partitioned by column, so each column's distinct
    values (bounded by the number of series, not by rows) sort in one task.
    """
    stacked = None
    for c in columns:
        part = (df.select(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                .filter(F.col("value").isNotNull()).distinct())
        stacked = part if stacked is None else stacked.unionByName(part)
    w = Window.partitionBy("column").orderBy("value")
    return stacked.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def ordinal_encode(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace ``columns`` by their ordinal codes (as doubles) fitted on ``df`` itself.

    Values are sorted ascending by code point ('false' < 'true'); null stays
    null and a value missing from the fitted codes becomes -1.
    """
    codes = category_codes(df, columns)
    out = df
    for c in columns:
        mapping = broadcast_if_small(codes.filter(F.col("column") == c)
                                     .select(F.col("value").alias(f"_v_{c}"),
                                             F.col("code").alias(f"_code_{c}")))
        out = (out.join(mapping, out[c].cast("string") == F.col(f"_v_{c}"), "left")
               .withColumn(c, F.when(F.col(c).isNull(), F.lit(None).cast("double"))
                           .otherwise(F.coalesce(F.col(f"_code_{c}"), F.lit(-1)).cast("double")))
               .drop(f"_v_{c}", f"_code_{c}"))
    return out.select(*df.columns)
