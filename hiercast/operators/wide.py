"""Wide tables with one column per series, for any number of series.

A table can't hold a column for each of a million series. So series are dealt into parts of ``WIDTH`` columns;
a stored map tells which column of which part holds a series. All parts have the same columns, so they are rows of
one table, and neither the columns nor the names of the series pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WIDTH = 100
#: Series are numbered within so many groups, each in a task of its own.
_GROUPS = 64


def column_map(series: DataFrame, key: str = "level") -> DataFrame:
    """(key, part, place): the column of each distinct series. Its part is a text, its place runs from 0."""
    group = F.pmod(F.xxhash64(key), F.lit(_GROUPS))
    number = F.row_number().over(Window.partitionBy("group").orderBy(key)) - 1
    return (series.select(key).distinct().withColumn("group", group).withColumn("number", number)
            .select(key, F.concat_ws("-", "group", F.floor(F.col("number") / WIDTH)).alias("part"), (F.col("number") % WIDTH).alias("place")))


def to_wide(rows: DataFrame, columns: DataFrame, values: list[str], key: str = "level", time: str = "date") -> DataFrame:
    """One row per part and date of ``rows``, with columns ``<value>_<place>``. A missing cell is null.

    A key that occurs twice on one date is an error.
    """
    dates = rows.select(time).distinct()
    span = dates.agg(F.min(time).alias("first"), F.max(time).alias("last"))
    parts = columns.select("part").distinct()
    every = (parts.join(F.broadcast(span)).where(F.col("first").isNotNull())  # one row
             .select("part", F.explode(F.sequence("first", "last")).alias(time)).join(dates, time))
    repeated = F.raise_error(F.concat(F.lit("several rows for "), F.first(key), F.lit(" on "), F.first(time).cast("string")))
    cell = [F.when(F.count(F.lit(1)) > 1, repeated).otherwise(F.first(value)).alias(value) for value in values]
    wide = rows.join(columns, key).groupBy("part", time).pivot("place", list(range(WIDTH))).agg(*cell)
    renamed = [F.col(f"{place}_{value}" if len(values) > 1 else str(place)).alias(f"{value}_{place}") for place in range(WIDTH) for value in values]
    return every.join(wide.select("part", time, *renamed), ["part", time], "left")


def to_long(wide: DataFrame, columns: DataFrame, values: list[str], key: str = "level", time: str = "date") -> DataFrame:
    """(time, key, *values) of every series on every date of the wide table, null cells included."""
    cells = F.array(*[F.struct(*[F.col(f"{value}_{place}").alias(value) for value in values]) for place in range(WIDTH)])
    return (wide.select("part", time, F.posexplode(cells).alias("place", "cell")).join(columns, ["part", "place"])
            .select(time, key, *[F.col("cell")[value].alias(value) for value in values]))
