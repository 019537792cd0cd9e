"""Hourly series of till readings over the store tree, and the additive forecaster.

Readings are summed into hourly buckets on their wall-clock time (no zone).
Every series gets every hour between the first and the last reading, with
empty hours 0, by generating the hour sequence per series and left-joining
the sums; the output size is series × hours by definition.
"""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiercast.operators.hierarchy import leaf_and_ancestors
from hiercast.operators.records import spread_records


def hour_of(ts: str) -> Column:
    """The start of the hour on the wall clock. It has no zone, so clock changes never move it."""
    return F.window(ts, "1 hour")["start"]


def hourly_sums(readings: DataFrame) -> DataFrame:
    """(node, hour, amount, readings) over distinct readings; amount sums non-null values."""
    recs = spread_records(readings, "reading_id").dropDuplicates(["reading_id"]).withColumn("hour", hour_of("ts"))
    return recs.groupBy("node", "hour").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"), F.count("*").alias("readings"))


def hour_range(readings: DataFrame):
    """Scalar columns: first and last hour of the readings."""
    hours = readings.select(hour_of("ts").alias("hour"))
    return hours.select(F.min("hour")).scalar(), hours.select(F.max("hour")).scalar()


def densify_hours(sums: DataFrame, nodes: DataFrame, lo, hi) -> DataFrame:
    """Every row of ``nodes`` on every hour in [lo, hi], with its amount; missing sums become 0.0."""
    cells = nodes.select("*", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return (cells.join(sums.select("node", "hour", "amount"), ["node", "hour"], "left")
            .select(*cells.columns, F.coalesce("amount", F.lit(0.0)).alias("amount")))


def hourly_resample(readings: DataFrame) -> DataFrame:
    """Hourly sums per series present in the readings, empty hours inside the range as 0."""
    lo, hi = hour_range(readings)
    nodes = readings.select("node").distinct()
    return densify_hours(hourly_sums(readings), nodes, lo, hi)


def tree_hourly_rollup(readings: DataFrame, tree: DataFrame) -> DataFrame:
    """Hourly amount of every node of ``tree`` (from :func:`tree_paths`): leaves from readings, other nodes summed over leaves.

    Readings of nodes that are not leaves are ignored. Returns (node, hour, depth, amount). Only hours with
    readings are summed up the tree; the empty ones are added last.
    """
    lo, hi = hour_range(readings)
    leaves = tree.where("is_leaf").select("node", "ancestors")
    rolled = (hourly_sums(readings).join(leaves, "node")
              .select(leaf_and_ancestors().alias("node"), "hour", "amount")
              .groupBy("node", "hour").agg(F.sum("amount").alias("amount")))
    return densify_hours(rolled, tree.select("node", "depth"), lo, hi).select("node", "hour", "depth", "amount")


def same_hour_yesterday(rollup: DataFrame, lag_hours: int = 24) -> DataFrame:
    """Attach the node's amount ``lag_hours`` earlier as ``base``; earlier hours drop."""
    prev = rollup.select("node", (F.col("hour") + F.expr(f"INTERVAL {lag_hours} HOURS")).alias("hour"),
                         F.col("amount").alias("base"))
    return rollup.join(prev, ["node", "hour"], "inner")


# ---------------------------------------------------------------------------
# Additive model: a trend that bends, and daily and weekly seasonality.

#: Hours in a season, and sine and cosine pairs that describe it.
SEASONS = ((24, 4), (168, 3))
#: Places where the trend may bend, evenly spaced over the first part of the series.
BENDS, BENDING_PART = 12, 0.9
#: What a bend costs, as a share of the hours; other terms cost next to nothing.
BEND_COST, TERM_COST = 1e-4, 1e-6


def additive_terms(hours: int, bends: int) -> list[tuple[str, float]]:
    """The terms of the model over a series of ``hours`` hours, as (kind, parameter)."""
    waves = [(kind, 2 * math.pi * k / period) for period, order in SEASONS for k in range(1, order + 1) for kind in ("sin", "cos")]
    return [("bend", hours * BENDING_PART * k / (bends + 1)) for k in range(1, bends + 1)] + [("one", 0.0), ("slope", 0.0)] + waves


def forecast_additive(hourly: DataFrame, horizon: int = 10, bends: int = BENDS) -> DataFrame:
    """Forecast each node ``horizon`` hours past the last hour: (node, ts, step, predictions).

    ``hourly`` has (node, hour, amount); an hour without a row counts as 0, as does a null amount. The model is
    least squares on a trend with up to ``bends`` changes of slope plus daily and weekly waves. All series share
    their hours, so the normal equations are solved once for all, and a series adds only one sum for each term.
    """
    first, last = hourly.select(F.min("hour"), F.max("hour")).first()
    if first is None:
        return hourly.select("node", F.col("hour").alias("ts"), F.lit(0).alias("step"), F.lit(0.0).alias("predictions"))
    hours = int((last - first).total_seconds()) // 3600 + 1
    terms = additive_terms(hours, bends)
    at = np.arange(hours + horizon, dtype=float)
    values = {"one": lambda p: np.ones_like(at), "slope": lambda p: at / hours, "bend": lambda p: np.maximum(at - p, 0) / hours,
              "sin": lambda p: np.sin(p * at), "cos": lambda p: np.cos(p * at)}
    design = np.column_stack([values[kind](p) for kind, p in terms])
    seen, ahead = design[:hours], design[hours:]
    cost = np.diag([hours * (BEND_COST if kind == "bend" else TERM_COST) for kind, _ in terms])
    shares = np.linalg.solve(seen.T @ seen + cost, ahead.T).T  # of each term's sum in each forecast

    hour = F.datediff(F.to_date("hour"), F.lit(first.date())) * 24 + F.hour("hour") - first.hour
    columns = {"one": lambda p: F.lit(1.0), "slope": lambda p: F.col("at") / hours,
               "bend": lambda p: F.greatest(F.col("at") - p, F.lit(0.0)) / hours,
               "sin": lambda p: F.sin(F.col("at") * p), "cos": lambda p: F.cos(F.col("at") * p)}
    sums = (hourly.select("node", hour.cast("double").alias("at"), F.coalesce("amount", F.lit(0.0)).alias("amount"))
            .groupBy("node").agg(F.array(*[F.sum(F.col("amount") * columns[kind](p)) for kind, p in terms]).alias("sums")))
    steps = F.array(*[F.struct(F.lit(last + timedelta(hours=n)).cast("timestamp_ntz").alias("ts"), F.lit(n).alias("step"),
                               F.lit([float(x) for x in row]).alias("shares")) for n, row in enumerate(shares, 1)])
    total = F.aggregate(F.zip_with("sums", "shares", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    return sums.select("node", "sums", F.inline(steps)).select("node", "ts", "step", total.alias("predictions"))
