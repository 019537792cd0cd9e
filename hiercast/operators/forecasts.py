"""Submitted forecasts: current versions, key checks, the scored frame and its grid.

The *forecast frame* joins the current forecast of each (level, date) to the
actual sales of that panel node; the *grid* completes it to every level on
every date of the frame, with filled cells marked ``observed = false``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiercast.functions.labels import tier_of_label
from hiercast.operators.joins import broadcast_if_small

TEST_START = dt.date(2017, 1, 1)
FORECAST_COLUMNS = ["forecast_id", "team", "level", "date", "predictions", "model", "submitted_at"]
WEIGHT_FLOOR = 1e-6


def distinct_submissions(forecasts: DataFrame) -> DataFrame:
    """One row per forecast_id (repeated ids are exact copies)."""
    return forecasts.dropDuplicates(["forecast_id"])


def current_forecasts(forecasts: DataFrame) -> DataFrame:
    """Per (level, date) the non-null submission with the latest submitted_at.

    Ties go to the larger forecast_id. ``max_by`` is associative and
    commutative, so the result ignores row order, batch order and copies, and
    it aggregates partially before the shuffle.
    """
    cols = [c for c in FORECAST_COLUMNS if c not in ("level", "date")]
    return (forecasts.filter(F.col("predictions").isNotNull())
            .groupBy("level", "date")
            .agg(F.max_by(F.struct(*cols), F.struct("submitted_at", "forecast_id")).alias("_r"))
            .select("level", "date", *[F.col(f"_r.{c}").alias(c) for c in cols]))


def merge_current(current: DataFrame | None, submissions: DataFrame) -> DataFrame:
    """Merge new submissions into a current-forecast table; idempotent and order-free."""
    incoming = submissions.select(*FORECAST_COLUMNS)
    if current is not None:
        incoming = incoming.unionByName(current.select(*FORECAST_COLUMNS))
    return current_forecasts(incoming).select("level", "date", "forecast_id", "team",
                                              "predictions", "model", "submitted_at")


def forecast_key_violations(forecasts: DataFrame) -> DataFrame:
    """(level, date) keys with more than one distinct submission."""
    subs = distinct_submissions(forecasts)
    return (subs.groupBy("level", "date")
            .agg(F.count("*").alias("submissions"),
                 F.countDistinct("predictions").alias("distinct_values"),
                 F.count_if(F.col("predictions").isNull()).alias("null_values"))
            .filter(F.col("submissions") > 1))


def late_forecast_submissions(forecasts: DataFrame) -> DataFrame:
    """Submissions made at or after midnight of their target date, with hours late."""
    subs = distinct_submissions(forecasts)
    midnight = F.to_timestamp_ntz(F.date_format("date", "yyyy-MM-dd"))
    return (subs.withColumn("_midnight", midnight)
            .filter(F.col("submitted_at") >= F.col("_midnight"))
            .withColumn("hours_late",
                        F.timestamp_diff("MICROSECOND", F.col("_midnight"), F.col("submitted_at"))
                        .cast("double") / F.lit(3.6e9))
            .select("forecast_id", "team", "level", "date", "submitted_at", "hours_late"))


def forecast_frame(current: DataFrame, panel: DataFrame, start: dt.date = TEST_START) -> DataFrame:
    """Scored forecasts: (date, level, tier, actual, base) for current forecasts with actuals."""
    actuals = (panel.filter(F.col("date") >= F.lit(start))
               .select("date", "level", F.col("unit_sales").alias("actual")))
    return (current.select("date", "level", F.col("predictions").alias("base"))
            .join(actuals, ["date", "level"], "inner")
            .select("date", "level", tier_of_label("level").alias("tier"), "actual", "base"))


def dense_grid(frame: DataFrame, key: str = "level", time_col: str = "date",
               values: tuple[str, ...] = ("actual", "base")) -> DataFrame:
    """Complete ``frame`` to every key on every time value it contains.

    Time values are generated per key from the frame's date range and then
    restricted, by an equi-join with the (size-checked) distinct dates, to the
    dates present. Missing cells get 0.0 and ``observed = false``. The output
    has keys × dates rows by definition; nothing beyond that is emitted.
    """
    dates = frame.select(time_col).distinct()
    lo = dates.select(F.min(time_col)).scalar()
    hi = dates.select(F.max(time_col)).scalar()
    keys = frame.select(key).distinct()
    cells = (keys.select(key, F.explode(F.sequence(lo, hi)).alias(time_col))
             .join(broadcast_if_small(dates), time_col, "inner"))
    marked = frame.withColumn("observed", F.lit(True))
    out = cells.join(marked, [time_col, key], "left")
    out = out.withColumn("observed", F.coalesce(F.col("observed"), F.lit(False)))
    for v in values:
        out = out.withColumn(v, F.coalesce(F.col(v), F.lit(0.0)))
    return out


def forecast_grid(frame: DataFrame) -> DataFrame:
    """The forecast frame completed to levels × dates, tier taken from the label."""
    grid = dense_grid(frame.drop("tier"))
    return grid.select("date", "level", tier_of_label("level").alias("tier"), "observed",
                       "actual", "base")


def node_mse(frame: DataFrame, floor: float = WEIGHT_FLOOR) -> DataFrame:
    """Uncentred mean squared error per level over its observed rows, and the floored weight."""
    err = F.col("actual") - F.col("base")
    return (frame.groupBy("level")
            .agg(F.count("*").alias("n"), F.avg(err * err).alias("mse"))
            .select("level", tier_of_label("level").alias("tier"), "n", "mse",
                    F.greatest(F.col("mse"), F.lit(floor)).alias("weight")))


def wide_by_key(frame: DataFrame, value: str, key: str = "level", time_col: str = "date",
                keys: list[str] | None = None) -> DataFrame:
    """One row per time value and one column per key holding ``value``.

    The key list is the set of columns, so it must be bounded (one column per
    series); it is read from the data unless given. Keys must be unique per
    (time, key); a repeated one raises an error. :func:`forecast_key_violations`
    lists them.
    """
    if keys is None:
        keys = [r[0] for r in frame.select(key).distinct().orderBy(key).collect()]
    repeated = F.raise_error(F.lit(f"several values of {value} for one {key} and {time_col}"))
    only = F.when(F.count(F.lit(1)) > 1, repeated).otherwise(F.first(value))
    return frame.groupBy(time_col).pivot(key, keys).agg(only)


def long_from_wide(wide: DataFrame, time_col: str = "date", key: str = "level",
                   value: str = "value") -> DataFrame:
    """Turn a wide table (one column per key) back into ``(time_col, key, value)`` rows.

    Empty cells of the wide table were absent pairs, so they produce no row.
    """
    columns = [c for c in wide.columns if c != time_col]
    quoted = [F.col(f"`{c}`") for c in columns]
    return (wide.unpivot([F.col(f"`{time_col}`")], quoted, key, value)
            .filter(F.col(value).isNotNull()))
