"""Daily forecasts several steps ahead, from each series' own earlier values.

Every series has a linear model of its values 1, 2 and 7 rows earlier. Its coefficients follow from sums of products,
so any number of series is fitted by one group-by, and the models of several origins share one scan. Each forecast
then serves as an earlier value for the next; that recursion runs over an array of seven values per series.

Models work on logarithms, ``sign(x) * log(1 + |x|)``, so that a few very large sales don't rule a series.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiercast.functions.labels import TOTAL, class_label, class_of_label
from hiercast.operators.reconcile import reconcile_present
from hiercast.session import materialize

STEPS = 14
LAGS = (1, 2, 7)
_LONGEST = max(LAGS)
_TERMS = len(LAGS) + 1
#: Rows that the lag coefficients are drawn towards 0 by, so that short series stay near their mean.
_PRIOR_ROWS = 10


def _log(x: Column) -> Column:
    return F.signum(x) * F.log1p(F.abs(x))


def _exp(x: Column) -> Column:
    return F.signum(x) * F.expm1(F.abs(x))


def _moments(value: str = "recent") -> list:
    """Sums over complete rows of the products of each two of (value, lag 1, lag 2, lag 7), and of each alone."""
    recent = F.col(value)
    terms = [F.element_at(recent, -1)] + [F.element_at(recent, -1 - lag) for lag in LAGS]
    whole = F.size(recent) == _LONGEST + 1
    alone = [F.sum(F.when(whole, term)).alias(f"s{i}") for i, term in enumerate(terms)]
    pairs = [F.sum(F.when(whole, terms[i] * terms[j])).alias(f"p{i}{j}") for i in range(_TERMS) for j in range(i, _TERMS)]
    return [F.count_if(whole).alias("n"), *alone, *pairs]


def _coefficients(*columns: pd.Series) -> pd.Series:
    """(mean, coefficient of each lag) by ridge regression on centred values.

    The coefficients' absolute sum is at most 1, so that no forecast leaves the range of the series.
    """
    n, overall, *sums = (column.fillna(0).to_numpy(float) for column in columns)
    count = np.maximum(n, 1)
    means = np.stack(sums[:_TERMS], 1) / count[:, None]
    spread = np.zeros((len(n), _TERMS, _TERMS))
    upper = np.triu_indices(_TERMS)
    spread[:, upper[0], upper[1]] = np.stack(sums[_TERMS:], 1) / count[:, None]
    spread[:, upper[1], upper[0]] = spread[:, upper[0], upper[1]]
    spread -= means[:, :, None] * means[:, None, :]
    inner = spread[:, 1:, 1:] * 1.0
    steps = np.arange(_TERMS - 1)
    inner[:, steps, steps] *= 1 + _PRIOR_ROWS / count[:, None]
    # Rounding alone gives a constant series a spread; below this share of its square it counts as none.
    still = spread[:, steps + 1, steps + 1].max(1) <= 1e-12 * np.maximum(means[:, 0] ** 2, 1e-300)
    inner[still] = np.eye(_TERMS - 1)
    factors = (np.linalg.pinv(inner, hermitian=True) @ spread[:, 1:, :1])[..., 0]
    factors[still] = 0.0
    factors /= np.maximum(np.abs(factors).sum(1), 1.0)[:, None]
    return pd.Series(list(np.concatenate([np.where(n > 0, means[:, 0], overall)[:, None], factors], 1)))


def forecasts_ahead(series: DataFrame, origins: list[dt.date], steps: int = STEPS) -> DataFrame:
    """(origin, level, step, date, base, last): forecasts of each level for ``steps`` days from each origin on.

    ``series`` has (date, level, unit_sales). Only rows dated before an origin take part in its forecasts, for the
    levels that have such rows; ``last`` is the latest of their values. Lags count rows, not days.
    """
    by_date = Window.partitionBy("level").orderBy("date")
    recent = F.collect_list(_log(F.coalesce("unit_sales", F.lit(0.0)))).over(by_date.rowsBetween(-_LONGEST, 0))
    known = F.array(*[F.lit(origin) for origin in sorted(origins)])
    after = F.filter(known, lambda origin: origin > F.col("date"))
    rows = series.where(F.col("date") < F.lit(max(origins))).select("date", "level", recent.alias("recent"), F.element_at(after, 1).alias("next"))
    # Sums up to the next origin first; each origin then adds up the few rows per level before it.
    latest, value = F.max_by("recent", "date").alias("recent"), F.element_at("recent", -1)
    parts = rows.groupBy("level", "next").agg(
        latest, F.max("date").alias("date"), F.sum(value).alias("value"), F.count("*").alias("rows"), *_moments())
    names = [name for name in parts.columns if name not in ("level", "next", "recent", "date")]
    models = (parts.withColumn("origin", F.explode(F.filter(known, lambda origin: origin >= F.col("next"))))
              .groupBy("origin", "level").agg(latest, *[F.sum(name).alias(name) for name in names]))

    solved = F.pandas_udf(_coefficients, "array<double>")
    mean = F.col("value") / F.col("rows")
    models = materialize(models.select("origin", "level", "recent", solved("n", mean, *names[3:]).alias("model")))
    centre = F.col("model")[0]
    # Series of fewer than seven rows start from their mean.
    start = F.transform(F.slice(F.concat(F.array_repeat(centre, _LONGEST), "recent"), -_LONGEST, _LONGEST), lambda x: x - centre)
    ahead = lambda past, _: F.concat(past, F.array(sum(
        (F.col("model")[i] * F.element_at(past, -lag) for i, lag in enumerate(LAGS, 1)), F.lit(0.0))))
    values = F.slice(F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, ahead), _LONGEST + 1, steps)
    return (models.select("origin", "level", _exp(F.element_at("recent", -1)).alias("last"), centre.alias("centre"), F.posexplode(values).alias("at", "change"))
            .select("origin", "level", (F.col("at") + 1).alias("step"), F.date_add("origin", F.col("at")).alias("date"),
                    _exp(F.col("centre") + F.col("change")).alias("base"), "last"))


def coherent_forecasts_ahead(series: DataFrame, origins: list[dt.date], steps: int = STEPS) -> DataFrame:
    """``forecasts_ahead`` for product levels, with ``predicted_reconcil`` by OLS over the levels of each origin."""
    found = materialize(forecasts_ahead(series, origins, steps))
    code = class_of_label("level")
    item = F.col("level").contains("-item_")
    nodes = found.select("origin", "date", F.col("level").alias("node"), "base",
                         F.when(item, class_label(code)).when(F.col("level") != TOTAL, F.lit(TOTAL)).alias("parent"),
                         F.when(item, 2).when(F.col("level") != TOTAL, 1).otherwise(0).alias("depth"))
    x = reconcile_present(nodes, keys=("origin", "date")).select("origin", "date", F.col("node").alias("level"), F.col("x").alias("predicted_reconcil"))
    return found.join(x, ["origin", "date", "level"])


def accuracy_ahead(series: DataFrame, origins: list[dt.date], steps: int = STEPS) -> DataFrame:
    """RMSE per tier and step of forecasts made at each origin, pooled over the origins.

    ``series`` has (date, level, tier, unit_sales). A day without a row isn't scored. ``naive_rmse`` is for the last
    value before the origin, ``base_rmse`` and ``ols_rmse`` for the forecasts before and after reconciliation.
    """
    forecasts = coherent_forecasts_ahead(series, origins, steps)
    scored = series.where(F.col("date") >= F.lit(min(origins))).join(forecasts, ["date", "level"])
    rmse = lambda column: F.sqrt(F.avg(F.pow(F.col("unit_sales") - F.col(column), 2)))
    return scored.groupBy("tier", "step").agg(
        F.count("*").alias("rows"), rmse("last").alias("naive_rmse"), rmse("base").alias("base_rmse"),
        rmse("predicted_reconcil").alias("ols_rmse"))
