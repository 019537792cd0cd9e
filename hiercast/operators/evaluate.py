"""Accuracy reports over long forecast frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIERS = ["item", "class", "total"]


def _sq(actual: str, value: str):
    e = F.col(actual) - F.col(value)
    return e * e


def rmse_by(frame: DataFrame, by: list[str], actual: str = "actual", value: str = "base") -> DataFrame:
    """Pooled RMSE and row count per group (not an average of per-node values)."""
    return frame.groupBy(*by).agg(F.count("*").alias("rows"),
                                  F.sqrt(F.avg(_sq(actual, value))).alias("rmse"))


def worst_nodes(frame: DataFrame, top: int = 10, actual: str = "actual", value: str = "base") -> DataFrame:
    """The ``top`` levels with the largest RMSE per tier (ties by level)."""
    per_node = frame.groupBy("tier", "level").agg(
        F.sqrt(F.avg(_sq(actual, value))).alias("rmse"), F.count("*").alias("n"))
    w = Window.partitionBy("tier").orderBy(F.desc("rmse"), F.asc("level"))
    return (per_node.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= top)
            .select("tier", "rank", "level", "rmse", "n"))


def residual_quantiles(frame: DataFrame, probs=(0.05, 0.5, 0.95), accuracy: int = 10_000,
                       actual: str = "actual", value: str = "base") -> DataFrame:
    """Approximate residual quantiles per tier (rank error at most n / accuracy)."""
    r = F.col(actual) - F.col(value)
    q = F.percentile_approx(r, list(probs), accuracy)
    return (frame.groupBy("tier").agg(F.count("*").alias("n"), q.alias("_q"))
            .select("tier", "n", *[F.col("_q")[i].alias(f"q{int(round(p * 100)):02d}")
                                   for i, p in enumerate(probs)]))


def method_rmse_table(grid: DataFrame, methods: dict[str, str], actual: str = "actual") -> DataFrame:
    """One row per method, one column per tier: pooled RMSE over observed grid rows.

    ``methods`` maps the output method name to the column holding its values.
    """
    observed = grid.filter(F.col("observed"))
    stacked = None
    for name, col in methods.items():
        part = observed.select("tier", F.lit(name).alias("method"),
                               _sq(actual, col).alias("_se"))
        stacked = part if stacked is None else stacked.unionByName(part)
    pooled = stacked.groupBy("method").pivot("tier", TIERS).agg(F.sqrt(F.avg("_se")))
    return pooled.select("method", *[F.col(t).cast("double").alias(t) for t in TIERS])


def best_method(grid: DataFrame, methods: list[str], tier: str = "class",
                actual: str = "actual", rel_tol: float = 1e-9) -> DataFrame:
    """Per level of ``tier``: RMSE of each method over observed rows and the best one.

    Ties within ``rel_tol`` relative go to the earlier method in ``methods``.
    """
    observed = grid.filter(F.col("observed") & (F.col("tier") == tier))
    per = observed.groupBy("level").agg(
        *[F.sqrt(F.avg(_sq(actual, m))).alias(f"{m}_rmse") for m in methods])
    best_val = F.least(*[F.col(f"{m}_rmse") for m in methods])
    choice = None
    for m in reversed(methods):
        hit = F.col(f"{m}_rmse") <= best_val * F.lit(1.0 + rel_tol)
        choice = F.when(hit, F.lit(m)) if choice is None else F.when(hit, F.lit(m)).otherwise(choice)
    return per.withColumn("best", choice)


#: Standard deviations on either side of the mean that hold 80% and 95% of normal errors.
INTERVALS = {80: 1.2815515655, 95: 1.9599639845}


def prediction_intervals(rows: DataFrame) -> DataFrame:
    """Bounds of each interval from ``variance``, and the share of a level's observed actuals within.

    Bounds are never clipped. Every row of a level carries the level's coverage; it is null for a level
    without observed rows.
    """
    spread = F.sqrt(F.greatest("variance", F.lit(0.0)))
    for share, width in INTERVALS.items():
        rows = (rows.withColumn(f"lower_{share}", F.col("predicted_reconcil") - width * spread)
                .withColumn(f"upper_{share}", F.col("predicted_reconcil") + width * spread))
    held = {share: F.col("actual").between(F.col(f"lower_{share}"), F.col(f"upper_{share}")).cast("double")
            for share in INTERVALS}
    covered = rows.filter("observed").groupBy("level").agg(
        *[F.avg(inside).alias(f"coverage_{share}") for share, inside in held.items()])
    bounds = [f"{side}_{share}" for share in INTERVALS for side in ("lower", "upper")]
    return rows.join(covered, "level", "left").select(
        "date", "level", "tier", "observed", "actual", "predicted_reconcil", *bounds,
        *[f"coverage_{share}" for share in INTERVALS])


def coverage(actual_keys: DataFrame, forecast_keys: DataFrame) -> DataFrame:
    """Per level: days with actuals, with forecasts, with both, and with only one of them."""
    a = actual_keys.select("level", "date").distinct().withColumn("_a", F.lit(1))
    f = forecast_keys.select("level", "date").distinct().withColumn("_f", F.lit(1))
    both = a.join(f, ["level", "date"], "full")
    return both.groupBy("level").agg(
        F.count("_a").alias("actual_days"),
        F.count("_f").alias("forecast_days"),
        F.count_if(F.col("_a").isNotNull() & F.col("_f").isNotNull()).alias("both_days"),
        F.count_if(F.col("_a").isNotNull() & F.col("_f").isNull()).alias("actual_only"),
        F.count_if(F.col("_a").isNull() & F.col("_f").isNotNull()).alias("forecast_only"),
    )
