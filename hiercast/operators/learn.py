"""One boosted-tree model per tier of the hierarchy, fitted by MLlib on the rows of all its series."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiercast.operators.features import category_codes
from hiercast.operators.joins import broadcast_if_small
from hiercast.session import materialize

CATEGORICAL = ["type", "locale", "locale_name", "transferred"]
NUMERIC = ["onpromotion", "class", "perishable", "dcoilwtico",
           "unit_sales_shift1", "unit_sales_shift2", "unit_sales_shift7"]
#: Stands for a missing number: below all real ones, so that a split can still set it apart.
MISSING = -1.0e9
#: Rounds without a lower validation error after which training stops, the most rounds, and the rounds without validation rows.
PATIENCE, MOST_ROUNDS, FIXED_ROUNDS = 100, 10_000, 1_000


def encode_categoricals(panel: DataFrame, columns: list[str] = CATEGORICAL) -> DataFrame:
    """Replace categorical columns by integer codes shared by all splits (null stays null)."""
    codes = category_codes(panel, columns).cache()
    out = panel
    for c in columns:
        m = broadcast_if_small(codes.filter(F.col("column") == c)
                               .select(F.col("value").alias("_v"), F.col("code").alias("_c")))
        out = (out.join(m, out[c].cast("string") == F.col("_v"), "left")
               .withColumn(c, F.col("_c").cast("double")).drop("_v", "_c"))
    return out


def rounds_until_stop(errors: list[float], patience: int) -> int | None:
    """The best round before the first ``patience`` rounds without a lower error, or None if there is no such stretch yet."""
    best = 0
    for at, error in enumerate(errors):
        if error < errors[best]:
            best = at
        if at - best >= patience:
            return best + 1
    return None


def fit_with_patience(learner: GBTRegressor, train: DataFrame, validation: DataFrame, patience: int = PATIENCE,
                      most_rounds: int = MOST_ROUNDS):
    """Fit as many rounds as the validation error asks for.

    MLlib's own stop gives up at the first small gain. So the error after each round is read from a model with
    more rounds than needed, and the number of rounds doubles until ``patience`` of them bring no gain. The same
    seed then gives the same first rounds again.
    """
    rounds = min(2 * patience, most_rounds)
    while True:
        errors = learner.setMaxIter(rounds).fit(train).evaluateEachIteration(validation, "squared")
        best = rounds_until_stop(errors, patience)
        if best is None and rounds == most_rounds:
            best = errors.index(min(errors)) + 1
        if best is not None:
            return learner.setMaxIter(best).fit(train)
        rounds = min(2 * rounds, most_rounds)


def forecast_per_tier(features: DataFrame, further: tuple[str, ...] = (), patience: int = PATIENCE, seed: int = 2018,
                      max_depth: int = 5) -> DataFrame:
    """(date, level, tier, unit_sales, predictions) for every test row, from one model per tier.

    Each model is fitted on the tier's train rows, and its number of rounds on the validation rows. ``further``
    names numeric columns to learn from besides the usual ones. MLlib limits the depth of trees, not their leaves:
    depth 5 allows 32. A tier without train rows has no forecasts.
    """
    numeric = [*NUMERIC, *further]
    encoded = encode_categoricals(features)
    encoded = encoded.fillna(MISSING, subset=numeric).withColumns(
        {c: F.coalesce(F.col(c) + 1.0, F.lit(0.0)) for c in CATEGORICAL})
    values = int(max(encoded.agg(*[F.coalesce(F.max(c), F.lit(0.0)) for c in CATEGORICAL]).first())) + 2
    bins = max(64, values)
    prepared = Pipeline(stages=[
        VectorAssembler(inputCols=CATEGORICAL, outputCol="categories"),
        VectorIndexer(inputCol="categories", outputCol="indexed", maxCategories=bins, handleInvalid="keep"),
        VectorAssembler(inputCols=[*numeric, "indexed"], outputCol="features")])
    rows = prepared.fit(encoded).transform(encoded).select("date", "level", "tier", "split", "unit_sales", "features").cache()

    def forecast(tier: str) -> DataFrame:
        learner = GBTRegressor(labelCol="unit_sales", stepSize=0.1, maxDepth=max_depth, subsamplingRate=0.7,
                               featureSubsetStrategy="0.7", seed=seed, maxBins=bins)
        of = {split: rows.where((F.col("tier") == tier) & (F.col("split") == split)) for split in ("train", "validation", "test")}
        if of["validation"].isEmpty():
            model = learner.setMaxIter(FIXED_ROUNDS).fit(of["train"])
        else:
            model = fit_with_patience(learner, of["train"], of["validation"], patience)
        return materialize(model.transform(of["test"]).select(
            "date", "level", "tier", "unit_sales", F.col("prediction").alias("predictions")))

    tiers = [row["tier"] for row in rows.where("split = 'train'").select("tier").distinct().collect()]
    found = features.select("date", "level", "tier", "unit_sales", F.lit(0.0).alias("predictions")).where(F.lit(False))
    if tiers:
        # The models don't depend on each other, and each leaves most of a cluster idle between its short stages.
        with ThreadPool(len(tiers)) as pool:
            for part in pool.map(inheritable_thread_target(features.sparkSession)(forecast), tiers):
                found = found.unionByName(part)
    rows.unpersist()
    return found
