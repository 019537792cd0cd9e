"""Mixing sources to target weights along a curriculum.

Each source has a weight that changes linearly over training time. The integral of the
weight gives the source's share of all words; its running integral says how many of its words
are due by any moment. Inverting that curve turns a document's place among the words of its
source into a training position, and sorting by position gives the mixed stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiercast.llm.rows import packed, unpacked

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: A source's weight rises, falls or stays over training, by so much at either end.
RAMP = 0.5
#: Most times that a source may be read.
MAX_PASSES = 3
#: Slices of each source in hash order; running totals are taken slice by slice.
SLICES = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Words that the mix takes of each source, from rows (source_key, source_size).

    Sources in the order of their keys weigh 1, 2, 3, 1, ... on average and share the total of
    all sizes. A target stops at ``max_passes`` times its source, and what is left over goes to the
    others by weight. With every cap at or under one common level per weight, that level is the
    largest of the levels found by filling the sources in the order of cap per weight.
    Weights of 1 fall over training, weights of 3 rise and weights of 2 stay.
    """
    ranked = Window.orderBy("source_key")
    weighed = (sizes
               .withColumn("weight", (F.row_number().over(ranked) - 1) % 3 + F.lit(1.0))
               .withColumn("cap", F.col("source_size") * F.lit(float(max_passes))))
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "source_key")
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levelled = weighed.withColumn("level", left / F.sum("weight").over(after))
    level = F.greatest(F.max("level").over(everything), F.lit(0.0))
    slope = (F.col("weight") - 2.0) * RAMP
    return levelled.select(
        "source_key", "source_size",
        F.least("cap", level * F.col("weight")).alias("target"),
        (1.0 - slope).alias("first_rate"), (1.0 + slope).alias("last_rate"))


def position_of(done: Column, first_rate: Column, last_rate: Column) -> Column:
    """The training time in 0..1 by which the share ``done`` of a source's demand is due.

    The rate runs linearly from ``first_rate`` to ``last_rate`` with a mean of 1, so its integral
    is a parabola; this is its inverse, in the form that also holds for a constant rate.
    """
    root = F.sqrt(first_rate * first_rate + 2.0 * (last_rate - first_rate) * done)
    return 2.0 * done / (first_rate + root)


def mixing_plan(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                max_passes: int = MAX_PASSES, seed: int = 17, carried: list[str] | None = None) -> DataFrame:
    """Every document as ``row`` (with the columns ``carried``, or all) and its part in the mix.

    Adds size (words), source_size, target, passes (how often the mix reads the document, 0 to
    ``max_passes``), and positions (the training time in 0..1 of each reading).

    Documents of a source come in a seeded hash order and are read round after round until the
    source's target is met, to within half a document. Null texts have size 0; a null source is a
    source of its own, after all others. A source without any words is read once. Equal rows are
    documents of their own. The running total of a large source is taken within slices of its hash
    order, so no task has to hold a source.
    """
    keyed = packed(
        docs, carried, size=word_count(F.col(text)), place=F.xxhash64(F.lit(seed), F.col(key), F.col(text)),
        source_key=F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("~")))
    keyed = keyed.withColumn("slice", F.shiftright("place", 64 - (SLICES - 1).bit_length()))

    slices = keyed.groupBy("source_key", "slice").agg(F.sum("size").alias("slice_size"))
    sizes = slices.groupBy("source_key").agg(F.sum("slice_size").alias("source_size"))
    in_order = Window.partitionBy("source_key").orderBy("slice")
    starts = (slices
              .withColumn("start", F.sum("slice_size").over(in_order) - F.col("slice_size"))
              .join(source_targets(sizes, max_passes), "source_key")
              .drop("slice_size"))

    inside = Window.partitionBy("source_key", "slice").orderBy("place")
    middle = (F.col("start") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
              - F.col("size") / 2.0)
    placed = keyed.join(starts, ["source_key", "slice"]).withColumn("middle", middle)
    due = F.transform(F.sequence(F.lit(0), F.lit(max_passes - 1)),
                      lambda lap: F.col("middle") + lap * F.col("source_size"))
    due = F.when(F.col("source_size") == 0, F.array(F.lit(0.0))).otherwise(
        F.filter(due, lambda at: at < F.col("target")))
    share = lambda at: F.when(F.col("target") > 0, at / F.col("target")).otherwise(F.lit(0.0))
    return placed.select(
        "row", "place", "size", "source_size", "target", F.size(due).alias("passes"),
        F.transform(due, lambda at: position_of(share(at), F.col("first_rate"), F.col("last_rate")))
        .alias("positions"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """One row per document in the order of its first reading, with what the mix takes of it.

    Returns doc_id, size, source_size, target, taken (words, repeats counted), passes and positions.
    Documents that the mix leaves out come last, with taken 0.
    """
    key = options.get("key", "doc_id")
    plan = mixing_plan(docs, carried=[key], **options)
    first = F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0))
    ordered = plan.select(
        F.col("row").getField(key).alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("passes")).alias("taken"), "passes", "positions",
        first.alias("first"), "place")
    return (ordered.repartitionByRange("first", "place").sortWithinPartitions("first", "place")
            .drop("first", "place"))


def training_stream(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: each document once per reading, range-sorted by training position.

    Keeps the input's columns. A document that the mix reads three times is there three times.
    """
    plan = mixing_plan(docs, **options)
    readings = plan.select("row", "place", F.explode("positions").alias("position"))
    ordered = (readings.repartitionByRange("position", "place")
               .sortWithinPartitions("position", "place"))
    return unpacked(ordered, docs.columns)
