"""Finding benchmark passages in training text through a positional inverted index.

The index holds a posting (document, position) for each training word that any benchmark item
uses. A passage is found from its rarest words: their posting lists are shifted by each word's
place in the passage and intersected, and the few starts left are checked on all its words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiercast.llm.rows import held, identity, without
from hiercast.session import scratch_table

#: Digits, a to z and everything beyond ASCII; texts are lower-cased in A to Z first.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words in a passage that counts as copied.
WINDOW = 10
#: Rarest words of a passage whose lists are intersected first.
RARE = 3
#: Words that each of the rarest may be off its place in a near match.
SLACK = 4
#: Positions in one stretch of a document; only starts in the same stretch are compared.
STRETCH = 64
#: Stands in the index for the end of a document, so that its position is the number of words.
END = ""


def words(text: Column) -> Column:
    """The words of a text in order; none without a text."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def passages(benchmark: DataFrame, item: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """(item_id, phrase): every run of ``window`` words of each item; all words of a shorter item."""
    split = benchmark.select(F.col(item).alias("item_id"), words(F.col(text)).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return split.select("item_id", F.explode(
        F.transform(starts, lambda at: F.slice("words", at, length))).alias("phrase")).distinct()


def positional_index(docs: DataFrame, terms: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings (doc, position, term) of the words in ``terms``, and of each document's end."""
    every = docs.select(identity(key, text).alias("doc"), F.posexplode(
        F.array_append(words(F.col(text)), F.lit(END))).alias("position", "term"))
    return every.join(held(terms), "term")


def passage_matches(index: DataFrame, phrases: DataFrame, slack: int = SLACK) -> tuple[DataFrame, DataFrame]:
    """Exact starts (doc, phrase_id, start, length) and near matches (doc, phrase_id) of ``phrases``."""
    counts = index.groupBy("term").count()
    by_rarity = Window.partitionBy("phrase_id").orderBy("count", "offset")
    parts = (phrases.select("phrase_id", F.size("phrase").alias("length"),
                            F.posexplode("phrase").alias("offset", "term"))
             .join(counts, "term")
             .withColumn("rank", F.row_number().over(by_rarity))
             .withColumn("present", F.count("*").over(Window.partitionBy("phrase_id")))
             .where("present = length").drop("present", "count"))
    parts = scratch_table(parts, "phrase-terms")

    aligned = None
    for rank in range(1, RARE + 1):  # a phrase with fewer words uses its last one again
        wanted = parts.where(F.col("rank") == F.least(F.lit(rank), "length")).select("phrase_id", "term", "offset")
        shifted = index.join(held(wanted), "term").select(
            "doc", "phrase_id", (F.col("position") - F.col("offset")).alias(f"start{rank}"))
        stretch = lambda start: F.floor(start / STRETCH)
        if aligned is None:
            aligned = shifted.withColumn("stretch", stretch(F.col("start1")))
        else:  # a start near the edge of a stretch belongs to the next one too
            start = F.col(f"start{rank}")
            reached = F.explode(F.sequence(stretch(start - slack), stretch(start + slack)))
            aligned = aligned.join(shifted.withColumn("stretch", reached), ["doc", "phrase_id", "stretch"]).where(
                F.abs(start - F.col("start1")) <= slack)
    aligned = scratch_table(aligned.drop("stretch"), "aligned-terms")

    in_place = F.lit(True)
    for rank in range(2, RARE + 1):
        in_place = in_place & (F.col(f"start{rank}") == F.col("start1"))
    starts = scratch_table(
        aligned.where(in_place).select("doc", "phrase_id", F.col("start1").alias("start")).distinct(), "phrase-starts")
    expected = starts.join(parts, "phrase_id").select(
        "doc", "phrase_id", "start", "length", "term", (F.col("start") + F.col("offset")).alias("position"))
    owners = scratch_table(starts.select("doc").distinct(), "candidate-documents")
    there = index.join(held(owners), "doc", "left_semi")
    exact = (expected.join(there, ["doc", "position", "term"], "left_semi")
             .groupBy("doc", "phrase_id", "start", "length").count().where("count = length").drop("count"))
    return exact, aligned.select("doc", "phrase_id").distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: how much of it lies within passages of the benchmark.

    Returns doc_id, n_words, n_hit (words inside any occurrence of a passage), n_items, items_sha256
    (of the sorted ids of those items, comma-joined), contaminated (n_hit > 0), and n_near, the
    number of items whose rarest words lie close to their places, exact matches included. Null and
    empty texts have no words; items without words match nothing; items with a null id
    add to n_hit but not to the items. Equal rows get equal results.
    """
    return matched_documents(docs, benchmark, key, text, item, item_text, window).drop("doc")


def matched_documents(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                      item: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """The columns of ``contamination`` after each document's identity ``doc``."""
    found = scratch_table(passages(benchmark, item, item_text, window), "benchmark-passages")
    phrases = scratch_table(found.select("phrase").distinct()
                            .withColumn("phrase_id", F.monotonically_increasing_id()), "benchmark-phrases")
    terms = phrases.select(F.explode("phrase").alias("term")).distinct()
    terms = scratch_table(terms.unionAll(docs.sparkSession.range(1).select(F.lit(END).alias("term"))), "benchmark-terms")
    index = scratch_table(positional_index(docs, terms, key, text), "positional-index")
    exact, near = passage_matches(index.where(F.col("term") != END), phrases)
    exact = scratch_table(exact, "phrase-matches")

    inside = F.explode(F.sequence("start", F.col("start") + F.col("length") - 1))
    hits = exact.select("doc", inside.alias("position")).distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    owners = found.join(phrases, "phrase").select("phrase_id", F.col("item_id").cast("string").alias("item_id"))
    items = exact.join(owners, "phrase_id").groupBy("doc").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    close = near.join(owners, "phrase_id").select("doc", "item_id").distinct().groupBy("doc").agg(F.count("item_id").alias("n_near"))
    ends = index.where(F.col("term") == END)
    listed = F.coalesce("items", F.array().cast("array<string>"))
    number = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    return (ends.join(hits, "doc", "left").join(items, "doc", "left").join(close, "doc", "left").select(
        "doc", F.col("doc.key").alias("doc_id"), F.col("position").cast("long").alias("n_words"), number("n_hit"),
        F.size(listed).cast("long").alias("n_items"), F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"), number("n_near")))


def clean_documents(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns."""
    return without(docs, matched_documents(docs, benchmark, key, text, **options).where("contaminated"), key, text)
