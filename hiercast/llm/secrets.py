"""Finding credentials in text, and linking parts that only matter together.

Patterns with enough characters stand alone. Weaker parts (a login name, a short password, an
endpoint) are everywhere in harmless text, so they are reported only where a complementary part
lies within the same scope of the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiercast.llm.rows import identity
from hiercast.session import scratch_table

ASSIGNED = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEX_RUN = r"[0-9a-f]{16,}"
LOGIN = (r"""(?i)(?:username|user|login|account|client_?id)["']?\x20*[:=]\x20*["']?"""
         r"""[A-Za-z0-9_.@-]{3,}""")
ENDPOINT = r"""(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|s3)://[^\s"'<>]{4,}"""

#: Every pattern by the kind of span that it finds.
PATTERNS = {"assign": ASSIGNED, "access": ACCESS_KEY, "hex": HEX_RUN, "login": LOGIN, "endpoint": ENDPOINT}
#: Kinds in the order that breaks ties between spans with one start; the first three stand alone.
KINDS = ["assign", "access", "hex", "login", "short", "endpoint"]
ALONE = KINDS[:3]
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_SHORT = 12, 18, 6
#: Code points between two parts that still belong together.
SCOPE = 200


def matches(text: Column, kind: str) -> Column:
    """Leftmost matches that don't overlap, as lengths: the gap before each, the match, its value.

    The pieces between matches give the positions, which the regular expression functions don't.
    """
    pattern = F.lit(PATTERNS[kind])
    value = (lambda found: F.length(F.regexp_extract(found, PATTERNS[kind], 2))) if kind == "assign" else F.length
    pairs = F.zip_with(
        F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, PATTERNS[kind], -1),
        lambda found, gap: F.struct(F.length(gap).alias("gap"), F.length(found).alias("length"),
                                    value(found).alias("value")))
    nothing = F.array().cast("array<struct<gap:int,length:int,value:int>>")
    return F.when(F.rlike(text, pattern), F.filter(pairs, lambda x: x["length"].isNotNull())).otherwise(nothing)


def all_spans(scanned: DataFrame) -> DataFrame:
    """Rows (doc, kind, start, end) of every match that is long enough for its kind."""
    listed = None
    for kind in PATTERNS:
        rows = (scanned.where(F.size(kind) > 0).dropDuplicates(["doc"])
                .select("doc", F.lit(kind).alias("kind"), F.posexplode(kind).alias("nth", "found"))
                .select("doc", "kind", "nth", "found.*"))
        listed = rows if listed is None else listed.unionAll(rows)
    end = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("doc", "kind").orderBy("nth"))
    kind = (F.when((F.col("kind") == "assign") & (F.col("value") < LEAST_ASSIGNED),
                   F.when(F.col("value") >= LEAST_SHORT, "short"))
            .when((F.col("kind") == "access") & (F.col("value") < LEAST_ACCESS), F.lit(None))
            .otherwise(F.col("kind")))
    return (listed.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
            .select("doc", kind.alias("kind"), "start", "end").where("kind IS NOT NULL"))


def linked_parts(spans: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak spans that have a complementary part within ``scope`` code points.

    Secrets complete logins and endpoints; an identifier (access key or login) completes a short
    secret. The join meets spans in bins of the text, so its work follows the number of spans.
    """
    secret = F.col("kind").isin("assign", "hex", "short")
    identifier = F.col("kind").isin("access", "login")
    bins = lambda reach: F.explode(F.sequence(
        F.floor((F.greatest(F.col("start") - reach, F.lit(0))) / scope), F.floor((F.col("end") + reach) / scope)))
    weak = spans.where(~F.col("kind").isin(ALONE)).select(
        "*", F.when(F.col("kind") == "short", "identifier").otherwise("secret").alias("needs"),
        bins(scope).alias("bin"))
    parts = spans.where(secret | identifier).select(
        F.col("doc").alias("part_doc"), F.when(secret, "secret").otherwise("identifier").alias("role"),
        F.col("start").alias("part_start"), F.col("end").alias("part_end"), bins(0).alias("part_bin"))
    near = ((F.col("doc") == F.col("part_doc")) & (F.col("bin") == F.col("part_bin"))
            & (F.col("needs") == F.col("role"))
            & (F.col("part_start") <= F.col("end") + scope) & (F.col("start") <= F.col("part_end") + scope))
    return weak.join(parts, near, "left_semi").select("doc", "kind", "start", "end").distinct()


def secret_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row per document with the credentials in its whole text.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the spans that stand alone), spans (all,
    as ``kind:start:end`` in code points with the end exclusive, by start) and n_linked, the number of
    weak parts among them. A null or empty text has none. Equal rows get equal results.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    scanned = scratch_table(
        docs.select(F.col(key).alias("doc_id"), identity(key, text).alias("doc"),
                    *[matches(whole, kind).alias(kind) for kind in PATTERNS]), "secret-matches")
    spans = scratch_table(all_spans(scanned), "secret-spans")
    kept = spans.where(F.col("kind").isin(ALONE)).unionAll(linked_parts(spans, scope))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    found = kept.groupBy("doc").agg(
        F.array_sort(F.collect_set(F.struct("start", order.alias("order"), "kind", "end"))).alias("found"))
    every = scanned.select("doc_id", "doc").join(found, "doc", "left").withColumn(
        "found", F.coalesce("found", F.array().cast(found.schema["found"].dataType)))
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")
    listed = lambda spans_: F.array_join(F.transform(
        spans_, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("found", lambda x: x["order"] <= len(ALONE))
    return every.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ALONE],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
        (F.size("found") - F.size(base)).cast("long").alias("n_linked"))
