"""Carrying whole input rows beside working columns, so that no column names can clash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiercast.session import scratch_table

ROW = "row"


def packed(df: DataFrame, columns: list[str] | None = None, **working) -> DataFrame:
    """Every input row (or its ``columns``) as one struct column ``row``, with working columns beside it."""
    names = [F.col(f"`{name}`").alias(name) for name in columns or df.columns]
    return df.select(F.struct(*names).alias(ROW),
                     *[column.alias(name) for name, column in working.items()])


def unpacked(df: DataFrame, columns: list[str], **added) -> DataFrame:
    """The input columns again, with ``added`` ones; an added name replaces an input column."""
    taken = {name.lower() for name in added}
    kept = [F.col(ROW).getField(name).alias(name) for name in columns if name.lower() not in taken]
    return df.select(*kept, *[column.alias(name) for name, column in added.items()])


def identity(key: str, text: str):
    """What tells documents apart in joins, null keys included: the key and a hash of key and text.

    Rows equal in both have equal results, so they may share them.
    """
    return F.struct(F.col(key).alias("key"), F.xxhash64(F.col(key), F.col(text)).alias("hash"))


#: Rows of a stored table that every task may hold.
HELD_ROWS = 1_000_000


def held(stored: DataFrame) -> DataFrame:
    """A stored table for the small side of a join: sent to every task up to ``HELD_ROWS`` narrow rows.

    A larger one is left to the planner, which then shuffles both sides.
    """
    return F.broadcast(stored) if stored.count() <= HELD_ROWS else stored


def without(docs: DataFrame, found: DataFrame, key: str, text: str) -> DataFrame:
    """The rows of ``docs`` whose identity is not in ``found`` (doc), with all their columns.

    Other texts under the same key stay, and so do other rows without a key.
    """
    gone = held(scratch_table(found.select("doc").distinct(), "rejected-documents"))
    return unpacked(packed(docs, doc=identity(key, text)).join(gone, "doc", "left_anti"), docs.columns)
