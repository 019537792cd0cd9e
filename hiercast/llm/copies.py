"""Exact copies, found through a minimal perfect hash over the texts already known.

The index deals the distinct digests of known texts into parts of a few thousand. In each part a minimal
perfect hash gives every digest a slot of its own, and the slot holds the full digest, the key of the row
that stays for this text, and the number of its rows. A new digest is looked up in one slot. The hash
sends unknown digests to some slot as well, so only equal digests, compared byte by byte, are repeats. What isn't
in the index forms groups of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiercast.llm import rows
from hiercast.llm.wordhash import mixed
from hiercast.session import scratch_table

#: Digests of one part of the index.
PART = 4_000
#: Bits tried for each digest that has no slot yet. More bits place more digests at once.
_ROOM = 2
#: A text with more than one in so many rows is joined by broadcast; there are fewer such texts than this.
HOT_SHARE = 1_000
#: Stands for a null key while texts are compared: the smallest of all.
NO_KEY = -2**63

_INDEX = "part long, parts long, levels array<int>, bits binary, digests binary, keys array<long>, counts array<long>"


def _words(digests: pd.Series) -> np.ndarray:
    """Digests as rows of four 64-bit numbers."""
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def _places(words: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(words[:, level % 4] + np.uint64(level)) % np.uint64(size)).astype(np.int64)


def perfect_hash(words: np.ndarray) -> tuple[list[int], np.ndarray]:
    """(sizes of the levels, bits of all levels) of a minimal perfect hash over distinct digests.

    A digest that is alone in its place of a level is settled there. The others try the next level.
    """
    sizes, bits = [], []
    while len(words):
        sizes.append(_ROOM * len(words))
        at = _places(words, len(sizes) - 1, sizes[-1])
        alone = np.bincount(at, minlength=sizes[-1]) == 1
        bits.append(alone)
        words = words[~alone[at]]
    return sizes, np.concatenate(bits) if bits else np.zeros(0, bool)


def slots(words: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot of each digest, from 0 and without gaps for those the hash was made for; -1 for some others."""
    rank, out = np.cumsum(bits) - 1, np.full(len(words), -1)
    left, start = np.arange(len(words)), 0
    for level, size in enumerate(sizes):
        at = start + _places(words[left], level, size)
        settled = bits[at]
        out[left[settled]] = rank[at[settled]]
        left, start = left[~settled], start + size
    return out


def _grouped(digests: DataFrame) -> DataFrame:
    """(digest, key, n): the largest key and the number of rows of each digest."""
    return digests.groupBy("digest").agg(F.max("key").alias("key"), F.count("*").alias("n"))


def _key(column: str):
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_KEY))


def _digest(text: str):
    """The SHA-256 of a text in UTF-8; a null text is an empty one."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def text_index(digests: DataFrame) -> DataFrame:
    """The index over the distinct digests of (key, digest), one row for each part. Store it to use it again."""
    distinct = scratch_table(_grouped(digests), "known-digests")
    parts = max(1, -(-distinct.count() // PART))

    def build(part: tuple, found: pd.DataFrame) -> pd.DataFrame:
        words = _words(found["digest"])
        sizes, bits = perfect_hash(words)
        ordered = found.iloc[np.argsort(slots(words, sizes, bits))]
        return pd.DataFrame({"part": [part[0]], "parts": [parts], "levels": [sizes], "bits": [np.packbits(bits).tobytes()],
                             "digests": [b"".join(ordered["digest"])], "keys": [ordered["key"].tolist()], "counts": [ordered["n"].tolist()]})

    return (distinct.withColumn("part", F.pmod(F.xxhash64("digest"), F.lit(parts)))
            .groupBy("part").applyInPandas(build, _INDEX))


def text_groups(digests: DataFrame, index: DataFrame) -> DataFrame:
    """(digest, keep_id, group_size, known) of all texts, those of the index and the new ones of (key, digest).

    A repeat of a known text joins its slot; other new texts form groups of their own.
    """
    first = index.select("parts").first()
    part = F.pmod(F.xxhash64("digest"), F.lit(first["parts"] if first else 1))
    new = _grouped(digests).withColumn("part", part)

    def look_up(found: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        names = ["digest", "keep_id", "group_size", "known"]
        new = pd.DataFrame(dict(zip(names, (found["digest"], found["key"], found["n"], False))))
        if stored.empty:
            return new
        entry = stored.iloc[0]
        digests, keys, counts = entry["digests"], np.array(entry["keys"]), np.array(entry["counts"])
        if len(new):
            bits = np.unpackbits(np.frombuffer(entry["bits"], np.uint8), count=sum(entry["levels"])).astype(bool)
            words = _words(new["digest"])
            slot = slots(words, entry["levels"], bits)
            repeat = (slot >= 0) & (np.frombuffer(digests, np.uint64).reshape(-1, 4)[slot] == words).all(1)
            at = slot[repeat]
            keys[at] = np.maximum(keys[at], new["keep_id"].to_numpy()[repeat])
            counts[at] += new["group_size"].to_numpy()[repeat]
            new = new[~repeat]
        each = [digests[at:at + 32] for at in range(0, len(digests), 32)]
        return pd.concat([new, pd.DataFrame(dict(zip(names, (each, keys, counts, True))))])

    return (new.groupBy("part").cogroup(index.groupBy("part"))
            .applyInPandas(look_up, "digest binary, keep_id long, group_size long, known boolean"))


def _with_groups(digests: DataFrame, groups: DataFrame) -> DataFrame:
    """Each row of (…, digest) with its group; the few texts with very many rows don't meet in one task."""
    total = digests.count()
    hot = F.col("group_size") * HOT_SHARE > total
    few = F.broadcast(groups.where(hot))
    return (digests.join(few, "digest").unionByName(
        digests.join(few.select("digest"), "digest", "left_anti").join(groups.where(~hot), "digest")))


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of equal texts of each row, dropped ones too.

    The older half of the rows, by key, is indexed, and the newer half looked up. Returns doc_id, keep_id (the largest
    key of the group, whose row stays), group_size, kept and text_sha256. A null text equals an empty one. A null
    key is smaller than all others. Rows equal in key and text share their result.
    """
    digests = scratch_table(docs.select(_key(key).alias("key"), _digest(text).alias("digest")), "text-digests")
    middle = digests.agg(F.percentile_approx("key", 0.5)).first()[0]
    older = F.col("key") <= F.lit(middle)
    index = scratch_table(text_index(digests.where(older)), "text-index")
    groups = scratch_table(text_groups(digests.where(~older), index), "text-groups")
    real = lambda column: F.nullif(F.col(column), F.lit(NO_KEY))
    return _with_groups(digests, groups).select(
        real("key").alias("doc_id"), real("keep_id").alias("keep_id"), "group_size",
        (F.col("key") == F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def new_texts(docs: DataFrame, index: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is not in the index, with all their columns, one for each text.

    Of equal texts the row with the largest key stays; of rows equal in key and text, any one. Null keys and
    texts count as in ``copy_groups``.
    """
    working = rows.packed(docs, key=_key(key), digest=_digest(text))
    groups = scratch_table(text_groups(working.select("key", "digest"), index).where(~F.col("known")), "new-texts")
    staying = _with_groups(working, groups).where(F.col("key") == F.col("keep_id"))
    return rows.unpacked(staying.dropDuplicates(["digest"]), docs.columns)


def known_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The index over all texts of ``docs``, to be stored for later batches."""
    return text_index(docs.select(_key(key).alias("key"), _digest(text).alias("digest")))
