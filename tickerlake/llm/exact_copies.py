"""Finding exact copies with an index of live text digests behind cuckoo filters."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.storage import checkpointed


def text_digest(text: Column) -> Column:
    """Hex SHA-256 of the text with A-Z lower-cased; a null text counts as empty."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(lowered, 256)


#: Stands for a missing key, below all others.
NO_KEY = -2 ** 63


class CuckooFilter:
    """Approximate set of 64-bit keys that supports deletion.

    A key is kept as a 16-bit fingerprint in one of two buckets of four slots;
    either bucket follows from the other and the fingerprint, so entries can
    move without their keys. ``contains`` has no false negatives and about one
    false positive in 8,000.
    """

    SLOTS = 4
    MOVES = 200

    def __init__(self, capacity: int) -> None:
        self.buckets = 1 << max(4, int(np.ceil(np.log2(max(capacity, 1) / (0.85 * self.SLOTS)))))
        self.table = [[] for _ in range(self.buckets)]

    def _places(self, key: int) -> tuple[int, int, int]:
        mark = (key >> 48) or 1
        home = key & (self.buckets - 1)
        return mark, home, self._other(home, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ ((mark * 0x5BD1E995) & (self.buckets - 1))

    def __contains__(self, key: int) -> bool:
        mark, home, other = self._places(key)
        return mark in self.table[home] or mark in self.table[other]

    def insert(self, key: int) -> bool:
        """Add a key; False if no free slot was found, when the filter must be rebuilt larger."""
        mark, home, other = self._places(key)
        bucket = home if len(self.table[home]) <= len(self.table[other]) else other
        for turn in range(self.MOVES):
            slots = self.table[bucket]
            if len(slots) < self.SLOTS:
                slots.append(mark)
                return True
            place = turn % self.SLOTS
            mark, slots[place] = slots[place], mark
            bucket = self._other(bucket, mark)
        return False

    def delete(self, key: int) -> None:
        """Remove one entry of a key that was inserted before."""
        mark, home, other = self._places(key)
        self.table[home if mark in self.table[home] else other].remove(mark)


class LiveDigests:
    """Digests of live texts with the copy that stays and the size of each group.

    The filter answers most lookups of new digests alone. A hit is verified
    against the stored digests of its bucket, so a false positive never joins
    two texts. When the filter overflows it is rebuilt at twice the size from
    the stored digests.
    """

    BUCKETS = 256

    def __init__(self, capacity: int = 1024) -> None:
        self.capacity = capacity
        self.filter = CuckooFilter(capacity)
        self.stored: list[dict[str, list]] = [{} for _ in range(self.BUCKETS)]

    @staticmethod
    def _key(digest: str) -> int:
        return int(digest[:16], 16)

    def _bucket(self, digest: str) -> dict[str, list]:
        return self.stored[int(digest[16:18], 16)]

    def add(self, digest: str, keep: int, copies: int = 1) -> None:
        """Count ``copies`` more texts of this digest, the largest of whose ids is ``keep``."""
        key = self._key(digest)
        if key in self.filter and (entry := self._bucket(digest).get(digest)):
            entry[0] = max(entry[0], keep)
            entry[1] += copies
            return
        self._bucket(digest)[digest] = [keep, copies]
        if not self.filter.insert(key):
            self._grow()

    def discard(self, digest: str) -> None:
        """Forget a text: later copies of it count as new."""
        key = self._key(digest)
        if key in self.filter and self._bucket(digest).pop(digest, None):
            self.filter.delete(key)

    def _grow(self) -> None:
        while True:
            self.capacity *= 2
            self.filter = CuckooFilter(self.capacity)
            if all(self.filter.insert(self._key(digest)) for bucket in self.stored for digest in bucket):
                return

    def rows(self) -> Iterator[tuple[str, int, int]]:
        return ((digest, *entry) for bucket in self.stored for digest, entry in bucket.items())


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each digest in a batch, so that a large group of copies is small before the shuffle."""
    for batch in batches:
        yield batch.groupby("digest", as_index=False).agg(keep_id=("id", "max"), group_size=("id", "size"))


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    live = LiveDigests()
    for batch in batches:  # a withdrawn digest comes after all texts that have it
        for digest, keep, copies in zip(batch.digest, batch.keep_id, batch.group_size, strict=True):
            if copies:
                live.add(digest, keep, copies)
            else:
                live.discard(digest)
    rows = pd.DataFrame(live.rows(), columns=["digest", "keep_id", "group_size"])
    for start in range(0, len(rows), 50_000):
        yield rows[start:start + 50_000]


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", withdrawn: DataFrame | None = None) -> DataFrame:
    """Decide for each document whether it stays as the one copy of its text.

    Texts are equal when they are identical after lower-casing A-Z; a null text
    equals an empty one. The row with the largest key stays. ``withdrawn`` may
    hold texts (in column ``text``) that must not stay at all.

    Returns ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``,
    one row per input row. Rows that repeat a key share its decision. A null key
    is smaller than all others, so a row without one stays only if no copy has
    a key; ``keep_id`` is then null. A withdrawn text has a null ``keep_id`` and
    size 0, and an empty input gives no rows.
    """
    rows = checkpointed(docs.select(F.col(key).cast("long").alias("id"), text_digest(F.col(text)).alias("digest")))
    schema = "digest string, keep_id long, group_size long"
    known = rows.select("digest", F.coalesce("id", F.lit(NO_KEY)).alias("id")).mapInPandas(_combine, schema)
    if withdrawn is not None:
        gone = withdrawn.select(text_digest(F.col(text)).alias("digest")).distinct()
        known = known.unionByName(gone.select("digest", F.lit(0).alias("keep_id"), F.lit(0).alias("group_size")))
        known = known.repartition("digest").sortWithinPartitions(F.desc("group_size"))
    else:
        known = known.repartition("digest")
    live = known.mapInPandas(_index, schema)
    return (rows.join(live.withColumn("keep_id", F.nullif("keep_id", F.lit(NO_KEY))), "digest", "left")
            .select(F.col("id").alias(key), "keep_id", F.coalesce("group_size", F.lit(0)).alias("group_size"),
                    (F.col("group_size").isNotNull() & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"), F.col("digest").alias("text_sha256")))
