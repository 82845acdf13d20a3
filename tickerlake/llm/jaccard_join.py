"""Joining documents whose word shingles overlap, along randomly chosen paths of shared shingles."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.components import components, local_components
from tickerlake.llm.storage import checkpointed, narrow_side
from tickerlake.llm.words import shingle_sets, slices

#: Fewest random orders of all shingles; more are drawn if the runs need them. The first shingle of a set in such an order is a sample that
#: two sets share with the probability of their similarity.
ORDERS = 64
#: How often a bucket that stays too large is split, each time by a further sampled shingle.
DEPTH = 3
#: Most sets that are compared with each other at once.
BUCKET = 256
#: How far the share of equal samples may fall short of the similarity: four standard deviations.
MARGIN = 0.2


def runs_for(recall: float, threshold: float) -> int:
    """Runs after which two sets of this similarity have met with probability ``recall``, were every bucket split fully."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold ** DEPTH))


def _samples(shingles: np.ndarray, orders: int) -> np.ndarray:
    """The first shingle of a set in each random order, by its hash there."""
    numbers = np.random.default_rng(7)
    factors = numbers.integers(1, 2 ** 32, orders, np.uint32) | np.uint32(1)
    shifts = numbers.integers(0, 2 ** 32, orders, np.uint32)
    out = np.empty(orders, np.uint32)
    for order in range(orders):
        mixed = (shingles ^ shifts[order]) * factors[order]
        out[order] = (mixed ^ mixed >> np.uint32(15)).min()
    return out


def _groups(batches: Iterator[pd.DataFrame], by: str) -> Iterator[pd.DataFrame]:
    """The rows of each group of a sorted partition, also of groups that lie across batches."""
    held = None
    for batch in batches:
        batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
        ends = np.flatnonzero(batch[by].to_numpy()[1:] != batch[by].to_numpy()[:-1]) + 1
        for start, end in zip([0, *ends], ends, strict=False):
            yield batch[start:end]
        held = batch[ends[-1] if len(ends) else 0:]
    if held is not None and len(held):
        yield held


def _dealt(rows: DataFrame, group: str, members: Column, key: str) -> DataFrame:
    """Deal groups to buckets of at most about ``BUCKET`` rows in which every two members of a group meet.

    A larger group is cut into blocks by a hash of the key, and each pair of
    blocks gets a bucket (column ``bucket``). ``side`` is 0 where all rows of
    the bucket are to be compared, else it tells the two blocks apart.
    """
    blocks = F.when(members <= BUCKET, 1).otherwise(F.ceil(members * 2 / BUCKET)).cast("int")
    own = rows.withColumn("_blocks", blocks).withColumn("_own", F.pmod(F.xxhash64(key), "_blocks").cast("int"))
    other = own.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return (other.withColumn("bucket", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
            .withColumn("side", F.signum(F.col("_own") - F.col("_other")).cast("int")).drop("_blocks", "_own", "_other"))


def _met(rows: pd.DataFrame) -> np.ndarray:
    """Which pairs of a bucket are to be compared there."""
    side = rows["side"].to_numpy()
    return (side[:, None] + side[None, :] == 0) & ~np.eye(len(rows), dtype=bool)


def _paths(sets: DataFrame, runs: int) -> DataFrame:
    """The buckets of each run: sets that share a sampled shingle, split by further ones while too large."""
    active = sets.select("id", "samples", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))
    found = None
    for depth in range(1, DEPTH + 1):
        keyed = active.withColumn("path", F.xxhash64("run", F.slice("samples", F.col("run") * DEPTH + 1, F.lit(depth))))
        sizes = keyed.groupBy("path").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
        shared = keyed.join(sizes, "path")
        if depth < DEPTH:
            shared = checkpointed(shared)
            active = shared.where(F.col("members") > BUCKET).select("id", "samples", "run")
            shared = shared.where(F.col("members") <= BUCKET)
        shared = shared.select("id", "samples", "path", "members")
        found = shared if found is None else found.unionByName(shared)
    return found


def _likely_links(sets: DataFrame, runs: int, threshold: float) -> DataFrame:
    """Links between sets that meet in a bucket and have enough equal samples, as stars."""
    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _groups(batches, "bucket"):
            if len(rows) < 2:
                continue
            samples, ids = np.stack(rows["samples"].to_numpy()), rows["id"].to_numpy()
            equal = np.zeros((len(rows), len(rows)), np.int16 if samples.shape[1] < 1 << 15 else np.int32)
            for column in samples.T:
                equal += column[:, None] == column[None, :]
            roots = local_components(_met(rows) & (equal >= (threshold - MARGIN) * samples.shape[1]))
            moved = roots != np.arange(len(rows))
            if moved.any():
                yield pd.DataFrame({"a": ids[moved], "b": ids[roots[moved]]})

    buckets = _dealt(_paths(sets, runs), "path", F.col("members"), "id").select("bucket", "side", "id", "samples")
    return buckets.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(compared, "a long, b long")


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    out, order = np.zeros((len(sets), len(sets)), np.float64), np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [first, first + 4096]))
        table = np.zeros((len(sets), 4096), np.float32)
        table[owner[part], column[part] - first] = 1
        out += table @ table.T
    return out


def _exact_links(rows: DataFrame, threshold: float, shingle: int) -> DataFrame:
    """Compare the whole sets of each group: per set its root in the bucket and how many documents it links to there."""
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"]):
                found = [x.tobytes() for x in shingle_sets(batch["text"][part], shingle)]
                yield batch[["id", "root", "members", "copies"]][part].assign(shingles=found)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _groups(batches, "bucket"):
            rows = rows.drop_duplicates("id")
            found = [np.frombuffer(x, np.uint32) for x in rows["shingles"]]
            sizes, common = np.array([len(x) for x in found]), _overlaps(found)
            linked = _met(rows) & (common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-9)
            ids = rows["id"].to_numpy()
            yield pd.DataFrame({"a": ids, "b": ids[local_components(linked)], "links": linked @ rows["copies"].to_numpy()})

    made = rows.mapInPandas(sets, "id long, root long, members long, copies long, shingles binary")
    buckets = _dealt(made, "root", F.col("members"), "id").select("bucket", "side", "id", "copies", "shingles")
    return checkpointed(buckets.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(compared, "a long, b long, links long"))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8, shingle: int = 5,
                      recall: float = 0.995) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least ``threshold``.

    Documents with equal sets are joined first and then stand for one another.
    In each run a set follows a path of sampled shingles until few others share
    it; the sets of such a bucket are all compared by their samples. Enough runs
    are made for the target recall. Groups that these links connect are then
    compared by their whole sets, so every link that counts is exact. Groups
    too large for one task are compared block by block.

    Returns the key, ``class_id`` (the smallest key that links connect the
    document with, else its own) and ``n_links`` (other documents that are
    similar enough, copies included), one row per input row. Words are compared
    in lower case. Texts under ``shingle`` words are one shingle; null and
    wordless texts have no links. Rows that repeat a key and its text count as
    copies, rows with a null key have no class, and an empty input gives no rows.
    """
    runs = runs_for(recall, threshold)
    orders = max(ORDERS, runs * DEPTH)

    def sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"]):
                sets = shingle_sets(batch["text"][part], shingle)
                yield pd.DataFrame({
                    "id": batch["id"][part], "digest": [xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in sets],
                    "samples": [_samples(x, orders).view(np.int32) if len(x) else None for x in sets]})

    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sketches = checkpointed(rows.mapInPandas(sampled, "id long, digest binary, samples array<int>"))
    sets = checkpointed(sketches.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("samples").alias("samples")))
    near = components(_likely_links(sets.select("id", "samples"), runs, threshold))
    groups = near.join(near.groupBy("root").agg(F.count(F.lit(1)).alias("members")), "root")
    members = checkpointed(groups.join(sets.select(F.col("id").alias("key"), "copies"), "key")
                           .select(F.col("key").alias("id"), "root", "members", "copies"))
    links = _exact_links(rows.join(narrow_side(members), "id"), threshold, shingle)
    classes = components(links.select("a", "b")).select(F.col("key").alias("id"), F.col("root").alias("class_id"))
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    found = sets.select("digest", "id", "copies").join(classes, "id", "left").join(counts, "id", "left").select(
        "digest", F.coalesce("class_id", "id").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return sketches.select("id", "digest").join(found, "digest", "left").select(
        F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
