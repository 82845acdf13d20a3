"""Ranking helpers that never move a whole table into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import stored

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, order: list, name: str = "rank", kind: str = "int") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` over the whole frame.

    ``order`` must be a total order (end it with a unique column) so ranks are
    deterministic. The rows are range-partitioned and sorted by ``order``;
    each row's index inside its partition plus the sizes of the partitions
    before it gives the rank. Only the per-partition counts (one row per
    partition, a bound fixed by the partition count) are broadcast. The sorted
    rows are stored once: a second sort could draw other partition borders,
    and sizes and rows would no longer belong together. ``kind`` is the type of
    the rank; over two billion rows need ``long``.
    """
    ordered = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                       .withColumn("_rid", F.monotonically_increasing_id()))
    ordered = (ordered.withColumn("_part", F.shiftright("_rid", _LOCAL_BITS))
                      .withColumn("_local", F.col("_rid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = ordered.join(F.broadcast(offsets), "_part", "inner")
    return (ranked.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast(kind))
                  .drop("_rid", "_part", "_local", "_offset"))


def rank_within(df: DataFrame, group: list, order: list, name: str = "rank") -> DataFrame:
    """1-based position of each row in ``order`` within its ``group``."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))


def top_k_within(df: DataFrame, group: list, order: list, k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with their rank.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so a huge group is cut to ``k`` rows per task first.
    """
    return rank_within(df, group, order, name).where(F.col(name) <= k)


def top_k(df: DataFrame, order: list, k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows overall with their rank (``k`` rows reach one task)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))
