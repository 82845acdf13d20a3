"""Cutting a corpus into contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.storage import checkpointed


def contiguous_shards(rows: DataFrame, key: str, size: Column, shards: int, carry: dict[str, Column] | None = None) -> DataFrame:
    """Assign every row to one of ``shards`` runs of rows that are adjacent in ``key`` order.

    The key, the size and the ``carry`` columns (no texts) are sorted over the
    cluster and stored. The totals of the stored partitions give each partition
    the bytes that lie before it; a running sum inside the partition completes
    the prefix sum, and a row belongs to the shard in whose equal share of all
    bytes its middle falls. So a shard misses its target by at most about one row.

    Returns ``key``, ``size``, the carried columns, ``shard`` (from 0) and
    ``slot`` (position in the shard, gapless from 0). Null keys sort first, a
    null size counts as 0, rows with equal keys are ordered by size and carried
    columns, an empty input gives no rows, and a row larger than a whole share
    can leave neighbouring shards empty.
    """
    carry = carry or {}
    narrow = rows.select(F.col(key).alias(key), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                         *[column.alias(name) for name, column in carry.items()])
    order = [key, "size", *carry]
    # One stored copy: sorting again could draw other partition borders.
    placed = checkpointed(narrow.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    starts = parts.select("_part", F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
                          F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
                          F.sum("_bytes").over(Window.partitionBy()).alias("_total"))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("_bytes_before") + F.sum("size").over(within) - F.col("size") / 2
    share = F.floor(middle * shards / F.greatest("_total", F.lit(1)))
    # `starts` has one row per partition, `firsts` one per shard.
    cut = (placed.join(F.broadcast(starts), "_part")
           .withColumn("_row", F.col("_rows_before") + F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1)
           .withColumn("shard", F.least(share, F.lit(shards - 1)).cast("int")))
    firsts = cut.groupBy("shard").agg(F.min("_row").alias("_first"))
    return (cut.join(F.broadcast(firsts), "shard")
            .select(key, "size", *carry, "shard", (F.col("_row") - F.col("_first")).alias("slot")))
