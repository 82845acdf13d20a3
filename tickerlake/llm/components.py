"""Connected components of links between keys."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.storage import checkpointed


def local_components(linked: np.ndarray) -> np.ndarray:
    """The smallest row that each row of a symmetric boolean matrix is connected with."""
    roots = np.arange(len(linked))
    while True:
        lowest = np.minimum(roots, np.where(linked, roots[None, :], len(linked)).min(axis=1, initial=len(linked)))
        lowest = lowest[lowest]
        if (lowest == roots).all():
            return roots
        roots = lowest


def components(links: DataFrame) -> DataFrame:
    """``key`` and ``root``, the smallest key it is connected with, for each key in ``links`` (``a``, ``b``).

    Each turn links every key's larger neighbours, then the key itself and its
    smaller neighbours, to the smallest of its neighbours, until every component
    is a star. Links stay distributed and their number never grows; the turns
    grow with the logarithm of a component's size.
    """
    def towards_least(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        near = both.where("b > a") if larger else both
        moved = near.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
        return moved.where("a != b").distinct()

    # In every link a is the larger key.
    edges = checkpointed(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        edges = checkpointed(towards_least(towards_least(edges, larger=True), larger=False))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("key"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("key"), F.col("b").alias("root")).distinct())
