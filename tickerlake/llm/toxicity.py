"""Scoring texts for toxicity with sparse logistic regression on hashed word pairs."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.words import slices, word_hashes

#: Coordinates of the regression while it learns; scoring goes by whole 32-bit hashes.
COORDINATES = 1 << 22


def features(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of the words, word pairs and pairs with one word between, and the row of each."""
    one, row = word_hashes(texts)
    found, rows = [one], [row]
    for gap, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        same = row[gap:] == row[:-gap]
        pair = (one[:-gap] * np.uint64(factor) ^ one[gap:]) * np.uint64(0xD6E8FEB86659FD93)
        found.append(pair[same])
        rows.append(row[gap:][same])
    return (np.concatenate(found) >> np.uint64(32)).astype(np.uint32), np.concatenate(rows)


@dataclass
class Model:
    """Weights of the hashed features that matter, sorted by hash, and the intercept."""

    hashes: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        """The probability that each text is toxic. A feature counts once a text."""
        found, rows = features(texts)
        total = np.full(len(texts), self.intercept)
        if len(self.hashes):
            table = np.zeros(1 << 16, bool)  # most features have no weight, and this shows it fast
            table[self.hashes & 0xFFFF] = True
            likely = table[found & 0xFFFF]
            pairs = np.unique(rows[likely].astype(np.uint64) << np.uint64(32) | found[likely])
            found, rows = (pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32), (pairs >> np.uint64(32)).astype(np.int64)
            places = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
            known = self.hashes[places] == found
            total += np.bincount(rows[known], self.weights[places[known]], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def learn(rows: list[np.ndarray], labels: list[int], passes: int, rate: float = 0.3, smooth: float = 1.0,
          l1: float = 2.0, l2: float = 1.0) -> Model:
    """Follow the regularised leader: each coordinate has its own learning rate, and L1 keeps most weights 0."""
    pull, squares = np.zeros(COORDINATES + 1), np.zeros(COORDINATES + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        z = pull[at]
        bound = np.where(at == COORDINATES, 0.0, l1)  # the intercept is free
        return np.where(np.abs(z) <= bound, 0.0, (np.sign(z) * bound - z) / ((smooth + np.sqrt(squares[at])) / rate + l2))

    for _ in range(passes):
        for row, label in zip(rows, labels, strict=True):
            at = np.append(row % COORDINATES, np.uint32(COORDINATES))
            now = weights(at)
            error = 1 / (1 + np.exp(-np.clip(now.sum(), -30, 30))) - label
            before = np.sqrt(squares[at])
            squares[at] += error ** 2
            pull[at] += error - (np.sqrt(squares[at]) - before) / rate * now
    alive = np.abs(pull) > l1  # the others weigh 0
    hashes = np.unique(np.concatenate([np.zeros(0, np.uint32), *(row[alive[row % COORDINATES]] for row in rows)]))
    return Model(hashes, weights(hashes.astype(np.int64) % COORDINATES), float(weights(np.array([COORDINATES]))[0]))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          most_rows: int = 20_000, passes: int = 5) -> Model:
    """Fit a model to labelled documents.

    At most ``most_rows`` labelled documents are used, chosen by a hash of
    their keys. Their features are made on the executors. One task writes them
    to a file and reads that on each pass, so its memory does not grow with the
    texts. The weights come to the driver, which L1 keeps few. Null labels
    are left out; without any label nothing counts as toxic and every score is near 0.
    """
    chosen = (labels.where(F.col(label).isNotNull()).select(F.col(key).alias("id"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(most_rows))
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(chosen), "id")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"]):
                found, owner = features(batch["text"][part])
                pairs = np.unique(owner.astype(np.uint64) << np.uint64(32) | found)
                ends = np.searchsorted(pairs >> np.uint64(32), np.arange(1, part.stop - part.start))
                sets = np.split(pairs.astype(np.uint32), ends)
                yield pd.DataFrame({"id": batch["id"][part], "label": batch["label"][part], "features": [x.tobytes() for x in sets]})

    def learned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, sizes = [], []
        with tempfile.TemporaryFile() as file:
            for batch in batches:
                known.extend(batch["label"])
                sizes += [len(x) // 4 for x in batch["features"]]
                file.writelines(batch["features"])
            if not known:
                return
            file.write(bytes(4))  # an empty file cannot be mapped
            file.flush()
            model = learn(np.split(np.memmap(file, np.uint32, "r"), np.cumsum(sizes))[:-1], known, passes)
        yield pd.DataFrame({"hash": [-1, *model.hashes.astype(np.int64)], "weight": [model.intercept, *model.weights]})

    sample = rows.mapInPandas(hashed, "id long, label int, features binary")
    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("id"), "id", "label")
    weights = ordered.mapInPandas(learned, "hash long, weight double").toPandas().sort_values("hash")
    if weights.empty:
        return Model(np.zeros(0, np.uint32), np.zeros(0), -np.inf)
    known = weights[weights["hash"] >= 0]
    return Model(known["hash"].to_numpy(np.uint32), known["weight"].to_numpy(), float(weights["weight"][weights["hash"] < 0].sum()))


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Score whole texts: the key, ``score`` from 0 to 1 and ``predicted`` (1 from ``threshold``).

    One row per input row. A null text counts as empty and scores what the
    intercept gives, equal texts score alike, and an empty input gives no rows.
    """
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([np.zeros(0), *(model.scores(texts[part]) for part in slices(texts))]))

    return (docs.select(F.col(key).alias(key), scored(F.coalesce(F.col(text), F.lit(""))).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
