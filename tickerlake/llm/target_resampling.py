"""Drawing the documents whose words are distributed like those of a target corpus."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.storage import checkpointed
from tickerlake.llm.words import slices
from tickerlake.operators.ranking import global_rank

#: Each byte of a text in lower case, or a space if it is not part of a word.
WORD_BYTES = bytes(byte if byte > 0x7F else ord(chr(byte).lower()) if chr(byte).isalnum() else 0x20 for byte in range(256))
#: CRC-32 as it is used for gzip, with the bits reversed.
POLYNOMIAL = 0xEDB88320


class Checksums:
    """CRC-32 of joined strings from those of their parts."""

    def __init__(self) -> None:
        """For 1, 2, 4 ... bytes that follow, what each byte of a checksum turns into."""
        after = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            after = after >> np.uint32(1) ^ np.where(after & np.uint32(1), np.uint32(POLYNOMIAL), np.uint32(0))
        places = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        self.moves = [places >> np.uint32(8) ^ after[places & np.uint32(0xFF)]]
        while len(self.moves) < 31:
            self.moves.append(self._moved(self.moves[-1], self.moves[-1]))

    @staticmethod
    def _moved(sums: np.ndarray, move: np.ndarray) -> np.ndarray:
        return move[0][sums & 0xFF] ^ move[1][sums >> 8 & 0xFF] ^ move[2][sums >> 16 & 0xFF] ^ move[3][sums >> 24]

    def joined(self, first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The checksums of strings followed by others of the given lengths."""
        for power in range(int(length.max(initial=0)).bit_length()):
            first = np.where(length >> power & 1, self._moved(first, self.moves[power]), first)
        return first ^ second


def word_payloads(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Checksum, length in bytes and row of every word of some texts, in order.

    The different words, each between two spaces, form an Aho-Corasick
    automaton that carries both numbers; one scan over all texts emits them.
    """
    cleaned = [b" %s " % text.encode().translate(WORD_BYTES) for text in texts]
    joined = b"".join(cleaned)
    words = ahocorasick.Automaton()
    for word in set(joined.split()):
        words.add_word(f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
    if not len(words):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
    words.make_automaton()
    found = np.array(list(words.iter(joined.decode("latin-1"))), dtype=np.int64)
    rows = np.searchsorted(np.cumsum([len(text) for text in cleaned]), found[:, 0], side="right")
    return (found[:, 1] & 0xFFFFFFFF).astype(np.uint32), found[:, 1] >> 32, rows


def word_runs(texts: pd.Series, longest: int, checksums: Checksums) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Checksum and row of each run of one word, then of two and so on up to ``longest``; a run is joined by single spaces."""
    one, length, row = word_payloads(texts)
    spaced = checksums.joined(np.full(len(one), zlib.crc32(b" "), np.uint32), one, length)
    sums = one
    yield sums, row
    for more in range(1, longest):
        sums = checksums.joined(sums[:-1], spaced[more:], length[more:] + 1)
        same = row[more:] == row[:len(row) - more]
        yield sums[same], row[more:][same]


def hashed_features(docs: DataFrame, key: str, text: str, longest: int, buckets: int) -> DataFrame:
    """For each row ``key``, ``n_words``, ``n_features`` and ``buckets``: the bucket of each feature as an unsigned number."""
    kind = np.min_scalar_type(buckets - 1)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        checksums = Checksums()
        for batch in batches:
            for part in slices(batch["text"], 4_000_000):
                found = list(word_runs(batch["text"][part], longest, checksums))
                counts = [np.bincount(rows, minlength=part.stop - part.start) for _, rows in found]
                sums, rows = (np.concatenate(x) for x in zip(*found, strict=True))
                own = np.split((sums % buckets).astype(kind)[np.argsort(rows, kind="stable")], np.cumsum(sum(counts))[:-1])
                yield pd.DataFrame({"key": batch["key"][part].to_numpy(), "n_words": counts[0], "n_features": sum(counts),
                                    "buckets": [x.tobytes() for x in own]})

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInPandas(hashed, f"key {rows.schema['key'].dataType.simpleString()}, n_words long, n_features long, buckets binary")


def bucket_counts(hashed: DataFrame, buckets: int) -> list[int]:
    """How many features of all rows fall into each bucket. Tasks add up their own rows first."""
    kind = np.min_scalar_type(buckets - 1)

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["buckets"]), kind), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counts = [0] * buckets
    for row in hashed.select("buckets").mapInPandas(added, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n  # at most a row for each bucket reaches the driver
    return counts


def bucket_gains(source: list[int], target: list[int]) -> list[int]:
    """In thousandths, the logarithm of how much likelier a feature of each bucket is in the target, with one added to every count."""
    total, wanted = sum(source) + len(source), sum(target) + len(target)
    return [math.floor(1000 * math.log((t + 1) * total / ((s + 1) * wanted))) for s, t in zip(source, target, strict=True)]


def resampled(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 10, least_words: int = 20,
              seed: int = 2024, longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """Draw ``percent`` of the documents, the likelier the more they resemble ``target``.

    Features are runs of 1 to ``longest`` words, hashed into buckets. A
    document weighs the mean gain of its features (see ``bucket_gains``), rounded
    down, and 0 without any. To draw without replacement, noise from a hash of
    ``seed`` and the key is added, and the highest scores win. Documents under
    ``least_words`` words are not drawn and do not count for the percentage.

    Returns a row for each input row: the key, ``n_features``, ``weight``,
    ``score`` and ``rank`` (from 1 by score, ties to the smaller key; null if
    not drawn). Null texts count as empty, null keys as empty ones that come
    first in ties, and repeated rows are drawn each. An empty input gives no
    rows; with an empty target only rare features gain.
    """
    hashed = checkpointed(hashed_features(docs, key, text, longest, buckets))
    gains = np.array(bucket_gains(bucket_counts(hashed, buckets), bucket_counts(hashed_features(target, text, text, longest, buckets), buckets)))
    kind = np.min_scalar_type(buckets - 1)

    @F.pandas_udf("long")
    def weight(features: pd.Series) -> pd.Series:
        found = [np.frombuffer(x, kind) for x in features]
        return pd.Series([int(gains[x].sum()) // len(x) if len(x) else 0 for x in found], dtype="int64")

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    scored = (hashed.select("key", "n_words", "n_features", weight("buckets").alias("weight"))
              .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))))
    large = F.col("n_words") >= least_words
    drawn = hashed.where(large).count() * percent // 100
    ranked = global_rank(scored.where(large), [F.col("score").desc(), "key", "n_features", "weight"], kind="long")
    rows = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(scored.where(~large).withColumn("rank", F.lit(None).cast("long")))
    return rows.select(F.col("key").alias(key), "n_features", "weight", "score", "rank")
