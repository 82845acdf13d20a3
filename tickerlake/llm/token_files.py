"""Token-id files with a minimal perfect hash from document keys to their ids."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.tokens import SPACED_WORDS, Encoder

#: A block's place in the order of keys, its smallest and largest key, the ids of its part before it,
#: its number of ids, the raw ids (16 bits each if the vocabulary allows, else 32), its keys and first
#: ids in order, and the hash index: the size of each level, their bits in words of 64, how many bits
#: are set before each word, and per hash value a row and fingerprint.
SCHEMA = ("part int, block int, first_key long, last_key long, before long, tokens long, width int, ids binary, keys binary, "
          "starts binary, level_sizes array<long>, bits binary, ranks binary, rows binary, fingerprints binary")
COLUMNS = [field.split()[0] for field in SCHEMA.split(", ")]

#: A page of its own for each block, so that one can be read without its neighbours.
PAGES = {"parquet.page.row.count.limit": "1", "parquet.page.size.row.check.min": "1", "parquet.enable.dictionary": "false", "compression": "zstd"}
#: Blocks that a task hands to Spark at once.
TOGETHER = 32

#: Most ranges of keys that a look-up asks the scan for.
RANGES = 64


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 well-mixed bits of each key."""
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15) & (2 ** 64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class KeyIndex:
    """Minimal perfect hash: each of n different keys has its own number below n.

    A level is a bit array in which a key's bit is set if no other key of the
    level shares it; keys that do share go to the next level. A key's number is
    the count of set bits before its own, which is stored for every 64 bits, so
    finding it takes the same time in an index of any size.
    """

    FINGERPRINT = -1

    def __init__(self, sizes: list[int], words: np.ndarray, ranks: np.ndarray) -> None:
        self.sizes, self.words, self.ranks = sizes, words, ranks

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        left, levels = np.unique(keys), [np.zeros(0, bool)]
        while len(left):
            size = 2 * len(left) + 8
            places = _mixed(left, len(levels) - 1) % np.uint64(size)
            levels.append(np.bincount(places.astype(np.int64), minlength=size) == 1)
            left = left[~levels[-1][places]]
        bits = np.concatenate(levels)
        words = np.packbits(np.append(bits, np.zeros(-len(bits) % 64, bool)), bitorder="little").view("<u8")
        counts = np.bitwise_count(words)
        return cls([len(level) for level in levels[1:]], words, (np.cumsum(counts) - counts).astype("<u4"))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or any number for a key that is not in the index."""
        found, first = np.full(len(keys), -1, np.int64), 0
        for depth, size in enumerate(self.sizes):
            places = _mixed(keys, depth) % np.uint64(size) + np.uint64(first)
            word, bit = places >> np.uint64(6), np.uint64(1) << (places & np.uint64(63))
            before = np.bitwise_count(self.words[word] & (bit - np.uint64(1)))
            found = np.where((found < 0) & (self.words[word] & bit > 0), self.ranks[word].astype(np.int64) + before, found)
            first += size
        return found

    @classmethod
    def fingerprints(cls, keys: np.ndarray) -> np.ndarray:
        return (_mixed(keys, cls.FINGERPRINT) >> np.uint64(32)).astype("<u4")


def _block(part: int, block: int, before: int, keys: list, ids: list[bytes], width: int) -> tuple:
    keys = np.array(keys, "<i8")
    starts = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype("<i8")
    known, rows = np.unique(keys, return_index=True)  # of rows with one key, the first is found
    index = KeyIndex.build(known)
    order = np.argsort(index.numbers(known))
    raw = np.frombuffer(b"".join(ids), "<u4").astype(f"<u{width}")
    return (part, block, int(keys.min()), int(keys.max()), before, int(starts[-1]), width, raw.tobytes(), keys.tobytes(), starts.tobytes(),
            index.sizes, index.words.tobytes(), index.ranks.tobytes(), rows[order].astype("<u4").tobytes(), KeyIndex.fingerprints(known[order]).tobytes())


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text",
                      block_tokens: int = 1 << 16) -> None:
    """Write the ids of all documents to ``folder`` in ascending key order, ``end_id`` after each.

    Documents are sorted over the cluster, and each task writes blocks of about
    ``block_tokens`` ids, as rows of Parquet files so that any store Spark can
    write to will do and a repeated task leaves no half-written block. A block
    is what a look-up reads; a document is never cut between two. Null
    texts count as empty, rows with a null key are left out since nothing could
    ask for them, and rows that repeat a key are all kept.
    """
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = Encoder.of_worker(tokenizer, SPACED_WORDS), end_id.to_bytes(4, "little")
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        part, number, before, done, keys, ids, held = TaskContext.get().partitionId(), 0, 0, [], [], [], 0
        for batch in batches:
            for doc, text_ids in zip(batch["id"], encoder(batch["text"]), strict=True):
                keys.append(doc)
                ids.append(text_ids + end)
                held += len(ids[-1]) // 4
                if held >= block_tokens:
                    done.append(_block(part, number, before, keys, ids, width))
                    number, before, keys, ids, held = number + 1, before + held, [], [], 0
                    if len(done) == TOGETHER:
                        yield pd.DataFrame(done, columns=COLUMNS)
                        done = []
        if ids:
            done.append(_block(part, number, before, keys, ids, width))
        if done:
            yield pd.DataFrame(done, columns=COLUMNS)

    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).where("id is not null")
    ordered = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", "text")
    ordered.mapInPandas(blocks, SCHEMA).write.options(**PAGES).parquet(folder)


def _first_rows(row: object, keys: np.ndarray) -> np.ndarray:
    """The first row of each key in a block, found by the hash index; -1 for a key whose fingerprint is not there."""
    numbers = KeyIndex(list(row.level_sizes), np.frombuffer(row.bits, "<u8"), np.frombuffer(row.ranks, "<u4")).numbers(keys)
    known = (numbers >= 0) & (np.frombuffer(row.fingerprints, "<u4")[numbers] == KeyIndex.fingerprints(keys))
    return np.where(known, np.frombuffer(row.rows, "<u4")[numbers].astype(np.int64), -1)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the documents in token files: ``key``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    Each key's ids are found through its block's hash index. Rows that repeat a
    key follow its first. A key that the index does not know is an error, as
    the file is damaged then.
    """
    files = spark.read.schema(SCHEMA).parquet(folder)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote.
    parts = files.groupBy("part").agg(F.sum("tokens").alias("size")).select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("earlier"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.itertuples():
                keys, times = np.unique(np.frombuffer(row.keys, "<i8"), return_counts=True)
                first, bounds = _first_rows(row, keys), np.frombuffer(row.starts, "<i8")
                if (first < 0).any():
                    raise ValueError(f"block {row.block} of part {row.part} has no ids for key {keys[first < 0][0]}")
                places = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
                starts, ends = bounds[places], bounds[places + 1]
                ids = memoryview(np.frombuffer(row.ids, f"<u{row.width}").astype("<u4"))
                crcs = [zlib.crc32(ids[start:end]) for start, end in zip(starts.tolist(), ends.tolist(), strict=True)]
                found.append((np.repeat(keys, times), starts + row.before + row.earlier, ends - starts, np.array(crcs, np.int64)))
            if found:
                yield pd.DataFrame(dict(zip(["key", "start", "n_tokens", "ids_crc32"], map(np.concatenate, zip(*found, strict=True)), strict=False)))

    blocks = files.drop("first_key", "last_key", "tokens").join(F.broadcast(parts), "part")
    return blocks.mapInPandas(documents, "key long, start long, n_tokens long, ids_crc32 long")


def look_up(spark: SparkSession, folder: str, keys: list[int]) -> DataFrame:
    """Fetch the ids of single documents: ``key`` and ``ids``, no row for a key that the files lack.

    The scan gets the asked keys as at most ``RANGES`` ranges, by which it
    skips the blocks of others; in a block the hash index leads straight to the
    ids, and the stored fingerprint rejects other keys.
    """
    asked = np.unique(np.array(keys, np.int64))

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                here = asked[(asked >= row.first_key) & (asked <= row.last_key)]
                places, starts = _first_rows(row, here), np.frombuffer(row.starts, "<i8")
                ids = np.frombuffer(row.ids, f"<u{row.width}")
                yield pd.DataFrame({"key": here[places >= 0], "ids": [ids[starts[p]:starts[p + 1]].astype(np.int64) for p in places[places >= 0]]})

    within = F.lit(False)
    for part in np.array_split(asked, min(RANGES, len(asked)) or 1):
        if len(part):
            within |= (F.col("last_key") >= int(part[0])) & (F.col("first_key") <= int(part[-1]))
    return spark.read.schema(SCHEMA).parquet(folder).where(within).drop("keys").mapInPandas(found, "key long, ids array<long>")
