"""Packing tokenized documents into windows of several context sizes without padding."""

from __future__ import annotations

import heapq
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.tokens import WORDS, Encoder

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, window int, step long")
TYPES = {"long": pa.int64(), "int": pa.int32()}


def pack(lengths: list[int], window: int) -> list[list[tuple[int, int, int]]]:
    """Fill windows with pieces ``(document, start, length)`` of documents of these lengths.

    ``window`` and all shorter windows are powers of two, and every window is
    exactly full. A document belongs to the tier of the smallest window that
    holds it; a longer one is first cut into full windows. From the longest
    tier down, what a document leaves free goes to the longest whole documents
    of shorter tiers that fit, then to the head of the longest document left.
    With none left, the last document is cut to the next shorter tier.
    """
    windows, waiting = [], []
    for doc, length in enumerate(lengths):
        full = length - length % window
        windows += [[(doc, start, window)] for start in range(0, full, window)]
        if length > full:
            waiting.append((length - full, doc, full))
    waiting.sort()
    while waiting:
        length, doc, start = waiting.pop()
        size = 1 << (length - 1).bit_length()
        pieces, free = [(doc, start, length)], size - length
        while free and waiting:
            place = bisect_right(waiting, (free, len(lengths), 0)) - 1
            length, doc, start = waiting.pop(place)  # at place -1 the longest, which is cut
            used = min(length, free)
            pieces.append((doc, start, used))
            free -= used
            if length > used:
                insort(waiting, (length - used, doc, start + used))
        if free:  # nothing is left to fill it with
            rest = size // 2 - free  # what the pieces hold beyond the next shorter window
            while rest:
                doc, start, length = pieces.pop()
                moved = min(length, rest)
                insort(waiting, (moved, doc, start + length - moved))
                rest -= moved
                if length > moved:
                    pieces.append((doc, start, length - moved))
        windows.append(pieces)
    return windows


def steps(sizes: list[int], step_tokens: int) -> list[int]:
    """Deal windows, longest first, each to the training step with the fewest tokens so far."""
    count = max(1, round(sum(sizes) / step_tokens))
    loads = [(0, step) for step in range(count)]
    dealt = [0] * len(sizes)
    for place in sorted(range(len(sizes)), key=lambda place: -sizes[place]):
        load, dealt[place] = loads[0]
        heapq.heapreplace(loads, (load + sizes[place], dealt[place]))
    return dealt


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text",
                   window: int = 4096, step_tokens: int = 1 << 19, pool_tokens: int = 1 << 21) -> DataFrame:
    """Tokenize documents and pack them into windows of ``window`` ids or a smaller power of two.

    Each task packs its own documents in pools of about ``pool_tokens`` ids, so
    nothing is shuffled and memory does not follow the input. Texts stay in
    Arrow's batches until their turn comes. Every id, with
    ``end_id`` after each document, lies in exactly one piece.

    Returns a row for each piece: the key, ``start`` and ``length`` in the
    document, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, the sequence's ``window`` and its training ``step``; steps hold
    nearly equal numbers of ids. A null text counts as empty and gives its end
    id, repeated rows are packed each, and an empty input gives no rows.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder.of_worker(tokenizer, WORDS), end_id.to_bytes(4, "little")
        sequence = step = TaskContext.get().partitionId() << 40
        keys, ids, held = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal sequence, step
            windows = pack([len(x) // 4 for x in ids], window)
            sizes = [sum(length for _, _, length in pieces) for pieces in windows]
            rows = []
            for pieces, size, turn in zip(windows, sizes, dealt := steps(sizes, step_tokens), strict=True):
                offset = 0
                for doc, start, length in pieces:
                    crc = zlib.crc32(memoryview(ids[doc])[4 * start:4 * (start + length)])
                    rows.append((keys[doc], start, length, crc, len(ids[doc]) // 4, sequence, offset, size, step + turn))
                    offset += length
                sequence += 1
            step += max(dealt) + 1
            names, kinds = zip(*(field.split() for field in SCHEMA.split(", ")), strict=True)
            return pa.RecordBatch.from_arrays([pa.array(column, TYPES[kind]) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for batch in batches:
            for doc, text_ids in zip(batch["id"].to_pylist(), encoder(text.as_py() for text in batch["text"]), strict=True):
                keys.append(doc)
                ids.append(text_ids + end)
                held += len(ids[-1]) // 4
                if held >= pool_tokens:
                    yield flush()
                    keys, ids, held = [], [], 0
        if ids:
            yield flush()

    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(packed, SCHEMA).withColumnRenamed("doc_id", key)
