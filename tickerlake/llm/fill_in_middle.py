"""Rearranging documents for training a model to fill in the middle of a text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.words import slices

#: The bytes of a word of eight: all ones, and the highest bit of each.
ONES, HIGH = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)


class Units:
    """Where the units of a text end: runs of the letters A to Z and a to z, and single other characters.

    The text is read as UTF-8, eight bytes at a time. Arithmetic on a whole
    word sets the highest bit of each byte that ends a unit, so units are
    counted and found without visiting bytes one by one.
    """

    def __init__(self, text: bytes) -> None:
        words = np.frombuffer(text + bytes(8 - len(text) % 8), "<u8")  # at least one zero byte follows the text
        small = (words | ONES * np.uint64(0x20)) & ~HIGH
        letters = (small + ONES * np.uint64(0x80 - ord("a"))) & ~(small + ONES * np.uint64(0x7F - ord("z"))) & ~words & HIGH
        inner = words & ~(words << np.uint64(1)) & HIGH  # all but the first byte of a character
        ends = ~(self._next(inner) | letters & self._next(letters)) & HIGH
        if len(text) % 8:
            ends[-1] &= np.uint64((1 << 8 * (len(text) % 8)) - 1)
        else:
            ends[-1] = 0
        self.ends, self.before = ends, np.cumsum(np.bitwise_count(ends), dtype=np.int64)

    @staticmethod
    def _next(marks: np.ndarray) -> np.ndarray:
        """The marks of the bytes that follow each byte."""
        return marks >> np.uint64(8) | np.append(marks[1:], np.uint64(0)) << np.uint64(56)

    def __len__(self) -> int:
        return int(self.before[-1])

    def end(self, count: int) -> int:
        """How many bytes the first ``count`` units take."""
        if not count:
            return 0
        word = int(np.searchsorted(self.before, count))
        marks = int(self.ends[word])
        for _ in range(int(self.before[word]) - count):
            marks ^= 1 << marks.bit_length() - 1  # a later unit's end
        return 8 * word + marks.bit_length() // 8


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, share: int = 90, suffix_first: int = 20,
                   markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> DataFrame:
    """Cut documents into prefix, middle and suffix and write the middle last.

    Of the documents, ``share`` percent are rearranged, of those ``suffix_first``
    percent with the suffix before the prefix (``spm``, else ``psm``); the
    ``markers`` stand before prefix, suffix and middle. Empty texts and texts
    that hold a marker stay ``plain``. The choices and the places of the cuts,
    which are ends of units (see ``Units``), come from a hash of ``seed`` and the
    key, so running again gives the same.

    Returns a row for each input row: the key, ``n`` (units), ``form``,
    ``prefix_chars`` and ``middle_chars`` (null if plain) and ``output``. A null
    text counts as empty and a null key as an empty one; repeated rows come out
    alike, and an empty input gives no rows.
    """
    before_prefix, before_suffix, before_middle = markers

    def arranged(name: str | None, text: str) -> tuple[int, str, int | None, int | None, str]:
        raw = text.encode()
        units = Units(raw)
        digest = hashlib.sha256(f"{seed}:{name or ''}".encode()).hexdigest()
        one, two, whether, which = (int(digest[at:at + 8], 16) for at in range(0, 32, 8))
        if not text or any(marker in text for marker in markers) or whether % 100 >= share:
            return len(units), "plain", None, None, text
        first, last = sorted((one % (len(units) + 1), two % (len(units) + 1)))
        start, end = units.end(first), units.end(last)
        prefix, middle, suffix = raw[:start].decode(), raw[start:end].decode(), raw[end:].decode()
        head, tail = before_prefix + prefix, before_suffix + suffix
        form, parts = ("spm", tail + head) if which % 100 < suffix_first else ("psm", head + tail)
        return len(units), form, len(prefix), len(middle), parts + before_middle + middle

    def rearranged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"]):
                rows = [arranged(name, text) for name, text in zip(batch["name"][part], batch["text"][part], strict=True)]
                found = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
                found.insert(0, "key", batch["key"][part].to_numpy())
                yield found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    rows = docs.select(F.col(key).alias("key"), F.col(key).cast("string").alias("name"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(rearranged, f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output string").withColumnRenamed("key", key)


def restored(output: Column, form: Column, markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, "|".join(rf"\Q{marker}\E" for marker in markers))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
