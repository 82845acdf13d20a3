"""Words and shingles of texts as numbers, for batches of texts inside tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd

WORD = re.compile(r"\w+")


def slices(texts: pd.Series, most_chars: int = 1_000_000) -> Iterator[slice]:
    """Runs of texts of about ``most_chars`` characters, so that a batch's words are never in memory at once."""
    turns = (texts.str.len().cumsum() // most_chars).to_numpy()
    ends = [*np.flatnonzero(np.diff(turns)) + 1, len(texts)]
    return (slice(start, end) for start, end in zip([0, *ends], ends, strict=False) if end > start)


def word_hashes(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased words in order, and the row of each."""
    words = [WORD.findall(text.lower()) for text in texts]
    row = np.repeat(np.arange(len(words)), [len(x) for x in words])
    flat = np.array(list(chain.from_iterable(words)), dtype=object)
    return (pd.util.hash_array(flat) if len(flat) else np.zeros(0, np.uint64)), row


def shingle_sets(texts: pd.Series, size: int) -> list[np.ndarray]:
    """The set of shingles of ``size`` words of each text as sorted 32-bit hashes.

    A shorter text has one shingle of all its words, a text without words none.
    """
    one, row = word_hashes(texts)
    counts = np.bincount(row, minlength=len(texts))
    mixed = np.zeros(len(one), np.uint64)
    for place in range(size):  # a word beyond the end of its text counts as 0
        later = np.zeros(len(one), np.uint64)
        same = row[place:] == row[:len(row) - place]
        later[:len(one) - place][same] = one[place:][same]
        mixed = (mixed ^ later) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    firsts = np.cumsum(counts) - counts
    whole = np.arange(len(one)) - firsts[row] <= np.maximum(counts[row] - size, 0)
    pairs = np.unique(row[whole].astype(np.uint64) << np.uint64(32) | mixed[whole] >> np.uint64(32))
    ends = np.searchsorted(pairs >> np.uint64(32), np.arange(1, len(texts)))
    return np.split(pairs.astype(np.uint32), ends)
