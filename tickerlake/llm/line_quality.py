"""Rejecting documents that are mostly lines repeated across their host, or too short or repetitive."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.storage import checkpointed
from tickerlake.llm.words import slices

SYMBOLS = b"#*$%&|<>"
#: Digits count as equal, so that page numbers and dates do not make a line unique.
SAME_DIGITS = bytes.maketrans(b"123456789", b"000000000")
#: Tasks that share the rows of one very common line.
SHARES = 32
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a run of three that occurs twice or more."""
    if len(words) < 4:
        return 0
    word = pd.factorize(np.array(words, dtype=object))[0]
    pair = pd.factorize(word[:-1] * len(words) + word[1:])[0]
    run = pd.factorize(pair[:-1] * len(words) + word[2:])[0]
    twice = np.bincount(run)[run] > 1
    inside = np.zeros(len(words), bool)
    for place in range(3):
        inside[place:place + len(twice)] |= twice
    return int(inside.sum())


def measures(text: str) -> tuple[int, ...]:
    """The ``MEASURES`` of a text; its words are parted by ASCII white space."""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    spaces = len(raw) - sum(map(len, words))
    return (len(words), len(text) - spaces, len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words))


def line_words(host: bytes, text: str) -> Counter[int]:
    """The words in each different line of a text. Lines go by a 64-bit hash of the host and the line, without case, spacing and digits."""
    found = Counter()
    for line in text.lower().encode().translate(SAME_DIGITS).split(b"\n"):
        if words := line.split():
            found[xxhash.xxh3_64_intdigest(b" ".join([host, *words])) - (1 << 63)] += len(words)
    return found


def line_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source", most_texts: int = 10,
                 least_left: float = 0.5, least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """Measure every document and say which to keep.

    A line that more than ``most_texts`` different texts of a host hold belongs
    to the host, not to the documents. A document is rejected if less than
    ``least_left`` of its words remain without such lines, and before that if
    it has fewer than ``least_words`` words or more than ``most_repeated`` of
    them in repeated runs of three (``base_failed``). Copies of one text count
    as one, so being copied does not make lines common.

    Returns a row for each input row: the key, the ``MEASURES``, ``n_common_words``
    (in lines of the host), ``common_lines`` (their hashes, see
    ``without_lines``), ``base_failed`` and ``kept``. A null text counts as
    empty, all null hosts as one, repeated rows are judged alike, and an empty
    input gives no rows.
    """
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"]):
                texts, hosts = batch["text"][part], batch["host"][part]
                found = pd.DataFrame([measures(text) for text in texts], columns=MEASURES)
                lines = [line_words(host.encode(), text) for host, text in zip(hosts, texts, strict=True)]
                yield found.assign(key=batch["key"][part].to_numpy(), content=[xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63) for text in texts],
                                   lines=[list(x) for x in lines], sizes=[list(x.values()) for x in lines])

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    numbers = ", ".join(f"{name} long" for name in MEASURES)
    # Stored once, without texts; row numbers stay as they are from here on.
    stored = checkpointed(rows.mapInPandas(measured, f"key {kind}, {numbers}, content long, lines array<long>, sizes array<long>")
                          .withColumn("row", F.monotonically_increasing_id()))
    lines = stored.select("row", "content", F.explode(F.arrays_zip("lines", "sizes")).alias("line")).select("row", "content", "line.lines", "line.sizes")
    common = lines.groupBy("lines").agg(F.count_distinct("content").alias("texts")).where(F.col("texts") > most_texts)
    # A line can be in a third of all documents: each share of its rows meets its own copy of the line.
    spread = common.select("lines", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("part"))
    lost = (lines.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(SHARES)).cast("int")).join(spread, ["lines", "part"])
            .groupBy("row").agg(F.sum("sizes").alias("n_common_words"), F.collect_list("lines").alias("common_lines")))
    judged = stored.join(lost, "row", "left").withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0))).withColumn(
        "base_failed", (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    enough = F.col("n_words") - F.col("n_common_words") >= least_left * F.col("n_words")
    return judged.select(F.col("key").alias(key), *MEASURES, "n_common_words", F.coalesce("common_lines", F.array().cast("array<bigint>")).alias("common_lines"),
                         "base_failed", (~F.col("base_failed") & enough).alias("kept"))


def without_lines(text: Column, host: Column, common_lines: Column) -> Column:
    """Texts without the lines that ``line_quality`` found common on their host; nulls count as empty."""
    def left(text: str | None, host: str | None, common: np.ndarray | None) -> str:
        gone = set() if common is None else set(common.tolist())
        return "\n".join(line for line in (text or "").split("\n") if gone.isdisjoint(line_words((host or "").encode(), line)))

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, hosts: pd.Series, lines: pd.Series) -> pd.Series:
        return pd.Series([left(*row) for row in zip(texts, hosts, lines, strict=True)], dtype=object)

    return cleaned(text, host.cast("string"), common_lines)
