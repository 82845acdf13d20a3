"""Finding passages of benchmark items in documents by fingerprints of item-sized windows.

Everything here is built from column functions and runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.storage import checkpointed, narrow_side

SHINGLE = 5
#: A fingerprint has 64 bits in five blocks. Of two fingerprints that differ in at most RADIUS
#: bits, some block differs in at most RADIUS // 5 bits, so an item is filed under every value
#: that near each of its blocks. At a similarity of 0.8 about 10 bits differ, with a standard
#: deviation of 3.
BLOCK_BITS = (13, 13, 13, 13, 12)
RADIUS = 19


def words_of(text: Column) -> Column:
    """The lower-cased runs of letters and digits of a text."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once and not again for each element that ``use`` visits."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingles_of(words: Column) -> Column:
    """A hash of each five consecutive words."""
    starts = F.sequence(F.lit(1), F.size(words) - SHINGLE + 1)
    return F.when(F.size(words) >= SHINGLE, F.transform(starts, lambda at: _hash(words, at))).otherwise(F.array().cast("array<bigint>"))


def _hash(words: Column, at: Column) -> Column:
    return F.xxhash64(*[F.get(words, at + place - 1) for place in range(SHINGLE)])


def fingerprint(shingles: Column) -> Column:
    """SimHash: each bit says whether most shingles, counted as often as they occur, have it set."""
    ones = lambda bit: F.aggregate(shingles, F.lit(0), lambda n, s: n + _bit(s, bit))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), lambda bits, bit: bits.bitwiseOR(
        F.when(ones(bit) * 2 > F.size(shingles), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).otherwise(F.lit(0).cast("bigint"))))


def _bit(value: Column, bit: Column) -> Column:
    return F.call_function("shiftrightunsigned", value, bit).bitwiseAND(F.lit(1).cast("bigint")).cast("int")


def _blocks(bits: Column) -> Column:
    """Number and value of each block of a fingerprint."""
    firsts = [sum(BLOCK_BITS[:place]) for place in range(len(BLOCK_BITS))]
    return F.array(*[F.struct(F.lit(place).alias("block"), F.shiftrightunsigned(bits, first).bitwiseAND(
        F.lit((1 << size) - 1).cast("bigint")).cast("int").alias("value")) for place, (first, size) in enumerate(zip(firsts, BLOCK_BITS, strict=True))])


def similarity(one: Column, other: Column) -> Column:
    """Weighted Jaccard similarity of two lists of shingles, each weighing as often as it occurs."""
    times = lambda shingles, s: F.size(F.filter(shingles, lambda x: x == s))
    common = F.aggregate(F.array_intersect(one, other), F.lit(0), lambda n, s: n + F.least(times(one, s), times(other, s)))
    return common / (F.size(one) + F.size(other) - common)


def window_starts(hits: Column, size: Column, n: Column, threshold: float) -> Column:
    """Where windows of ``n`` words start that can be similar enough to an item of that length.

    ``hits`` are the places of a text of ``size`` words, in order and from 1,
    with a shingle of such an item. A window at the threshold holds at least a
    certain number of them, so no other window can reach it. For each hit that
    can be a window's first, the window starts after the hit before, and late
    enough to hold the number needed. A text shorter than ``n`` is one window.
    """
    inside = F.least(n, size) - SHINGLE + 1  # shingles in a window
    needed = F.greatest(F.ceil(threshold * (inside + n - SHINGLE + 1) / (1 + threshold) - 1e-6), F.lit(1)).cast("int")
    last_start = size - F.least(n, size) + 1
    firsts = F.when(F.size(hits) >= needed, F.sequence(F.lit(1), F.size(hits) - needed + 1)).otherwise(F.array().cast("array<int>"))
    ranges = F.transform(firsts, lambda at: F.struct(
        F.greatest(F.coalesce(F.get(hits, at - 2), F.lit(0)) + 1, F.get(hits, at + needed - 2) - inside + 1).alias("low"),
        F.least(F.get(hits, at - 1), last_start).alias("high")))
    return F.flatten(F.transform(F.filter(ranges, lambda x: x["low"] <= x["high"]), lambda x: F.sequence(x["low"], x["high"])))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                       threshold: float = 0.8) -> DataFrame:
    """Find documents with a passage like a benchmark item.

    Every window as long as an item (the whole document, if shorter) that holds
    enough of such items' shingles to reach the threshold is fingerprinted. The
    fingerprints are looked up among those of the items of their length, and
    what lies within the radius is verified by the shingles themselves. Of
    equal windows, one is looked up for all.

    Returns the key, the item, ``first_word`` (where the most similar window
    starts, the earliest of several), ``n_words`` and ``similarity``, one row per
    document and item found; documents without a match have none. Items and
    documents under five words, nulls included, match nothing. Rows that repeat
    a key and a text give one result, and so do rows with one key and different
    texts: that of the most similar. Null keys count as one key.
    """
    shingles = once(words_of(F.col(text)), shingles_of)
    items = checkpointed(benchmark.select(F.col(item).alias("item"), shingles.alias("shingles"))
                         .select("item", (F.size("shingles") + SHINGLE - 1).alias("n"), "shingles")).where(F.size("shingles") > 0)
    lengths = checkpointed(items.select("n", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.collect_set("n").alias("lengths")))

    # A key can be missing or stand for several texts; a text is known by its hash.
    rows = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("content"), F.col(text).alias(text))
    texts = rows.select("content", F.explode(F.array(words_of(F.col(text)))).alias("words"))  # one row a text, its words made once
    starts = F.when(F.size("words") >= SHINGLE, F.sequence(F.lit(1), F.size("words") - SHINGLE + 1)).otherwise(F.array().cast("array<int>"))
    places = texts.select("content", "words", F.explode(starts).alias("at")).select(
        "content", F.size("words").alias("size"), "at", _hash(F.col("words"), F.col("at")).alias("shingle"))
    hits = (places.join(narrow_side(lengths), "shingle").select("content", "size", F.explode("lengths").alias("n"), "at")
            .groupBy("content", "size", "n").agg(F.sort_array(F.collect_set("at")).alias("hits")))
    starts = (hits.select("content", "n", window_starts(F.col("hits"), F.col("size"), F.col("n"), threshold).alias("starts")).where(F.size("starts") > 0)
              .groupBy("content").agg(F.collect_list(F.struct("n", "starts")).alias("wanted")))
    cut = lambda found: F.flatten(F.transform("wanted", lambda x: F.transform(x["starts"], lambda start: F.struct(
        x["n"].alias("n"), (start - 1).alias("first_word"), F.slice(found, start, x["n"] - SHINGLE + 1).alias("found")))))
    windows = checkpointed(rows.join(narrow_side(checkpointed(starts)), "content").select("id", F.inline(once(shingles, cut)))
                           .withColumn("window", F.xxhash64("n", "found")))
    different = checkpointed(windows.groupBy("window").agg(F.first("n").alias("n"), F.first("found").alias("found"))
                             .withColumn("print", fingerprint(F.col("found"))))

    # Several hundred changes, whatever the input: the values near a block.
    changes = docs.sparkSession.range(1 << max(BLOCK_BITS)).where(F.bit_count("id") <= RADIUS // len(BLOCK_BITS)).agg(
        F.collect_list(F.col("id").cast("int"))).scalar()
    printed = items.withColumn("item_print", fingerprint(F.col("shingles")))
    index = (printed.select("item", "n", "item_print", F.explode(_blocks(F.col("item_print"))).alias("part"))
             .select("item", "n", "item_print", F.col("part.block").alias("block"), "part.value", F.explode(changes).alias("change"))
             .select("item", "n", "item_print", "block", F.col("value").bitwiseXOR(F.col("change")).alias("value")))
    probes = different.select("window", "n", "print", F.explode(_blocks(F.col("print"))).alias("part")).select(
        "window", "n", "print", F.col("part.block").alias("block"), F.col("part.value").alias("value"))
    close = (probes.join(index, ["n", "block", "value"])
             .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
             .select("window", "item").distinct())
    verified = (close.join(different.select("window", "found"), "window").join(items.select("item", "shingles"), "item")
                .select("window", "item", similarity(F.col("found"), F.col("shingles")).alias("similarity")).where(F.col("similarity") >= threshold))
    best = (windows.select("id", "n", "first_word", "window").join(narrow_side(checkpointed(verified)), "window")
            .groupBy("id", "item").agg(F.max(F.struct("similarity", (-F.col("first_word")).alias("back"), "n")).alias("best")))
    return best.select(F.col("id").alias(key), F.col("item").alias(item), (-F.col("best.back")).alias("first_word"),
                       F.col("best.n").alias("n_words"), F.col("best.similarity").alias("similarity"))
