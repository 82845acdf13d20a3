"""Judging page addresses by rules kept in a memory-mapped array of sorted digests."""

from __future__ import annotations

import os
import string
import tempfile
import uuid
from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest rule file that is sent to every executor, in bytes.
MOST_BYTES = 2 << 30
HEADER = np.dtype([("rules", "<u8"), ("lengths", "<u8"), ("labels", "<u8")])
ENTRY = np.dtype([("digest", "<u8"), ("start", "<u8"), ("bytes", "<u4"), ("allow", "<u4")])


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def write_rules(rules: Iterable[tuple[str, str]], path: str) -> None:
    """Write ``(verdict, "host/path")`` rules as one file: header, path lengths, sorted entries, texts.

    The header also has the most labels of a host. An entry has the 64-bit xxHash of a rule, which the entries are sorted by,
    and the place of its text. Of two verdicts for one rule, block counts.
    """
    by_text: dict[str, bool] = {}
    for verdict, rule in rules:
        if verdict not in ("allow", "block") or "/" not in rule:
            raise ValueError(f"not a rule: {verdict} {rule}")
        by_text[rule] = by_text.get(rule, True) and verdict == "allow"
    texts = [rule.encode() for rule in by_text]
    entries = np.zeros(len(texts), ENTRY)
    entries["digest"] = [xxhash.xxh64_intdigest(text) for text in texts]
    entries["bytes"] = [len(text) for text in texts]
    entries["start"] = np.cumsum(entries["bytes"]) - entries["bytes"]
    entries["allow"] = list(by_text.values())
    lengths = np.array(sorted({len(rule) - rule.index("/") for rule in by_text}), "<u8")
    labels = max((rule[:rule.index("/")].count(".") + 1 for rule in by_text), default=0)
    with open(path, "wb") as file:
        file.write(np.array([(len(texts), len(lengths), labels)], HEADER).tobytes() + lengths.tobytes())
        file.write(np.sort(entries, order="digest").tobytes() + b"".join(texts))
    if os.path.getsize(path) > MOST_BYTES:
        raise ValueError(f"the rules take more than {MOST_BYTES} bytes")


class RuleIndex:
    """The rules of one file, read through a memory map."""

    def __init__(self, path: str) -> None:
        data = np.memmap(path, np.uint8, "r")
        rules, lengths, labels = data[:HEADER.itemsize].view(HEADER)[0]
        self.labels = int(labels)
        texts = HEADER.itemsize + 8 * int(lengths) + ENTRY.itemsize * int(rules)
        self.lengths = data[HEADER.itemsize:HEADER.itemsize + 8 * int(lengths)].view("<u8").tolist()
        self.entries = data[HEADER.itemsize + 8 * int(lengths):texts].view(ENTRY)
        self.digests = self.entries["digest"]
        self.texts = data[texts:]

    def candidates(self, host: str, path: str) -> Iterable[str]:
        """Every text that a rule which fits this address can have, the longest first."""
        last = host.rsplit(".", self.labels)[-self.labels:] if self.labels else []
        hosts = [".".join(last[start:]) for start in range(len(last))]
        found = [name + path[:length] for name in hosts for length in self.lengths if length <= len(path)]
        return sorted(found, key=len, reverse=True)

    def judge(self, hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        """The longest rule that fits each address, and its verdict; nulls where none does."""
        texts, owners = [], []
        for row, (host, path) in enumerate(zip(hosts, paths, strict=True)):
            found = self.candidates(host, path)
            texts += found
            owners += [row] * len(found)
        rule, verdict = [None] * len(hosts), [None] * len(hosts)
        if texts and len(self.digests):
            probes = np.array([xxhash.xxh64_intdigest(text.encode()) for text in texts], np.uint64)
            places = np.searchsorted(self.digests, probes)
            hits = np.flatnonzero(self.digests[np.minimum(places, len(self.digests) - 1)] == probes)
            for hit in hits:
                row, text, place = owners[hit], texts[hit], places[hit]
                while rule[row] is None and place < len(self.digests) and self.digests[place] == probes[hit]:
                    entry = self.entries[place]
                    if self.texts[entry["start"]:entry["start"] + entry["bytes"]].tobytes() == text.encode():
                        rule[row], verdict[row] = text, "allow" if entry["allow"] else "block"
                    place += 1  # another rule can have the same digest
        return pd.DataFrame({"rule": rule, "verdict": verdict}, dtype=object)


def judge_urls(spark: SparkSession, pages: DataFrame, rules: Iterable[tuple[str, str]], key: str = "page_id",
               url: str = "url", default: str = "allow") -> DataFrame:
    """Give each page the verdict of the longest rule that fits its address.

    A rule such as ``example.org/es/`` fits its host and all subdomains when the
    path starts with the rule's path. The rule file (at most ``MOST_BYTES``) is
    sent to each executor, which maps it into memory; addresses are not shuffled.

    Returns ``key``, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict`` (then ``default``), one row per input row. A null address, or
    one without ``://``, has an empty host and path and fits no rule.
    """
    name = f"url-rules-{uuid.uuid4().hex}.bin"
    file = os.path.join(tempfile.mkdtemp(), name)
    write_rules(rules, file)
    spark.sparkContext.addFile(file)

    @F.pandas_udf("rule string, verdict string")
    def judged(parts: pd.DataFrame) -> pd.DataFrame:
        return RuleIndex(SparkFiles.get(name)).judge(parts["host"], parts["path"])

    parts = pages.select(F.col(key).alias(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    found = parts.withColumn("_found", judged(F.struct("host", "path")))
    return found.select(key, "host", "path", F.col("_found.rule").alias("rule"),
                        F.coalesce("_found.verdict", F.lit(default)).alias("verdict"))
