"""Turning raw documents into packed training sequences, stage by stage.

Each stage gets what the one before kept, stored as Parquet, and returns the
documents that it keeps, with their columns; the last returns the pieces of the
packed sequences. Its input may be read again, so a lost executor repeats tasks
of one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import toxicity
from tickerlake.llm.benchmark_passages import benchmark_passages
from tickerlake.llm.exact_copies import exact_copies, text_digest
from tickerlake.llm.jaccard_join import similar_documents
from tickerlake.llm.packing import pack_documents
from tickerlake.llm.storage import checkpointed, narrow_side, shared_folder


def _content() -> Column:
    """What a text is known by while a stage decides about it; equal texts share their fate, null ones count as empty."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(_content().alias("content"), "text")


def _free(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name in map(str.lower, docs.columns):
        name += "_"
    return name


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less those whose texts are named in ``dropped``; all columns stay as they are."""
    name = _free(docs, "_dropped")
    keys = narrow_side(checkpointed(dropped.select(F.col("content").alias(name)).distinct()))
    return docs.join(keys, _content() == F.col(name), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones finds toxic.

    Texts are judged, not keys: rows with null or repeated keys go if their own
    text is toxic. Without labels all rows stay, and an empty table gives an
    empty one.
    """
    model = toxicity.train(docs, spark.read.parquet(f"{corpus}/labels.parquet"))
    return _without(docs, toxicity.score(_texts(docs), model, key="content").where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Keep one document of each text, that with the largest key.

    One row stays also where all copies have null keys or where the key itself
    is repeated. Null and empty texts are copies of one another, and an empty
    table gives an empty one.
    """
    key, digest = _free(docs, "_key"), _free(docs, "_digest")
    found = checkpointed(exact_copies(docs).select(F.col("doc_id").alias(key), F.col("text_sha256").alias(digest), "kept"))
    same = F.col("doc_id").eqNullSafe(F.col(key)) & (text_digest(F.col("text")) == F.col(digest))
    kept = docs.join(narrow_side(checkpointed(found.where("not kept").select(key, digest).distinct())), same, "left_anti")
    repeated = checkpointed(found.where("kept").groupBy(key, digest).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select(key, digest))
    if repeated.isEmpty():
        return kept
    # Only rows that repeat both key and text are compared with each other.
    again = kept.join(repeated, same, "left_semi").withColumn(digest, text_digest(F.col("text"))).dropDuplicates(["doc_id", digest])
    return kept.join(repeated, same, "left_anti").unionByName(again.drop(digest))


def drop_near_copies(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Keep one document of each group of similar texts, that with the smallest key.

    Documents without a key stay only if no similar one has a key. Equal texts
    share their fate. Null and wordless texts are similar to none and stay, and
    an empty table gives an empty one.
    """
    found = similar_documents(_texts(docs), key="content").where("n_links > 0").select("content", "class_id").distinct()
    classes = checkpointed(found)
    keys = docs.select(_content().alias("content"), "doc_id").join(narrow_side(classes), "content")
    stays = keys.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "content")).alias("first")).select("class_id", "first.content")
    return _without(docs, classes.join(stays.withColumnRenamed("content", "_stays"), "class_id").where("content != _stays"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.

    Texts are judged, not keys, so null and repeated keys make no difference.
    Null texts hold no passage, without a benchmark all rows stay, and an empty
    table gives an empty one.
    """
    return _without(docs, benchmark_passages(_texts(docs), spark.read.parquet(f"{corpus}/benchmark.parquet"), key="content"))


def pack_sequences(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Pack what is left into training sequences.

    A null text is an end token alone, rows with null or repeated keys are
    packed each, and an empty table gives no pieces.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, corpus: str) -> DataFrame:
    """Apply all stages to the corpus's documents; returns the packed pieces."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, corpus).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
