"""The corpus operators applied to the tables of one folder, with production parameters.

Each function takes a session and the folder that holds ``documents``,
``pages``, ``labels`` and ``benchmark`` as Parquet. Vocabulary files come from
the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import toxicity
from tickerlake.llm.benchmark_passages import benchmark_passages
from tickerlake.llm.exact_copies import exact_copies
from tickerlake.llm.fill_in_middle import fill_in_middle, restored
from tickerlake.llm.jaccard_join import similar_documents
from tickerlake.llm.line_quality import MEASURES, line_quality
from tickerlake.llm.main_text import main_text
from tickerlake.llm.packing import pack_documents
from tickerlake.llm.personal_data import personal_data
from tickerlake.llm.shards import contiguous_shards
from tickerlake.llm.storage import shared_folder
from tickerlake.llm.target_resampling import resampled
from tickerlake.llm.token_files import read_token_files, write_token_files
from tickerlake.llm.url_rules import judge_urls

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]
SHARDS = 16


def _table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """The article of every page."""
    return main_text(_table(spark, corpus, "pages")).select("page_id", "url", "text", "n_chars", "path")


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Whether each page's address may be used."""
    return judge_urls(spark, _table(spark, corpus, "pages"), URL_RULES)


def packed_pieces(spark: SparkSession, corpus: str) -> DataFrame:
    """All documents packed into training sequences of at most 4,096 tokens."""
    return pack_documents(_table(spark, corpus, "documents"), _vocabulary("word_bpe_49k.json"), end_id=2)


def contaminated_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Documents that hold a passage of the benchmark."""
    return benchmark_passages(_table(spark, corpus, "documents"), _table(spark, corpus, "benchmark"))


def byte_shards(spark: SparkSession, corpus: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size in bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = contiguous_shards(_table(spark, corpus, "documents"), "doc_id", F.octet_length(text) + 1, SHARDS, {"text_crc32": F.crc32(text)})
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_documents(_table(spark, corpus, "documents"))


def kept_copies(spark: SparkSession, corpus: str) -> DataFrame:
    """Which one of each group of equal texts stays."""
    return exact_copies(_table(spark, corpus, "documents"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a quarter of all, by checksum of the key."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """How toxic each document is, by a model that saw no held-out label."""
    docs, labels = _table(spark, corpus, "documents"), _table(spark, corpus, "labels")
    model = toxicity.train(docs, labels.where(~held_out(F.col("doc_id"))))
    return toxicity.score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def token_ids(spark: SparkSession, corpus: str) -> DataFrame:
    """What the token-id files written for all documents hold for each."""
    folder = f"{shared_folder(spark)}/token-ids-{uuid.uuid4().hex}"
    write_token_files(_table(spark, corpus, "documents"), folder, _vocabulary("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, folder).withColumnRenamed("key", "doc_id")


def personal_data_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """The personal data in each document."""
    return personal_data(_table(spark, corpus, "documents"))


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Which documents are neither short, repetitive nor made of lines that their source repeats."""
    found = line_quality(_table(spark, corpus, "documents"))
    return found.select("doc_id", *MEASURES, "base_failed", "kept", "n_common_words")


def benchmark_like_sample(spark: SparkSession, corpus: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark in their words."""
    return resampled(_table(spark, corpus, "documents"), _table(spark, corpus, "benchmark"))


def middles_last(spark: SparkSession, corpus: str) -> DataFrame:
    """How each document is rearranged for filling in the middle, with checksums of the result and of the text got back from it."""
    found = fill_in_middle(_table(spark, corpus, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
