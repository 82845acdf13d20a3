"""Cached encoding, packing and token files against the tokenizer itself."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerlake.llm.packing import pack, pack_documents, steps
from tickerlake.llm.token_files import KeyIndex, look_up, read_token_files, write_token_files
from tickerlake.llm.tokens import SPACED_WORDS, WORDS, Encoder

VOCABULARIES = {"word_bpe_49k.json": WORDS, "byte_bpe_50k.json": SPACED_WORDS}
ODD = ["", None, " ", "a", "a  b\n\n c\t", "it's 'tis, don't.\"' x'", "<|endoftext|> a", "\x1c a", "é ́x İ* _a_b* 12ab²", "中文 \U0001f600!"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_cached_words_encode_like_whole_texts(name):
    draw = random.Random(5)
    signs = ["a", "B", "é", "ß", "1", "²", " ", "  ", "\n", "\xa0", "'", "s", "t", ".", ",", "*", "_", "-", "́", "İ", "中", "😀", "Σ", "the", " of"]
    texts = [text or "" for text in ODD] + ["".join(draw.choices(signs, k=draw.randint(1, 40))) for _ in range(3000)]
    encoder = Encoder(vocabulary(name), VOCABULARIES[name], most_words=2000)
    whole = Tokenizer.from_file(vocabulary(name))
    for text, ids in zip(texts, encoder(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_words_used_last_stay_known(name, monkeypatch):
    encoder = Encoder(vocabulary(name), VOCABULARIES[name], most_words=40)
    list(encoder([f" a{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(200)]))
    first = list(encoder(["some newer words, seen again."]))
    monkeypatch.setattr(encoder, "tokenizer", None)
    assert list(encoder(["some newer words, seen again."])) == first


@pytest.mark.parametrize("name", VOCABULARIES)
def test_a_repeated_word_is_looked_up_once(name):
    class Counted(dict):
        asked = 0

        def __getitem__(self, word):
            self.asked += 1
            return super().__getitem__(word)

    encoder = Encoder(vocabulary(name), VOCABULARIES[name])
    encoder.recent = Counted()
    list(encoder(["again and again, " * 50] * 3))
    assert encoder.recent.asked == len(encoder.recent)
    encoder.recent = Counted()
    list(encoder(["again and again, " * 25_000] * 4))
    assert encoder.recent.asked == len(encoder.recent)


def test_windows_are_full_and_hold_each_id_once():
    draw = random.Random(3)
    for _ in range(200):
        lengths = [draw.choice([1, 2, 3, 50, 700, 5000, draw.randint(1, 9000)]) for _ in range(draw.randint(0, 30))]
        pieces = [[] for _ in lengths]
        for window in pack(lengths, 1024):
            size = sum(length for _, _, length in window)
            assert size <= 1024 and size & (size - 1) == 0
            for doc, start, length in window:
                pieces[doc].append((start, start + length))
        for length, found in zip(lengths, pieces, strict=True):
            ends = [0, *(end for _, end in sorted(found))]
            assert [start for start, _ in sorted(found)] == ends[:-1] and ends[-1] == length


def test_steps_hold_equal_numbers_of_tokens():
    sizes = [4096] * 40 + [1024] * 80 + [512] * 7
    dealt = steps(sizes, 1 << 16)
    loads = np.bincount(dealt, sizes)
    assert len(loads) == 4 and loads.max() - loads.min() <= 1024


def documents(spark, texts):
    return spark.createDataFrame([(7 * number, text, "x") for number, text in enumerate(texts)], "doc_id long, text string, start string")


def test_long_keys_stay_exact_beside_null_ones(spark):
    rows = spark.createDataFrame([(2 ** 60 + 1, "one"), (None, "two")], "doc_id long, text string").coalesce(1)
    assert {row.doc_id for row in pack_documents(rows, vocabulary("word_bpe_49k.json"), end_id=2).collect()} == {2 ** 60 + 1, None}


def test_packed_pieces_rebuild_every_document(spark):
    name = "word_bpe_49k.json"
    texts = [*ODD, "word " * 9000, "same", "same"]
    rows = pack_documents(documents(spark, texts), vocabulary(name), end_id=2).toPandas()
    whole = Tokenizer.from_file(vocabulary(name))
    for number, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = rows[rows.doc_id == 7 * number].sort_values("start")
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(own.start, own.length, strict=True)] == own.ids_crc32.tolist()
    assert pack_documents(documents(spark, []), vocabulary(name), end_id=2).count() == 0


def test_key_index_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).integers(-2 ** 62, 2 ** 62, 5000)
    assert sorted(KeyIndex.build(keys).numbers(np.unique(keys))) == list(range(len(np.unique(keys))))


def test_token_files_round_trip(spark, warehouse):
    name = "byte_bpe_50k.json"
    texts = [*ODD, "long text " * 3000]
    write_token_files(documents(spark, texts), f"{warehouse}/ids", vocabulary(name), end_id=0, block_tokens=100)
    rows = read_token_files(spark, f"{warehouse}/ids").toPandas().sort_values("key")
    whole = Tokenizer.from_file(vocabulary(name))
    ids = [[*whole.encode(text or "", add_special_tokens=False).ids, 0] for text in texts]
    assert rows.n_tokens.tolist() == [len(x) for x in ids]
    assert rows.start.tolist() == np.cumsum([0, *(len(x) for x in ids)])[:-1].tolist()
    assert rows.ids_crc32.tolist() == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in ids]
    found = {row.key: row.ids for row in look_up(spark, f"{warehouse}/ids", [0, 7, 28, 5, -1]).collect()}
    assert found == {0: ids[0], 7: ids[1], 28: ids[4]}
    assert look_up(spark, f"{warehouse}/ids", []).count() == 0


def test_token_files_are_read_by_their_index(spark, warehouse):
    docs = spark.createDataFrame([(5, "one"), (5, "one two"), (5, "one"), (2, "three"), (9, None)], "doc_id long, text string")
    write_token_files(docs.coalesce(1), f"{warehouse}/ids", vocabulary("byte_bpe_50k.json"), end_id=0)
    rows = read_token_files(spark, f"{warehouse}/ids").toPandas().sort_values("start")
    assert rows.key.tolist() == [2, 5, 5, 5, 9] and rows.start.tolist() == [0, *np.cumsum(rows.n_tokens)[:-1]]
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = look_up(spark, f"{warehouse}/ids", [5])._jdf.queryExecution().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(last_key,5)" in plan and "LessThanOrEqual(first_key,5)" in plan
    # Fingerprints damaged on purpose.
    damaged = spark.read.parquet(f"{warehouse}/ids").withColumn("fingerprints", F.lit(bytes(12)).cast("binary"))
    damaged.write.parquet(f"{warehouse}/damaged")
    with pytest.raises(Exception, match="has no ids for key"):
        read_token_files(spark, f"{warehouse}/damaged").collect()


def test_looking_up_a_key_reads_its_block_alone(spark, warehouse):
    docs = spark.range(0, 20_000, 2).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("text of"), "id").alias("text"))
    write_token_files(docs, f"{warehouse}/ids", vocabulary("byte_bpe_50k.json"), end_id=0, block_tokens=500)
    found = look_up(spark, f"{warehouse}/ids", [7000, 7001])
    assert [row.key for row in found.collect()] == [7000]
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1 and spark.read.parquet(f"{warehouse}/ids").count() > 90
