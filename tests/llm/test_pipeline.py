"""The corpus pipeline from end to end on a few made-up documents."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline
import pytest


def test_copies_and_benchmark_passages_go_and_clean_documents_stay_without_labels(spark, scratch):
    draw = random.Random(1)
    text = lambda words: " ".join("".join(draw.choices("aeiklmnorst", k=6)) for _ in range(words))
    first, second, item = text(60), text(60), text(20)
    texts = {1: first, 2: first.upper(), 3: first + " tail", 4: second, 5: f"{text(30)} {item} {text(30)}", 6: text(40)}
    corpus = tempfile.mkdtemp(prefix="corpus-", dir=scratch)
    spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, source string").write.parquet(f"{corpus}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{corpus}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{corpus}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, corpus).collect()

    assert {piece.doc_id for piece in pieces} == {2, 4, 6}
    for doc in (2, 4, 6):
        own = [piece for piece in pieces if piece.doc_id == doc]
        assert sum(piece.length for piece in own) == own[0].doc_tokens


def words(draw, count):
    return " ".join("".join(draw.choices("aeiklmnorst", k=6)) for _ in range(count))


@pytest.fixture(scope="module")
def corpus(spark, scratch):
    """Made-up labels and a benchmark item: documents 100 to 399 are toxic if they hold a made-up insult."""
    draw = random.Random(3)
    folder = tempfile.mkdtemp(prefix="corpus-", dir=scratch)
    labelled = [(100 + n, f"{words(draw, 30)} {'zorgblick' if n % 3 == 0 else words(draw, 1)} {words(draw, 10)}", int(n % 3 == 0)) for n in range(300)]
    spark.createDataFrame([(key, toxic) for key, _, toxic in labelled], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, words(random.Random(4), 25)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, [(key, text) for key, text, _ in labelled]


def kept(spark, folder, stage, rows):
    """Keys and texts that a stage keeps; the extra columns have names that the stages use themselves."""
    docs = spark.createDataFrame([(key, text, number, "x") for number, (key, text) in enumerate(rows)], "doc_id long, text string, content long, _id string")
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns and stage(spark, docs.limit(0), folder).count() == 0
    return sorted((row.doc_id or 0, row.text) for row in found.collect())


def test_toxic_texts_go_with_or_without_a_key(spark, corpus):
    folder, labelled = corpus
    clean, toxic = words(random.Random(5), 40), f"{words(random.Random(6), 30)} zorgblick"
    rows = [*labelled, (None, toxic), (None, clean), (7, toxic), (7, clean), (8, "")]
    found = kept(spark, folder, corpus_pipeline.drop_toxic, rows)
    assert [row for row in found if row[0] < 100] == [(0, clean), (7, clean), (8, "")] and 195 <= len(found) <= 205


def test_one_row_of_each_text_stays(spark, corpus):
    rows = [(1, "Same text"), (2, "same TEXT"), (2, "same TEXT"), (2, "Same text"), (None, "same text"), (2, "other"), (None, "alone"), (None, "ALONE"), (3, ""), (9, " ")]
    found = kept(spark, corpus[0], corpus_pipeline.drop_copies, rows)
    assert [(key, text.lower()) for key, text in found] == [(0, "alone"), (2, "other"), (2, "same text"), (3, ""), (9, " ")]


def test_one_of_each_group_of_similar_texts_stays(spark, corpus):
    draw = random.Random(7)
    one, two = words(draw, 60), words(draw, 60)
    rows = [(None, one), (5, f"{one} tail"), (4, f"{one} end"), (4, two), (None, f"{two} tail"), (6, "short"), (7, "")]
    assert kept(spark, corpus[0], corpus_pipeline.drop_near_copies, rows) == sorted([(4, two), (4, f"{one} end"), (6, "short"), (7, "")])


def test_texts_with_benchmark_passages_go(spark, corpus):
    item, clean = words(random.Random(4), 25), words(random.Random(8), 40)
    rows = [(None, f"{clean} {item}"), (None, clean), (3, item), (3, "x"), (4, "")]
    assert kept(spark, corpus[0], corpus_pipeline.drop_benchmark_passages, rows) == [(0, clean), (3, "x"), (4, "")]
