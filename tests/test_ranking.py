"""Ranking helpers against brute-force Python ranks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tickerlake.operators.ranking import global_rank, top_k, top_k_within


def _frame(spark, n=500, seed=3):
    rng = random.Random(seed)
    # Many tied caps (including zeros and NULL-free duplicates) to exercise the tie-break.
    rows = [(f"T{i:04d}", float(rng.choice([0, 0, 5, 7, 7, rng.randint(1, 50)])), rng.randint(1, 4))
            for i in range(n)]
    return spark.createDataFrame(rows, "Ticker string, cap double, grp int").repartition(7), rows


def test_global_rank_matches_sorted_positions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        df, rows = _frame(spark)
        got = {r.Ticker: r.rank for r in global_rank(df, [F.col("cap").desc(), F.col("Ticker")]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(expected)}


def test_global_rank_keeps_every_row_of_a_large_frame(spark):
    n = 300_000
    rows = spark.range(0, n, 1, 12).select(
        (F.col("id") * 7919 % 300_007).alias("cap"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("other"))
    ranked = global_rank(rows.repartition(9), [F.col("cap").desc()]).select("cap", "rank").toPandas()
    assert len(ranked) == n
    assert ranked.sort_values("cap", ascending=False)["rank"].tolist() == list(range(1, n + 1))


def test_global_rank_on_empty_and_single_rows(spark):
    empty = spark.createDataFrame([], "Ticker string, cap double")
    assert global_rank(empty, [F.col("cap")]).count() == 0
    one = spark.createDataFrame([("A", 1.0)], "Ticker string, cap double")
    assert [tuple(r) for r in global_rank(one, [F.col("cap"), F.col("Ticker")]).collect()] == [("A", 1.0, 1)]


def test_top_k_and_top_k_within(spark):
    df, rows = _frame(spark, n=120)
    order = [F.col("cap"), F.col("Ticker")]
    assert [(r.Ticker, r.rank) for r in top_k(df, order, 5).orderBy("rank").collect()] == \
        [(r[0], i + 1) for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0]))[:5])]
    got = {(r.grp, r.Ticker): r.rank for r in top_k_within(df, ["grp"], order, 3).collect()}
    expected = {}
    for g in {r[2] for r in rows}:
        for i, r in enumerate(sorted((r for r in rows if r[2] == g), key=lambda r: (r[1], r[0]))[:3]):
            expected[(g, r[0])] = i + 1
    assert got == expected
