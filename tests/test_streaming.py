"""Streaming jobs end equal to the batch jobs through out-of-order arrival and restarts."""

from __future__ import annotations

import os

from conftest import landing
from frames import sorted_rows
from landing_rows import bar, info, request, write_landings
from pyspark.sql import functions as F

from tickerlake.operators.bronze import bronze_rows
from tickerlake.operators.history import consolidate, history_view, indicator_history
from tickerlake.sources.landings import Landings
from tickerlake.streaming import jobs


def _split_landings(spark, src, dest, parts=3):
    """Copy each landed table as several files, split by batch so rows of a fetch arrive apart."""
    for name in ("quote_bars", "quote_info", "fetch_requests"):
        df = spark.read.parquet(f"{src}/{name}.parquet")
        bucket = F.pmod(F.xxhash64("batch_id", "Ticker"), F.lit(parts))
        for i in range(parts):
            part = df.where(bucket == (parts - 1 - i) if name == "quote_bars" else bucket == i)
            part.coalesce(1).write.mode("overwrite").parquet(f"{dest}/stage{i}/{name}.parquet")
    return [f"{dest}/stage{i}" for i in range(parts)]


def _move_in(stage_dir, landing_dir, name, n):
    files = [f for f in os.listdir(f"{stage_dir}/{name}.parquet") if f.endswith(".parquet")]
    os.makedirs(f"{landing_dir}/{name}.parquet", exist_ok=True)
    for f in files:
        os.rename(f"{stage_dir}/{name}.parquet/{f}", f"{landing_dir}/{name}.parquet/{n}-{f}")


def _rows(df):
    return sorted_rows(df)


def test_streams_survive_restarts_and_match_batch(spark, warehouse):
    src = landing("sf0.001")
    staged = _split_landings(spark, src, os.path.join(warehouse, "parts"))
    live = os.path.join(warehouse, "landing")
    for name in ("quote_bars", "quote_info", "fetch_requests"):
        os.makedirs(f"{live}/{name}.parquet")
    root = os.path.join(warehouse, "lake")
    opts = {"warehouse": root, "max_files": 1}
    # Bars of a batch land before its request and payload; stop after each drop.
    for n, stage_dir in enumerate(staged):
        for name in ("quote_bars", "quote_info", "fetch_requests"):
            _move_in(stage_dir, live, name, n)
        jobs.stream_ingest_bronze(spark, live, **opts)
        jobs.stream_indicator_refresh(spark, live, **opts)
    land = Landings.read(spark, src)
    expected_bronze = _rows(bronze_rows(land).select(*jobs.wh.with_run_date(jobs.BRONZE).fieldNames()))
    assert _rows(jobs.stream_ingest_bronze(spark, live, **opts)) == expected_bronze
    assert _rows(jobs.stream_consolidate_history(spark, live, **opts)) == _rows(history_view(consolidate(land)))
    assert _rows(jobs.stream_indicator_refresh(spark, live, **opts)) == _rows(indicator_history(consolidate(land)))


def test_micro_batches_are_staged_without_a_copy_in_memory(spark, warehouse, monkeypatch):
    live = write_landings(spark, f"{warehouse}/landing", [bar("AAA", 1, 1.0, 1)], [info("AAA", 1, {})], [request(1, "AAA", 1)])
    frame, kept = type(spark.range(1)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda rows, *level: kept.append(rows.columns) or persist(rows, *level))
    for job in (jobs.stream_ingest_bronze, jobs.stream_consolidate_history):
        assert job(spark, live, warehouse=f"{warehouse}/lake").count() == 1
    assert not [columns for columns in kept if "source" in columns]
