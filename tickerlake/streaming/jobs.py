"""Streaming jobs that keep bronze, the price history and its indicators current.

Each job reads the landings as one stream (``landings.landing_stream``) and
handles a micro-batch in ``foreachBatch``:

1. stage the micro-batch (idempotent per micro-batch id);
2. recompute from the staged rows, with the same operators as the batch jobs,
   what it can change: its runs for bronze, its responses for the history;
3. replace only the affected partitions: bronze run folders and their
   rejects, or the changed parts of the history and indicators.

Progress lives in the query's checkpoint folder beside the tables it
maintains, so a restarted query resumes at the first uncommitted micro-batch
and replays it onto the same partitions. The final
tables therefore equal the batch jobs over the full landings, whatever the
arrival order and however often the query stops.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerlake.operators.acceptance import rejects, request_outcomes, run_winners
from tickerlake.operators.history import history_candidates, history_view
from tickerlake.plans.history import (
    INDICATOR_HISTORY_STORED,
    merge_into_history,
    read_history,
    read_indicator_history,
    refresh_indicators,
)
from tickerlake.plans.ingest import write_bronze_runs
from tickerlake.schemas import (
    BRONZE,
    BRONZE_TABLE,
    HISTORY,
    HISTORY_TABLE,
    INDICATOR_HISTORY_COLUMNS,
    INDICATOR_HISTORY_TABLE,
    REJECTS_TABLE,
)
from tickerlake.session import prepare, warehouse_root
from tickerlake.sources import warehouse as wh
from tickerlake.streaming.landings import batch_runs, landing_stream, stage, staged_landings, staged_runs, touched_landings

#: Most new files of each landed table in a micro-batch, so that a long backlog is worked off in steps.
FILES_PER_TRIGGER = 1000


def _checkpoint(root: str, name: str) -> str:
    """The query's progress folder, kept beside the tables it maintains.

    Progress and tables then always describe the same state: a fresh
    warehouse starts a fresh stream, and a restart resumes where its own
    tables stopped.
    """
    return wh.table_path(root, f"_streams/{name}")


def _staging(root: str, name: str) -> str:
    return wh.table_path(root, f"_staging_{name}")


def ingest_batch(root: str, staging: str):
    """``foreachBatch`` handler keeping bronze and rejects of the touched runs current."""
    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        prepare(spark)
        stage(batch, staging, epoch)
        runs = staged_runs(spark, staging, epoch)
        if not runs:
            return
        landings = staged_landings(spark, staging, runs)
        outcomes = request_outcomes(landings.requests, landings.info, landings.bars).persist()
        try:
            winners = run_winners(outcomes)
            # Acceptance only grows, so a touched run never loses all its rows:
            # replacing the run folders present in the output is enough.
            write_bronze_runs(landings, winners, root)
            run_rejects = rejects(outcomes).persist()
            try:
                # One write replaces the folders of runs that still have rejects;
                # a touched run whose rejects all resolved gets an empty folder.
                with_rows = set(batch_runs(run_rejects))
                wh.write_runs(run_rejects, root, REJECTS_TABLE, sort=("request_id",))
                for run in runs:
                    if run not in with_rows:
                        wh.write_run(run_rejects.limit(0), root, REJECTS_TABLE, run, sort=())
            finally:
                run_rejects.unpersist()
        finally:
            outcomes.unpersist()
    return handle


def history_batch(root: str, staging: str, with_indicators: bool):
    """``foreachBatch`` handler upserting accepted bars (and refreshing indicators)."""
    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        prepare(spark)
        stage(batch, staging, epoch)
        runs = staged_runs(spark, staging, epoch)
        if not runs:
            return
        touched = merge_into_history(spark, root, history_candidates(touched_landings(spark, staging, runs, epoch)))
        if with_indicators and touched:
            refresh_indicators(spark, root, touched)
    return handle


def start(spark: SparkSession, landing_dir: str, root: str, name: str, handler, *,
          checkpoint: str | None = None, max_files: int | None = FILES_PER_TRIGGER,
          available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Start a landing stream with ``handler``; drain what is landed or run continuously."""
    writer = (landing_stream(spark, landing_dir, max_files).writeStream
              .queryName(f"{name}_{hashlib.sha1(root.encode()).hexdigest()[:6]}")
              .foreachBatch(handler)
              .option("checkpointLocation", checkpoint or _checkpoint(root, name)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _drain(spark, landing_dir, warehouse, name, make_handler, **opts):
    prepare(spark)
    root = warehouse or warehouse_root(spark, landing_dir, name)
    query = start(spark, landing_dir, root, name, make_handler(root, _staging(root, name)), **opts)
    query.awaitTermination()
    return root


# Entry points ----------------------------------------------------------------

def stream_ingest_bronze(spark: SparkSession, landing_dir: str, warehouse: str | None = None,
                         **opts) -> DataFrame:
    """Drain the landing streams into bronze; return every run's bronze rows."""
    root = _drain(spark, landing_dir, warehouse, "stream_ingest_bronze", ingest_batch, **opts)
    if not wh.table_exists(spark, root, BRONZE_TABLE):
        return spark.createDataFrame([], wh.with_run_date(BRONZE))
    return wh.read_runs(spark, root, BRONZE_TABLE, BRONZE)


def stream_consolidate_history(spark: SparkSession, landing_dir: str, warehouse: str | None = None,
                               **opts) -> DataFrame:
    """Drain the landing streams into the upserted price history; return it."""
    root = _drain(spark, landing_dir, warehouse, "stream_consolidate_history",
                  lambda r, s: history_batch(r, s, with_indicators=False), **opts)
    if not wh.table_exists(spark, root, HISTORY_TABLE):
        return spark.createDataFrame([], HISTORY)
    return history_view(read_history(spark, root))


def stream_indicator_refresh(spark: SparkSession, landing_dir: str, warehouse: str | None = None,
                             **opts) -> DataFrame:
    """Drain the landing streams into the history and its indicator table; return the indicators."""
    root = _drain(spark, landing_dir, warehouse, "stream_indicator_refresh",
                  lambda r, s: history_batch(r, s, with_indicators=True), **opts)
    if not wh.table_exists(spark, root, INDICATOR_HISTORY_TABLE):
        return spark.createDataFrame([], INDICATOR_HISTORY_STORED).select(*INDICATOR_HISTORY_COLUMNS)
    return read_indicator_history(spark, root)
