"""Ingest jobs: landed provider responses -> bronze snapshots and rejects.

``ingest_run`` lands one run: the run's bronze folder (sorted by ticker,
then date) and its rejects table next to it. A run with no accepted ticker
writes nothing, so existing snapshots stay as they were. ``backfill_runs``
does the same for every landed run in one job and replaces only the run
folders it computes. Reruns give identical folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators.acceptance import rejects, request_outcomes, run_winners
from tickerlake.operators.bronze import bar_parts, bronze_from, bronze_rows
from tickerlake.operators.bronze import fundamentals_payload as parse_payloads
from tickerlake.plans.common import start
from tickerlake.plans.sqlparts import PAYLOAD_COLUMNS, bronze_ctes, outcome_ctes, run_filter
from tickerlake.schemas import BRONZE, BRONZE_TABLE, REJECTS, REJECTS_TABLE
from tickerlake.session import DEFAULT_RUN_DATE
from tickerlake.sources import warehouse as wh
from tickerlake.sources.landings import Landings


# DuckDB statements of what the entry points return, default run.
INGEST_BRONZE_SNAPSHOT_SQL = f"WITH {bronze_ctes(run_filter())}\nSELECT * FROM bronze"

FETCH_REJECTS_SQL = f"""WITH {outcome_ctes(run_filter())}
SELECT request_id, batch_id, Ticker, reason, coalesce(request_error, info_error) AS error
FROM outcomes WHERE reason IS NOT NULL"""

BACKFILL_BRONZE_SNAPSHOTS_SQL = f"WITH {bronze_ctes()}\nSELECT * FROM bronze"

FUNDAMENTALS_PAYLOAD_SQL = f"""SELECT batch_id, Ticker, run_date,
    {PAYLOAD_COLUMNS}
FROM (SELECT DISTINCT batch_id, Ticker, run_date, info FROM quote_info)"""


class EmptyRunError(RuntimeError):
    """No ticker of the run was accepted; nothing was written."""


def ingest_run(landings: Landings, root: str, run_date: str) -> bool:
    """Write the run's bronze snapshot and rejects; False when nothing was accepted."""
    l = landings.for_runs([run_date])
    outcomes = request_outcomes(l.requests, l.info, l.bars).persist()
    try:
        winners = run_winners(outcomes)
        if winners.isEmpty():
            return False
        bronze = bronze_from(l.bars, winners, l.info)
        wh.write_run(bronze, root, BRONZE_TABLE, run_date)
        wh.write_run(rejects(outcomes), root, REJECTS_TABLE, run_date, sort=("request_id",))
        return True
    finally:
        outcomes.unpersist()


def write_bronze_runs(landings: Landings, winners: DataFrame, root: str, table: str = BRONZE_TABLE) -> None:
    """Replace the snapshots of all runs that have winning responses, with as many tasks as the bars need."""
    parts = bar_parts(landings.bars)
    wh.write_runs(bronze_from(landings.bars, winners, landings.info, parts), root, table, parts=parts)


def backfill_runs(landings: Landings, root: str) -> None:
    """Write bronze snapshots and rejects of every landed run in one job."""
    outcomes = request_outcomes(landings.requests, landings.info, landings.bars).persist()
    try:
        write_bronze_runs(landings, run_winners(outcomes), root)
        wh.write_runs(rejects(outcomes), root, REJECTS_TABLE, sort=("request_id",))
    finally:
        outcomes.unpersist()


def read_bronze(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    """Exactly the run's bronze snapshot; fails if it was never written."""
    return wh.read_run(spark, root, BRONZE_TABLE, run_date, BRONZE)


def _with_run(df: DataFrame, run_date: str) -> DataFrame:
    return df.withColumn("run_date", F.lit(run_date))


# Entry points ----------------------------------------------------------------

def ingest_bronze_snapshot(spark: SparkSession, landing_dir: str, run_date: str = DEFAULT_RUN_DATE,
                           warehouse: str | None = None) -> DataFrame:
    """Land one run's bronze snapshot and return it as stored (15 columns)."""
    landings, root = start(spark, landing_dir, warehouse, "ingest_bronze_snapshot")
    if not ingest_run(landings, root, run_date):
        return bronze_rows(landings, [run_date]).limit(0)
    return _with_run(read_bronze(spark, root, run_date), run_date)


def fetch_rejects(spark: SparkSession, landing_dir: str, run_date: str = DEFAULT_RUN_DATE,
                  warehouse: str | None = None) -> DataFrame:
    """Land the run and return its rejects table: request, reason and error."""
    landings, root = start(spark, landing_dir, warehouse, "fetch_rejects")
    if ingest_run(landings, root, run_date):
        return wh.read_run(spark, root, REJECTS_TABLE, run_date, REJECTS)
    l = landings.for_runs([run_date])
    return rejects(request_outcomes(l.requests, l.info, l.bars)).drop("run_date")


def backfill_bronze_snapshots(spark: SparkSession, landing_dir: str,
                              warehouse: str | None = None) -> DataFrame:
    """Land every run's bronze snapshot in one job and return all of them."""
    landings, root = start(spark, landing_dir, warehouse, "backfill_bronze_snapshots")
    backfill_runs(landings, root)
    return wh.read_runs(spark, root, BRONZE_TABLE, BRONZE)


def fundamentals_payload(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The seven used fundamentals of every landed payload as typed columns."""
    landings, _ = start(spark, landing_dir)
    return parse_payloads(landings.info)
