"""Silver jobs: bronze snapshots -> the cleaned, indicator-enriched silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import history as hist
from tickerlake.operators.silver import to_silver
from tickerlake.plans import sqlparts as sq
from tickerlake.plans.common import start
from tickerlake.plans.ingest import backfill_runs, ingest_run, read_bronze
from tickerlake.schemas import (
    BRONZE,
    BRONZE_TABLE,
    FUNDAMENTAL_COLUMNS,
    SILVER,
    SILVER_BY_RUN_TABLE,
    SILVER_TABLE,
)
from tickerlake.session import DEFAULT_AS_OF, DEFAULT_RUN_DATE
from tickerlake.sources import warehouse as wh
from tickerlake.sources.landings import Landings
from tickerlake.sources.releases import Release, read_published, release


# DuckDB statements of what the entry points return, defaults.
BRONZE_TO_SILVER_SQL = f"WITH {sq.bronze_ctes(sq.run_filter())}\n{sq.silver_select('bronze')}"

SILVER_ALL_SNAPSHOTS_SQL = (f"WITH {sq.bronze_ctes()}\n"
                            + sq.silver_select("bronze", keys="run_date, Ticker", extra=", run_date"))

FUNDAMENTALS_LATEST_CTE = f"""latest_payload AS (
  SELECT Ticker, run_date, batch_id FROM (
    SELECT Ticker, run_date, batch_id,
           row_number() OVER (PARTITION BY Ticker ORDER BY info_fetched_at DESC, batch_id DESC) AS rn
    FROM accepted) WHERE rn = 1),
fund_latest AS (
  SELECT l.Ticker, l.run_date, l.batch_id, {', '.join(f'p."{c}"' for c in FUNDAMENTAL_COLUMNS)}
  FROM latest_payload l JOIN payload p ON p.batch_id = l.batch_id AND p.Ticker = l.Ticker)"""

SILVER_FROM_HISTORY_SQL = f"""WITH {sq.history_ctes()},
{FUNDAMENTALS_LATEST_CTE},
recent AS (
  SELECT h.Ticker, h.Date, h.Open, h.High, h.Low, h.Close, h.Volume,
         {', '.join(f'f."{c}"' for c in FUNDAMENTAL_COLUMNS)}
  FROM history h JOIN fund_latest f ON f.Ticker = h.Ticker
  WHERE {sq.trailing_filter().replace("(Date)", "(h.Date)")})
{sq.silver_select('recent')}"""


def silver_run(spark: SparkSession, new: Release, run_date: str) -> None:
    """Write the silver rows of exactly one bronze snapshot as the silver table of a release.

    The bronze rows are range-partitioned by ticker once: that partitioning
    satisfies the per-ticker windows and leaves the output clustered by
    ticker for the write, so the job shuffles the rows a single time.
    """
    bronze = read_bronze(spark, new.root, run_date).repartitionByRange("Ticker")
    wh.write_table(to_silver(bronze), new.root, new.folder(SILVER_TABLE), partitioned=True)


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    return read_published(spark, root, SILVER_TABLE)


def silver_all_runs(spark: SparkSession, root: str) -> None:
    """Silver of every bronze snapshot, indicators computed within each run only."""
    bronze = wh.read_runs(spark, root, BRONZE_TABLE, BRONZE).repartitionByRange("run_date", "Ticker")
    silver = to_silver(bronze, keys=("run_date", "Ticker"), extra=("run_date",))
    wh.write_runs(silver, root, SILVER_BY_RUN_TABLE, partitioned=True)


def silver_from_history_rows(landings: Landings, as_of: str) -> DataFrame:
    """Silver built from the trailing year of the consolidated history.

    Each ticker with a latest successful fundamentals payload gets those
    fundamentals on all its bars; fills, UTC date text and indicators then
    follow the snapshot silver exactly, over these rows only.
    """
    bars = hist.trailing_year(hist.consolidate(landings), as_of)
    with_fundamentals = hist.attach_latest_fundamentals(bars, hist.fundamentals_latest(landings))
    return to_silver(with_fundamentals)


# Entry points ----------------------------------------------------------------

def bronze_to_silver(spark: SparkSession, landing_dir: str, run_date: str = DEFAULT_RUN_DATE,
                     warehouse: str | None = None) -> DataFrame:
    """Land the run's bronze, rebuild silver from exactly that snapshot, return silver."""
    landings, root = start(spark, landing_dir, warehouse, "bronze_to_silver")
    ingest_run(landings, root, run_date)
    with release(spark, root) as new:
        silver_run(spark, new, run_date)
    return read_silver(spark, root)


def silver_all_snapshots(spark: SparkSession, landing_dir: str,
                         warehouse: str | None = None) -> DataFrame:
    """Backfill every run's bronze and silver; return silver rows with their run."""
    landings, root = start(spark, landing_dir, warehouse, "silver_all_snapshots")
    backfill_runs(landings, root)
    silver_all_runs(spark, root)
    return wh.read_runs(spark, root, SILVER_BY_RUN_TABLE, SILVER)


def silver_from_history(spark: SparkSession, landing_dir: str, as_of: str = DEFAULT_AS_OF,
                        warehouse: str | None = None) -> DataFrame:
    """Replace silver with the incremental form built from the upserted history."""
    landings, root = start(spark, landing_dir, warehouse, "silver_from_history")
    with release(spark, root) as new:
        wh.write_table(silver_from_history_rows(landings, as_of), root, new.folder(SILVER_TABLE))
    return read_silver(spark, root)
