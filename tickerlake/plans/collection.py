"""Collection jobs: from the day's constituent pages to the fetch and the bronze of what they list."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators.acceptance import request_outcomes, run_winners
from tickerlake.operators.worklist import listed_tickers, open_requests, worklist
from tickerlake.plans.common import start
from tickerlake.plans.ingest import write_bronze_runs
from tickerlake.schemas import BRONZE, LISTED_BRONZE_TABLE
from tickerlake.session import DEFAULT_RUN_DATE, stored
from tickerlake.sources import warehouse as wh
from tickerlake.sources.landings import Landings, web_pages
from tickerlake.sources.provider import ArchivedQuotes, LandedAnswers, fetch_to_landing, with_answers, with_archive

# DuckDB statement of what the entry point returns, defaults.
INGEST_PRICE_HISTORY_SQL = f"""
SELECT DISTINCT r.request_id, r.batch_id, r.Ticker, b.Date, b.Open, b.High, b.Low, b.Close, b.Volume, b.Dividends, b.Stock_Splits,
       coalesce(r.error, CASE WHEN b.Date IS NOT NULL THEN i.error END) AS error
FROM fetch_requests r
LEFT JOIN quote_bars b ON b.batch_id = r.batch_id AND b.Ticker = r.Ticker AND r.error IS NULL
LEFT JOIN quote_info i ON i.batch_id = r.batch_id AND i.Ticker = r.Ticker
WHERE r.run_date = '{DEFAULT_RUN_DATE}'"""


def ingest_price_history(spark: SparkSession, landing_dir: str, run_date: str = DEFAULT_RUN_DATE, provider=None,
                         target: str | None = None, **options) -> DataFrame:
    """Fetch every request of a run and return its bars, or its error, as they landed.

    Answers land in ``target``, by default in a new folder for each call, where
    the other jobs can read them. Without a ``provider``, requests get the answers that landed for them
    before. ``options`` go to ``fetch_to_landing``.
    """
    landings, root = start(spark, landing_dir, None, "ingest_price_history")
    run = landings.for_runs([run_date])
    requests = run.requests if provider else with_answers(run.requests, landings.bars, landings.info)
    landed = fetch_to_landing(requests, provider or LandedAnswers(), target or wh.table_path(root, f"fetched/{uuid.uuid4().hex}"), **options)
    asked = landed.where("source = 'requests'").select("request_id", "batch_id", "Ticker", "request_error")
    failed = landed.where("source = 'info'").select("request_id", "info_error")
    bars = landed.where("source = 'bars'").select("request_id", *LandedAnswers.BAR).dropDuplicates(["request_id", "Date"])
    return (asked.join(failed, "request_id", "left").join(bars, "request_id", "left")
            .select("request_id", "batch_id", "Ticker", *LandedAnswers.BAR, F.coalesce("request_error", "info_error").alias("error")))


def listed_fetch_worklist(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every listed ticker and day, with its requests so far and whether one was accepted."""
    landings, _ = start(spark, landing_dir)
    return worklist(listed_tickers(web_pages(spark, landing_dir)), request_outcomes(landings.requests, landings.info, landings.bars))


def fetch_listed(spark: SparkSession, landing_dir: str, provider, target: str | None = None, run_date: str | None = None,
                 archive: Landings | None = None, **options) -> None:
    """Fetch what the work list still has open (of one run, if named) and land it in ``target``, by default where the lists came from.

    Calling it again fetches only what failed or was missing. Requests carry
    what ``archive`` holds of their tickers, for ``ArchivedQuotes``. ``options``
    go to ``fetch_to_landing``.
    """
    work = listed_fetch_worklist(spark, landing_dir)
    if run_date:
        work = work.where(F.col("run_date") == run_date)
    requests = stored(open_requests(work, Landings.read(spark, landing_dir).requests))
    if archive:
        requests = with_archive(requests, archive.bars, archive.info)
    fetch_to_landing(requests, provider, target or landing_dir, **options)


def replay_listed_fetch(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Fill the gaps of past runs from responses that landed for other runs; returns what each open ticker got.

    Requests go through the same fetch as to a live provider, and the responses
    land in a folder of their own in the warehouse. ``reason`` says why a request
    still has no usable bars.
    """
    landings, root = start(spark, landing_dir, warehouse, "replay_listed_fetch")
    target = wh.table_path(root, f"replayed/{uuid.uuid4().hex}")
    fetch_listed(spark, landing_dir, ArchivedQuotes(landing_dir), target, archive=landings)
    landed = Landings.read(spark, target)
    bars = landed.bars.groupBy("batch_id", "Ticker").agg(F.count(F.lit(1)).alias("bars"))
    outcomes = request_outcomes(landed.requests, landed.info, landed.bars)
    return outcomes.join(bars, ["batch_id", "Ticker"], "left").select("run_date", "Ticker", F.coalesce("bars", F.lit(0)).cast("long").alias("bars"), "reason")


def ingest_listed_tickers(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Land the bronze rows of exactly the tickers that each run's own pages list.

    Runs have snapshots of their own here, apart from those of all requested
    tickers. A run without rows writes nothing and leaves its earlier snapshot.
    """
    landings, root = start(spark, landing_dir, warehouse, "ingest_listed_tickers")
    listed = listed_tickers(web_pages(spark, landing_dir))
    outcomes = request_outcomes(landings.requests.join(listed, ["run_date", "Ticker"], "left_semi"), landings.info, landings.bars)
    winners = stored(run_winners(outcomes))
    write_bronze_runs(landings, winners, root, LISTED_BRONZE_TABLE)
    runs = [row.run_date for row in winners.select("run_date").distinct().collect()]  # one for each day collected
    if not runs:
        return spark.createDataFrame([], wh.with_run_date(BRONZE))
    return wh.read_runs(spark, root, LISTED_BRONZE_TABLE, BRONZE).where(F.col("run_date").isin(runs))
