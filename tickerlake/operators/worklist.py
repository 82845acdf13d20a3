"""From a day's constituent lists to the requests of its fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import format_run_date, utc_day
from tickerlake.operators.pages import html_table_cells, ticker_list
from tickerlake.operators.ranking import global_rank
from tickerlake.schemas import FETCH_REQUESTS

PERIOD = "1y"


def listed_tickers(pages: DataFrame, n: int = 50) -> DataFrame:
    """The different symbols listed on each day (UTC) that pages were fetched: ``run_date, Ticker``."""
    days = pages.where(F.col("fetched_at").isNotNull()).select("page_id", format_run_date(utc_day("fetched_at")).alias("run_date"))
    listed = ticker_list(html_table_cells(pages), n).where(F.col("Ticker") != "")
    return listed.join(days, "page_id").select("run_date", "Ticker").distinct()


def worklist(listed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """How far the fetch of each listed ticker is: its requests so far, and whether one was accepted."""
    asked = outcomes.groupBy("run_date", "Ticker").agg(F.count(F.lit(1)).alias("attempts"), F.bool_or("accepted").alias("accepted"))
    return listed.join(asked, ["run_date", "Ticker"], "left").select(
        "run_date", "Ticker", F.lit(PERIOD).alias("period"), F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.coalesce("accepted", F.lit(False)).alias("accepted"))


def open_requests(work: DataFrame, requests: DataFrame, batch_size: int = 9) -> DataFrame:
    """The rows of a work list that are not accepted yet, as requests to fetch.

    Request and batch numbers go on from the largest in ``requests``. A batch
    holds up to ``batch_size`` tickers of one run.
    """
    last = requests.agg(F.coalesce(F.max("request_id"), F.lit(0)).alias("_request"), F.coalesce(F.max("batch_id"), F.lit(0)).alias("_batch"))
    numbered = global_rank(work.where(~F.col("accepted")), ["run_date", "Ticker"], "_place", kind="long")
    first = F.min("_place").over(Window.partitionBy("run_date"))
    rows = numbered.withColumn("_first", first).crossJoin(F.broadcast(last)).select(  # one row of two numbers
        (F.col("_request") + F.col("_place")).alias("request_id"),
        (F.col("_batch") + F.col("_first") + F.floor((F.col("_place") - F.col("_first")) / batch_size)).alias("batch_id"),
        "run_date", "Ticker", F.current_timestamp().alias("requested_at"), "period", F.lit(None).cast("string").alias("error"))
    return rows.select(*FETCH_REQUESTS.fieldNames())
