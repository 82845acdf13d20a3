"""Fetching through a provider into landing tables, then ingesting them.

The provider below is made up for the test: it serves fixed bars and
fundamentals and fails in the ways a real quote service does.
"""

from __future__ import annotations

import datetime as dt
import sys

import pandas as pd
import pyarrow as pa
from frames import sorted_rows
from landing_rows import bar, info, request, write_landings
from pyspark import cloudpickle

from tickerlake.plans import ingest
from tickerlake.plans.collection import ingest_price_history
from tickerlake.schemas import FETCH_REQUESTS
from tickerlake.sources.provider import _fetch_partition, fetch_to_landing


# Python workers cannot import this test module: ship it with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class MadeUpProvider:
    def history(self, ticker, period):
        if ticker == "DOWN":
            raise ConnectionError("read timed out (made up)")
        if ticker == "NEW":
            return pd.DataFrame(columns=["Open", "High", "Low", "Close", "Volume"])
        days = pd.date_range("2026-12-01", periods=3, freq="D", tz="America/New_York")
        close = [10.0, float("nan"), 12.0] if ticker == "GAPPY" else [10.0, 11.0, 12.0]
        return pd.DataFrame({"Open": close, "High": close, "Low": close, "Close": close,
                             "Volume": [3_000_000_000, 5, 0], "Dividends": 0.0, "Stock Splits": 0.0},
                            index=days)

    def info(self, ticker):
        if ticker == "NOINFO":
            raise RuntimeError("HTTP 500 (made up)")
        return {"marketCap": 1000, "trailingPE": float("nan"), "trailingEps": float("inf"), "shortName": ticker}


def test_fetch_lands_tables_and_failures_are_isolated(spark, warehouse):
    at = dt.datetime(2026, 12, 7, 21, 30)
    tickers = ["GOOD", "GAPPY", "DOWN", "NEW", "NOINFO"]
    requests = spark.createDataFrame(
        [(i, 7, "20261207", t, at, "1y", None) for i, t in enumerate(tickers)], FETCH_REQUESTS)
    landing = f"{warehouse}/landing"
    fetch_to_landing(requests, MadeUpProvider(), landing, tasks=3, threads=2)
    reqs = {r.Ticker: r.error for r in spark.read.parquet(f"{landing}/fetch_requests.parquet").collect()}
    assert reqs["DOWN"].startswith("ConnectionError") and reqs["GOOD"] is None and reqs["NEW"] is None
    bars = spark.read.parquet(f"{landing}/quote_bars.parquet")
    assert sorted({r.Ticker for r in bars.collect()}) == ["GAPPY", "GOOD", "NOINFO"]
    assert {r.Date for r in bars.where("Ticker = 'GOOD'").collect()} == {
        dt.datetime(2026, 12, d, 5, 0) for d in (1, 2, 3)}
    bronze = ingest.ingest_bronze_snapshot(spark, landing, "20261207", warehouse=f"{warehouse}/lake")
    rows = {(r.Ticker, r.Date.day): r for r in bronze.collect()}
    assert {t for t, _ in rows} == {"GOOD", "GAPPY"}
    assert rows[("GAPPY", 2)].Close is None and rows[("GOOD", 1)].Volume == 3_000_000_000
    assert rows[("GOOD", 1)].PE_Ratio is None and rows[("GOOD", 1)].EPS == float("inf")
    rejects = {r.Ticker: r.reason for r in ingest.fetch_rejects(spark, landing, "20261207",
                                                                   warehouse=f"{warehouse}/lake").collect()}
    assert rejects == {"DOWN": "history_error", "NEW": "empty_history", "NOINFO": "info_error"}


def test_batches_of_one_run_are_kept_apart(spark, warehouse):
    at, landing = dt.datetime(2026, 12, 7, 21, 30), f"{warehouse}/landing"
    for batch, tickers in ((1, ["AAA", "BBB"]), (2, ["CCC"]), (1, ["AAA"])):
        requests = [(10 * batch + i, batch, "20261207", ticker, at, "1y", None) for i, ticker in enumerate(tickers)]
        fetch_to_landing(spark.createDataFrame(requests, FETCH_REQUESTS), MadeUpProvider(), landing, tasks=2, threads=1)
    assert {r.Ticker for r in spark.read.parquet(f"{landing}/fetch_requests.parquet").collect()} == {"AAA", "CCC"}
    bronze = ingest.ingest_bronze_snapshot(spark, landing, "20261207", warehouse=f"{warehouse}/lake")
    assert {r.Ticker for r in bronze.collect()} == {"AAA", "CCC"}


def test_landed_answers_land_again_as_they_were(spark, warehouse):
    nan = float("nan")
    bars = [bar("AAA", 1, 1.0, 1, volume=2**60 + 1), bar("AAA", 1, 1.0, 1, volume=2**60 + 1), bar("AAA", 2, nan, 1, volume=None), bar("AAA", 3, None, 1),
            bar("BBB", 1, 5.0, 1), bar("CCC", 1, 6.0, 1), bar("AAA", 1, 9.0, 2), bar("EEE", 1, 7.0, 1)]
    payloads = [info("AAA", 1, '{"marketCap": NaN, "trailingPE": 2.5}'), info("BBB", 1, None, error="no info (made up)"), info("EEE", 1, None)]
    asked = [request(1, "AAA", 1), request(2, "BBB", 1), request(3, "CCC", 1), request(4, "DDD", 1), request(5, "AAA", 2, error="timed out (made up)"),
             request(6, "EEE", 1)]
    source, target = write_landings(spark, f"{warehouse}/source", bars, payloads, asked), f"{warehouse}/target"
    found = ingest_price_history(spark, source, target=target)
    got = sorted((row.request_id, row.Date and row.Date.day, repr(row.Close), row.Volume, row.error) for row in found.collect())
    assert got == [(1, 1, "1.0", 2**60 + 1, None), (1, 2, "nan", None, None), (1, 3, "None", 1000, None), (2, 1, "5.0", 1000, "no info (made up)"),
                   (3, 1, "6.0", 1000, None), (4, None, "None", None, None), (5, None, "None", None, "timed out (made up)"), (6, 1, "7.0", 1000, None)]
    for job in (ingest.ingest_bronze_snapshot, ingest.fetch_rejects):
        before, after = (job(spark, place, warehouse=f"{warehouse}/{name}") for name, place in (("one", source), ("two", target)))
        assert sorted_rows(before) == sorted_rows(after) and before.count() > 0


def test_few_requests_and_answers_are_held_at_once():
    asked = []

    class Counting(MadeUpProvider):
        def history(self, ticker, period):
            asked.append(ticker)
            return super().history(ticker, period)

    at = dt.datetime(2026, 12, 7, 21, 30)
    requests = pa.RecordBatch.from_pylist([dict(request_id=i, batch_id=7, Ticker=f"T{i}", run_date="20261207", requested_at=at, period="1y") for i in range(100)])
    answers = _fetch_partition(Counting(), 2)(iter([requests]))
    assert next(answers).num_rows == 5 and len(asked) <= 4
    assert [answer.column("Ticker")[0].as_py() for answer in answers] == [f"T{i}" for i in range(1, 100)]
