"""Small landed tables built by tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from tickerlake.schemas import FETCH_REQUESTS, QUOTE_BARS, QUOTE_INFO
from tickerlake.sources.landings import Landings

RUN = "20261207"
FETCHED = dt.datetime(2026, 12, 7, 21, 30)


def bar(ticker, day, close, batch, run=RUN, fetched=FETCHED, volume=1000, open_=None):
    when = dt.datetime(2026, 12, day, 5, 0) if isinstance(day, int) else day
    o = close if open_ is None else open_
    return (ticker, when, o, close, close, close, volume, 0.0, 0.0, run, batch, fetched)


def info(ticker, batch, payload, run=RUN, error=None, fetched=FETCHED):
    text = None if payload is None else (payload if isinstance(payload, str) else json.dumps(payload))
    return (batch, ticker, run, fetched, text, error)


def request(rid, ticker, batch, run=RUN, error=None, at=FETCHED):
    return (rid, batch, run, ticker, at, "1y", error)


def landings(spark, bars, infos, requests) -> Landings:
    return Landings(spark.createDataFrame(bars, QUOTE_BARS),
                    spark.createDataFrame(infos, QUOTE_INFO),
                    spark.createDataFrame(requests, FETCH_REQUESTS))


def write_landings(spark, folder, bars, infos, requests) -> str:
    """Write the three tables as ``<folder>/<name>.parquet`` landing folders."""
    for name, rows, schema in (("quote_bars", bars, QUOTE_BARS), ("quote_info", infos, QUOTE_INFO),
                               ("fetch_requests", requests, FETCH_REQUESTS)):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
