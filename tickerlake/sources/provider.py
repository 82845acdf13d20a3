"""Fetching from a quote provider, fanned out over executors, into landing tables.

The caller supplies a provider with two calls, ``history(ticker, period)``
returning a pandas frame of daily bars (a date index and ``Open, High, Low,
Close, Volume`` plus optional ``Dividends`` and ``Stock Splits``) and
``info(ticker)`` returning the fundamentals dictionary. For every request:

* the history call raising is a failed request (its error text is kept);
* an empty history lands nothing else;
* otherwise the bars land, then the fundamentals call: its payload lands as
  JSON, or its error text if it raised (which later rejects the prices too);
  no payload at all lands nothing, which rejects them as well.

Requests are spread over ``tasks`` partitions and each task runs
``threads`` calls at a time, so up to ``tasks * threads`` calls run at once.
Provider calls are side effects whose answers change over time, and Spark
may rerun a task, so the responses are written to the landing tables right
away and every downstream job reads those tables, never the provider.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import sys
import uuid
from collections import deque
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pandas as pd
import pyarrow as pa
from pyarrow import dataset
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tickerlake.operators.acceptance import RESPONSE_KEY
from tickerlake.schemas import FETCH_REQUESTS, PRICE_COLUMNS, QUOTE_BARS
from tickerlake.session import prepare
from tickerlake.streaming.landings import ENVELOPE

# Fetch tasks run in Python workers that may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


BAR = ["Date", *PRICE_COLUMNS, "Volume", "Dividends", "Stock_Splits"]


def bar_frame(bars: list[dict] | None) -> pd.DataFrame:
    """Landed bars as a provider returns them. Objects keep NULL and NaN apart, and volumes whole."""
    days = pd.DatetimeIndex([bar["Date"] for bar in bars or []])
    return pd.DataFrame(bars or [], index=days, columns=BAR[1:], dtype=object).rename(columns={"Stock_Splits": "Stock Splits"})


class ArchivedQuotes:
    """Answers requests from landed responses instead of a live service.

    A ticker has its latest landed bar of each day within the period asked for,
    counted back from its last day, and its latest payload. Requests from
    ``with_archive`` carry them. Any other call searches ``folder``, which holds
    ``quote_bars`` and ``quote_info`` (``<name>.parquet``) at a path that every
    executor can open; each of these calls reads the tables again.
    """

    UNITS = {"d": "days", "mo": "months", "y": "years"}

    def __init__(self, folder: str, request: dict | None = None) -> None:
        self.folder = folder.rstrip("/")
        self.request = request

    def for_request(self, request: dict) -> ArchivedQuotes:
        return ArchivedQuotes(self.folder, request) if "archived_bars" in request else self

    def _rows(self, name: str, ticker: str) -> pd.DataFrame:
        landed = dataset.dataset(f"{self.folder}/{name}.parquet", partitioning="hive")
        rows = landed.to_table(filter=dataset.field("Ticker") == ticker).to_pandas()
        return rows.sort_values(["fetched_at", "batch_id"], kind="stable")

    def _bars(self, ticker: str) -> pd.DataFrame:
        if self.request:
            return bar_frame(self.request["archived_bars"])
        return self._rows("quote_bars", ticker).drop_duplicates("Date", keep="last").set_index("Date").rename(columns={"Stock_Splits": "Stock Splits"})

    def history(self, ticker: str, period: str) -> pd.DataFrame:
        bars = self._bars(ticker).sort_index()
        if bars.empty:
            return bars
        unit = period.lstrip("0123456789")
        reach = pd.DateOffset(**{self.UNITS[unit]: int(period[:-len(unit)])})
        return bars[bars.index > bars.index[-1] - reach]

    def _payload(self, ticker: str) -> str | None:
        if self.request:
            return self.request["archived_info"]
        payloads = self._rows("quote_info", ticker)
        payloads = payloads[payloads["error"].isna() & payloads["info"].notna()]
        return None if payloads.empty else payloads["info"].iloc[-1]

    def info(self, ticker: str) -> dict:
        payload = self._payload(ticker)
        if payload is None:
            raise LookupError(f"no payload of {ticker} has landed")
        return json.loads(payload)


class LandedError(Exception):
    """A failure that landed before and lands again with the same text."""

    def __str__(self) -> str:
        return self.args[0]


class LandedAnswers:
    """Gives each request the answer that landed for it, instead of calling a live service.

    The answers travel with the requests: pass requests from ``with_answers``.
    """

    BAR = BAR

    def __init__(self, request: dict | None = None) -> None:
        self.request = request

    def for_request(self, request: dict) -> LandedAnswers:
        return LandedAnswers(request)

    def history(self, ticker: str, period: str) -> pd.DataFrame:
        if self.request["landed_error"] is not None:
            raise LandedError(self.request["landed_error"])
        return bar_frame(self.request["landed_bars"])

    def info(self, ticker: str) -> str | None:
        if self.request["landed_info_error"] is not None:
            raise LandedError(self.request["landed_info_error"])
        return self.request["landed_info"]


def with_answers(requests: DataFrame, bars: DataFrame, info: DataFrame) -> DataFrame:
    """Requests with what landed for their batch and ticker, for ``LandedAnswers``.

    One row holds the bars of one response, each day once.
    """
    days = bars.dropDuplicates([*RESPONSE_KEY, "Date"])
    answers = days.groupBy(*RESPONSE_KEY).agg(F.sort_array(F.collect_list(F.struct(*LandedAnswers.BAR))).alias("landed_bars"))
    payload = F.when(F.col("error").isNull(), F.coalesce("info", F.lit("null")))  # an empty payload is still an answer
    payloads = info.groupBy(*RESPONSE_KEY).agg(F.max(payload).alias("landed_info"), F.max("error").alias("landed_info_error"))
    return (requests.withColumn("landed_error", F.col("error"))
            .join(answers, RESPONSE_KEY, "left").join(payloads, RESPONSE_KEY, "left"))


def with_archive(requests: DataFrame, bars: DataFrame, info: DataFrame) -> DataFrame:
    """Requests with the latest landed bar of each day and the latest payload of their ticker, for ``ArchivedQuotes``.

    The tables are read once for all requests, and only rows of tickers asked for are kept.
    """
    asked = requests.select("Ticker").distinct()
    # A missing time or number counts as the latest.
    order = F.struct(*[part for name in ("fetched_at", "batch_id") for part in (F.col(name).isNull(), F.col(name))])
    latest = (bars.join(asked, "Ticker", "left_semi").groupBy("Ticker", "Date")
              .agg(F.max(F.struct(order.alias("_order"), *BAR[1:])).alias("_bar")))
    archived = latest.groupBy("Ticker").agg(F.collect_list(F.struct("Date", *[f"_bar.{name}" for name in BAR[1:]])).alias("archived_bars"))
    usable = info.join(asked, "Ticker", "left_semi").where(F.col("error").isNull() & F.col("info").isNotNull())
    payloads = usable.groupBy("Ticker").agg(F.max_by("info", order).alias("archived_info"))
    return requests.join(archived, "Ticker", "left").join(payloads, "Ticker", "left")


def _now():
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _num(v):
    if v is None:
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def _error_text(exc: Exception) -> str:
    return str(exc) if isinstance(exc, LandedError) else f"{type(exc).__name__}: {exc}"


def fetch_one(provider, request: dict) -> list[dict]:
    """Envelope rows (bars, payload, request) for one request, each with its ``request_id``."""
    base = {name: request[name] for name in ("request_id", "batch_id", "Ticker", "run_date")}
    req = {**base, "source": "requests", "requested_at": request["requested_at"], "period": request["period"], "request_error": None}
    if hasattr(provider, "for_request"):
        provider = provider.for_request(request)
    try:
        history = provider.history(request["Ticker"], request["period"])
    except Exception as exc:  # the provider's failure is data: it lands as the request's error
        return [{**req, "request_error": _error_text(exc)}]
    rows = [req]
    if history is None or len(history) == 0:
        return rows
    arrived = _now()
    for when, bar in zip(history.index, history.to_dict("records")):
        stamp = pd.Timestamp(when)
        stamp = stamp.tz_convert("UTC").tz_localize(None) if stamp.tzinfo else stamp
        volume = bar.get("Volume")
        rows.append({**base, "source": "bars", "Date": stamp.to_pydatetime(),
                     "Open": _num(bar.get("Open")), "High": _num(bar.get("High")),
                     "Low": _num(bar.get("Low")), "Close": _num(bar.get("Close")),
                     "Volume": None if volume is None or (isinstance(volume, float) and math.isnan(volume))
                     else int(volume),
                     "Dividends": _num(bar.get("Dividends", 0.0)) or 0.0,
                     "Stock_Splits": _num(bar.get("Stock Splits", 0.0)) or 0.0,
                     "fetched_at": arrived})
    payload = {**base, "source": "info", "info": None, "info_error": None}
    try:
        info = provider.info(request["Ticker"])
        if info is None:
            return rows
        payload["info"] = info if isinstance(info, str) else json.dumps(info, allow_nan=True, default=str)
    except Exception as exc:  # a failed fundamentals call lands as the payload's error
        payload["info_error"] = _error_text(exc)
    payload["info_fetched_at"] = _now()
    rows.append(payload)
    return rows


def _fetch_partition(provider, threads: int):
    schema = to_arrow_schema(ENVELOPE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Requests and answers can be long, so only those of the running calls and as many more are held.
        running: deque[Future] = deque()
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for batch in batches:
                for place in range(batch.num_rows):
                    running.append(pool.submit(fetch_one, provider, batch.slice(place, 1).to_pylist()[0]))
                    if len(running) >= 2 * threads:
                        yield pa.RecordBatch.from_pylist(running.popleft().result(), schema=schema)
            while running:
                yield pa.RecordBatch.from_pylist(running.popleft().result(), schema=schema)
    return run


def fetch_to_landing(requests: DataFrame, provider, landing_dir: str, tasks: int = 10,
                     threads: int = 1) -> DataFrame:
    """Fetch every request through ``provider``, land the three tables and return this fetch's responses.

    ``requests`` has the ``fetch_requests`` columns except ``error``; others go
    to a provider that has ``for_request``, which returns the provider of one
    request. The
    responses are written once, as one envelope table in a folder of this
    fetch under ``<landing_dir>/_fetched`` (each provider call happens in exactly
    one committed task attempt), and then split into ``quote_bars.parquet``,
    ``quote_info.parquet`` and ``fetch_requests.parquet`` folders partitioned
    by ``run_date`` and ``batch_id``; a rerun replaces the batches it fetched.
    """
    spark = requests.sparkSession
    prepare(spark)
    root = landing_dir.rstrip("/")
    # Neighbouring requests share a task, so that a batch lands in few files.
    spread = requests.drop("error").repartitionByRange(tasks, "run_date", "batch_id", "request_id")
    fetched = spread.mapInArrow(_fetch_partition(provider, threads), ENVELOPE)
    responses = f"{root}/_fetched/{uuid.uuid4().hex}"  # fetches may run side by side
    fetched.write.partitionBy("source").parquet(responses)
    landed = spark.read.schema(ENVELOPE).parquet(responses)
    tables = {
        "quote_bars": landed.where(F.col("source") == "bars").select(*QUOTE_BARS.fieldNames()),
        "quote_info": landed.where(F.col("source") == "info").select(
            "batch_id", "Ticker", "run_date", F.col("info_fetched_at").alias("fetched_at"), "info",
            F.col("info_error").alias("error")),
        "fetch_requests": landed.where(F.col("source") == "requests").select(
            "request_id", "batch_id", "run_date", "Ticker", "requested_at", "period",
            F.col("request_error").alias("error")),
    }
    for name, table in tables.items():
        (table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("run_date", "batch_id").parquet(f"{root}/{name}.parquet"))
    return landed
