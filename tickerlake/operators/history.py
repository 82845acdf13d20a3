"""The consolidated daily price history and what is derived from it.

Every run refetches each ticker's trailing year, so the same bar lands many
times. The history keeps, per ``(Ticker, Date)``, the bar of the accepted
response that arrived last (ties to the larger batch id): later fetches
replace provisional closes and split-rescaled prices, and bars only older
runs hold are kept. The choice is a ``max`` over a struct, an associative
and commutative merge, so consolidating landings in any order, any number of
times, in one job or incrementally, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.columns import nan_to_null, parse_fundamentals
from tickerlake.operators.acceptance import (
    RESPONSE_KEY,
    accepted_responses,
    latest_per_ticker,
    request_outcomes,
)
from tickerlake.operators.asof import as_of
from tickerlake.operators.bronze import payload_fundamentals
from tickerlake.operators.indicators import with_indicators
from tickerlake.schemas import FUNDAMENTAL_COLUMNS, HISTORY_COLUMNS, INDICATOR_COLUMNS, PRICE_COLUMNS
from tickerlake.sources.landings import Landings

# Column carrying the merge order; stored in the history table, hidden in reports.
ARRIVAL = "fetched_at"


def history_candidates(landings: Landings, run_dates=None, extra=()) -> DataFrame:
    """Bars of every accepted response with the response's arrival time and ``extra`` landed columns."""
    l = landings.for_runs(run_dates)
    accepted = accepted_responses(request_outcomes(l.requests, l.info, l.bars))
    keys = accepted.select(*RESPONSE_KEY, "bars_fetched_at").dropDuplicates(RESPONSE_KEY)
    bars = l.bars.join(keys, RESPONSE_KEY, "inner")
    return bars.select("Ticker", "Date", *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
                       "Volume", "run_date", "batch_id", F.col("bars_fetched_at").alias(ARRIVAL), *extra)


def latest_bars(rows: DataFrame, extra=()) -> DataFrame:
    """One row per ``(Ticker, Date)``: the bar with the latest arrival, ties to larger batch.

    A partial aggregate: a (Ticker, Date) refetched by every batch (the
    benchmark index) is reduced map-side before the shuffle.
    """
    payload = F.struct(F.col(ARRIVAL).alias("a"), F.col("batch_id").alias("b"), "run_date",
                       "Open", "High", "Low", "Close", "Volume", *extra)
    best = rows.groupBy("Ticker", "Date").agg(F.max(payload).alias("w"))
    return best.select("Ticker", "Date", "w.Open", "w.High", "w.Low", "w.Close", "w.Volume",
                       "w.run_date", F.col("w.b").alias("batch_id"), F.col("w.a").alias(ARRIVAL),
                       *[f"w.{name}" for name in extra])


def consolidate(landings: Landings, extra=()) -> DataFrame:
    """The consolidated history (with its ``fetched_at`` merge column and ``extra`` landed columns)."""
    return latest_bars(history_candidates(landings, extra=extra), extra)


def history_view(history: DataFrame) -> DataFrame:
    """The reported history columns."""
    return history.select(*HISTORY_COLUMNS)


def trailing_year(history: DataFrame, as_of) -> DataFrame:
    """Bars whose UTC day is after ``as_of`` minus twelve months and not after ``as_of``.

    Apply before any window so the windows see only the trailing year. The
    bounds are instants (sessions run in UTC), so they reach the file scan.
    """
    as_of = F.lit(as_of).cast("date")
    first, end = F.date_add(F.add_months(as_of, -12), 1), F.date_add(as_of, 1)
    return history.where((F.col("Date") >= first.cast("timestamp")) & (F.col("Date") < end.cast("timestamp")))


def known_on(landings: Landings, day) -> DataFrame:
    """The consolidated history as it stood on a day: from the runs up to it, bars up to it (UTC).

    Later runs never change the result, even where they revise old bars.
    """
    end = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp")
    return consolidate(landings.until(day)).where(F.col("Date") < end)


def indicator_history(history: DataFrame) -> DataFrame:
    """The five silver indicators over each ticker's whole consolidated history."""
    bars = history.select("Ticker", "Date", "Close")
    return with_indicators(bars).select("Ticker", "Date", "Close", *INDICATOR_COLUMNS)


def latest_indicators(indicators: DataFrame) -> DataFrame:
    """Each ticker's row with the greatest date, whatever its close."""
    last = F.max(F.struct("Date", "Close", *INDICATOR_COLUMNS))
    return indicators.groupBy("Ticker").agg(last.alias("r")) \
                     .select("Ticker", "r.Date", "r.Close", *[f"r.{c}" for c in INDICATOR_COLUMNS])


def fundamentals_latest(landings: Landings) -> DataFrame:
    """Each ticker's most recent successfully fetched fundamentals, unfilled.

    Candidates are payloads of accepted requests (acceptance per run); the
    latest payload arrival wins, ties to the larger batch id.
    """
    l = landings
    accepted = accepted_responses(request_outcomes(l.requests, l.info, l.bars))
    chosen = latest_per_ticker(accepted, ["Ticker"], order="info_fetched_at")
    payloads = l.info.where(F.col("error").isNull()).select(*RESPONSE_KEY, "info")
    parsed = chosen.join(payloads, RESPONSE_KEY, "inner") \
                   .select("Ticker", "run_date", "batch_id", *parse_fundamentals("info"))
    return parsed.dropDuplicates(["Ticker"])


def point_in_time_fundamentals(history: DataFrame, landings: Landings) -> DataFrame:
    """Every bar with the fundamentals that were known when its trading day began.

    Candidates are those of ``fundamentals_latest``. A bar before its ticker's
    first payload has none, and a later fetch never changes an earlier bar.
    ``history`` is read twice.
    """
    l = landings
    accepted = accepted_responses(request_outcomes(l.requests, l.info, l.bars))
    known = accepted.select("Ticker", F.col("info_fetched_at").alias("known_at"), "batch_id")
    paired = as_of(history.select("Ticker", "Date", "Close"), known, ["Ticker"], "Date", "known_at", ["batch_id"])
    # Payloads are parsed once each, after the choice.
    return (paired.join(payload_fundamentals(l.info), RESPONSE_KEY, "left")
                  .select("Ticker", "Date", "Close", "known_at", *FUNDAMENTAL_COLUMNS))


def attach_latest_fundamentals(bars: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Bars of tickers that have fundamentals, each with those fundamentals."""
    return bars.join(fundamentals.select("Ticker", *FUNDAMENTAL_COLUMNS), "Ticker", "inner")
