"""Bronze: the bars of each run's winning responses with their fundamentals.

``bronze_rows`` is the whole ingest as one lazy plan. Runs are independent:
acceptance and the latest-fetch choice are made per ``run_date``, so one plan
serves a single run (``run_dates=[d]``, pushed down to the scans) or a
backfill of every landed run.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.columns import nan_to_null, parse_fundamentals, truncate_to_millis
from tickerlake.operators.acceptance import RESPONSE_KEY, request_outcomes, run_winners
from tickerlake.schemas import BRONZE_COLUMNS, FUNDAMENTAL_COLUMNS, PRICE_COLUMNS
from tickerlake.sources.landings import Landings

#: Bars that one task joins, tells apart and sorts at a time, at some 500 bytes of memory each.
TASK_BARS = 500_000


def bar_parts(bars: DataFrame) -> int:
    """How many tasks these bars are dealt to, so that a task's memory does not grow with their number."""
    return max(bars.sparkSession.sparkContext.defaultParallelism, math.ceil(bars.count() / TASK_BARS))


def fundamentals_payload(info: DataFrame) -> DataFrame:
    """Typed fundamentals of every landed payload, one row per ``(batch_id, Ticker)``."""
    parsed = info.select("batch_id", "Ticker", "run_date", *parse_fundamentals("info"))
    return parsed.dropDuplicates(RESPONSE_KEY)


def payload_fundamentals(info: DataFrame) -> DataFrame:
    """The seven fundamentals of every successful payload, one row per response."""
    return (info.where(F.col("error").isNull())
                .select(*RESPONSE_KEY, *parse_fundamentals("info"))
                .groupBy(*RESPONSE_KEY)
                .agg(*[F.first(c).alias(c) for c in FUNDAMENTAL_COLUMNS]))


def bronze_from(bars: DataFrame, winners: DataFrame, info: DataFrame, parts: int | None = None) -> DataFrame:
    """Bars of the winning responses with their fundamentals, as bronze columns plus ``run_date``.

    NaN prices become NULL, dates are truncated to milliseconds, dividends and
    splits are dropped, and exact repeats inside a response count once: rows
    of one response with equal ticker and date are copies, so a whole-row
    distinct removes them. That distinct is a hash aggregate whose keys include
    the join keys, so it needs no shuffle beyond the join's. Fundamentals are
    attached afterwards by a left join to one row per payload (winners always
    have one), which adds columns but never rows: a plan that uses no
    fundamentals drops it and never reads the payloads' JSON. With ``parts``
    the bars are dealt to that many tasks by response, whatever their number.
    """
    if parts:
        bars = bars.repartition(parts, *RESPONSE_KEY)
    keys = winners.select("run_date", *RESPONSE_KEY)
    joined = bars.drop("run_date").join(keys, RESPONSE_KEY, "inner")
    cleaned = joined.select(
        "batch_id", "Ticker", F.col("Date").alias("_landed"),
        truncate_to_millis("Date").alias("Date"),
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        "Volume", "run_date",
    ).distinct()
    attached = cleaned.join(payload_fundamentals(info), RESPONSE_KEY, "left")
    return attached.select(*BRONZE_COLUMNS, "run_date")


def bronze_rows(landings: Landings, run_dates=None) -> DataFrame:
    """The bronze snapshot rows of the given runs (all runs when ``None``)."""
    l = landings.for_runs(run_dates)
    outcomes = request_outcomes(l.requests, l.info, l.bars)
    return bronze_from(l.bars, run_winners(outcomes), l.info)


def bronze_days(landings: Landings, run_dates=None) -> DataFrame:
    """``Ticker`` and ``Date`` of the given runs' bronze rows, repeated where a bar landed twice.

    For plans that need no prices: telling repeated bars apart takes whole rows.
    """
    l = landings.for_runs(run_dates)
    winners = run_winners(request_outcomes(l.requests, l.info, l.bars)).select(*RESPONSE_KEY)
    return l.bars.join(winners, RESPONSE_KEY, "left_semi").select("Ticker", truncate_to_millis("Date").alias("Date"))
