"""Which landed responses count.

A request of a run is *accepted* when its history call raised nothing, its
fundamentals payload landed without an error, and bars landed for it. Within
a run only the accepted response of a ticker whose bars arrived last counts
(ties go to the larger batch id). Everything else is a *reject* with a reason.

All joins here are keyed by ``(batch_id, Ticker)``; the bar side is reduced
to one row per response by a partial (map-side) aggregate before it is
shuffled, so the largest table is never shuffled whole for acceptance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_KEY = ["batch_id", "Ticker"]


def responses(bars: DataFrame) -> DataFrame:
    """One row per landed response ``(batch_id, Ticker)`` with its bars' arrival time."""
    return bars.groupBy(*RESPONSE_KEY).agg(F.max("fetched_at").alias("bars_fetched_at"))


def payload_state(info: DataFrame) -> DataFrame:
    """One row per landed fundamentals payload: whether it succeeded, its error."""
    return info.groupBy(*RESPONSE_KEY).agg(
        F.bool_or(F.col("error").isNull()).alias("info_ok"),
        F.max("error").alias("info_error"),
        F.max("fetched_at").alias("info_fetched_at"),
    )


def request_outcomes(requests: DataFrame, info: DataFrame, bars: DataFrame) -> DataFrame:
    """Every request with its outcome.

    Columns: ``request_id, batch_id, run_date, Ticker, requested_at, request_error,
    bars_fetched_at, info_fetched_at, info_error, reason, accepted``.
    ``reason`` is NULL for accepted requests, otherwise ``history_error``,
    ``empty_history`` or ``info_error``, tested in that order. Symbols match
    exactly, so padded or lower-case symbols never find bars.
    """
    req = requests.select("request_id", "batch_id", "run_date", "Ticker", "requested_at",
                          F.col("error").alias("request_error"))
    out = (req.join(responses(bars), RESPONSE_KEY, "left")
              .join(payload_state(info), RESPONSE_KEY, "left"))
    reason = (F.when(F.col("request_error").isNotNull(), F.lit("history_error"))
               .when(F.col("bars_fetched_at").isNull(), F.lit("empty_history"))
               .when(~F.coalesce(F.col("info_ok"), F.lit(False)), F.lit("info_error")))
    return (out.withColumn("reason", reason)
               .withColumn("accepted", F.col("reason").isNull()))


def accepted_responses(outcomes: DataFrame) -> DataFrame:
    """Accepted responses: ``run_date, batch_id, Ticker, bars_fetched_at, info_fetched_at``."""
    return (outcomes.where("accepted")
                    .select("run_date", "batch_id", "Ticker", "bars_fetched_at", "info_fetched_at"))


def latest_per_ticker(accepted: DataFrame, by: list[str], order: str = "bars_fetched_at") -> DataFrame:
    """Per group ``by`` keep the accepted response with the latest ``order`` time.

    Ties go to the larger batch id. Implemented as a ``max`` over a struct so
    the choice is a partial aggregate: a ticker fetched in every batch (the
    benchmark index) collapses map-side instead of landing in one task.
    """
    latest = F.max(F.struct(F.col(order).alias("t"), F.col("batch_id").alias("b"),
                            F.col("run_date").alias("r")))
    keep = list(by)
    out = accepted.groupBy(*keep).agg(latest.alias("w"))
    cols = keep + [F.col("w.b").alias("batch_id"), F.col("w.t").alias(order)]
    if "run_date" not in keep:
        cols.append(F.col("w.r").alias("run_date"))
    return out.select(*cols)


def run_winners(outcomes: DataFrame) -> DataFrame:
    """Per run and ticker the one response that feeds bronze."""
    return latest_per_ticker(accepted_responses(outcomes), ["run_date", "Ticker"])


def rejects(outcomes: DataFrame) -> DataFrame:
    """Requests that contribute no bars, with reason and error text.

    A request whose ticker was accepted in another batch is still listed; an
    accepted response that loses to a later fetch is not a reject.
    """
    return (outcomes.where(~F.col("accepted"))
                    .select("request_id", "batch_id", "Ticker", "reason",
                            F.coalesce("request_error", "info_error").alias("error"),
                            "run_date"))
