"""Silver -> the three gold marts (pure projections)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.columns import exchange_zone, local_day, text_to_day
from tickerlake.schemas import FUNDAMENTAL_COLUMNS, INDICATOR_COLUMNS


def price_mart(silver: DataFrame, extra=()) -> DataFrame:
    """Daily prices; ``Date`` is the UTC day of silver's date text. ``extra`` columns are kept, as in the other marts."""
    return silver.select("Ticker", text_to_day("Date").alias("Date"),
                         "Open", "High", "Low", "Close", "Volume", *extra)


def indicator_mart(silver: DataFrame, extra=()) -> DataFrame:
    """The five indicators per ticker and UTC day, copied from silver."""
    return silver.select("Ticker", text_to_day("Date").alias("Date"), *INDICATOR_COLUMNS, *extra)


def fundamentals_mart(silver: DataFrame, extra=()) -> DataFrame:
    """One row per silver row, no date and no de-duplication.

    A ticker with complete fundamentals repeats one identical row per bar,
    so aggregate per ticker (never sum) before using it.
    """
    return silver.select("Ticker", *FUNDAMENTAL_COLUMNS, *extra)


def price_mart_local_dates(silver: DataFrame) -> DataFrame:
    """Price mart dated by the listing exchange's local trading day.

    ``.T`` symbols use Asia/Tokyo, ``.L`` Europe/London, all others
    (the benchmark included) America/New_York.
    """
    instant = F.to_timestamp("Date", "yyyy-MM-dd HH:mm:ss")
    return silver.select("Ticker", local_day(instant, exchange_zone("Ticker")).alias("Date"),
                         "Open", "High", "Low", "Close", "Volume")
