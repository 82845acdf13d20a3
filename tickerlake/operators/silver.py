"""Bronze -> silver: fills, indicators, UTC date text, casts and column order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.columns import utc_text
from tickerlake.operators.indicators import with_indicators
from tickerlake.schemas import CLOSE_FILLED, SILVER, ZERO_FILLED


def fill_fundamentals(df: DataFrame) -> DataFrame:
    """NULL fundamentals become 0; NULL 52-week values become that row's close.

    Only NULL is replaced (``coalesce``, not ``fillna``): infinities stay, and
    a zero-filled value is indistinguishable from a real 0 downstream.
    """
    fills = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in ZERO_FILLED}
    fills.update({c: F.coalesce(F.col(c), F.col("Close")) for c in CLOSE_FILLED})
    return df.withColumns(fills)


def conform_silver(df: DataFrame, extra=()) -> DataFrame:
    """Cast to the silver types and fix the 19-column order (plus ``extra``)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SILVER.fields], *extra)


def to_silver(bronze: DataFrame, keys=("Ticker",), extra=()) -> DataFrame:
    """Silver rows of a bronze frame; indicators per ``keys`` in date order.

    The fundamentals are today's snapshot stamped on every historical row, so
    they are not point-in-time values (look-ahead bias for backtests).
    """
    filled = fill_fundamentals(bronze)
    enriched = with_indicators(filled, keys=keys)
    return conform_silver(enriched.withColumn("Date", utc_text("Date")), extra=extra)
