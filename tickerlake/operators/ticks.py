"""Single trades as a price series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ticks(events: DataFrame) -> DataFrame:
    """Events with a time, a type and a finite value as trades: ``Ticker, Date, event_id, Close``.

    An event that landed several times counts once, with its greatest value.
    """
    finite = F.abs("value") < float("inf")  # NaN is greater than any number
    usable = events.where(F.col("ts").isNotNull() & F.col("event_type").isNotNull() & finite)
    return usable.groupBy(F.col("event_type").alias("Ticker"), F.col("ts").alias("Date"), "event_id").agg(F.max("value").alias("Close"))
