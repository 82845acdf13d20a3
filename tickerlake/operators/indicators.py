"""Per-ticker indicators over bars in date order.

Every indicator uses one window specification, ``partitionBy(keys).orderBy
("Date")``, so the whole set plans as a single exchange and a single sort:
Spark evaluates all frames of one specification in the same window operator
and the RSI's second pass reuses the sort. One ticker's history stays in one
task; daily bars are small per ticker, and scale comes from the ticker count.

Semantics (kept on purpose, see the README):

* frames count rows, not calendar days, and have no minimum length; NULL
  closes take a slot but are ignored;
* volatility is the sample standard deviation of price *levels* over 30 rows,
  0 with fewer than two closes;
* ``RSI_14`` is not a 14-period RSI: the gain and loss means expand from the
  ticker's first row, and RS falls back to the mean gain when the mean loss
  is 0, so a rising series scores below 100 and depends on the price scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import positive_part, relative_strength, rsi_from_rs
from tickerlake.operators.ranking import global_rank

MOVING_AVERAGES = {"Moving_Avg_5": 5, "Moving_Avg_20": 20, "Moving_Avg_50": 50}
VOLATILITY_ROWS = 30


def ticker_window(keys=("Ticker",), order=("Date",)):
    return Window.partitionBy(*keys).orderBy(*order)


def trailing_mean(value: str, rows: int, w) -> Column:
    """Mean of non-NULL ``value`` over this row and up to ``rows - 1`` before it."""
    return F.avg(value).over(w.rowsBetween(-(rows - 1), Window.currentRow))


def with_price_change(df: DataFrame, keys=("Ticker",), value: str = "Close") -> DataFrame:
    """``Price_Change``: this close minus the previous row's (NULL on the first row)."""
    w = ticker_window(keys)
    return df.withColumn("Price_Change", F.col(value) - F.lag(value).over(w))


def with_gain_loss(df: DataFrame, keys=("Ticker",)) -> DataFrame:
    """Gain/Loss split of ``Price_Change`` and their expanding means, RS and RSI.

    Adds ``Gain, Loss, Avg_Gain, Avg_Loss, RS, RSI_14``. A NULL change counts
    as 0 in both means.
    """
    w = ticker_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (df.withColumn("Gain", positive_part("Price_Change"))
             .withColumn("Loss", positive_part(-F.col("Price_Change")))
             .withColumn("Avg_Gain", F.avg("Gain").over(w))
             .withColumn("Avg_Loss", F.avg("Loss").over(w)))
    return (out.withColumn("RS", relative_strength("Avg_Gain", "Avg_Loss"))
               .withColumn("RSI_14", rsi_from_rs("RS")))


def with_sliding(df: DataFrame, keys=("Ticker",), value: str = "Close", order=("Date",)) -> DataFrame:
    """Add what depends on the last rows alone: the moving averages, ``Volatility_30d`` and ``Price_Change``."""
    w = ticker_window(keys, order)
    deviation = F.stddev_samp(value).over(w.rowsBetween(-(VOLATILITY_ROWS - 1), Window.currentRow))
    return df.select(
        "*", *[trailing_mean(value, n, w).alias(name) for name, n in MOVING_AVERAGES.items()],
        F.coalesce(deviation, F.lit(0.0)).alias("Volatility_30d"),
        (F.col(value) - F.lag(value).over(w)).alias("Price_Change"))


def with_indicators(df: DataFrame, keys=("Ticker",), value: str = "Close") -> DataFrame:
    """Add ``Moving_Avg_5/20/50``, ``Volatility_30d`` and ``RSI_14`` per ``keys``.

    Scratch columns are dropped; every input column is kept and the row count
    is unchanged. ``(keys, Date)`` is expected to be unique.
    """
    out = with_gain_loss(with_sliding(df, keys, value), keys)
    return out.drop("Price_Change", "Gain", "Loss", "Avg_Gain", "Avg_Loss", "RS")


def with_indicators_in_parts(df: DataFrame, keys=("Ticker",), value: str = "Close", part_rows: int = 100_000, order=("Date",)) -> DataFrame:
    """``with_indicators`` for series too long for one task, such as bars of minutes or single trades.

    The rows are cut into parts of ``part_rows``, and every part also
    gets the rows before it that its first frames reach back to. Sums of gains
    and losses and numbers of rows are carried from part to part.
    Parts are cut from a sort by ranges, so no task orders a whole series,
    however close its rows lie in time. ``keys`` and ``order`` must be unique together.
    """
    keys, reach = list(keys), max(*MOVING_AVERAGES.values(), VOLATILITY_ROWS) - 1
    if part_rows < reach:
        raise ValueError(f"a part needs at least the {reach} rows that a frame reaches back to")
    ranked = global_rank(df, [*keys, *order], "_rank", "long")
    own = F.floor(F.col("_rank") / part_rows)
    parts = F.when(F.col("_rank") % part_rows >= part_rows - reach, F.array(own, own + 1)).otherwise(F.array(own))
    spread = ranked.withColumn("_own", own).withColumn("_part", F.explode(parts))
    summed = ("Gain", "Loss", "Rows")
    sliding = (with_sliding(spread, [*keys, "_part"], value, order).where("_own = _part")
               .withColumns({"Gain": positive_part("Price_Change"), "Loss": positive_part(-F.col("Price_Change")), "Rows": F.lit(1)}))
    running = ticker_window([*keys, "_part"], order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = sliding.withColumns({f"_{name}": F.sum(name).over(running) for name in summed})

    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = sliding.groupBy(*keys, "_part").agg(*[F.sum(name).alias(name) for name in summed])
    carried = totals.select(*keys, "_part", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_before_{name}") for name in summed])
    gain, loss, rows = (F.col(f"_before_{name}") + F.col(f"_{name}") for name in summed)
    out = within.join(carried, [*keys, "_part"]).withColumn("RSI_14", rsi_from_rs(relative_strength(gain / rows, loss / rows)))
    return out.select(*df.columns, *MOVING_AVERAGES, "Volatility_30d", "RSI_14")
