"""How tickers and trading rules did: splits, returns, risk and replayed trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import exchange_zone, local_day
from tickerlake.operators.acceptance import RESPONSE_KEY
from tickerlake.operators.indicators import ticker_window
from tickerlake.schemas import PRICE_COLUMNS
from tickerlake.session import stored

#: Differences between two averages below this share of them are rounding.
SAME_AVERAGE = 1e-9
SLOWEST_AVERAGE_ROWS = 50


def positive(value: str) -> Column:
    """Whether a double is a finite number above 0."""
    return F.coalesce((F.col(value) > 0) & (F.col(value) < float("inf")), F.lit(False))


def split_adjusted(history: DataFrame, bars: DataFrame) -> DataFrame:
    """Put all prices of a history on the basis of its newest rows.

    A response's prices allow for the splits up to its last bar in ``bars``,
    so its rows are divided by the ratios of the ticker's later splits only.
    ``history`` needs ``Stock_Splits`` and is read twice.
    """
    splits = history.where(positive("Stock_Splits")).select("Ticker", F.col("Date").alias("split_date"), "Stock_Splits")
    ends = bars.groupBy(*RESPONSE_KEY).agg(F.max("Date").alias("last_date"))
    factors = (ends.join(splits, "Ticker").where(F.col("split_date") > F.col("last_date"))
               .groupBy(*RESPONSE_KEY).agg(F.product("Stock_Splits").alias("factor")))
    factor = F.coalesce("factor", F.lit(1.0))
    return history.join(factors, RESPONSE_KEY, "left").select(
        "Ticker", "Date", *[(F.col(name) / factor).alias(name) for name in PRICE_COLUMNS],
        (F.col("Volume") * factor).alias("Volume"), factor.alias("factor"))


def crossover_trades(indicators: DataFrame) -> DataFrame:
    """Trades of buying when the 20-row average rises above the 50-row one and selling when it falls below.

    A row's state is where the fast average lies; while both are the same or
    one is missing, the state before lasts. States start at a ticker's 50th row.
    A trade needs a change from below to above, so a ticker that starts above is
    not bought until it has been below; the exit is NULL while a trade is open.
    """
    w = ticker_window()
    fast, slow = F.col("Moving_Avg_20"), F.col("Moving_Avg_50")
    margin = F.abs(slow) * SAME_AVERAGE
    state = F.when(F.col("_place") >= SLOWEST_AVERAGE_ROWS, F.when(fast > slow + margin, F.lit("up")).when(fast < slow - margin, F.lit("down")))
    states = (indicators.withColumn("_place", F.row_number().over(w)).withColumn("_state", state)
              .withColumn("_state", F.last("_state", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("_before", F.lag("_state").over(w)))
    # States take turns from here on, so the next row of an "up" is its exit.
    changes = states.where(F.col("_state").isNotNull() & ~F.col("_state").eqNullSafe(F.col("_before")))
    paired = changes.select("Ticker", F.col("Date").alias("entry_date"), F.col("Close").alias("entry_close"), F.lead("Date").over(w).alias("exit_date"),
                            F.lead("Close").over(w).alias("exit_close"), "_state", "_before")
    gain = F.when(F.col("entry_close") != 0, F.col("exit_close") / F.col("entry_close") - 1)
    return paired.where("_state = 'up' and _before = 'down'").drop("_state", "_before").withColumn("trade_return", gain)


def _priced(bars: DataFrame) -> DataFrame:
    """Bars with their price, the price before, and the dividends paid since the first price.

    Only finite closes above 0 are prices.
    """
    w = ticker_window()
    found = (bars.withColumn("_price", F.when(positive("Close"), F.col("Close")))
             .withColumn("_before", F.last("_price", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))))
    paid = F.sum(F.when(F.col("_before").isNotNull(), F.col("Dividends"))).over(so_far())
    return found.withColumn("_paid", F.coalesce(paid, F.lit(0.0)))


def so_far():
    return ticker_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def risk_and_return(bars: DataFrame) -> DataFrame:
    """Return with and without dividends, volatility of returns and worst fall of each ticker.

    ``bars`` has one row per ticker and date with ``Close`` and ``Dividends``.
    Tickers with fewer than two prices have no row. Nothing here changes if a
    ticker's prices and dividends are all multiplied by one number.
    """
    # Dividends after the last price are never read.
    day = F.when(F.col("_price").isNotNull(), F.col("Date"))
    first, last = F.min_by("_price", day), F.max_by("_price", day)
    found = _priced(bars).withColumn("_peak", F.max("_price").over(so_far())).groupBy("Ticker").agg(
        F.count("_price").alias("bars"), (last / first - 1).alias("price_return"),
        ((last + F.max_by("_paid", day)) / first - 1).alias("total_return"),
        F.stddev_samp(F.col("_price") / F.col("_before") - 1).alias("return_volatility"),
        F.max(1 - F.col("_price") / F.col("_peak")).alias("max_drawdown"))
    return found.where("bars >= 2")


def growth(bars: DataFrame) -> DataFrame:
    """What 1 put into each ticker at its first price is worth at each bar, with dividends; 1 before that."""
    latest = F.last(F.when(F.col("_price").isNotNull(), F.col("_price") + F.col("_paid")), ignorenulls=True).over(so_far())
    first = F.first("_price", ignorenulls=True).over(so_far())
    return _priced(bars).select("Ticker", "Date", F.coalesce(latest / first, F.lit(1.0)).alias("growth"))


def watchlist_performance(members: DataFrame, worth: DataFrame, benchmark: str) -> DataFrame:
    """Daily value of 1 split equally over each list's members, beside the benchmark ticker's.

    ``worth`` is what ``growth`` returns. Each day adds up how much its members'
    growth changed, so a member without a bar keeps its value and one that is not
    yet listed waits as cash. A list has a row for each trading day of a member.
    """
    before = F.coalesce(F.lag("growth").over(ticker_window()), F.lit(1.0))
    changes = stored(worth.withColumn("_change", F.col("growth") - before)
                     .groupBy("Ticker", local_day("Date", exchange_zone("Ticker")).alias("Date")).agg(F.sum("_change").alias("_change")))
    ours = F.col("Ticker") == benchmark
    days = changes.groupBy("Date").agg(F.sum(F.when(ours, F.col("_change")).otherwise(0.0)).alias("_change"), F.max(ours).alias("_known"))
    # The whole calendar of a run is ordered at once: one row a day.
    known, moved = F.max("_known").over(Window.partitionBy()), F.sum("_change").over(Window.orderBy("Date"))
    index = days.select("Date", F.when(known, 1 + moved).alias("_index"))

    sizes = members.groupBy("watchlist_id").agg(F.count(F.lit(1)).alias("members"))
    lists = members.join(changes, "Ticker").groupBy("watchlist_id", "Date").agg(F.sum("_change").alias("_change"))
    w = Window.partitionBy("watchlist_id").orderBy("Date")
    return lists.join(sizes, "watchlist_id").join(index, "Date").select(
        "watchlist_id", "Date", "members", (1 + F.sum("_change").over(w) / F.col("members")).alias("value"),
        (F.col("_index") / F.first("_index").over(w)).alias("benchmark"))


def benchmark_comparison(bars: DataFrame, benchmark: str) -> DataFrame:
    """How strongly each ticker follows the benchmark ticker, and by how much it beat it.

    Returns are taken between trading days on which both have a price; the last
    price of a day counts. Tickers that share fewer than two days have no row.
    ``beta`` and ``correlation`` are NULL where a side's returns never differ.
    """
    closes = stored(bars.where(positive("Close")).groupBy("Ticker", local_day("Date", exchange_zone("Ticker")).alias("Date"))
                    .agg(F.max_by("Close", "Date").alias("Close")))
    market = closes.where(F.col("Ticker") == benchmark).select("Date", F.col("Close").alias("_market"))
    shared, w = closes.where(F.col("Ticker") != benchmark).join(market, "Date"), ticker_window()
    steps = shared.withColumns({f"{name}_step": F.col(name) / F.lag(name).over(w) - 1 for name in ("Close", "_market")})
    moves, follows = F.min("Close_step") < F.max("Close_step"), F.min("_market_step") < F.max("_market_step")
    together = F.covar_samp("Close_step", "_market_step")
    gains = [F.max_by(name, "Date") / F.min_by(name, "Date") for name in ("Close", "_market")]
    found = steps.groupBy("Ticker").agg(
        F.count("Close_step").alias("returns"),
        F.when(follows, F.try_divide(together, F.var_samp("_market_step"))).alias("beta"),
        F.when(moves & follows, F.try_divide(together, F.stddev_samp("Close_step") * F.stddev_samp("_market_step"))).alias("correlation"),
        (gains[0] - gains[1]).alias("excess_return"))
    return found.where("returns >= 1")
