"""The dashboard's chart data, computed from the gold marts.

Each function takes mart DataFrames and returns the rows one chart plots.
The ``watchlist_*`` variants apply the same rule inside every user list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.columns import normalize_symbol
from tickerlake.operators.ranking import global_rank, rank_within, top_k, top_k_within


def select_tickers(mart: DataFrame, tickers=None) -> DataFrame:
    """Restrict a mart to chosen tickers (a list or a DataFrame with ``Ticker``)."""
    if tickers is None:
        return mart
    if isinstance(tickers, DataFrame):
        return mart.join(tickers.select("Ticker").distinct(), "Ticker", "left_semi")
    return mart.where(F.col("Ticker").isin(list(tickers)))


def price_trend(prices: DataFrame) -> DataFrame:
    """Daily closes per ticker (NULL closes kept)."""
    return prices.select("Ticker", "Date", "Close")


def market_price_trend(prices: DataFrame) -> DataFrame:
    """Mean close over all tickers per day, and how many closes it averages."""
    return prices.groupBy("Date").agg(F.avg("Close").alias("Close"),
                                      F.count("Close").alias("tickers"))


def mean_volatility(indicators: DataFrame) -> DataFrame:
    """Mean ``Volatility_30d`` per ticker over all its mart rows (warm-up included)."""
    return indicators.groupBy("Ticker").agg(F.avg("Volatility_30d").alias("mean_volatility"))


def lowest_volatility(indicators: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` calmest tickers and their daily volatility series, ranked from 1.

    ``indicators`` is read twice (ranking, then the series): pass stored or
    checkpointed rows when it is expensive to compute.
    """
    chosen = top_k(mean_volatility(indicators), [F.col("mean_volatility"), F.col("Ticker")], k)
    # At most k rows: a broadcast of a fixed, tiny size.
    series = indicators.join(F.broadcast(chosen.select("Ticker", "rank")), "Ticker", "inner")
    return series.select("Ticker", "Date", "Volatility_30d", F.col("rank").cast("int"))


def pe_vs_pb(fundamentals: DataFrame) -> DataFrame:
    """One valuation point per ticker; zero fills and infinities are kept."""
    return fundamentals.groupBy("Ticker").agg(F.max("PE_Ratio").alias("PE_Ratio"),
                                              F.max("PB_Ratio").alias("PB_Ratio"))


def market_caps(fundamentals: DataFrame) -> DataFrame:
    """Each ticker's market cap once: the maximum over its daily rows, never a sum."""
    return fundamentals.groupBy("Ticker").agg(F.max("Market_Cap").alias("Market_Cap"))


def _share(cap, total):
    return F.when(total == 0, F.lit(None).cast("double")).otherwise(cap / total)


def market_cap_share(fundamentals: DataFrame) -> DataFrame:
    """Treemap rows: cap, share of the total (NULL if the total is 0), rank by cap."""
    return cap_share(market_caps(fundamentals))


def cap_share(caps: DataFrame) -> DataFrame:
    """Share of the total and rank for per-ticker caps (``Ticker, Market_Cap``)."""
    total = caps.select(F.sum("Market_Cap")).scalar()
    shared = caps.withColumn("share", _share(F.col("Market_Cap"), total))
    return global_rank(shared, [F.col("Market_Cap").desc(), F.col("Ticker")])


def chart_rows(prices: DataFrame, indicators: DataFrame, fundamentals: DataFrame, k: int = 5) -> DataFrame:
    """All charts in one table: a row for each price, with its volatility and what is known of the ticker.

    ``calm_rank`` is filled for the ``k`` calmest tickers. Everything is computed
    over the tickers in the marts given, so select those to show first.
    """
    calm = top_k(mean_volatility(indicators), [F.col("mean_volatility"), F.col("Ticker")], k)
    caps = market_caps(fundamentals)
    total = caps.select(F.sum("Market_Cap")).scalar()
    valued = pe_vs_pb(fundamentals).join(caps, "Ticker").withColumn("cap_share", _share(F.col("Market_Cap"), total))
    return (price_trend(prices).join(indicators.select("Ticker", "Date", "Volatility_30d"), ["Ticker", "Date"], "left")
            .join(valued, "Ticker", "left")
            .join(F.broadcast(calm.select("Ticker", F.col("rank").cast("int").alias("calm_rank"))), "Ticker", "left")  # k rows
            .select("Ticker", "Date", "Close", "Volatility_30d", "calm_rank", "PE_Ratio", "PB_Ratio", "Market_Cap", "cap_share"))


# Watchlists ------------------------------------------------------------------

def watchlist_members(watchlists: DataFrame, prices: DataFrame) -> DataFrame:
    """Typed symbols resolved to mart tickers (trimmed, upper-cased, de-duplicated)."""
    typed = watchlists.select("watchlist_id", normalize_symbol("Ticker").alias("Ticker")).distinct()
    return typed.join(prices.select("Ticker").distinct(), "Ticker", "left_semi") \
                .select("watchlist_id", "Ticker")


def watchlist_unresolved_symbols(watchlists: DataFrame, prices: DataFrame) -> DataFrame:
    """Typed symbols that resolve to no mart ticker, per list, with how often they were typed.

    The complement of ``watchlist_members``: a symbol is unresolved when,
    trimmed and upper-cased, it equals no ticker of the mart. The symbol is
    reported as typed, next to its normalized form.
    """
    typed = watchlists.select("watchlist_id", F.col("Ticker").alias("symbol"),
                              normalize_symbol("Ticker").alias("Ticker"))
    tickers = prices.select("Ticker").distinct()
    missing = typed.join(tickers, "Ticker", "left_anti")
    return (missing.groupBy("watchlist_id", "symbol", "Ticker")
                   .agg(F.count(F.lit(1)).alias("entries"))
                   .select("watchlist_id", "symbol", F.col("Ticker").alias("normalized"), "entries"))


def watchlist_price_trend(members: DataFrame, prices: DataFrame) -> DataFrame:
    return members.join(price_trend(prices), "Ticker", "inner") \
                  .select("watchlist_id", "Ticker", "Date", "Close")


def watchlist_lowest_volatility(members: DataFrame, indicators: DataFrame, k: int = 5) -> DataFrame:
    """Per list, its ``k`` calmest members (ranked from 1) and their series."""
    scored = members.join(mean_volatility(indicators), "Ticker", "inner")
    chosen = top_k_within(scored, ["watchlist_id"], [F.col("mean_volatility"), F.col("Ticker")], k)
    series = chosen.select("watchlist_id", "Ticker", "rank").join(indicators, "Ticker", "inner")
    return series.select("watchlist_id", "Ticker", "Date", "Volatility_30d",
                         F.col("rank").cast("int"))


def watchlist_market_cap_share(members: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Per list, each member's cap, its share of the list total and its rank."""
    caps = members.join(market_caps(fundamentals), "Ticker", "inner")
    totals = caps.groupBy("watchlist_id").agg(F.sum("Market_Cap").alias("_total"))
    shared = caps.join(totals, "watchlist_id").withColumn("share", _share(F.col("Market_Cap"), F.col("_total")))
    ranked = rank_within(shared, ["watchlist_id"], [F.col("Market_Cap").desc(), F.col("Ticker")])
    return ranked.select("watchlist_id", "Ticker", "Market_Cap", "share", F.col("rank").cast("int"))


def watchlist_pe_vs_pb(members: DataFrame, fundamentals: DataFrame) -> DataFrame:
    return members.join(pe_vs_pb(fundamentals), "Ticker", "inner") \
                  .select("watchlist_id", "Ticker", "PE_Ratio", "PB_Ratio")


def price_window_lookup(prices: DataFrame, tickers=None, start=None, end=None) -> DataFrame:
    """Mart rows of chosen tickers within ``[start, end]`` (inclusive dates).

    On a mart read from its Date-partitioned table the date bounds become
    partition filters and the ticker list a pushed Parquet filter that the
    ticker-sorted files answer from their min/max statistics.
    """
    out = select_tickers(prices, tickers)
    if start is not None:
        out = out.where(F.col("Date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("Date") <= F.lit(end).cast("date"))
    return out
