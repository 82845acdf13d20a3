"""Dashboard chart data for one run, computed from the landings in one plan.

The marts are derived lazily (bronze -> silver -> mart projections) and the
chart query is applied on top, so Catalyst prunes whatever a chart does not
use: the trend charts never parse fundamentals, and the valuation charts
never evaluate the indicator windows. The five market charts read already
published marts instead if their warehouse is named.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import dashboard as dash
from tickerlake.operators import marts
from tickerlake.operators.acceptance import request_outcomes, run_winners
from tickerlake.operators.bronze import bronze_rows
from tickerlake.operators.indicators import with_gain_loss, with_price_change
from tickerlake.operators.silver import to_silver
from tickerlake.plans.common import start
from tickerlake.plans.marts import read_fundamentals_mart, read_indicator_mart, read_price_mart
from tickerlake.session import DEFAULT_RUN_DATE, prepare, stored
from tickerlake.sources.landings import Landings, watchlists

from tickerlake.plans import sqlparts as sq

# DuckDB statements of what the entry points return, default run.
MART_CTES = f"""{sq.bronze_ctes(sq.run_filter())},
silver AS ({sq.silver_select('bronze')}),
price_mart AS (SELECT Ticker, CAST(substr(Date, 1, 10) AS DATE) AS Date, Open, High, Low, Close, Volume
               FROM silver),
ind_mart AS (SELECT Ticker, CAST(substr(Date, 1, 10) AS DATE) AS Date, Volatility_30d FROM silver),
fund_mart AS (SELECT Ticker, {sq.FUND} FROM silver),
members AS (
  SELECT DISTINCT w.watchlist_id, t.Ticker
  FROM watchlists w
  JOIN (SELECT DISTINCT Ticker FROM price_mart) t
    ON upper(regexp_replace(w.Ticker, '^\\s+|\\s+$', '', 'g')) = t.Ticker),
means AS (SELECT Ticker, avg(Volatility_30d) AS m FROM ind_mart GROUP BY Ticker),
caps AS (SELECT Ticker, max("Market_Cap") AS Market_Cap FROM fund_mart GROUP BY Ticker)"""

PRICE_TREND_SQL = f"WITH {MART_CTES}\nSELECT Ticker, Date, Close FROM price_mart"

MARKET_PRICE_TREND_SQL = f"""WITH {MART_CTES}
SELECT Date, avg(Close) AS Close, count(Close) AS tickers FROM price_mart GROUP BY Date"""

LOWEST_VOLATILITY_TOP5_SQL = f"""WITH {MART_CTES},
top AS (SELECT Ticker, row_number() OVER (ORDER BY m, Ticker) AS rk FROM means QUALIFY rk <= 5)
SELECT i.Ticker, i.Date, i.Volatility_30d, CAST(t.rk AS INTEGER) AS rank
FROM ind_mart i JOIN top t ON t.Ticker = i.Ticker"""

PE_VS_PB_SQL = f"""WITH {MART_CTES}
SELECT Ticker, max(PE_Ratio) AS PE_Ratio, max(PB_Ratio) AS PB_Ratio FROM fund_mart GROUP BY Ticker"""

MARKET_CAP_SHARE_SQL = f"""WITH {MART_CTES}
SELECT Ticker, Market_Cap,
       CASE WHEN sum(Market_Cap) OVER () = 0 THEN NULL ELSE Market_Cap / sum(Market_Cap) OVER () END AS share,
       CAST(row_number() OVER (ORDER BY Market_Cap DESC, Ticker) AS INTEGER) AS rank
FROM caps"""

PRICE_MART_LOCAL_DATES_SQL = f"""WITH {sq.bronze_ctes(sq.run_filter())}
SELECT Ticker,
       {sq.LOCAL_DAY} AS Date,
       Open, High, Low, Close, Volume
FROM bronze"""

WATCHLIST_MEMBERS_SQL = f"WITH {MART_CTES}\nSELECT watchlist_id, Ticker FROM members"

WATCHLIST_UNRESOLVED_SYMBOLS_SQL = f"""WITH {MART_CTES},
typed AS (SELECT watchlist_id, Ticker AS symbol,
                 upper(regexp_replace(Ticker, '^\\s+|\\s+$', '', 'g')) AS normalized FROM watchlists)
SELECT watchlist_id, symbol, normalized, count(*) AS entries
FROM typed WHERE normalized NOT IN (SELECT DISTINCT Ticker FROM price_mart)
GROUP BY watchlist_id, symbol, normalized"""

WATCHLIST_PRICE_TREND_SQL = f"""WITH {MART_CTES}
SELECT m.watchlist_id, p.Ticker, p.Date, p.Close FROM members m JOIN price_mart p ON p.Ticker = m.Ticker"""

WATCHLIST_LOWEST_VOLATILITY_SQL = f"""WITH {MART_CTES},
top AS (
  SELECT m.watchlist_id, m.Ticker,
         row_number() OVER (PARTITION BY m.watchlist_id ORDER BY s.m, m.Ticker) AS rk
  FROM members m JOIN means s ON s.Ticker = m.Ticker QUALIFY rk <= 5)
SELECT t.watchlist_id, i.Ticker, i.Date, i.Volatility_30d, CAST(t.rk AS INTEGER) AS rank
FROM top t JOIN ind_mart i ON i.Ticker = t.Ticker"""

WATCHLIST_MARKET_CAP_SHARE_SQL = f"""WITH {MART_CTES},
mc AS (SELECT m.watchlist_id, c.Ticker, c.Market_Cap,
              sum(c.Market_Cap) OVER (PARTITION BY m.watchlist_id) AS total
       FROM members m JOIN caps c ON c.Ticker = m.Ticker)
SELECT watchlist_id, Ticker, Market_Cap,
       CASE WHEN total = 0 THEN NULL ELSE Market_Cap / total END AS share,
       CAST(row_number() OVER (PARTITION BY watchlist_id ORDER BY Market_Cap DESC, Ticker) AS INTEGER) AS rank
FROM mc"""

WATCHLIST_PE_VS_PB_SQL = f"""WITH {MART_CTES},
pp AS (SELECT Ticker, max(PE_Ratio) AS PE_Ratio, max(PB_Ratio) AS PB_Ratio FROM fund_mart GROUP BY Ticker)
SELECT m.watchlist_id, m.Ticker, pp.PE_Ratio, pp.PB_Ratio FROM members m JOIN pp ON pp.Ticker = m.Ticker"""

DAILY_PRICE_CHANGE_SQL = f"""WITH {sq.bronze_ctes(sq.run_filter())}
SELECT Ticker, Date, Close, Close - lag(Close) OVER (PARTITION BY Ticker ORDER BY Date) AS Price_Change
FROM bronze"""

GAIN_LOSS_AVERAGES_SQL = f"""WITH {sq.bronze_ctes(sq.run_filter())}
SELECT Ticker, Date, Gain, Loss, avg_gain AS Avg_Gain, avg_loss AS Avg_Loss, RS, {sq.rsi()} AS RSI_14
FROM ({sq.indicator_select('bronze')})"""


def run_silver(landings: Landings, run_date: str) -> DataFrame:
    """Silver rows of one run, straight from the landings (nothing written)."""
    return to_silver(bronze_rows(landings, [run_date]))


def _silver(spark, landing_dir, run_date):
    landings, _ = start(spark, landing_dir)
    return run_silver(landings, run_date)


def _run_tickers(spark, landing_dir, run_date):
    """The tickers of a run's marts, known from its accepted responses without building any mart."""
    l = start(spark, landing_dir)[0].for_runs([run_date])
    return run_winners(request_outcomes(l.requests, l.info, l.bars)).select("Ticker")


def _members(spark, landing_dir, run_date):
    return stored(dash.watchlist_members(watchlists(spark, landing_dir), _run_tickers(spark, landing_dir, run_date)))


def _mart(spark, landing_dir, run_date, tickers, published, read, derive):
    """The mart in the warehouse ``published`` if that is named, else the run's mart derived from the landings."""
    mart = read(prepare(spark), published) if published else derive(_silver(spark, landing_dir, run_date))
    return dash.select_tickers(mart, tickers)


def price_trend(spark: SparkSession, landing_dir: str, run_date: str = DEFAULT_RUN_DATE,
                tickers=None, published: str | None = None) -> DataFrame:
    """Daily closes of each ticker.

    Like the four charts below, it takes a list of ``tickers`` to show. If
    ``published`` names a warehouse, its marts are read and the landings are not.
    """
    return dash.price_trend(_mart(spark, landing_dir, run_date, tickers, published, read_price_mart, marts.price_mart))


def market_price_trend(spark: SparkSession, landing_dir: str, run_date: str = DEFAULT_RUN_DATE,
                       tickers=None, published: str | None = None) -> DataFrame:
    """Mean close a day over the tickers shown."""
    return dash.market_price_trend(
        _mart(spark, landing_dir, run_date, tickers, published, read_price_mart, marts.price_mart))


def lowest_volatility_top5(spark: SparkSession, landing_dir: str, run_date: str = DEFAULT_RUN_DATE,
                           k: int = 5, tickers=None, published: str | None = None) -> DataFrame:
    """The volatility series of the ``k`` calmest tickers shown."""
    mart = _mart(spark, landing_dir, run_date, tickers, published, read_indicator_mart, marts.indicator_mart)
    series = mart.select("Ticker", "Date", "Volatility_30d")
    return dash.lowest_volatility(series if published else stored(series), k)


def pe_vs_pb(spark: SparkSession, landing_dir: str, run_date: str = DEFAULT_RUN_DATE,
             tickers=None, published: str | None = None) -> DataFrame:
    """Price to earnings against price to book, a point for each ticker shown."""
    return dash.pe_vs_pb(
        _mart(spark, landing_dir, run_date, tickers, published, read_fundamentals_mart, marts.fundamentals_mart))


def market_cap_share(spark: SparkSession, landing_dir: str, run_date: str = DEFAULT_RUN_DATE,
                     tickers=None, published: str | None = None) -> DataFrame:
    """Each ticker's share of the market value of all tickers shown."""
    mart = _mart(spark, landing_dir, run_date, tickers, published, read_fundamentals_mart, marts.fundamentals_mart)
    return dash.cap_share(stored(dash.market_caps(mart)))


def price_mart_local_dates(spark: SparkSession, landing_dir: str,
                           run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return marts.price_mart_local_dates(_silver(spark, landing_dir, run_date))


def watchlist_members(spark: SparkSession, landing_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return _members(spark, landing_dir, run_date)


def watchlist_unresolved_symbols(spark: SparkSession, landing_dir: str,
                                 run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Per watchlist, the typed symbols that match no ticker of the run's price mart."""
    return dash.watchlist_unresolved_symbols(watchlists(spark, landing_dir), _run_tickers(spark, landing_dir, run_date))


def watchlist_price_trend(spark: SparkSession, landing_dir: str,
                          run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    silver = _silver(spark, landing_dir, run_date)
    members = _members(spark, landing_dir, run_date)
    return dash.watchlist_price_trend(members, marts.price_mart(silver))


def watchlist_lowest_volatility(spark: SparkSession, landing_dir: str, run_date: str = DEFAULT_RUN_DATE,
                                k: int = 5) -> DataFrame:
    silver = _silver(spark, landing_dir, run_date)
    members = _members(spark, landing_dir, run_date)
    series = stored(marts.indicator_mart(silver).select("Ticker", "Date", "Volatility_30d"))
    return dash.watchlist_lowest_volatility(members, series, k)


def watchlist_market_cap_share(spark: SparkSession, landing_dir: str,
                               run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    silver = _silver(spark, landing_dir, run_date)
    members = _members(spark, landing_dir, run_date)
    return dash.watchlist_market_cap_share(members, marts.fundamentals_mart(silver))


def watchlist_pe_vs_pb(spark: SparkSession, landing_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    silver = _silver(spark, landing_dir, run_date)
    members = _members(spark, landing_dir, run_date)
    return dash.watchlist_pe_vs_pb(members, marts.fundamentals_mart(silver))


def daily_price_change(spark: SparkSession, landing_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Close-to-close change per ticker and bar of the run's bronze snapshot."""
    landings, _ = start(spark, landing_dir)
    bronze = bronze_rows(landings, [run_date]).select("Ticker", "Date", "Close")
    return with_price_change(bronze)


def gain_loss_averages(spark: SparkSession, landing_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The hidden steps of the snapshot RSI per bar: gain, loss, their means, RS, RSI."""
    landings, _ = start(spark, landing_dir)
    bronze = bronze_rows(landings, [run_date]).select("Ticker", "Date", "Close")
    steps = with_gain_loss(with_price_change(bronze))
    return steps.select("Ticker", "Date", "Gain", "Loss", "Avg_Gain", "Avg_Loss", "RS", "RSI_14")
