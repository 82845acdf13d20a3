"""How tickers and watchlists did against the market in the year that a run fetched, and prices that look wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.functions.columns import nan_to_null
from tickerlake.operators import performance as perf
from tickerlake.operators import quality
from tickerlake.operators.acceptance import RESPONSE_KEY, request_outcomes, run_winners
from tickerlake.plans import sqlparts as sq
from tickerlake.plans.common import start
from tickerlake.plans.dashboard import MART_CTES, daily_price_change, watchlist_members
from tickerlake.session import DEFAULT_RUN_DATE

#: The index that every run fetches along with its tickers.
BENCHMARK = "^MKT"

# DuckDB statements of what the entry points return, defaults.
RISK_AND_RETURN_PAST_YEAR_SQL = f"""WITH {sq.outcome_ctes(sq.run_filter())},
landed AS (SELECT DISTINCT b.Ticker, Date, Close, Dividends, Close > 0 AND isfinite(Close) AS used
           FROM quote_bars b JOIN winners w ON w.batch_id = b.batch_id AND w.Ticker = b.Ticker),
prices AS (SELECT Ticker, Date, Close, Close / lag(Close) OVER w - 1 AS step, 1 - Close / max(Close) OVER (w ROWS UNBOUNDED PRECEDING) AS fall
           FROM landed WHERE used WINDOW w AS (PARTITION BY Ticker ORDER BY Date)),
found AS (SELECT Ticker, count(*) AS bars, min(Date) AS first_date, max(Date) AS last_date, arg_min(Close, Date) AS first_close,
                 arg_max(Close, Date) AS last_close, stddev_samp(step) AS return_volatility, max(fall) AS max_drawdown
          FROM prices GROUP BY Ticker HAVING count(*) >= 2),
paid AS (SELECT f.Ticker, sum(Dividends) AS dividends FROM found f JOIN landed l ON l.Ticker = f.Ticker AND l.Date > first_date AND l.Date <= last_date GROUP BY ALL)
SELECT f.Ticker, bars, last_close / first_close - 1 AS price_return, (last_close + coalesce(dividends, 0)) / first_close - 1 AS total_return,
       return_volatility, max_drawdown
FROM found f LEFT JOIN paid USING (Ticker)"""

BENCHMARK_COMPARISON_SQL = f"""WITH {sq.bronze_ctes(sq.run_filter())},
closes AS (SELECT Ticker, {sq.LOCAL_DAY} AS day, arg_max(Close, Date) AS Close FROM bronze WHERE Close > 0 AND isfinite(Close) GROUP BY ALL),
shared AS (SELECT c.Ticker, c.day, c.Close, m.Close AS market FROM closes c JOIN closes m ON m.day = c.day
           WHERE m.Ticker = '{BENCHMARK}' AND c.Ticker <> '{BENCHMARK}'),
steps AS (SELECT *, Close / lag(Close) OVER w - 1 AS own_step, market / lag(market) OVER w - 1 AS market_step
          FROM shared WINDOW w AS (PARTITION BY Ticker ORDER BY day))
SELECT Ticker, count(own_step) AS returns, CASE WHEN min(market_step) < max(market_step) THEN regr_slope(own_step, market_step) END AS beta,
       CASE WHEN min(market_step) < max(market_step) AND min(own_step) < max(own_step) THEN corr(own_step, market_step) END AS correlation,
       arg_max(Close, day) / arg_min(Close, day) - arg_max(market, day) / arg_min(market, day) AS excess_return
FROM steps GROUP BY Ticker HAVING count(*) >= 2"""

PRICE_OUTLIERS_SQL = f"""WITH {sq.bronze_ctes(sq.run_filter())},
pairs AS (SELECT Ticker, Date, Close, lag(Close) OVER (PARTITION BY Ticker ORDER BY Date) AS before FROM bronze),
moves AS (SELECT Ticker, Date, Close, CASE WHEN Close > 0 AND before > 0 AND isfinite(Close) AND isfinite(before) THEN Close / before - 1 END AS move FROM pairs),
middles AS (SELECT Ticker, median(move) AS m FROM moves GROUP BY Ticker),
spreads AS (SELECT Ticker, m, median(abs(move - m)) AS s FROM moves JOIN middles USING (Ticker) GROUP BY ALL)
SELECT Ticker, Date, Close, move, CASE WHEN s <> 0 THEN 0.6745 * abs(move - m) / s END AS score, coalesce(score > 3.5, false) AS outlier
FROM moves JOIN spreads USING (Ticker)"""

WATCHLIST_PERFORMANCE_SQL = f"""WITH {MART_CTES},
landed AS (SELECT DISTINCT b.Ticker, b.Date, {sq.LOCAL_DAY.replace("Ticker", "b.Ticker").replace("Date)", "b.Date)")} AS day, Dividends,
                  CASE WHEN Close > 0 AND isfinite(Close) THEN Close END AS price
           FROM quote_bars b JOIN winners w ON w.batch_id = b.batch_id AND w.Ticker = b.Ticker),
firsts AS (SELECT Ticker, min(Date) AS first_date, arg_min(price, Date) AS first_price FROM landed WHERE price IS NOT NULL GROUP BY Ticker),
worth AS (SELECT l.Ticker, l.Date, day, price, first_price,
                 coalesce(sum(CASE WHEN l.Date > first_date THEN Dividends END) OVER (PARTITION BY l.Ticker ORDER BY l.Date), 0) AS paid
          FROM landed l JOIN firsts f ON f.Ticker = l.Ticker),
closing AS (SELECT Ticker, day, (price + paid) / first_price AS growth FROM worth WHERE price IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY Ticker, day ORDER BY Date DESC) = 1),
days AS (SELECT DISTINCT watchlist_id, day FROM members JOIN landed USING (Ticker)),
mine AS (SELECT g.watchlist_id, g.day, count(*) AS members, avg(coalesce(growth, 1)) AS value
         FROM (SELECT d.watchlist_id, d.day, m.Ticker FROM days d JOIN members m USING (watchlist_id)) g
         ASOF LEFT JOIN closing c ON c.Ticker = g.Ticker AND c.day <= g.day GROUP BY ALL),
market AS (SELECT d.watchlist_id, d.day, CASE WHEN '{BENCHMARK}' IN (SELECT Ticker FROM landed) THEN coalesce(growth, 1) END AS growth
           FROM days d ASOF LEFT JOIN (SELECT * FROM closing WHERE Ticker = '{BENCHMARK}') c ON c.day <= d.day)
SELECT watchlist_id, day AS Date, members, value, growth / first_value(growth) OVER (PARTITION BY watchlist_id ORDER BY day) AS benchmark
FROM mine JOIN market USING (watchlist_id, day)"""


def _bars(spark: SparkSession, landing_dir: str, run_date: str) -> DataFrame:
    """Closes and dividends of the responses that count in a run."""
    landings, _ = start(spark, landing_dir)
    l = landings.for_runs([run_date])
    winners = run_winners(request_outcomes(l.requests, l.info, l.bars)).select(*RESPONSE_KEY)
    return l.bars.join(winners, RESPONSE_KEY).select("Ticker", "Date", nan_to_null("Close").alias("Close"), "Dividends").distinct()


def risk_and_return_past_year(spark: SparkSession, landing_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """A year's return, volatility of returns and worst fall of each ticker of a run."""
    return perf.risk_and_return(_bars(spark, landing_dir, run_date))


def benchmark_comparison(spark: SparkSession, landing_dir: str, run_date: str = DEFAULT_RUN_DATE, benchmark: str = BENCHMARK) -> DataFrame:
    """How strongly each ticker follows the market, and whether it beat it over the year."""
    return perf.benchmark_comparison(_bars(spark, landing_dir, run_date), benchmark)


def watchlist_performance(spark: SparkSession, landing_dir: str, run_date: str = DEFAULT_RUN_DATE, benchmark: str = BENCHMARK) -> DataFrame:
    """What money split equally over a list's tickers was worth on each day, beside the benchmark."""
    members = watchlist_members(spark, landing_dir, run_date)
    return perf.watchlist_performance(members, perf.growth(_bars(spark, landing_dir, run_date)), benchmark)


def price_outliers(spark: SparkSession, landing_dir: str, run_date: str = DEFAULT_RUN_DATE, cutoff: float = 3.5) -> DataFrame:
    """Price moves of a run that are far out of line for their ticker."""
    return quality.price_outliers(daily_price_change(spark, landing_dir, run_date), cutoff)
