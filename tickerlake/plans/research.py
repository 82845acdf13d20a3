"""Research jobs over all landed runs: adjusted prices, dated fundamentals, replayed trades, and indicators of long series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import history as hist
from tickerlake.operators.indicators import with_indicators_in_parts
from tickerlake.operators.performance import crossover_trades, split_adjusted
from tickerlake.operators.ticks import ticks
from tickerlake.plans import sqlparts as sq
from tickerlake.plans.common import start
from tickerlake.plans.history import indicator_history_as_of
from tickerlake.schemas import FUNDAMENTAL_COLUMNS, INDICATOR_HISTORY_COLUMNS
from tickerlake.session import DEFAULT_AS_OF, DEFAULT_RUN_DATE, prepare, stored
from tickerlake.sources.landings import events

# DuckDB statements of what the entry points return, defaults.
POINT_IN_TIME_FUNDAMENTALS_SQL = f"""WITH {sq.history_ctes()},
known AS (SELECT DISTINCT Ticker, info_fetched_at, batch_id FROM accepted
          QUALIFY row_number() OVER (PARTITION BY Ticker, info_fetched_at ORDER BY batch_id DESC) = 1)
SELECT h.Ticker, h.Date, h.Close, k.info_fetched_at AS known_at, {', '.join(f'p."{name}"' for name in FUNDAMENTAL_COLUMNS)}
FROM history h ASOF LEFT JOIN known k ON k.Ticker = h.Ticker AND k.info_fetched_at <= h.Date
LEFT JOIN payload p ON p.batch_id = k.batch_id AND p.Ticker = h.Ticker"""

SPLIT_ADJUSTED_HISTORY_SQL = f"""WITH {sq.history_ctes()},
landed AS (SELECT DISTINCT batch_id, Ticker, Date, Stock_Splits FROM quote_bars),
ends AS (SELECT batch_id, Ticker, max(Date) AS last_date FROM quote_bars GROUP BY ALL),
splits AS (SELECT h.Ticker, h.Date, l.Stock_Splits AS ratio FROM history h JOIN landed l USING (batch_id, Ticker, Date)
           WHERE l.Stock_Splits > 0 AND isfinite(l.Stock_Splits)),
factors AS (SELECT e.batch_id, e.Ticker, product(s.ratio) AS later FROM ends e JOIN splits s ON s.Ticker = e.Ticker AND s.Date > e.last_date GROUP BY ALL)
SELECT h.Ticker, h.Date, Open / coalesce(later, 1) AS Open, High / coalesce(later, 1) AS High, Low / coalesce(later, 1) AS Low,
  Close / coalesce(later, 1) AS Close, Volume * coalesce(later, 1) AS Volume, coalesce(later, 1.0) AS factor
FROM history h LEFT JOIN factors f ON f.batch_id = h.batch_id AND f.Ticker = h.Ticker"""

CROSSOVER_BACKTEST_SQL = f"""WITH {sq.history_ctes(f"run_date <= '{DEFAULT_RUN_DATE}'")},
known AS (SELECT * FROM history WHERE CAST(timezone('UTC', Date) AS DATE) <= DATE '{DEFAULT_AS_OF}'),
placed AS (SELECT *, row_number() OVER (PARTITION BY Ticker ORDER BY Date) AS place FROM ({sq.indicator_select('known')})),
sided AS (SELECT *, CASE WHEN place < 50 THEN NULL WHEN Moving_Avg_20 - Moving_Avg_50 > 1e-9 * Moving_Avg_50 THEN 'up'
                         WHEN Moving_Avg_50 - Moving_Avg_20 > 1e-9 * Moving_Avg_50 THEN 'down' END AS side FROM placed),
states AS (SELECT *, last_value(side IGNORE NULLS) OVER (PARTITION BY Ticker ORDER BY Date ROWS UNBOUNDED PRECEDING) AS state FROM sided),
entries AS (SELECT * FROM states QUALIFY state = 'up' AND lag(state) OVER (PARTITION BY Ticker ORDER BY Date) = 'down'),
exits AS (SELECT e.Ticker, e.Date AS entry_date, e.Close AS entry_close, min(s.Date) AS exit_date
          FROM entries e LEFT JOIN states s ON s.Ticker = e.Ticker AND s.Date > e.Date AND s.state = 'down' GROUP BY ALL)
SELECT x.Ticker, entry_date, entry_close, exit_date, s.Close AS exit_close,
       CASE WHEN entry_close <> 0 THEN s.Close / entry_close - 1 END AS trade_return
FROM exits x LEFT JOIN states s ON s.Ticker = x.Ticker AND s.Date = x.exit_date"""

TICK_INDICATORS_SQL = f"""WITH ticks AS (
  SELECT event_type AS Ticker, timezone('UTC', ts) AS Date, event_id, max(value) AS Close FROM events
  WHERE ts IS NOT NULL AND event_type IS NOT NULL AND isfinite(value) GROUP BY ALL)
SELECT Ticker, Date, event_id, Close, Moving_Avg_5, Moving_Avg_20, Moving_Avg_50, Volatility_30d, {sq.rsi()} AS RSI_14
FROM ({sq.indicator_select('ticks', order='Date, event_id')})"""


def point_in_time_fundamentals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every bar of the history with the fundamentals known when its day began, for backtests without hindsight."""
    landings, _ = start(spark, landing_dir)
    return hist.point_in_time_fundamentals(stored(hist.consolidate(landings).select("Ticker", "Date", "Close")), landings)


def split_adjusted_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The history with bars of older fetches put on the split basis of newer ones."""
    landings, _ = start(spark, landing_dir)
    return split_adjusted(stored(hist.consolidate(landings, extra=["Stock_Splits"])), landings.bars)


def crossover_backtest(spark: SparkSession, landing_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Trades of the moving-average crossover on the history as it stood on ``as_of``."""
    return crossover_trades(indicator_history_as_of(spark, landing_dir, as_of))


def technical_indicators_in_parts(spark: SparkSession, landing_dir: str, part_rows: int = 100) -> DataFrame:
    """The indicator history, with each ticker's rows spread over several tasks."""
    landings, _ = start(spark, landing_dir)
    bars = hist.consolidate(landings).select("Ticker", "Date", "Close")
    return with_indicators_in_parts(bars, part_rows=part_rows).select(*INDICATOR_HISTORY_COLUMNS)


def tick_indicators(spark: SparkSession, landing_dir: str, part_rows: int = 100_000) -> DataFrame:
    """The five indicators over single trades, where one series can be too long for one task."""
    prepare(spark)
    trades = ticks(events(spark, landing_dir))
    return with_indicators_in_parts(trades, part_rows=part_rows, order=["Date", "event_id"])
