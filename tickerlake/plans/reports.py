"""Operator reports over the landings: run inventory, bar defects, revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import quality
from tickerlake.operators.acceptance import request_outcomes
from tickerlake.operators.bronze import bronze_days, bronze_rows
from tickerlake.operators.history import history_candidates
from tickerlake.plans import sqlparts as sq
from tickerlake.plans.common import start
from tickerlake.session import DEFAULT_RUN_DATE

# DuckDB statements of what the entry points return.
SNAPSHOT_INVENTORY_SQL = f"""WITH {sq.bronze_ctes()},
per_run AS (
  SELECT run_date, count(*) AS requests,
         count(DISTINCT CASE WHEN reason IS NULL THEN Ticker END) AS accepted_tickers,
         count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_requests,
         count(DISTINCT CASE WHEN CAST(timezone('UTC', requested_at) AS DATE)
                                  > CAST(strptime(run_date, '%Y%m%d') AS DATE) THEN batch_id END) AS late_batches
  FROM outcomes GROUP BY run_date),
sizes AS (SELECT run_date, count(*) AS n, min(Date) AS f, max(Date) AS l FROM bronze GROUP BY run_date)
SELECT p.run_date, p.requests, p.accepted_tickers, p.rejected_requests,
       coalesce(s.n, 0) AS bronze_rows, s.f AS first_bar, s.l AS last_bar, p.late_batches
FROM per_run p LEFT JOIN sizes s ON s.run_date = p.run_date"""

BAR_QUALITY_REPORT_SQL = """WITH d AS (
  SELECT Ticker, Date, Open, High, Low, Close, Volume, Dividends, Stock_Splits, run_date, batch_id,
         fetched_at, count(*) AS n
  FROM quote_bars GROUP BY ALL)
SELECT run_date, Ticker, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS duplicate_rows,
  CAST(coalesce(sum(n) FILTER (WHERE Close IS NULL), 0) AS BIGINT) AS null_close,
  CAST(coalesce(sum(n) FILTER (WHERE coalesce(isnan(Open) OR isnan(High) OR isnan(Low) OR isnan(Close), false)), 0)
       AS BIGINT) AS nan_price,
  CAST(coalesce(sum(n) FILTER (WHERE Volume IS NULL OR Volume = 0), 0) AS BIGINT) AS bad_volume,
  CAST(coalesce(sum(n) FILTER (WHERE Volume > 2147483647), 0) AS BIGINT) AS wide_volume,
  CAST(coalesce(sum(n) FILTER (WHERE High IS NOT NULL AND Low IS NOT NULL AND NOT isnan(High)
                                 AND NOT isnan(Low) AND High < Low), 0) AS BIGINT) AS inverted_range,
  count(DISTINCT batch_id) AS batches
FROM d GROUP BY run_date, Ticker"""

SNAPSHOT_REVISIONS_SQL = f"""WITH {sq.bronze_ctes()},
x AS (
  SELECT *, lag(run_date) OVER w AS prev_run_date, lag(Open) OVER w AS po, lag(High) OVER w AS ph,
         lag(Low) OVER w AS pl, lag(Close) OVER w AS pc, lag(Volume) OVER w AS pv
  FROM bronze WINDOW w AS (PARTITION BY Ticker, Date ORDER BY run_date))
SELECT Ticker, Date, run_date, prev_run_date, pc AS old_close, Close AS new_close,
       pv AS old_volume, Volume AS new_volume
FROM x
WHERE prev_run_date IS NOT NULL
  AND NOT (Open IS NOT DISTINCT FROM po AND High IS NOT DISTINCT FROM ph AND Low IS NOT DISTINCT FROM pl
           AND Close IS NOT DISTINCT FROM pc AND Volume IS NOT DISTINCT FROM pv)"""


EXCHANGE_SESSION_GAPS_SQL = f"""WITH {sq.history_ctes()},
run_bars AS (
  SELECT DISTINCT b.Ticker, b.Date FROM quote_bars b
  JOIN winners w ON w.batch_id = b.batch_id AND w.Ticker = b.Ticker WHERE w.{sq.run_filter()}),
listed AS (
  SELECT *, CASE WHEN Ticker LIKE '%.T' THEN 'Tokyo' WHEN Ticker LIKE '%.L' THEN 'London' ELSE 'New York' END AS exchange
  FROM history),
days AS (
  SELECT l.exchange, l.Ticker, r.Ticker AS fetched, CAST(timezone(CASE l.exchange WHEN 'Tokyo' THEN 'Asia/Tokyo'
         WHEN 'London' THEN 'Europe/London' ELSE 'America/New_York' END, l.Date) AS DATE) AS day
  FROM listed l LEFT JOIN run_bars r ON r.Ticker = l.Ticker AND r.Date = l.Date)
SELECT exchange, day AS Date, count(DISTINCT fetched) AS tickers, count(DISTINCT Ticker) AS known_tickers
FROM days WHERE day > DATE '2025-12-07' AND day <= DATE '2026-12-07' GROUP BY exchange, day"""


def snapshot_inventory(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per run: requests, accepted tickers, rejects, bronze rows and span, late batches."""
    landings, _ = start(spark, landing_dir)
    outcomes = request_outcomes(landings.requests, landings.info, landings.bars)
    return quality.snapshot_inventory(outcomes, bronze_rows(landings))


def bar_quality_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Defect counts per run and ticker over every landed bar."""
    landings, _ = start(spark, landing_dir)
    return quality.bar_quality_report(landings.bars)


def snapshot_revisions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bars whose values changed between successive runs' bronze snapshots."""
    landings, _ = start(spark, landing_dir)
    return quality.snapshot_revisions(bronze_rows(landings))


def exchange_session_gaps(spark: SparkSession, landing_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Tickers with a bar per exchange and trading day, in one run and in any, to spot missed sessions."""
    landings, _ = start(spark, landing_dir)
    return quality.exchange_session_gaps(history_candidates(landings), bronze_days(landings, [run_date]), run_date)
