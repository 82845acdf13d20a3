"""Building blocks of the SQL statements (DuckDB dialect) that state what reports return.

Each job module states, as a top-level SQL constant, what one of its reports
returns, written independently of the Spark plan; the test suite runs the
statement in DuckDB over the same landed tables (registered as views under
their own names) and compares. These fragments hold the common steps:
request outcomes, run winners, parsed payloads, bronze and silver rows.
"""

from __future__ import annotations

from tickerlake.schemas import FUNDAMENTAL_KEYS

DEFAULT_RUN = "20261207"
DEFAULT_AS_OF = "2026-12-07"


def _num(key: str) -> str:
    raw = f"TRY_CAST(json_extract_string(info, '$.{key}') AS DOUBLE)"
    return (f"CASE WHEN json_type(info, '$.{key}') = 'VARCHAR' OR isnan({raw}) THEN NULL "
            f"ELSE {raw} END")


PAYLOAD_COLUMNS = ",\n    ".join(f'{_num(k)} AS "{c}"' for k, c in FUNDAMENTAL_KEYS)
FUND = ", ".join(f'"{c}"' for _, c in FUNDAMENTAL_KEYS)


def nan_null(c: str) -> str:
    return f'CASE WHEN isnan({c}) THEN NULL ELSE {c} END'


def outcome_ctes(run_filter: str = "TRUE") -> str:
    """CTEs ``resp``, ``info_state``, ``outcomes``, ``accepted``, ``winners``, ``payload``."""
    return f"""
resp AS (
  SELECT batch_id, Ticker, max(fetched_at) AS bars_fetched_at
  FROM quote_bars WHERE {run_filter} GROUP BY batch_id, Ticker),
info_state AS (
  SELECT batch_id, Ticker, bool_or(error IS NULL) AS info_ok, max(error) AS info_error,
         max(fetched_at) AS info_fetched_at
  FROM quote_info WHERE {run_filter} GROUP BY batch_id, Ticker),
outcomes AS (
  SELECT r.request_id, r.batch_id, r.run_date, r.Ticker, r.requested_at, r.error AS request_error,
         s.bars_fetched_at, i.info_error, i.info_fetched_at,
         CASE WHEN r.error IS NOT NULL THEN 'history_error'
              WHEN s.bars_fetched_at IS NULL THEN 'empty_history'
              WHEN NOT coalesce(i.info_ok, false) THEN 'info_error' END AS reason
  FROM (SELECT * FROM fetch_requests WHERE {run_filter}) r
  LEFT JOIN resp s ON s.batch_id = r.batch_id AND s.Ticker = r.Ticker
  LEFT JOIN info_state i ON i.batch_id = r.batch_id AND i.Ticker = r.Ticker),
accepted AS (SELECT * FROM outcomes WHERE reason IS NULL),
winners AS (
  SELECT run_date, Ticker, batch_id FROM (
    SELECT run_date, Ticker, batch_id,
           row_number() OVER (PARTITION BY run_date, Ticker
                              ORDER BY bars_fetched_at DESC, batch_id DESC) AS rn
    FROM accepted) WHERE rn = 1),
payload AS (
  SELECT batch_id, Ticker, run_date,
    {PAYLOAD_COLUMNS}
  FROM (SELECT DISTINCT batch_id, Ticker, run_date, info FROM quote_info WHERE error IS NULL))"""


def bronze_ctes(run_filter: str = "TRUE") -> str:
    """Adds CTE ``bronze``: the snapshot rows of the filtered runs, with run_date."""
    return outcome_ctes(run_filter) + f""",
bronze AS (
  SELECT DISTINCT b.Ticker, date_trunc('millisecond', b.Date) AS Date,
         {nan_null('b.Open')} AS Open, {nan_null('b.High')} AS High,
         {nan_null('b.Low')} AS Low, {nan_null('b.Close')} AS Close, b.Volume,
         {', '.join(f'p."{c}"' for _, c in FUNDAMENTAL_KEYS)}, w.run_date
  FROM quote_bars b
  JOIN winners w ON b.batch_id = w.batch_id AND b.Ticker = w.Ticker
  LEFT JOIN payload p ON p.batch_id = w.batch_id AND p.Ticker = w.Ticker)"""


def run_filter(run_date: str = DEFAULT_RUN) -> str:
    return f"run_date = '{run_date}'"


def indicator_select(src: str, keys: str = "Ticker", close: str = "Close", order: str = "Date") -> str:
    """SELECT adding the five indicators to ``src`` (per ``keys`` in ``order``)."""
    w = f"PARTITION BY {keys} ORDER BY {order}"
    return f"""
SELECT *,
  CASE WHEN avg_loss = 0 THEN avg_gain ELSE avg_gain / avg_loss END AS RS
FROM (
  SELECT *,
    avg(Gain) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS avg_gain,
    avg(Loss) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS avg_loss
  FROM (
    SELECT *,
      CASE WHEN chg > 0 THEN chg ELSE 0.0 END AS Gain,
      CASE WHEN chg < 0 THEN -chg ELSE 0.0 END AS Loss
    FROM (
      SELECT *,
        avg({close}) OVER ({w} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS Moving_Avg_5,
        avg({close}) OVER ({w} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS Moving_Avg_20,
        avg({close}) OVER ({w} ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS Moving_Avg_50,
        coalesce(stddev_samp({close}) OVER ({w} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW), 0.0) AS Volatility_30d,
        {close} - lag({close}) OVER ({w}) AS chg
      FROM {src})))"""


LOCAL_DAY = """CAST(timezone(CASE WHEN Ticker LIKE '%.T' THEN 'Asia/Tokyo' WHEN Ticker LIKE '%.L' THEN 'Europe/London'
                                  ELSE 'America/New_York' END, Date) AS DATE)"""


def rsi(rs: str = "RS") -> str:
    return f"100.0 - 100.0 / (1.0 + {rs})"


SILVER_FILLS = """
  coalesce("Market_Cap", 0.0) AS "Market_Cap", coalesce("PE_Ratio", 0.0) AS "PE_Ratio",
  coalesce("PB_Ratio", 0.0) AS "PB_Ratio", coalesce("Dividend_Yield", 0.0) AS "Dividend_Yield",
  coalesce("EPS", 0.0) AS "EPS", coalesce("52_Week_High", Close) AS "52_Week_High",
  coalesce("52_Week_Low", Close) AS "52_Week_Low\""""


def silver_select(src: str, keys: str = "Ticker", extra: str = "") -> str:
    """SELECT of the 19 silver columns (plus ``extra``) from bronze-shaped ``src``."""
    return f"""
SELECT Ticker, strftime(timezone('UTC', Date), '%Y-%m-%d %H:%M:%S') AS Date,
  Open, High, Low, Close, Volume, {SILVER_FILLS},
  Moving_Avg_5, Moving_Avg_20, Moving_Avg_50, Volatility_30d, {rsi()} AS RSI_14{extra}
FROM ({indicator_select(src, keys)})"""


def history_ctes(run_filter: str = "TRUE") -> str:
    """Adds CTE ``history``: the consolidated bars with their arrival time."""
    return outcome_ctes(run_filter) + f""",
candidates AS (
  SELECT b.Ticker, b.Date, {nan_null('b.Open')} AS Open, {nan_null('b.High')} AS High,
         {nan_null('b.Low')} AS Low, {nan_null('b.Close')} AS Close, b.Volume,
         b.run_date, b.batch_id, a.bars_fetched_at AS fetched_at
  FROM quote_bars b
  JOIN (SELECT DISTINCT batch_id, Ticker, bars_fetched_at FROM accepted) a
    ON a.batch_id = b.batch_id AND a.Ticker = b.Ticker),
history AS (
  SELECT Ticker, Date, Open, High, Low, Close, Volume, run_date, batch_id, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY Ticker, Date
                                 ORDER BY fetched_at DESC, batch_id DESC) AS rn
    FROM candidates) WHERE rn = 1)"""


def trailing_filter(as_of: str = DEFAULT_AS_OF) -> str:
    day = "CAST(timezone('UTC', Date) AS DATE)"
    return (f"{day} > CAST(DATE '{as_of}' - INTERVAL 12 MONTH AS DATE) "
            f"AND {day} <= DATE '{as_of}'")
