"""History jobs: the persistent, upserted daily price history and its readers.

The history table lives at ``<warehouse>/price_history``, in parts: a hash
bucket of the ticker and a calendar year. An upsert reads only the parts its
incoming bars lie in, merges them by the latest-arrival rule, stores the merge
beside the table (the job overwrites the files it read) and replaces just the
parts in which a bar changed. A daily refetch of the trailing year thus costs
two years however long the history is. Nothing is ever deleted, and merging
the same landings again writes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.operators import dashboard as dash
from tickerlake.operators import history as hist
from tickerlake.operators.indicators import with_indicators
from tickerlake.plans import sqlparts as sq
from tickerlake.plans.common import start
from tickerlake.plans.silver import FUNDAMENTALS_LATEST_CTE
from tickerlake.schemas import (
    HISTORY,
    HISTORY_TABLE,
    INDICATOR_COLUMNS,
    INDICATOR_HISTORY_COLUMNS,
    INDICATOR_HISTORY_TABLE,
)
from tickerlake.session import DEFAULT_AS_OF, stored
from tickerlake.sources import warehouse as wh

# DuckDB statements of what the entry points return, defaults.
HISTORY_COLS = "Ticker, Date, Open, High, Low, Close, Volume, run_date, batch_id"
IND_COLS = "Ticker, Date, Close, Moving_Avg_5, Moving_Avg_20, Moving_Avg_50, Volatility_30d"

CONSOLIDATE_PRICE_HISTORY_SQL = f"WITH {sq.history_ctes()}\nSELECT {HISTORY_COLS} FROM history"

TECHNICAL_INDICATORS_HISTORY_SQL = f"""WITH {sq.history_ctes()}
SELECT {IND_COLS}, {sq.rsi()} AS RSI_14 FROM ({sq.indicator_select('history')})"""

INDICATOR_HISTORY_AS_OF_SQL = f"""WITH {sq.history_ctes("run_date <= '20261202'")},
known AS (SELECT * FROM history WHERE CAST(timezone('UTC', Date) AS DATE) <= DATE '2026-12-02')
SELECT {IND_COLS}, {sq.rsi()} AS RSI_14 FROM ({sq.indicator_select('known')})"""

TRAILING_YEAR_BARS_SQL = f"""WITH {sq.history_ctes()}
SELECT {HISTORY_COLS} FROM history WHERE {sq.trailing_filter()}"""

LEAST_VOLATILE_PAST_YEAR_SQL = f"""WITH {sq.history_ctes()},
recent AS (SELECT Ticker, Date, Close FROM history WHERE {sq.trailing_filter()}),
vol AS (SELECT Ticker, Date, Volatility_30d FROM ({sq.indicator_select('recent')})),
top AS (SELECT Ticker, row_number() OVER (ORDER BY m, Ticker) AS rk
        FROM (SELECT Ticker, avg(Volatility_30d) AS m FROM vol GROUP BY Ticker) QUALIFY rk <= 5)
SELECT v.Ticker, v.Date, v.Volatility_30d, CAST(t.rk AS INTEGER) AS rank
FROM vol v JOIN top t ON t.Ticker = v.Ticker"""

FUNDAMENTALS_LATEST_SQL = f"""WITH {sq.outcome_ctes()},
{FUNDAMENTALS_LATEST_CTE}
SELECT * FROM fund_latest"""

LATEST_INDICATORS_SQL = f"""WITH {sq.history_ctes()},
ind AS (SELECT {IND_COLS}, {sq.rsi()} AS RSI_14 FROM ({sq.indicator_select('history')}))
SELECT * FROM ind QUALIFY row_number() OVER (PARTITION BY Ticker ORDER BY Date DESC) = 1"""

HISTORY_BUCKETS = 32
BUCKET = "ticker_bucket"
YEAR = "bar_year"
PARTS = [BUCKET, YEAR]
# Marks a merged bar that was in the history before.
KNOWN = "known"
PENDING_MERGE = "price_history_pending_merge"
HISTORY_STORED = T.StructType(list(HISTORY.fields) + [
    T.StructField(hist.ARRIVAL, T.TimestampType(), True),
    T.StructField(BUCKET, T.IntegerType(), True),
    T.StructField(YEAR, T.IntegerType(), True),
])
MERGED = T.StructType(list(HISTORY_STORED.fields) + [T.StructField(KNOWN, T.BooleanType(), True)])
INDICATOR_HISTORY_STORED = T.StructType(
    [T.StructField("Ticker", T.StringType()), T.StructField("Date", T.TimestampType()),
     T.StructField("Close", T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c in INDICATOR_COLUMNS]
    + [T.StructField(c, T.IntegerType()) for c in PARTS])


def with_parts(bars: DataFrame) -> DataFrame:
    """``bars`` with the part of the history that each lies in; bars without a date are of year 0."""
    return bars.withColumns({BUCKET: F.pmod(F.xxhash64("Ticker"), F.lit(HISTORY_BUCKETS)).cast("int"),
                             YEAR: F.coalesce(F.year("Date"), F.lit(0))})


def _in_parts(parts: Iterable[tuple[int, int]]) -> Column:
    """Whether a row lies in one of the parts; over stored tables a choice of folders."""
    buckets: dict[int, list[int]] = {}
    for bucket, year in parts:
        buckets.setdefault(year, []).append(bucket)
    return reduce(or_, [(F.col(YEAR) == year) & F.col(BUCKET).isin(found) for year, found in buckets.items()])


def _parts_of(rows: DataFrame) -> list[tuple[int, int]]:
    """The parts that rows lie in: at most ``HISTORY_BUCKETS`` for each year."""
    return [(row[BUCKET], row[YEAR]) for row in rows.select(*PARTS).distinct().collect()]


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored history, including its merge column and parts."""
    return wh.read_table(spark, root, HISTORY_TABLE, HISTORY_STORED)


def merged_parts(spark: SparkSession, root: str, candidates: DataFrame, parts: list[tuple[int, int]]) -> DataFrame:
    """Whole parts of the history after an upsert of ``candidates``.

    Where a candidate equals the stored bar, the stored one counts as the winner (``KNOWN``).
    """
    rows = candidates.withColumn(KNOWN, F.lit(False))
    if parts and wh.table_exists(spark, root, HISTORY_TABLE):
        existing = read_history(spark, root).where(_in_parts(parts)).drop(*PARTS)
        rows = rows.unionByName(existing.withColumn(KNOWN, F.lit(True)))
    return with_parts(hist.latest_bars(rows, (KNOWN,)))


def merge_into_history(spark: SparkSession, root: str, candidates: DataFrame) -> dict[int, int]:
    """Upsert candidate bars (history columns plus ``fetched_at``) into the history.

    Replacing a part removes its old files before the new ones are in place.
    So the merged parts are stored beside the history first and named as
    pending until they are in place; after a stop, the next merge puts them in
    place before anything else. A merge that is in place is deleted by the call
    that stored it. Returns the first year with candidates for each ticker
    bucket that has any, whether or not they changed a bar: a job that was
    stopped after the merge finds the same when it repeats it.
    """
    finish_merge(spark, root)
    # The first merge has no stored bars to find, so the candidates are worked out once.
    known = _parts_of(with_parts(candidates)) if wh.table_exists(spark, root, HISTORY_TABLE) else []
    staged = stage_merge(spark, root, merged_parts(spark, root, candidates, known))
    parts = _parts_of(wh.read_table(spark, root, staged, MERGED))
    finish_merge(spark, root)
    wh.delete_table(spark, root, staged)
    return {bucket: min(year for other, year in parts if other == bucket) for bucket, _ in parts}


def _name_pending(spark: SparkSession, root: str, name: str) -> None:
    pending = spark.range(1).select(F.lit(name).alias("name"))
    pending.write.mode("overwrite").parquet(wh.table_path(root, PENDING_MERGE))


def stage_merge(spark: SparkSession, root: str, merged: DataFrame) -> str:
    """Store whole merged parts beside the history and name them as pending; returns their new table."""
    name = f"{HISTORY_TABLE}_merges/{uuid.uuid4().hex}"
    merged.select(*MERGED.fieldNames()).write.parquet(wh.table_path(root, name))
    _name_pending(spark, root, name)
    return name


def finish_merge(spark: SparkSession, root: str) -> None:
    """Put the changed parts of the pending merge in place, if there is one; repeating it changes nothing."""
    if not wh.table_exists(spark, root, PENDING_MERGE):
        return
    name = spark.read.schema("name string").parquet(wh.table_path(root, PENDING_MERGE)).first()
    if name and name[0]:
        merged = wh.read_table(spark, root, name[0], MERGED)
        changed = _parts_of(merged.where(~F.col(KNOWN)))
        if changed:
            write_parts(merged.where(_in_parts(changed)).drop(KNOWN), root, HISTORY_TABLE)
        _name_pending(spark, root, "")


def write_parts(df: DataFrame, root: str, table: str, partitioned: bool = False) -> None:
    """Replace the parts present in ``df``; other parts stay untouched.

    With ``partitioned`` the frame is in ranges of buckets and tickers already.
    """
    keys = [*PARTS, "Ticker", "Date"]
    if not partitioned:
        df = df.repartitionByRange(*keys)
    (df.sortWithinPartitions(*keys)
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*PARTS).parquet(wh.table_path(root, table)))


def refresh_indicators(spark: SparkSession, root: str, touched: dict[int, int]) -> None:
    """Bring the indicator history up to date from the given year on, for each ticker bucket given.

    A revised or late bar changes its own row and every later row of its
    ticker (the expanding RSI reaches back to the first bar), so touched
    buckets are computed from their whole stored history, but years before the
    first change are not written. Other buckets are not read or written. The
    bars are put in ranges of buckets and tickers once, for the windows and the write.
    """
    history = read_history(spark, root).where(F.col(BUCKET).isin(list(touched))).select("Ticker", "Date", "Close", *PARTS)
    computed = with_indicators(history.repartitionByRange(BUCKET, "Ticker"), keys=(BUCKET, "Ticker"))
    changed = reduce(or_, [(F.col(BUCKET) == bucket) & (F.col(YEAR) >= year) for bucket, year in touched.items()])
    write_parts(computed.where(changed), root, INDICATOR_HISTORY_TABLE, partitioned=True)


def read_indicator_history(spark: SparkSession, root: str) -> DataFrame:
    return wh.read_table(spark, root, INDICATOR_HISTORY_TABLE, INDICATOR_HISTORY_STORED) \
             .select(*INDICATOR_HISTORY_COLUMNS)


# Entry points ----------------------------------------------------------------

def consolidate_price_history(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Upsert every landed run's accepted bars into the history; return the history."""
    landings, root = start(spark, landing_dir, warehouse, "consolidate_price_history")
    merge_into_history(spark, root, hist.history_candidates(landings))
    return hist.history_view(read_history(spark, root))


def technical_indicators_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The five indicators over each ticker's whole consolidated history."""
    landings, _ = start(spark, landing_dir)
    return hist.indicator_history(hist.consolidate(landings))


def indicator_history_as_of(spark: SparkSession, landing_dir: str, as_of: str = "2026-12-02") -> DataFrame:
    """The indicator history as it stood on ``as_of``, so that a backtest gives the same answer later."""
    landings, _ = start(spark, landing_dir)
    return hist.indicator_history(hist.known_on(landings, as_of))


def trailing_year_bars(spark: SparkSession, landing_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Consolidated bars of the trailing year up to ``as_of``."""
    landings, _ = start(spark, landing_dir)
    return hist.history_view(hist.trailing_year(hist.consolidate(landings), as_of))


def least_volatile_past_year(spark: SparkSession, landing_dir: str, as_of: str = DEFAULT_AS_OF,
                             k: int = 5) -> DataFrame:
    """The ``k`` least volatile tickers over the trailing year, with their series."""
    landings, _ = start(spark, landing_dir)
    bars = hist.trailing_year(hist.consolidate(landings), as_of).select("Ticker", "Date", "Close")
    vol = with_indicators(bars).select("Ticker", "Date", "Volatility_30d")
    return dash.lowest_volatility(stored(vol), k)


def fundamentals_latest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each ticker's most recent successfully fetched fundamentals."""
    landings, _ = start(spark, landing_dir)
    return hist.fundamentals_latest(landings)


def latest_indicators(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each ticker's most recent indicator values from the consolidated history."""
    landings, _ = start(spark, landing_dir)
    return hist.latest_indicators(hist.indicator_history(hist.consolidate(landings)))
