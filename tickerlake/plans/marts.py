"""Publish jobs (silver -> gold marts) and the restartable daily refresh."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.operators import dashboard as dash
from tickerlake.operators import marts
from tickerlake.plans.common import start
from tickerlake.plans.ingest import EmptyRunError, backfill_runs, ingest_run
from tickerlake.plans.silver import read_silver, silver_all_runs, silver_run
from tickerlake.schemas import (
    BRONZE,
    BRONZE_TABLE,
    FUNDAMENTALS_MART_TABLE,
    INDICATOR_MART_TABLE,
    PRICE_MART_TABLE,
    REJECTS,
    REJECTS_TABLE,
    SILVER,
    SILVER_BY_RUN_TABLE,
    SILVER_TABLE,
)
from tickerlake.session import DEFAULT_RUN_DATE, prepare, warehouse_root
from tickerlake.sources import warehouse as wh
from tickerlake.sources.releases import Release, name_tables, publish_runs, published, read_published, read_run_releases, release

from tickerlake.plans import sqlparts as sq

# DuckDB statements of what the entry points return, default run.
SILVER_CTES = f"{sq.bronze_ctes(sq.run_filter())},\nsilver AS ({sq.silver_select('bronze')})"
MART_DAY = "CAST(substr(Date, 1, 10) AS DATE) AS Date"

PUBLISH_PRICE_MART_SQL = f"""WITH {SILVER_CTES}
SELECT Ticker, {MART_DAY}, Open, High, Low, Close, Volume FROM silver"""

PUBLISH_INDICATOR_MART_SQL = f"""WITH {SILVER_CTES}
SELECT Ticker, {MART_DAY}, Moving_Avg_5, Moving_Avg_20, Moving_Avg_50, Volatility_30d, RSI_14
FROM silver"""

PUBLISH_FUNDAMENTALS_MART_SQL = f"""WITH {SILVER_CTES}
SELECT Ticker, {sq.FUND} FROM silver"""

REFRESH_MARTS_SQL = f"""WITH {SILVER_CTES}
SELECT 'bronze' AS table_name, count(*) AS row_count FROM bronze
UNION ALL SELECT 'rejects', count(*) FROM outcomes WHERE reason IS NOT NULL
UNION ALL SELECT 'fact_stock_prices_silver', count(*) FROM silver
UNION ALL SELECT 'fact_stock_prices', count(*) FROM silver
UNION ALL SELECT 'fact_technical_indicators', count(*) FROM silver
UNION ALL SELECT 'fact_fundamental_metrics', count(*) FROM silver"""

PRICE_WINDOW_LOOKUP_SQL = PUBLISH_PRICE_MART_SQL

TICKER_OVERVIEW_SQL = f"""WITH {SILVER_CTES},
latest AS (SELECT * FROM silver QUALIFY row_number() OVER (PARTITION BY Ticker ORDER BY Date DESC) = 1),
year AS (SELECT Ticker, max("52_Week_High") AS "52_Week_High", min("52_Week_Low") AS "52_Week_Low" FROM silver GROUP BY Ticker)
SELECT Ticker, {MART_DAY}, Close, Moving_Avg_5, Moving_Avg_20, Moving_Avg_50, Volatility_30d, RSI_14,
       Market_Cap, PE_Ratio, PB_Ratio, Dividend_Yield, EPS, year."52_Week_High", year."52_Week_Low"
FROM latest JOIN year USING (Ticker)"""

DASHBOARD_EXTRACT_SQL = f"""WITH {SILVER_CTES},
each AS (SELECT Ticker, avg(Volatility_30d) AS calm, max(PE_Ratio) AS PE_Ratio, max(PB_Ratio) AS PB_Ratio, max(Market_Cap) AS Market_Cap
         FROM silver GROUP BY Ticker),
ranked AS (SELECT *, row_number() OVER (ORDER BY calm, Ticker) AS place, sum(Market_Cap) OVER () AS total FROM each)
SELECT Ticker, {MART_DAY}, Close, Volatility_30d, CASE WHEN place <= 5 THEN CAST(place AS INTEGER) END AS calm_rank,
       ranked.PE_Ratio, ranked.PB_Ratio, ranked.Market_Cap, CASE WHEN total <> 0 THEN ranked.Market_Cap / total END AS cap_share
FROM silver JOIN ranked USING (Ticker)"""

PUBLISH_MART_RELEASES_SQL = f"""WITH {sq.bronze_ctes()},
runs AS (SELECT run_date, count(*) AS row_count, count(DISTINCT Ticker) AS tickers, min(CAST(timezone('UTC', Date) AS DATE)) AS first_date,
                max(CAST(timezone('UTC', Date) AS DATE)) AS last_date, run_date = max(run_date) OVER () AS is_current
         FROM bronze GROUP BY run_date)
SELECT run_date, table_name, row_count, tickers, CASE WHEN dated THEN first_date END AS first_date,
       CASE WHEN dated THEN last_date END AS last_date, is_current
FROM runs, (VALUES ('fact_stock_prices', true), ('fact_technical_indicators', true), ('fact_fundamental_metrics', false)) AS t(table_name, dated)"""


TICKER_OVERVIEW = """
SELECT latest.Ticker, latest.last.Date, latest.last.Close,
       Moving_Avg_5, Moving_Avg_20, Moving_Avg_50, Volatility_30d, RSI_14,
       Market_Cap, PE_Ratio, PB_Ratio, Dividend_Yield, EPS, `52_Week_High`, `52_Week_Low`
FROM (SELECT Ticker, max(struct(Date, Close)) AS last FROM fact_stock_prices GROUP BY Ticker) AS latest
LEFT JOIN fact_technical_indicators AS shown ON shown.Ticker = latest.Ticker AND shown.Date = latest.last.Date
LEFT JOIN (SELECT Ticker, max(Market_Cap) AS Market_Cap, max(PE_Ratio) AS PE_Ratio, max(PB_Ratio) AS PB_Ratio,
                  max(Dividend_Yield) AS Dividend_Yield, max(EPS) AS EPS,
                  max(`52_Week_High`) AS `52_Week_High`, min(`52_Week_Low`) AS `52_Week_Low`
           FROM fact_fundamental_metrics GROUP BY Ticker) AS valued ON valued.Ticker = latest.Ticker"""


def write_prices(new: Release) -> None:
    """Write ``fact_stock_prices``: partitioned by Date, sorted by Ticker per day."""
    wh.write_date_partitioned(marts.price_mart(new.read(SILVER_TABLE)), new.root, new.folder(PRICE_MART_TABLE))


def write_indicators(new: Release) -> None:
    """Write ``fact_technical_indicators``: partitioned by Date, sorted by Ticker."""
    wh.write_date_partitioned(marts.indicator_mart(new.read(SILVER_TABLE)), new.root, new.folder(INDICATOR_MART_TABLE))


def write_fundamentals(new: Release) -> None:
    """Write ``fact_fundamental_metrics``: unpartitioned, ordered by Ticker."""
    wh.write_table(marts.fundamentals_mart(new.read(SILVER_TABLE)), new.root, new.folder(FUNDAMENTALS_MART_TABLE), cluster=("Ticker",))


ALL_MARTS = (write_prices, write_indicators, write_fundamentals)


def read_price_mart(spark: SparkSession, root: str) -> DataFrame:
    return read_published(spark, root, PRICE_MART_TABLE)


def read_indicator_mart(spark: SparkSession, root: str) -> DataFrame:
    return read_published(spark, root, INDICATOR_MART_TABLE)


def read_fundamentals_mart(spark: SparkSession, root: str) -> DataFrame:
    return read_published(spark, root, FUNDAMENTALS_MART_TABLE)


def publish_run(spark: SparkSession, landing_dir: str, run_date: str, warehouse: str | None, job: str, write=ALL_MARTS) -> str:
    """Land one run, then publish its silver table and marts together; returns the warehouse.

    Every step replaces its output from its stored input, so a rerun converges
    to the same tables. Readers see the tables of the last finished run until
    the last mart is written. An empty run fails before any write.
    """
    landings, root = start(spark, landing_dir, warehouse, job)
    if not ingest_run(landings, root, run_date):
        raise EmptyRunError(f"no ticker accepted for run {run_date}; tables left unchanged")
    with release(spark, root) as new:
        silver_run(spark, new, run_date)
        for write_mart in write:
            write_mart(new)
    return root


def _served(spark: SparkSession, landing_dir: str, run_date: str, warehouse: str | None, refresh: bool | None, job: str,
            write=ALL_MARTS) -> str:
    """A warehouse whose marts can be read: the named one as it is, else (or with ``refresh``) after publishing the run."""
    prepare(spark)
    tables = {write_prices: PRICE_MART_TABLE, write_indicators: INDICATOR_MART_TABLE, write_fundamentals: FUNDAMENTALS_MART_TABLE}
    if refresh is None:
        refresh = warehouse is None or not {tables[mart] for mart in write} <= published(spark, warehouse).keys()
    if refresh:
        return publish_run(spark, landing_dir, run_date, warehouse, job, write)
    return warehouse or warehouse_root(spark, landing_dir, job)


# Entry points ----------------------------------------------------------------

def publish_price_mart(spark: SparkSession, landing_dir: str, run_date: str = DEFAULT_RUN_DATE,
                       warehouse: str | None = None) -> DataFrame:
    root = publish_run(spark, landing_dir, run_date, warehouse, "publish_price_mart", [write_prices])
    return read_price_mart(spark, root)


def publish_indicator_mart(spark: SparkSession, landing_dir: str, run_date: str = DEFAULT_RUN_DATE,
                           warehouse: str | None = None) -> DataFrame:
    root = publish_run(spark, landing_dir, run_date, warehouse, "publish_indicator_mart", [write_indicators])
    return read_indicator_mart(spark, root)


def publish_fundamentals_mart(spark: SparkSession, landing_dir: str, run_date: str = DEFAULT_RUN_DATE,
                              warehouse: str | None = None) -> DataFrame:
    root = publish_run(spark, landing_dir, run_date, warehouse, "publish_fundamentals_mart", [write_fundamentals])
    return read_fundamentals_mart(spark, root)


def refresh_marts(spark: SparkSession, landing_dir: str, run_date: str = DEFAULT_RUN_DATE,
                  warehouse: str | None = None) -> DataFrame:
    """Run the daily chain; return each written table's row count for the run."""
    root = publish_run(spark, landing_dir, run_date, warehouse, "refresh_marts")
    tables = [
        ("bronze", wh.read_run(spark, root, BRONZE_TABLE, run_date, BRONZE)),
        ("rejects", wh.read_run(spark, root, REJECTS_TABLE, run_date, REJECTS)),
        (SILVER_TABLE, read_silver(spark, root)),
        (PRICE_MART_TABLE, read_price_mart(spark, root)),
        (INDICATOR_MART_TABLE, read_indicator_mart(spark, root)),
        (FUNDAMENTALS_MART_TABLE, read_fundamentals_mart(spark, root)),
    ]
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables]
    return reduce(DataFrame.unionByName, counts)


def publish_mart_releases(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publish the marts of every landed run as releases of their own; return what each holds.

    ``sources.releases.read_run_release`` reads a mart of one run, or of the latest.
    """
    landings, root = start(spark, landing_dir, warehouse, "publish_mart_releases")
    backfill_runs(landings, root)
    silver_all_runs(spark, root)
    silver = wh.read_runs(spark, root, SILVER_BY_RUN_TABLE, SILVER)
    derive = {PRICE_MART_TABLE: marts.price_mart, INDICATOR_MART_TABLE: marts.indicator_mart, FUNDAMENTALS_MART_TABLE: marts.fundamentals_mart}
    publish_runs({name: mart(silver, ["run_date"]) for name, mart in derive.items()}, root)

    def held(name):
        rows = read_run_releases(spark, root, name)
        day = F.col("Date") if "Date" in rows.columns else F.lit(None).cast("date")
        return rows.groupBy("run_date").agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), F.countDistinct("Ticker").alias("tickers"),
            F.min(day).alias("first_date"), F.max(day).alias("last_date"))

    found = reduce(DataFrame.unionByName, [held(name) for name in derive])  # three rows a run
    return found.withColumn("is_current", F.col("run_date") == F.max("run_date").over(Window.partitionBy()))


def price_window_lookup(spark: SparkSession, landing_dir: str, run_date: str = DEFAULT_RUN_DATE,
                        tickers=None, start_date=None, end_date=None,
                        warehouse: str | None = None, refresh: bool | None = None) -> DataFrame:
    """Dashboard read of the published price mart for tickers and a date range.

    The mart that a named warehouse holds is read as it is. Without one, or
    with ``refresh``, the run is published first. Date bounds prune partitions
    at the scan.
    """
    root = _served(spark, landing_dir, run_date, warehouse, refresh, "price_window_lookup", [write_prices])
    return dash.price_window_lookup(read_price_mart(spark, root), tickers, start_date, end_date)


def ticker_overview(spark: SparkSession, landing_dir: str, run_date: str = DEFAULT_RUN_DATE,
                    warehouse: str | None = None, refresh: bool | None = None) -> DataFrame:
    """One line a ticker for screening: latest price, indicators and fundamentals, joined by the marts' names in SQL."""
    name_tables(spark, _served(spark, landing_dir, run_date, warehouse, refresh, "ticker_overview"))
    return spark.sql(TICKER_OVERVIEW)


def dashboard_extract(spark: SparkSession, landing_dir: str, run_date: str = DEFAULT_RUN_DATE, tickers=None,
                      warehouse: str | None = None, refresh: bool | None = None) -> DataFrame:
    """All four charts of the dashboard in one table, for the tickers shown."""
    root = _served(spark, landing_dir, run_date, warehouse, refresh, "dashboard_extract")
    shown = [dash.select_tickers(read(spark, root), tickers) for read in (read_price_mart, read_indicator_mart, read_fundamentals_mart)]
    return dash.chart_rows(*shown)
