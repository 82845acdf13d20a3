"""Published tables change together or not at all, and SQL can name them."""

from __future__ import annotations

import datetime as dt

import pytest
from frames import sorted_rows
from landing_rows import bar, info, request, write_landings
from pyspark.sql import functions as F

from tickerlake.plans import marts
from tickerlake.schemas import INDICATOR_MART_TABLE, PRICE_MART_TABLE, PUBLISHED
from tickerlake.sources.releases import (
    NotPublishedError,
    name_tables,
    publish_runs,
    published,
    read_published,
    read_run_release,
    read_run_releases,
    release,
)
from tickerlake.sources.warehouse import with_run_date


def area(spark, folder, close):
    """Two tickers with two bars each."""
    bars = [bar(ticker, day, close * day, 1) for ticker in ("AAA", "BBB") for day in (1, 2)]
    payloads = [info("AAA", 1, {"marketCap": 30, "trailingPE": 2.0}), info("BBB", 1, {"marketCap": 10, "fiftyTwoWeekLow": 0.5})]
    return write_landings(spark, folder, bars, payloads, [request(1, "AAA", 1), request(2, "BBB", 1)])


def test_a_stop_between_marts_leaves_the_old_set_readable(spark, warehouse, monkeypatch):
    lake = f"{warehouse}/lake"
    marts.refresh_marts(spark, area(spark, f"{warehouse}/old", 1.0), warehouse=lake)
    before = {table: sorted_rows(read_published(spark, lake, table)) for table in PUBLISHED}

    def stop(new):
        raise RuntimeError("stopped for the test")

    with pytest.raises(RuntimeError):
        marts.publish_run(spark, area(spark, f"{warehouse}/new", 5.0), "20261207", lake, "test", [marts.write_prices, stop])
    assert {table: sorted_rows(read_published(spark, lake, table)) for table in PUBLISHED} == before

    reader = marts.read_price_mart(spark, lake)
    marts.refresh_marts(spark, f"{warehouse}/new", warehouse=lake)
    assert {row.Close for row in marts.read_price_mart(spark, lake).collect()} == {5.0, 10.0}
    assert {row.Close for row in reader.collect()} == {1.0, 2.0}  # who began to read before goes on undisturbed
    assert {number for number, _ in published(spark, lake).values()} == {2}


def test_tables_written_alone_leave_the_others(spark, warehouse):
    with release(spark, warehouse) as new:
        for table in (PRICE_MART_TABLE, INDICATOR_MART_TABLE):
            spark.createDataFrame([], PUBLISHED[table]).write.parquet(f"{warehouse}/{new.folder(table)}")
    with release(spark, warehouse) as new:
        spark.createDataFrame([("AAA", None, 1.0, 1.0, 1.0, 1.0, 1)], PUBLISHED[PRICE_MART_TABLE]).write.parquet(f"{warehouse}/{new.folder(PRICE_MART_TABLE)}")
    assert read_published(spark, warehouse, PRICE_MART_TABLE).count() == 1 and read_published(spark, warehouse, INDICATOR_MART_TABLE).count() == 0
    with pytest.raises(NotPublishedError):
        read_published(spark, warehouse, "fact_fundamental_metrics")


def test_sql_reads_published_tables_by_name(spark, warehouse):
    lake = f"{warehouse}/lake"
    marts.refresh_marts(spark, area(spark, f"{warehouse}/landing", 1.0), warehouse=lake)
    assert name_tables(spark, lake) == sorted(PUBLISHED)
    assert spark.sql("SELECT count(*) FROM fact_stock_prices_silver JOIN fact_stock_prices USING (Ticker)").first()[0] == 8
    spark.sql(f"CREATE DATABASE market LOCATION '{warehouse}/market'")
    name_tables(spark, lake, "market")
    assert spark.table("market.fact_stock_prices").schema.simpleString() == PUBLISHED[PRICE_MART_TABLE].simpleString()
    assert spark.sql("SELECT max(Close) FROM market.fact_stock_prices WHERE Date = DATE '2026-12-02'").first()[0] == 2.0


def test_overview_and_extract_read_marts_and_not_landings(spark, warehouse):
    lake, nowhere = f"{warehouse}/lake", "no-such-landing-area"
    marts.refresh_marts(spark, area(spark, f"{warehouse}/landing", 1.0), warehouse=lake)
    overview = {row.Ticker: row for row in marts.ticker_overview(spark, nowhere, warehouse=lake).collect()}
    line = overview["AAA"]
    assert (line.Date.day, line.Close, line.Moving_Avg_5, line.Market_Cap, line["52_Week_High"], line["52_Week_Low"]) == (2, 2.0, 1.5, 30.0, 2.0, 1.0)
    assert overview["BBB"]["52_Week_Low"] == 0.5 and len(overview) == 2
    rows = marts.dashboard_extract(spark, nowhere, warehouse=lake).collect()
    assert {(row.Ticker, row.calm_rank, row.PE_Ratio, row.cap_share) for row in rows} == {("AAA", 1, 2.0, 0.75), ("BBB", 2, 0.0, 0.25)} and len(rows) == 4
    alone = marts.dashboard_extract(spark, nowhere, tickers=["BBB", "BBB", "none"], warehouse=lake).collect()
    assert {(row.Ticker, row.calm_rank, row.cap_share) for row in alone} == {("BBB", 1, 1.0)} and len(alone) == 2


def test_runs_keep_releases_of_their_own(spark, warehouse):
    def rows(*runs):
        return spark.createDataFrame([("AAA", None, close, close, close, close, 1, run) for run, close in runs], with_run_date(PUBLISHED[PRICE_MART_TABLE]))

    def closes(run=None):
        return [row.Close for row in read_run_release(spark, warehouse, PRICE_MART_TABLE, run).collect()]

    with pytest.raises(NotPublishedError):
        closes()
    publish_runs({PRICE_MART_TABLE: rows(("20261201", 1.0), ("20261202", 2.0))}, warehouse)
    assert closes() == [2.0] and closes("20261201") == [1.0]
    broken = rows(("20261202", 9.0)).withColumn("Ticker", F.raise_error(F.lit("stopped for the test")).cast("string"))
    with pytest.raises(Exception, match="stopped for the test"):  # after the first of two tables is written
        publish_runs({PRICE_MART_TABLE: rows(("20261202", 9.0)), "fact_technical_indicators": broken}, warehouse)
    assert closes() == [2.0]
    for close in (3.0, 4.0):
        publish_runs({PRICE_MART_TABLE: rows(("20261202", close))}, warehouse)
        assert closes() == [close] and closes("20261201") == [1.0]
    assert sorted(row.Close for row in read_run_releases(spark, warehouse, PRICE_MART_TABLE).collect()) == [1.0, 4.0]
    with pytest.raises(NotPublishedError):
        closes("20261203")


def test_releases_keep_ranges_of_tickers_apart(spark, warehouse):
    bars = [(ticker, dt.date(2026, 12, day), 1.0, 1.0, 1.0, 1.0, 1, "20261202") for day in (1, 2) for ticker in ("AAA", "BBB")]
    rows = spark.createDataFrame(bars, with_run_date(PUBLISHED[PRICE_MART_TABLE])).repartitionByRange(2, "Ticker")
    publish_runs({PRICE_MART_TABLE: rows}, warehouse)
    files = read_run_release(spark, warehouse, PRICE_MART_TABLE).groupBy(F.input_file_name()).agg(F.collect_set("Ticker"), F.count("Date"))
    assert sorted((tickers, days) for _, tickers, days in files.collect()) == [(["AAA"], 2), (["BBB"], 2)]
