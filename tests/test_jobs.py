"""Jobs that write tables: idempotent reruns, partition replacement, failures."""

from __future__ import annotations

import os

import pytest
from conftest import landing
from frames import same_rows, sorted_rows
from landing_rows import bar, info, request, write_landings

from tickerlake.plans import dashboard, history, ingest, marts, silver
from tickerlake.schemas import BRONZE, BRONZE_TABLE, PRICE_MART_TABLE, REJECTS_TABLE
from tickerlake.sources import warehouse as wh
from tickerlake.sources.landings import Landings, MissingColumnError
from tickerlake.sources.releases import Release

PAYLOAD = {"marketCap": 10, "trailingPE": 1.0}


def _rows(df):
    return sorted_rows(df)


def test_ingest_rerun_is_identical_and_other_runs_untouched(spark, warehouse):
    src = landing("sf0.001")
    first = _rows(ingest.ingest_bronze_snapshot(spark, src, "20261207", warehouse=warehouse))
    ingest.ingest_bronze_snapshot(spark, src, "20261204", warehouse=warehouse)
    other = _rows(wh.read_run(spark, warehouse, BRONZE_TABLE, "20261204", BRONZE))
    again = _rows(ingest.ingest_bronze_snapshot(spark, src, "20261207", warehouse=warehouse))
    assert first == again and first
    assert _rows(wh.read_run(spark, warehouse, BRONZE_TABLE, "20261204", BRONZE)) == other
    stored = spark.read.parquet(wh.run_path(warehouse, BRONZE_TABLE, "20261207"))
    assert stored.columns == BRONZE.fieldNames()
    keys = [(r.Ticker, r.Date) for r in stored.collect()]
    assert keys == sorted(keys)
    assert os.path.isdir(wh.run_path(warehouse, REJECTS_TABLE, "20261207"))


def test_empty_run_writes_nothing_and_refresh_fails(spark, warehouse, scratch, tmp_path):
    src = write_landings(spark, str(tmp_path), [bar("AAA", 1, 1.0, 1)],
                         [info("AAA", 1, None, error="made-up failure")], [request(1, "AAA", 1)])
    assert ingest.ingest_bronze_snapshot(spark, src, warehouse=warehouse).count() == 0
    assert not os.path.exists(wh.table_path(warehouse, BRONZE_TABLE))
    assert [tuple(r) for r in ingest.fetch_rejects(spark, src, warehouse=warehouse).collect()] == [
        (1, 1, "AAA", "info_error", "made-up failure")]
    with pytest.raises(ingest.EmptyRunError):
        marts.refresh_marts(spark, src, warehouse=warehouse)
    assert not os.path.exists(wh.table_path(warehouse, PRICE_MART_TABLE))


def test_silver_needs_its_snapshot(spark, warehouse):
    with pytest.raises(wh.MissingSnapshotError):
        silver.silver_run(spark, Release(spark, warehouse), "20261207")


def test_missing_landed_column_is_an_error(spark, tmp_path):
    src = write_landings(spark, str(tmp_path), [bar("AAA", 1, 1.0, 1)], [info("AAA", 1, PAYLOAD)],
                         [request(1, "AAA", 1)])
    spark.read.parquet(f"{src}/quote_bars.parquet").drop("Volume").write.mode("overwrite") \
         .parquet(f"{src}/bars_tmp.parquet")
    os.rename(f"{src}/quote_bars.parquet", f"{src}/old_bars.parquet")
    os.rename(f"{src}/bars_tmp.parquet", f"{src}/quote_bars.parquet")
    with pytest.raises(MissingColumnError):
        Landings.read(spark, src)


def test_refresh_twice_gives_same_tables(spark, warehouse):
    src = landing("sf0.001")
    counts = _rows(marts.refresh_marts(spark, src, warehouse=warehouse))
    mart = _rows(marts.read_price_mart(spark, warehouse))
    assert _rows(marts.refresh_marts(spark, src, warehouse=warehouse)) == counts
    assert _rows(marts.read_price_mart(spark, warehouse)) == mart
    names = {r[0] for r in counts}
    assert names == {"bronze", "rejects", "fact_stock_prices_silver", "fact_stock_prices",
                     "fact_technical_indicators", "fact_fundamental_metrics"}
    mart_df = marts.read_price_mart(spark, warehouse)
    assert mart_df.columns == ["Ticker", "Date", "Open", "High", "Low", "Close", "Volume"]


def test_history_upsert_incremental_equals_full_and_rerun_is_stable(spark, warehouse, scratch):
    src = landing("sf0.001")
    land = Landings.read(spark, src)
    runs = sorted(r[0] for r in land.requests.select("run_date").distinct().collect())
    inc = os.path.join(warehouse, "incremental")
    for run in reversed(runs):  # newest first: older fetches must never override newer ones
        history.merge_into_history(spark, inc, history.hist.history_candidates(land, [run]))
    full = _rows(history.consolidate_price_history(spark, src, warehouse=warehouse))
    assert _rows(history.hist.history_view(history.read_history(spark, inc))) == full
    again = _rows(history.consolidate_price_history(spark, src, warehouse=warehouse))
    assert again == full


def test_charts_read_published_marts_alone(spark, warehouse):
    src, nowhere = landing("sf0.001"), "no-such-landing-area"
    marts.refresh_marts(spark, src, warehouse=warehouse)
    valued = sorted(r.Ticker for r in dashboard.market_cap_share(spark, src).limit(6).collect())
    charts = (dashboard.price_trend, dashboard.market_price_trend, dashboard.lowest_volatility_top5,
              dashboard.pe_vs_pb, dashboard.market_cap_share)
    for chart in charts:
        for tickers in (None, valued[:3]):
            served = chart(spark, nowhere, tickers=tickers, published=warehouse)
            assert served.count() > 0 and same_rows(served, chart(spark, src, tickers=tickers)), (chart, tickers)
    chosen = dashboard.price_trend(spark, nowhere, tickers=valued[:3], published=warehouse)
    assert {r.Ticker for r in chosen.collect()} == set(valued[:3])
    window = marts.price_window_lookup(spark, nowhere, tickers=valued[:1], warehouse=warehouse, refresh=False)
    assert window.count() > 0
