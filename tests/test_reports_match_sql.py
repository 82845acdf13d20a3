"""Every report equals its SQL statement run by DuckDB on the same tables."""

from __future__ import annotations

import inspect

import pytest
from conftest import landing
from frames import assert_same, duck

from tickerlake.plans import collection, dashboard, history, ingest, market, marts, reports, research, silver
from tickerlake.streaming import jobs as streams

REPORTS = [
    (ingest.ingest_bronze_snapshot, ingest.INGEST_BRONZE_SNAPSHOT_SQL),
    (collection.ingest_price_history, collection.INGEST_PRICE_HISTORY_SQL),
    (ingest.fetch_rejects, ingest.FETCH_REJECTS_SQL),
    (ingest.fundamentals_payload, ingest.FUNDAMENTALS_PAYLOAD_SQL),
    (ingest.backfill_bronze_snapshots, ingest.BACKFILL_BRONZE_SNAPSHOTS_SQL),
    (reports.snapshot_inventory, reports.SNAPSHOT_INVENTORY_SQL),
    (reports.bar_quality_report, reports.BAR_QUALITY_REPORT_SQL),
    (reports.snapshot_revisions, reports.SNAPSHOT_REVISIONS_SQL),
    (reports.exchange_session_gaps, reports.EXCHANGE_SESSION_GAPS_SQL),
    (silver.bronze_to_silver, silver.BRONZE_TO_SILVER_SQL),
    (silver.silver_all_snapshots, silver.SILVER_ALL_SNAPSHOTS_SQL),
    (silver.silver_from_history, silver.SILVER_FROM_HISTORY_SQL),
    (dashboard.daily_price_change, dashboard.DAILY_PRICE_CHANGE_SQL),
    (dashboard.gain_loss_averages, dashboard.GAIN_LOSS_AVERAGES_SQL),
    (marts.publish_price_mart, marts.PUBLISH_PRICE_MART_SQL),
    (marts.publish_indicator_mart, marts.PUBLISH_INDICATOR_MART_SQL),
    (marts.publish_fundamentals_mart, marts.PUBLISH_FUNDAMENTALS_MART_SQL),
    (marts.refresh_marts, marts.REFRESH_MARTS_SQL),
    (marts.price_window_lookup, marts.PRICE_WINDOW_LOOKUP_SQL),
    (dashboard.price_mart_local_dates, dashboard.PRICE_MART_LOCAL_DATES_SQL),
    (dashboard.price_trend, dashboard.PRICE_TREND_SQL),
    (dashboard.market_price_trend, dashboard.MARKET_PRICE_TREND_SQL),
    (dashboard.lowest_volatility_top5, dashboard.LOWEST_VOLATILITY_TOP5_SQL),
    (dashboard.pe_vs_pb, dashboard.PE_VS_PB_SQL),
    (dashboard.market_cap_share, dashboard.MARKET_CAP_SHARE_SQL),
    (dashboard.watchlist_members, dashboard.WATCHLIST_MEMBERS_SQL),
    (dashboard.watchlist_price_trend, dashboard.WATCHLIST_PRICE_TREND_SQL),
    (dashboard.watchlist_unresolved_symbols, dashboard.WATCHLIST_UNRESOLVED_SYMBOLS_SQL),
    (dashboard.watchlist_lowest_volatility, dashboard.WATCHLIST_LOWEST_VOLATILITY_SQL),
    (dashboard.watchlist_market_cap_share, dashboard.WATCHLIST_MARKET_CAP_SHARE_SQL),
    (dashboard.watchlist_pe_vs_pb, dashboard.WATCHLIST_PE_VS_PB_SQL),
    (history.consolidate_price_history, history.CONSOLIDATE_PRICE_HISTORY_SQL),
    (history.technical_indicators_history, history.TECHNICAL_INDICATORS_HISTORY_SQL),
    (history.indicator_history_as_of, history.INDICATOR_HISTORY_AS_OF_SQL),
    (history.trailing_year_bars, history.TRAILING_YEAR_BARS_SQL),
    (history.least_volatile_past_year, history.LEAST_VOLATILE_PAST_YEAR_SQL),
    (history.fundamentals_latest, history.FUNDAMENTALS_LATEST_SQL),
    (history.latest_indicators, history.LATEST_INDICATORS_SQL),
    (research.point_in_time_fundamentals, research.POINT_IN_TIME_FUNDAMENTALS_SQL),
    (research.split_adjusted_history, research.SPLIT_ADJUSTED_HISTORY_SQL),
    (research.crossover_backtest, research.CROSSOVER_BACKTEST_SQL),
    (research.tick_indicators, research.TICK_INDICATORS_SQL),
    (market.risk_and_return_past_year, market.RISK_AND_RETURN_PAST_YEAR_SQL),
    (market.benchmark_comparison, market.BENCHMARK_COMPARISON_SQL),
    (market.watchlist_performance, market.WATCHLIST_PERFORMANCE_SQL),
    (market.price_outliers, market.PRICE_OUTLIERS_SQL),
    (marts.publish_mart_releases, marts.PUBLISH_MART_RELEASES_SQL),
    (research.technical_indicators_in_parts, history.TECHNICAL_INDICATORS_HISTORY_SQL),
    (marts.ticker_overview, marts.TICKER_OVERVIEW_SQL),
    (marts.dashboard_extract, marts.DASHBOARD_EXTRACT_SQL),
    (streams.stream_ingest_bronze, ingest.BACKFILL_BRONZE_SNAPSHOTS_SQL),
    (streams.stream_consolidate_history, history.CONSOLIDATE_PRICE_HISTORY_SQL),
    (streams.stream_indicator_refresh, history.TECHNICAL_INDICATORS_HISTORY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("report,sql", REPORTS, ids=[f.__name__ for f, _ in REPORTS])
def test_report_matches_sql(spark, warehouse, scale, report, sql):
    src = landing(scale)
    kwargs = {"warehouse": warehouse} if "warehouse" in inspect.signature(report).parameters else {}
    assert_same(report(spark, src, **kwargs), duck(src), sql, rel=1e-9)
