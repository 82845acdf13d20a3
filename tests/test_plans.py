"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

from conftest import landing

from tickerlake.operators import history as hist
from tickerlake.operators import marts, pages
from tickerlake.operators.bronze import bronze_rows
from tickerlake.operators.indicators import with_indicators
from tickerlake.plans import dashboard, reports
from tickerlake.plans import marts as mart_jobs
from tickerlake.sources import landings
from tickerlake.sources.landings import Landings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _window_inputs(plan: str) -> list[str]:
    """Exchanges directly feeding the window operators (between the top window and the next scan/join)."""
    lines = plan.splitlines()
    first = next(i for i, line in enumerate(lines) if "Window [" in line)
    out = []
    for line in lines[first:]:
        if re.search(r"Join|Aggregate", line):
            break
        if "Exchange" in line:
            out.append(line.strip())
    return out


def test_indicators_plan_one_exchange_by_ticker(spark):
    land = Landings.read(spark, landing("sf0.001"))
    plan = _plan(with_indicators(hist.consolidate(land).select("Ticker", "Date", "Close")))
    assert plan.count("Window [") == 2
    feeding = _window_inputs(plan)
    assert len(feeding) == 1 and "hashpartitioning(Ticker" in feeding[0], feeding


def test_session_gaps_tell_bars_apart_without_their_prices(spark):
    plan = _plan(reports.exchange_session_gaps(spark, landing("sf0.001")))
    assert "HashAggregate(keys=[Ticker" in plan and "Close" not in plan


def test_each_page_is_parsed_once(spark):
    web_pages = landings.web_pages(spark, landing("sf0.001"))
    by_year = pages.companies_by_year(pages.section_rows(web_pages))
    changes = pages.ticker_list_changes(pages.ticker_list(pages.html_table_cells(web_pages)), web_pages)
    for report in (by_year, pages.rankings_grid(by_year), pages.rankings_csv_lines(by_year), changes):
        assert _plan(report).count("MapInPandas") == 1


def test_market_data_plans_stay_in_the_jvm(spark):
    land = Landings.read(spark, landing("sf0.001"))
    silver = dashboard.run_silver(land, "20261207")
    for df in (silver, hist.consolidate(land), marts.price_mart(silver)):
        assert not re.search(r"Python|ArrowEval|MapInPandas", _plan(df))


def test_scans_read_only_needed_columns_and_push_run_filters(spark):
    land = Landings.read(spark, landing("sf0.001"))
    plan = _plan(marts.price_mart(dashboard.run_silver(land, "20261207")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("run_date" in s and "PushedFilters: [" in s and "EqualTo(run_date" in s for s in scans)
    # The fundamentals JSON is not read when only prices are used.
    assert not any(re.search(r"\binfo#", s) for s in scans)
    assert not any("Dividends" in s for s in scans)


def test_mart_lookup_prunes_date_partitions(spark, warehouse):
    src = landing("sf0.001")
    df = mart_jobs.price_window_lookup(spark, src, tickers=["QAUN"], start_date="2026-06-01",
                                       end_date="2026-06-30", warehouse=warehouse)
    scan = next(line for line in _plan(df).splitlines() if "FileScan parquet" in line)
    assert "(Date#" in scan.split("PartitionFilters: [")[1].split("]")[0]
    assert ">= 2026-06-01" in scan and "<= 2026-06-30" in scan
    assert "EqualTo(Ticker,QAUN)" in scan.split("PushedFilters: [")[1]
    assert all(r.Date.month == 6 and r.Ticker == "QAUN" for r in df.collect())


def test_bronze_dedup_is_a_hash_aggregate(spark):
    land = Landings.read(spark, landing("sf0.001"))
    dedup = [line for line in _plan(bronze_rows(land, ["20261207"])).splitlines()
             if "Aggregate" in line and "_landed" in line]
    assert dedup and all("HashAggregate" in line for line in dedup)


def test_price_plans_never_parse_payloads(spark):
    land = Landings.read(spark, landing("sf0.001"))
    plan = _plan(marts.price_mart(dashboard.run_silver(land, "20261207")))
    assert "from_json" not in plan


def _partial_below(plan: str, exchange: str) -> bool:
    """True when the operator right under the given exchange is a partial aggregate."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if exchange in line:
            below = next((x for x in lines[i + 1:] if x.strip()), "")
            return "Aggregate" in below and "partial_" in below
    return False


def test_hot_keys_are_reduced_before_their_shuffles(spark):
    land = Landings.read(spark, landing("sf0.001"))
    plan = _plan(hist.consolidate(land))
    # Every batch refetches the benchmark's (Ticker, Date): merge map-side first.
    assert _partial_below(plan, "Exchange hashpartitioning(Ticker")
    # Bars are reduced to one row per response before acceptance joins them.
    assert _partial_below(plan, "Exchange hashpartitioning(batch_id")
