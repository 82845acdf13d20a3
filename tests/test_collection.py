"""From a day's constituent pages to fetched, landed and ingested tickers. Pages and quotes are made up for the test."""

from __future__ import annotations

import datetime as dt
import sys

import pytest
from landing_rows import bar, info, request, write_landings
from pyspark import cloudpickle
from test_provider import MadeUpProvider

from tickerlake.plans import collection, ingest
from tickerlake.schemas import FETCH_REQUESTS, LISTED_BRONZE_TABLE, WEB_PAGES
from tickerlake.sources import warehouse as wh
from tickerlake.sources.landings import Landings
from tickerlake.sources.provider import ArchivedQuotes, with_archive

cloudpickle.register_pickle_by_value(sys.modules["test_provider"])


def page(number, day, symbols, hour=12):
    rows = "".join(f"<tr><td>{place}</td><td>{symbol}</td></tr>" for place, symbol in enumerate(symbols))
    return (number, f"https://lists.example/{number}", 200, dt.datetime(2026, 12, day, hour), "text/html", f"<table><tr><td>#</td></tr>{rows}</table>")


@pytest.fixture
def area(spark, warehouse):
    """Lists of three days; only the 4th and the 7th were followed by a run."""
    folder = write_landings(
        spark, f"{warehouse}/landing",
        [bar("GOOD", 1, 10.0, 1), bar("GONE", 1, 8.0, 1), bar("GOOD", 1, 9.0, 2, run="20261204"), bar("GAPPY", 1, 5.0, 2, run="20261204")],
        [info("GOOD", 1, {"marketCap": 1}), info("GONE", 1, {}), info("GOOD", 2, {}, run="20261204"), info("GAPPY", 2, None, run="20261204", error="made up")],
        [request(1, "GOOD", 1), request(2, "GONE", 1), request(3, "DOWN", 1, error="made up"), request(4, "DOWN", 1, error="made up"),
         request(5, "GOOD", 2, run="20261204"), request(6, "GAPPY", 2, run="20261204")])
    pages = [page(1, 7, ["GOOD", "DOWN", "", "GOOD"]), page(2, 7, ["DOWN", "NEW", "good"], hour=23), page(3, 4, ["GAPPY"]), page(4, 5, ["GOOD"], hour=0)]
    spark.createDataFrame(pages, WEB_PAGES).write.parquet(f"{folder}/web_pages.parquet")
    return folder


def test_worklist_counts_requests_of_the_lists_own_day(spark, area):
    found = {(row.run_date, row.Ticker): (row.period, row.attempts, row.accepted) for row in collection.listed_fetch_worklist(spark, area).collect()}
    assert found == {("20261207", "GOOD"): ("1y", 1, True), ("20261207", "DOWN"): ("1y", 2, False), ("20261207", "NEW"): ("1y", 0, False),
                     ("20261207", "good"): ("1y", 0, False), ("20261204", "GAPPY"): ("1y", 1, False), ("20261205", "GOOD"): ("1y", 0, False)}


def test_open_tickers_go_from_the_page_to_bronze(spark, area, warehouse):
    fetched = f"{warehouse}/fetched"
    collection.fetch_listed(spark, area, MadeUpProvider(), fetched, tasks=2, threads=2)
    requests = spark.read.parquet(f"{fetched}/fetch_requests.parquet").collect()
    assert sorted((str(row.run_date), row.Ticker) for row in requests) == [
        ("20261204", "GAPPY"), ("20261205", "GOOD"), ("20261207", "DOWN"), ("20261207", "NEW"), ("20261207", "good")]
    assert len({row.request_id for row in requests} | {1, 2, 3, 4, 5, 6}) == 11 and min(row.batch_id for row in requests) > 2
    assert len({(row.batch_id, row.run_date) for row in requests}) == len({row.batch_id for row in requests}) == 3
    bronze = ingest.backfill_bronze_snapshots(spark, fetched, warehouse=f"{warehouse}/lake")
    assert {(row.run_date, row.Ticker) for row in bronze.collect()} == {("20261204", "GAPPY"), ("20261205", "GOOD"), ("20261207", "good")}


def test_only_listed_tickers_are_ingested_and_old_snapshots_stay(spark, area, warehouse):
    lake = f"{warehouse}/lake"
    found = collection.ingest_listed_tickers(spark, area, warehouse=lake).collect()
    assert [(row.run_date, row.Ticker, row.Close, row.Market_Cap) for row in found] == [("20261207", "GOOD", 10.0, 1.0)]
    empty = write_landings(spark, f"{warehouse}/later", [bar("GOOD", 1, 1.0, 3)], [info("GOOD", 3, {})], [request(1, "GOOD", 3)])
    spark.createDataFrame([page(1, 6, ["GOOD"])], WEB_PAGES).write.parquet(f"{empty}/web_pages.parquet")  # the list of another day
    assert collection.ingest_listed_tickers(spark, empty, warehouse=lake).count() == 0
    assert spark.read.parquet(wh.table_path(lake, LISTED_BRONZE_TABLE)).count() == 1


def test_gaps_are_filled_from_responses_of_other_runs(spark, area, warehouse):
    found = {(row.run_date, row.Ticker): (row.bars, row.reason) for row in collection.replay_listed_fetch(spark, area, warehouse=f"{warehouse}/lake").collect()}
    assert found == {("20261205", "GOOD"): (1, None), ("20261204", "GAPPY"): (1, "info_error"),
                     **{("20261207", ticker): (0, "empty_history") for ticker in ("DOWN", "NEW", "good")}}


def test_archived_history_keeps_the_latest_bars_of_the_period(spark, warehouse):
    year = [dt.datetime(2025, 12, 1, 5) + dt.timedelta(days=n) for n in range(0, 400, 10)]
    late = dt.datetime(2026, 12, 8)
    folder = write_landings(spark, warehouse, [*(bar("AAA", when, 1.0, 1) for when in year), bar("AAA", year[-1], 2.0, 2, fetched=late), bar("BBB", 1, 3.0, 1)],
                            [info("AAA", 1, '{"marketCap": NaN}'), info("AAA", 2, {"marketCap": 5}, fetched=late)], [request(1, "AAA", 1)])
    quotes = ArchivedQuotes(folder)
    month, all_bars = quotes.history("AAA", "1mo"), quotes.history("AAA", "2y")
    assert (len(month), len(all_bars), all_bars["Close"].iloc[-1], quotes.info("AAA")) == (3, len(year), 2.0, {"marketCap": 5})
    assert quotes.history("CCC", "1y").empty
    with pytest.raises(LookupError):
        quotes.info("BBB")


def test_requests_carry_the_archive_of_their_ticker(spark, warehouse):
    late = dt.datetime(2026, 12, 8)
    folder = write_landings(spark, warehouse, [bar("AAA", 1, 1.0, 1), bar("AAA", 1, 2.0, 2, fetched=late), bar("AAA", 2, None, 1), bar("BBB", 1, 3.0, 1)],
                            [info("AAA", 1, {"marketCap": 1}), info("AAA", 2, {"marketCap": 5}, fetched=late), info("AAA", 3, None, error="made up", fetched=late)],
                            [request(1, "AAA", 1)])
    asked = spark.createDataFrame([(number, 9, "20261207", ticker, late, "1y", None) for number, ticker in enumerate(["AAA", "BBB", "CCC", "AAA"])], FETCH_REQUESTS)
    landed = Landings.read(spark, folder)
    rows = [row.asDict(recursive=True) for row in with_archive(asked, landed.bars, landed.info).orderBy("request_id").collect()]
    first, second, third, again = (ArchivedQuotes("no-such-folder").for_request(row) for row in rows)
    for quotes in (first, again):
        assert (list(quotes.history("AAA", "1y")["Close"]), quotes.info("AAA")) == ([2.0, None], {"marketCap": 5})
    assert list(second.history("BBB", "1y")["Close"]) == [3.0] and third.history("CCC", "1y").empty
    with pytest.raises(LookupError):
        second.info("BBB")
