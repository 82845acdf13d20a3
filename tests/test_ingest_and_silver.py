"""Acceptance, rejects, bronze cleaning, silver fills and mart dates on built rows."""

from __future__ import annotations

import datetime as dt
import math

from landing_rows import FETCHED, bar, info, landings, request

from tickerlake.functions.columns import truncate_to_millis
from tickerlake.operators import bronze, marts
from tickerlake.operators.acceptance import rejects, request_outcomes
from tickerlake.operators.bronze import bronze_rows, fundamentals_payload
from tickerlake.operators.silver import to_silver
from tickerlake.plans.ingest import backfill_runs
from tickerlake.schemas import BRONZE, BRONZE_TABLE
from tickerlake.sources import warehouse as wh

COMPLETE = {"marketCap": 2000, "trailingPE": 12.5, "priceToBook": 3.0, "trailingAnnualDividendYield": 0.01,
            "trailingEps": -1.5, "fiftyTwoWeekHigh": 99.0, "fiftyTwoWeekLow": 1.0, "longName": "Made Up Co"}
LATER = FETCHED + dt.timedelta(minutes=5)


def _scenario(spark):
    bars = [
        # AAA: two responses; the later one (batch 2) wins. Batch 1 repeats a row exactly.
        bar("AAA", 1, 10.0, 1), bar("AAA", 1, 10.0, 1), bar("AAA", 2, 11.0, 1),
        bar("AAA", 1, 20.0, 2, fetched=LATER), bar("AAA", 2, 21.0, 2, fetched=LATER),
        bar("DDD", 1, 5.0, 1),                       # fundamentals call failed
        bar("EEE", 1, 6.0, 1),                       # no fundamentals payload landed
        bar("FFF", 1, 10.0, 1), bar("FFF", 2, 12.0, 1),   # empty payload
        bar("GGG", 1, 7.0, 1),                       # NaN / Infinity / null tokens
        bar("HHH", 1, float("nan"), 1, volume=3_000_000_000),
        bar("III", 1, 1.0, 3), bar("III", 1, 2.0, 4),     # same arrival: larger batch wins
        bar("OLD", 1, 1.0, 9, run="20261204"),            # another run
    ]
    infos = [
        info("AAA", 1, COMPLETE), info("AAA", 2, COMPLETE),
        info("DDD", 1, None, error="HTTP 500 (made up)"),
        info("FFF", 1, {}),
        info("GGG", 1, '{"marketCap": NaN, "trailingPE": Infinity, "priceToBook": null, "trailingEps": -Infinity}'),
        info("HHH", 1, COMPLETE), info("III", 3, COMPLETE), info("III", 4, COMPLETE),
        info("OLD", 9, COMPLETE, run="20261204"),
    ]
    requests = [
        request(1, "AAA", 1), request(2, "AAA", 2), request(3, "BBB", 1, error="No data found (made up)"),
        request(4, "CCC", 1), request(5, "DDD", 1), request(6, "EEE", 1), request(7, "FFF", 1),
        request(8, "GGG", 1), request(9, "HHH", 1), request(10, " aaa ", 1), request(11, "III", 3),
        request(12, "III", 4), request(13, "OLD", 9, run="20261204"),
    ]
    return landings(spark, bars, infos, requests)


def test_bronze_keeps_latest_accepted_response(spark):
    rows = {(r.Ticker, r.Date.day): r for r in bronze_rows(_scenario(spark), ["20261207"]).collect()}
    assert set(rows) == {("AAA", 1), ("AAA", 2), ("FFF", 1), ("FFF", 2), ("GGG", 1), ("HHH", 1), ("III", 1)}
    assert rows[("AAA", 1)].Close == 20.0 and rows[("AAA", 2)].Close == 21.0
    assert rows[("III", 1)].Close == 2.0
    assert rows[("HHH", 1)].Close is None and rows[("HHH", 1)].Volume == 3_000_000_000
    g = rows[("GGG", 1)]
    assert g.Market_Cap is None and g.PE_Ratio == math.inf and g.PB_Ratio is None and g.EPS == -math.inf
    assert rows[("AAA", 1)].EPS == -1.5 and rows[("AAA", 1)].Market_Cap == 2000.0
    assert all(r.run_date == "20261207" for r in rows.values())


def test_more_bars_are_written_by_more_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(bronze, "TASK_BARS", 1)
    land = _scenario(spark)
    backfill_runs(land, str(tmp_path))
    assert len(list((tmp_path / BRONZE_TABLE / "run_date=20261207").glob("*.parquet"))) > 1
    written = wh.read_runs(spark, str(tmp_path), BRONZE_TABLE, BRONZE)
    assert sorted(map(str, written.collect())) == sorted(map(str, bronze_rows(land).collect()))


def test_rejects_reasons(spark):
    land = _scenario(spark).for_runs(["20261207"])
    out = {r.request_id: (r.reason, r.error) for r in
           rejects(request_outcomes(land.requests, land.info, land.bars)).collect()}
    assert out == {
        3: ("history_error", "No data found (made up)"),
        4: ("empty_history", None),
        5: ("info_error", "HTTP 500 (made up)"),
        6: ("info_error", None),
        10: ("empty_history", None),
    }


def test_payload_parsing(spark):
    rows = {(r.batch_id, r.Ticker): r for r in fundamentals_payload(_scenario(spark).info).collect()}
    assert rows[(1, "DDD")].Market_Cap is None
    assert rows[(1, "FFF")].PE_Ratio is None
    assert rows[(1, "AAA")]["52_Week_High"] == 99.0
    assert len(rows) == 9


def test_silver_fills_and_marts(spark):
    bronze = bronze_rows(_scenario(spark), ["20261207"]).drop("run_date")
    silver = {(r.Ticker, r.Date): r for r in to_silver(bronze).collect()}
    f1 = silver[("FFF", "2026-12-01 05:00:00")]
    f2 = silver[("FFF", "2026-12-02 05:00:00")]
    assert (f1.Market_Cap, f1.PE_Ratio, f1.PB_Ratio, f1.Dividend_Yield, f1.EPS) == (0.0,) * 5
    assert f1["52_Week_High"] == 10.0 and f2["52_Week_Low"] == 12.0
    assert silver[("GGG", "2026-12-01 05:00:00")].PE_Ratio == math.inf
    fund = marts.fundamentals_mart(to_silver(bronze)).where("Ticker = 'FFF'").collect()
    assert len({tuple(r) for r in fund}) == 2
    assert len(to_silver(bronze).columns) == 19


def test_dates_text_and_days(spark):
    rows = [("NYC", dt.datetime(2025, 3, 3, 5, 0), 1.0), ("NYD", dt.datetime(2025, 3, 10, 4, 0), 1.0),
            ("TKO.T", dt.datetime(2025, 3, 2, 15, 0), 1.0), ("LON.L", dt.datetime(2025, 6, 1, 23, 0), 1.0),
            ("MS", dt.datetime(2025, 3, 3, 5, 0, 0, 123999), 1.0)]
    df = spark.createDataFrame(rows, "Ticker string, Date timestamp, Close double")
    for c in ["Open", "High", "Low"]:
        df = df.withColumn(c, df.Close)
    df = df.withColumn("Volume", df.Close.cast("long"))
    for c in ["Market_Cap", "PE_Ratio", "PB_Ratio", "Dividend_Yield", "EPS", "52_Week_High", "52_Week_Low"]:
        df = df.withColumn(c, df.Close * 0)
    silver = to_silver(df)
    text = {r.Ticker: r.Date for r in silver.collect()}
    assert text["NYC"] == "2025-03-03 05:00:00" and text["NYD"] == "2025-03-10 04:00:00"
    utc = {r.Ticker: r.Date for r in marts.price_mart(silver).collect()}
    local = {r.Ticker: r.Date for r in marts.price_mart_local_dates(silver).collect()}
    assert utc["TKO.T"] == dt.date(2025, 3, 2) and local["TKO.T"] == dt.date(2025, 3, 3)
    assert utc["LON.L"] == dt.date(2025, 6, 1) and local["LON.L"] == dt.date(2025, 6, 2)
    assert utc["NYC"] == local["NYC"] == dt.date(2025, 3, 3)
    ms = df.where("Ticker = 'MS'").select(truncate_to_millis("Date").alias("d")).first().d
    assert ms.microsecond == 123000


def test_payload_values_that_are_not_numbers(spark):
    # Payload texts made up for the test: quoted numbers and special strings,
    # a nested object, a boolean, a differently cased key and a huge integer.
    text = ('{"marketCap": "Infinity", "trailingPE": "12.5", "priceToBook": {"x": 1}, '
            '"trailingAnnualDividendYield": true, "TrailingEps": 3, "trailingEps": 123456789012345678901, '
            '"fiftyTwoWeekHigh": "NaN", "fiftyTwoWeekLow": -Infinity}')
    land = landings(spark, [], [info("ZZZ", 1, text)], [])
    r = fundamentals_payload(land.info).first()
    assert (r.Market_Cap, r.PE_Ratio, r.PB_Ratio, r.Dividend_Yield) == (None, None, None, None)
    assert r.EPS == 1.2345678901234568e20 and r["52_Week_High"] is None and r["52_Week_Low"] == -math.inf
