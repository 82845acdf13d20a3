"""Comparisons with the benchmark, watchlist values, outliers and trades on hand-worked rows (all made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from tickerlake.operators.performance import benchmark_comparison, growth, watchlist_performance
from tickerlake.operators.quality import price_outliers
from tickerlake.operators.ticks import ticks

NAN, INF = float("nan"), float("inf")


def day(n):
    """A moment of trading in New York, n days after the first."""
    return dt.datetime(2026, 12, 1, 15) + dt.timedelta(days=n)


def bars(spark, series):
    """``series`` holds closes by ticker; a pair is a close and a dividend, and None a day without a bar."""
    rows = [(ticker, day(n), *(value if isinstance(value, tuple) else (value, 0.0)))
            for ticker, values in series.items() for n, value in enumerate(values) if value is not None]
    return spark.createDataFrame(rows, "Ticker string, Date timestamp, Close double, Dividends double")


def test_returns_are_taken_between_shared_days(spark):
    rows = bars(spark, {"MARKET": [100.0, 110.0, 99.0, 99.0], "TWICE": [10.0, 12.0, 9.6, 9.6], "FLAT": [5.0, 5.0, 5.0, 5.0],
                        "GAPS": [10.0, None, -1.0, 20.0], "ONCE": [None, 7.0], "INF": [INF, 7.0, NAN, 7.0]})
    found = {row.Ticker: tuple(row)[1:] for row in benchmark_comparison(rows, "MARKET").collect()}
    assert found["TWICE"] == pytest.approx((3, 2.0, 1.0, 0.96 - 0.99))
    assert found["FLAT"] == (3, pytest.approx(0), None, pytest.approx(0.01))
    assert found["GAPS"] == (1, None, None, pytest.approx(2 - 0.99))
    assert found["INF"] == (1, None, None, pytest.approx(1 - 0.9)) and set(found) == {"TWICE", "FLAT", "GAPS", "INF"}
    assert benchmark_comparison(rows, "NONE").count() == 0


def test_a_watchlist_holds_cash_until_a_member_is_listed(spark):
    rows = bars(spark, {"MARKET": [50.0, None, 100.0, 75.0], "OLD": [10.0, 20.0, (20.0, 1.0), None], "NEW": [None, None, 4.0, 2.0],
                        "BAD": [NAN, None, None, None]})
    members = spark.createDataFrame([(1, "OLD"), (1, "NEW"), (2, "NEW"), (3, "BAD"), (4, "NONE")], "watchlist_id long, Ticker string")
    found = {(row.watchlist_id, row.Date.day): tuple(row)[2:] for row in watchlist_performance(members, growth(rows), "MARKET").collect()}
    assert found == {
        (1, 1): (2, 1.0, 1.0), (1, 2): (2, 1.5, 1.0), (1, 3): (2, pytest.approx((2.1 + 1) / 2), 2.0), (1, 4): (2, pytest.approx((2.1 + 0.5) / 2), 1.5),
        (2, 3): (1, 1.0, 1.0), (2, 4): (1, 0.5, 0.75), (3, 1): (1, 1.0, 1.0)}
    assert {row.benchmark for row in watchlist_performance(members, growth(rows), "NONE").collect()} == {None}


def test_a_move_far_from_the_median_is_an_outlier(spark):
    closes = {"JUMPS": [100.0, 101.0, 103.02, 206.04, 210.1608, None, 210.1608, NAN, 5.0], "STILL": [3.0, 3.0, 3.0, 9.0]}
    rows = bars(spark, closes).select("Ticker", "Date", "Close")
    found = {(row.Ticker, (row.Date - day(0)).days): (row.move, row.score, row.outlier) for row in price_outliers(rows).collect()}
    # Moves 0.01, 0.02, 1, 0.02 and 0: their median is 0.02, and the median distance from it 0.01.
    assert found["JUMPS", 3] == (pytest.approx(1.0), pytest.approx(0.6745 * 98), True)
    assert found["JUMPS", 1] == (pytest.approx(0.01), pytest.approx(0.6745), False)
    assert found["JUMPS", 0] == found["JUMPS", 7] == found["JUMPS", 8] == (None, None, False)
    assert found["STILL", 3] == (pytest.approx(2.0), None, False) and len(found) == 12


def test_only_finite_values_with_a_time_and_a_type_are_trades(spark):
    rows = [(1, day(0), "a", 2.0), (1, day(0), "a", 3.0), (1, day(0), "A", 1.0), (2, day(0), "a", NAN), (3, day(0), "a", -INF),
            (4, None, "a", 1.0), (5, day(0), None, 1.0), (6, day(0), "a", None), (7, day(1), "a", -1.0)]
    found = ticks(spark.createDataFrame(rows, "event_id long, ts timestamp, event_type string, value double"))
    assert sorted((row.Ticker, row.event_id, row.Close) for row in found.collect()) == [("A", 1, 1.0), ("a", 1, 3.0), ("a", 7, -1.0)]
