"""Hand-worked indicator cases and properties of the per-ticker windows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tickerlake.operators.indicators import with_gain_loss, with_indicators, with_price_change

# Each case: one ticker's closes in date order and the expected values on its
# last row (Moving_Avg_5, Moving_Avg_20, Moving_Avg_50, Volatility_30d, RSI_14).
CASES = {
    "first_row": ([10.0], (10, 10, 10, 0, 0)),
    "divisor_one": ([10.0, 12.0], (11, 11, 11, 1.414214, 50)),
    "price_scale": ([100.0, 120.0], (110, 110, 110, 14.142136, 90.909091)),
    "sample_dev": ([10.0, 12.0, 11.0], (11, 11, 11, 1, 66.666667)),
    "slides": ([10.0, 12.0, 11.0, 11.0, 15.0, 14.0], (12.6, 12.166667, 12.166667, 1.940790, 75)),
    "flat": ([7.0, 7.0, 7.0], (7, 7, 7, 0, 0)),
    "losses_only": ([9.0, 8.0, 7.0], (8, 8, 8, 1, 0)),
    "null_hides_move": ([10.0, None, 14.0], (12, 12, 12, 2.828427, 0)),
    "only_null": ([None], (None, None, None, 0, 0)),
    "one_to_sixty": ([float(i) for i in range(1, 61)], (58, 50.5, 35.5, 8.803408, 49.579832)),
    "old_loss_counts": ([20.0] + [float(i) for i in range(10, 30)], (27, 19.5, 19.523810, 5.767313, 65.517241)),
}


def _bars(spark):
    rows = []
    rng = random.Random(7)
    for name, (closes, _) in CASES.items():
        day = dt.datetime(2025, 1, 1, 5, 0)
        for close in closes:
            day += dt.timedelta(days=rng.choice([1, 1, 2, 3]))  # gaps between dates
            rows.append((name, day, close))
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "Ticker string, Date timestamp, Close double").repartition(3)


def _close(a, b):
    if b is None:
        return a is None
    return a is not None and math.isclose(a, b, abs_tol=1e-6)


def test_hand_worked_cases(spark):
    out = with_indicators(_bars(spark))
    last = (out.groupBy("Ticker").agg(F.max(F.struct("Date", "Moving_Avg_5", "Moving_Avg_20", "Moving_Avg_50",
                                                     "Volatility_30d", "RSI_14")).alias("r"))
               .select("Ticker", "r.*").collect())
    got = {r.Ticker: (r.Moving_Avg_5, r.Moving_Avg_20, r.Moving_Avg_50, r.Volatility_30d, r.RSI_14) for r in last}
    assert set(got) == set(CASES)
    for name, (_, expected) in CASES.items():
        assert all(_close(a, b) for a, b in zip(got[name], expected)), (name, got[name], expected)


def test_row_count_and_columns_preserved(spark):
    bars = _bars(spark)
    out = with_indicators(bars)
    assert out.count() == bars.count()
    assert out.columns == bars.columns + ["Moving_Avg_5", "Moving_Avg_20", "Moving_Avg_50",
                                          "Volatility_30d", "RSI_14"]


def test_gain_loss_never_negative_zero_and_rsi_in_range(spark):
    steps = with_gain_loss(with_price_change(_bars(spark))).collect()
    for r in steps:
        assert math.copysign(1.0, r.Gain) == 1.0 and math.copysign(1.0, r.Loss) == 1.0
        assert 0.0 <= r.RSI_14 <= 100.0
        if r.Price_Change is None:
            assert r.Gain == 0.0 and r.Loss == 0.0


def test_later_bars_never_change_earlier_rows_and_tickers_are_independent(spark):
    bars = _bars(spark)
    full = {(r.Ticker, r.Date): r for r in with_indicators(bars).collect()}
    cut = dt.datetime(2025, 1, 20)
    # Drop later bars of one ticker and every bar of another.
    partial = bars.where(~((F.col("Ticker") == "one_to_sixty") & (F.col("Date") > F.lit(cut))))
    partial = partial.where(F.col("Ticker") != "slides")
    for r in with_indicators(partial).collect():
        assert r == full[(r.Ticker, r.Date)]


@pytest.mark.parametrize("seed", [1, 2])
def test_input_order_does_not_matter(spark, seed):
    bars = _bars(spark)
    a = sorted(with_indicators(bars).collect())
    b = sorted(with_indicators(bars.orderBy(F.rand(seed)).repartition(5)).collect())
    assert a == b
