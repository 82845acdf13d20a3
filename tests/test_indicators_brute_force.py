"""Indicators on random series (with NULL closes) against a plain Python version."""

from __future__ import annotations

import datetime as dt
import math
import random

from tickerlake.operators.indicators import with_indicators


def _mean(xs):
    vals = [x for x in xs if x is not None]
    return sum(vals) / len(vals) if vals else None


def _sample_std(xs):
    vals = [x for x in xs if x is not None]
    if len(vals) < 2:
        return 0.0
    m = sum(vals) / len(vals)
    return math.sqrt(sum((x - m) ** 2 for x in vals) / (len(vals) - 1))


def _brute(closes):
    out, gains, losses = [], [], []
    for i, c in enumerate(closes):
        prev = closes[i - 1] if i > 0 else None
        change = c - prev if c is not None and prev is not None else None
        gains.append(change if change is not None and change > 0 else 0.0)
        losses.append(-change if change is not None and change < 0 else 0.0)
        g, lo = sum(gains) / len(gains), sum(losses) / len(losses)
        rs = g if lo == 0 else g / lo
        out.append((_mean(closes[max(0, i - 4):i + 1]), _mean(closes[max(0, i - 19):i + 1]),
                    _mean(closes[max(0, i - 49):i + 1]), _sample_std(closes[max(0, i - 29):i + 1]),
                    100.0 - 100.0 / (1.0 + rs)))
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_random_series_match_brute_force(spark):
    rng = random.Random(11)
    series, rows = {}, []
    for t in range(12):
        n = rng.randint(1, 90)
        closes = [None if rng.random() < 0.15 else round(rng.uniform(1, 500), 2) for _ in range(n)]
        series[f"R{t}"] = closes
        day = dt.datetime(2024, 1, 1, 5)
        for c in closes:
            day += dt.timedelta(days=rng.choice([1, 1, 3]))
            rows.append((f"R{t}", day, c))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "Ticker string, Date timestamp, Close double").repartition(4)
    got = {}
    for r in with_indicators(df).collect():
        got.setdefault(r.Ticker, []).append((r.Date, (r.Moving_Avg_5, r.Moving_Avg_20, r.Moving_Avg_50,
                                                      r.Volatility_30d, r.RSI_14)))
    for ticker, closes in series.items():
        values = [v for _, v in sorted(got[ticker])]
        for mine, expected in zip(values, _brute(closes), strict=True):
            assert all(_close(a, b) for a, b in zip(mine, expected)), (ticker, mine, expected)
