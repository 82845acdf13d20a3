"""Watchlist resolution against a brute-force Python version (rows made up for the test)."""

from __future__ import annotations

import datetime as dt

from tickerlake.operators import dashboard as dash
from tickerlake.schemas import WATCHLISTS

T = dt.datetime(2026, 1, 1)
TYPED = [(1, "Core", "aaa", T), (1, "Core", " AAA ", T), (1, "Core", "AAA", T), (1, "Core", "zzz", T),
         (1, "Core", "zzz", T), (2, "Idx", "^mkt", T), (2, "Idx", "\tbbb.t\n", T), (2, "Idx", "", T),
         (3, "Nope", "qqq", T)]
MART = ["AAA", "^MKT", "BBB.T", "CCC"]


def _brute(rows):
    members, unresolved = set(), {}
    for wid, _, sym, _ in rows:
        norm = sym.strip().upper()
        if norm in MART:
            members.add((wid, norm))
        else:
            unresolved[(wid, sym, norm)] = unresolved.get((wid, sym, norm), 0) + 1
    return members, unresolved


def test_members_and_unresolved_match_brute_force(spark):
    lists = spark.createDataFrame(TYPED, WATCHLISTS)
    prices = spark.createDataFrame([(t, dt.date(2026, 1, 2), 1.0) for t in MART],
                                   "Ticker string, Date date, Close double")
    members, unresolved = _brute(TYPED)
    assert {tuple(r) for r in dash.watchlist_members(lists, prices).collect()} == members
    got = {(r.watchlist_id, r.symbol, r.normalized): r.entries
           for r in dash.watchlist_unresolved_symbols(lists, prices).collect()}
    assert got == unresolved
