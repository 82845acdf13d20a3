"""Ticker lists and yearly rankings from hand-written pages (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

from tickerlake.operators import pages as pg
from tickerlake.plans.pages import export_rankings_csv
from tickerlake.schemas import WEB_PAGES

TICKER_PAGE = """<html><body><table>
  <tr><td>0</td><td>SKIPPED</td></tr>
  <tr><td>1</td><td> <a href="/a">AAA</a>&nbsp;</td></tr>
  <tr><td colspan="2">advert</td></tr>
  <tr><td>2</td><td>BB.B</td></tr>
  <tr><td>3</td><td></td></tr>
  <tr><td>4</td><td>
     <b>AAA</b><br>
  </td></tr>
</table>
<table><tr><th>No.</th></tr><tr><td>1</td><td>IGNORED</td></tr></table></body></html>"""

RANKING_PAGE = """<section id="1988y"><div class="bar" title="1. Too Early"></div></section>
<section id="1989y">
  <div class="bar" title="1. Alder Oil"></div>
  <div class="bar" title=""></div>
  <div class="bar wide" title="7. J.B. Birch"></div>
  <div class="toolbar" title="3. Not A Bar"></div>
</section>
<section id="1991y"><div class="bar" title="1. Cedar &amp; Co."></div></section>
<section id="1991y"><div class="bar" title="1. Repeated Section"></div></section>
<section id="1992y"></section>
<section id="1993"><div class="bar" title="1. No Suffix"></div></section>"""

LONG_PAGE = "<table><tr><th>#</th></tr>" + "".join(
    f"<tr><td>{i}</td><td>T{i:03d}</td></tr>" for i in range(1, 61)) + "</table>"

T0 = dt.datetime(2026, 12, 1)


def _pages(spark, rows):
    return spark.createDataFrame(rows, WEB_PAGES)


def _page(pid, html, status=200, url="https://made-up.example/list", hours=0):
    return (pid, url, status, T0 + dt.timedelta(hours=hours), "text/html", html)


def test_ticker_list_rules(spark):
    pages = _pages(spark, [_page(1, TICKER_PAGE), _page(2, LONG_PAGE, url="u2"),
                           _page(3, TICKER_PAGE, status=404, url="u3"), _page(4, "<p>no table</p>", url="u4"),
                           _page(5, None, status=500, url="u5")])
    got = pg.ticker_list(pg.html_table_cells(pages)).orderBy("page_id", "position").collect()
    first = [(r.position, r.Ticker) for r in got if r.page_id == 1]
    assert first == [(1, "AAA"), (2, "BB.B"), (3, ""), (4, "AAA")]
    long = [r.Ticker for r in got if r.page_id == 2]
    assert long == [f"T{i:03d}" for i in range(1, 51)]
    assert {r.page_id for r in got} == {1, 2}


def test_table_cells_keep_header_rows_as_empty(spark):
    cells = pg.html_table_cells(_pages(spark, [_page(2, LONG_PAGE)])).orderBy("row_index").collect()
    assert cells[0].row_index == 0 and cells[0].cells == []
    assert cells[1].cells == ["1", "T001"] and len(cells) == 61


def test_ticker_list_changes(spark):
    v1 = "<table><tr><th/></tr><tr><td>1</td><td>AAA</td></tr><tr><td>2</td><td>BBB</td></tr></table>"
    v2 = "<table><tr><th/></tr><tr><td>1</td><td>BBB</td></tr><tr><td>2</td><td>CCC</td></tr>" \
         "<tr><td>3</td><td>CCC</td></tr></table>"
    pages = _pages(spark, [_page(10, v1, hours=0), _page(11, v2, hours=1), _page(12, v2, hours=2),
                           _page(13, "<p>none</p>", hours=3)])
    changes = pg.ticker_list_changes(pg.ticker_list(pg.html_table_cells(pages)), pages).collect()
    assert sorted((r.page_id, r.prev_page_id, r.Ticker, r.change) for r in changes) == [
        (11, 10, "AAA", "removed"), (11, 10, "CCC", "added")]


def test_yearly_rankings_and_grid(spark):
    sections = pg.section_rows(_pages(spark, [_page(7, RANKING_PAGE)]))
    ranks = sorted(tuple(r) for r in pg.yearly_rankings(sections).collect())
    assert ranks == [(7, 1989, 1, "Alder Oil"), (7, 1989, 2, "Birch"), (7, 1991, 1, "Cedar & Co.")]
    by_year = {r.year: r.companies for r in pg.companies_by_year(sections).collect()}
    assert by_year == {1989: ["Alder Oil", "Birch"], 1991: ["Cedar & Co."], 1992: []}
    grid = sorted(tuple(r) for r in pg.rankings_grid(pg.companies_by_year(sections)).collect())
    assert grid == [(7, 1989, 1, "Alder Oil"), (7, 1989, 2, "Birch"), (7, 1991, 1, "Cedar & Co."),
                    (7, 1991, 2, None), (7, 1992, 1, None), (7, 1992, 2, None)]
    lines = pg.rankings_csv_lines(pg.companies_by_year(sections)).orderBy("line_no").collect()
    text = "\n".join(r.line for r in lines) + "\n"
    assert text == "﻿1989,1991,1992\nAlder Oil,Cedar & Co.,\nBirch,,\n"


def test_company_tenure(spark):
    html = ('<section id="2001y"><div class="bar" title="1. Acme"></div><div class="bar" title="2. Acme"></div>'
            '</section><section id="2003y"><div class="bar" title="3. Beta"></div>'
            '<div class="bar" title="Acme"></div></section>')
    sections = pg.section_rows(_pages(spark, [_page(8, html)]))
    got = {r.company: tuple(r)[2:] for r in pg.company_tenure(pg.yearly_rankings(sections)).collect()}
    assert got == {"Acme": (2, 2001, 2003, 1, 3), "Beta": (1, 2003, 2003, 1, 1)}


def test_companies_still_ranked_in_later_years(spark):
    entries = {2001: ["1. Acme", "2. Acme", "3. Beta", "4. Core"], 2002: [], 2003: ["1. acme", "2. Core"], 2005: ["1. Acme", "2. Core"]}
    html = "".join(f'<section id="{year}y">' + "".join(f'<div class="bar" title="{title}"></div>' for title in titles) + "</section>"
                   for year, titles in entries.items())
    other = '<section id="2007y"><div class="bar" title="1. Acme"></div></section>'
    sections = pg.section_rows(_pages(spark, [_page(8, html), _page(9, other)]))
    got = sorted(tuple(row) for row in pg.rankings_survival(pg.yearly_rankings(sections)).collect())
    assert got == [(8, 2001, 2003, 3, 1), (8, 2001, 2005, 3, 2), (8, 2003, 2005, 2, 1)]


def test_csv_quoting(spark):
    html = '<section id="2000y"><div class="bar" title="1. Smith, Jones &amp; &quot;Co&quot;"></div></section>'
    sections = pg.section_rows(_pages(spark, [_page(9, html)]))
    by_year = pg.companies_by_year(sections)
    lines = pg.rankings_csv_lines(by_year).orderBy("line_no").collect()
    assert [r.line for r in lines] == ["﻿2000", '"Smith, Jones & ""Co"""']


def test_export_writes_one_csv_per_page(spark, warehouse, tmp_path):
    landing = str(tmp_path)
    pages = _pages(spark, [_page(7, RANKING_PAGE), _page(8, TICKER_PAGE), _page(9, RANKING_PAGE, status=503)])
    pages.write.mode("overwrite").parquet(f"{landing}/web_pages.parquet")
    out = {r.page_id: r.csv for r in export_rankings_csv(spark, landing, warehouse=warehouse).collect()}
    assert out == {7: "﻿1989,1991,1992\nAlder Oil,Cedar & Co.,\nBirch,,\n"}
    files = os.listdir(f"{warehouse}/rankings_csv/page_id=7")
    assert len([f for f in files if f.endswith(".txt")]) == 1


def test_wide_rankings_for_one_page(spark):
    sections = pg.section_rows(_pages(spark, [_page(7, RANKING_PAGE)]))
    wide = pg.wide_rankings(pg.rankings_grid(pg.companies_by_year(sections)), 7)
    assert wide.columns == ["position", "1989", "1991", "1992"]
    assert [tuple(r) for r in wide.collect()] == [(1, "Alder Oil", "Cedar & Co.", None), (2, "Birch", None, None)]
