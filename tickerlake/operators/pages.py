"""Fetched web pages -> table cells, ticker lists and yearly rankings.

Parsing is the only per-row Python: ``mapInPandas`` turns each page into
plain rows (table cells, section entries) over Arrow batches. Everything
else (status filtering, numbering, the first-section rule, grouping and the
wide layout) is ordinary Spark over those rows. The input is projected to
``page_id`` and ``html`` before the Python step, which is opaque to column
pruning.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

import tickerlake.functions.html as html_helpers
from tickerlake.functions.columns import strip_rank_prefix
from tickerlake.functions.html import first_table_rows, section_entries
from tickerlake.session import stored

TABLE_ROWS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("row_index", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

SECTION_ROWS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("section_index", T.IntegerType()),
    T.StructField("section_id", T.StringType()),
    T.StructField("entry_index", T.IntegerType()),
    T.StructField("title", T.StringType()),
])

# The parsing tasks run in Python workers that may not have this package
# installed: ship the two modules they use inside the task closure.
cloudpickle.register_pickle_by_value(html_helpers)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIRST_YEAR, LAST_YEAR = 1989, 2026
BYTE_ORDER_MARK = "\ufeff"  # UTF-8 readers (spreadsheets) detect the encoding from it


def ok_pages(pages: DataFrame) -> DataFrame:
    """Pages fetched with status 200 that carry a body."""
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull())


def _table_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, idx, cells = [], [], []
        for page_id, html in zip(batch["page_id"], batch["html"]):
            for i, row in enumerate(first_table_rows(html)):
                ids.append(page_id)
                idx.append(i)
                cells.append(row)
        if ids:
            yield pd.DataFrame({"page_id": pd.Series(ids, dtype="int64"),
                                "row_index": pd.Series(idx, dtype="int32"),
                                "cells": pd.Series(cells, dtype="object")})


def _section_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for page_id, html in zip(batch["page_id"], batch["html"]):
            rows.extend((page_id, *entry) for entry in section_entries(html))
        if not rows:
            continue
        frame = pd.DataFrame(rows, columns=SECTION_ROWS.fieldNames())
        yield frame.astype({"page_id": "int64", "section_index": "int32", "entry_index": "Int32"})


def html_table_cells(pages: DataFrame) -> DataFrame:
    """One row per ``<tr>`` of each OK page's first table: index from 0, ``<td>`` texts."""
    return ok_pages(pages).select("page_id", "html").mapInPandas(_table_rows, TABLE_ROWS)


def ticker_list(cells: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` symbols of each page in page order.

    The first row is dropped whatever it holds, then rows with fewer than two
    cells; the symbol is the second cell. Empty symbols and repeats keep their
    position.
    """
    data = cells.where((F.col("row_index") > 0) & (F.size("cells") >= 2))
    w = Window.partitionBy("page_id").orderBy("row_index")
    ranked = data.select("page_id", F.row_number().over(w).alias("position"),
                         F.col("cells")[1].alias("Ticker"))
    return ranked.where(F.col("position") <= n).select("page_id", F.col("position").cast("int"), "Ticker")


def ticker_list_changes(tickers: DataFrame, pages: DataFrame) -> DataFrame:
    """Tickers that entered or left a constituent page between successive fetches.

    Per url, pages that yielded rows are ordered by fetch time (ties by id);
    each is compared with its predecessor as sets of non-empty symbols.
    """
    symbols = F.collect_set(F.when(F.col("Ticker") != "", F.col("Ticker")))  # at most one list's length a page
    lists = tickers.groupBy("page_id").agg(symbols.alias("now")) \
                   .join(pages.select("page_id", "url", "fetched_at"), "page_id")
    order = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    pairs = lists.select("url", "page_id", "now", F.lag("page_id").over(order).alias("prev_page_id"),
                         F.lag("now").over(order).alias("before")).where(F.col("prev_page_id").isNotNull())

    def changes(change: str, kept: str, other: str):
        return F.transform(F.array_except(kept, other),
                           lambda ticker: F.struct(ticker.alias("Ticker"), F.lit(change).alias("change")))

    both = F.concat(changes("added", "now", "before"), changes("removed", "before", "now"))
    return pairs.select("url", "page_id", "prev_page_id", F.inline(both))


def section_rows(pages: DataFrame) -> DataFrame:
    """Every section (with an id) of OK pages and its ``bar`` entries."""
    return ok_pages(pages).select("page_id", "html").mapInPandas(_section_rows, SECTION_ROWS)


def year_sections(sections: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Rows of the first section whose id is exactly ``<year>y``, for years in range."""
    digits = F.regexp_extract("section_id", r"^([0-9]{4})y\z", 1)
    with_year = sections.withColumn("year", F.when(digits != "", digits.cast("int")))
    kept = with_year.where(F.col("year").between(first, last))
    first_section = F.min("section_index").over(Window.partitionBy("page_id", "year"))
    return (kept.withColumn("_first", first_section)
                .where(F.col("section_index") == F.col("_first")).drop("_first"))


def yearly_rankings(sections: DataFrame) -> DataFrame:
    """Long rankings: ``page_id, year, position, company``.

    Entries with a missing or empty title are skipped; position counts the
    kept entries from 1 in page order; the company is the text after the last
    ``". "`` of the title (the whole title when it has none).
    """
    entries = year_sections(sections).where(F.col("title").isNotNull() & (F.col("title") != ""))
    w = Window.partitionBy("page_id", "year").orderBy("entry_index")
    return entries.select("page_id", "year", F.row_number().over(w).cast("int").alias("position"),
                          strip_rank_prefix("title").alias("company"))


def companies_by_year(sections: DataFrame) -> DataFrame:
    """One ordered company list per page and year found; an empty section gives []."""
    title = F.when(F.col("title") != "", F.struct("entry_index", strip_rank_prefix("title").alias("company")))
    lists = year_sections(sections).groupBy("page_id", "year").agg(F.sort_array(F.collect_list(title)).alias("_entries"))
    return lists.select("page_id", "year", F.col("_entries.company").alias("companies"))


def rankings_grid(by_year: DataFrame) -> DataFrame:
    """Every found year against positions 1..m (m = the page's longest list), NULL padded."""
    longest = F.max(F.size("companies")).over(Window.partitionBy("page_id"))
    sized = by_year.withColumn("_m", longest).where(F.col("_m") > 0)
    cells = sized.select("page_id", "year", "companies",
                         F.explode(F.sequence(F.lit(1), F.col("_m"))).alias("position"))
    return cells.select("page_id", "year", F.col("position").cast("int"),
                        F.try_element_at("companies", F.col("position")).alias("company"))


def wide_rankings(grid: DataFrame, page_id: int) -> DataFrame:
    """One page's rankings as a wide frame: ``position`` then one column per year found.

    The grid already holds every (year, position) cell of the page, NULL
    padded, so the pivot needs no fill; the pivot values are the page's
    years (at most one per calendar year), listed in ascending order.
    """
    page = grid.where(F.col("page_id") == page_id)
    years = sorted(r[0] for r in page.select("year").distinct().collect())
    wide = page.groupBy("position").pivot("year", years).agg(F.first("company"))
    return wide.select("position", *[F.col(str(y)) for y in years]).orderBy("position")


def company_tenure(rankings: DataFrame) -> DataFrame:
    """Per page and exact company name: years ranked, first/last year, best position."""
    return rankings.groupBy("page_id", "company").agg(
        F.countDistinct("year").alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min("position").alias("best_position"),
        F.count(F.lit(1)).alias("appearances"),
    )


def _csv_field(c):
    """A CSV field quoted only when it holds a comma, quote or line break."""
    quoted = F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(c.rlike('[",\r\n]'), quoted).otherwise(c)


def rankings_csv_lines(by_year: DataFrame) -> DataFrame:
    """CSV lines per page: a header of years (with a byte-order mark), then one line per position.

    Columns ``page_id, line_no, line``; ``line_no`` 0 is the header. A page
    whose lists are all empty has only its header.
    """
    pages = by_year.groupBy("page_id").agg(F.sort_array(F.collect_list(F.struct("year", "companies"))).alias("_lists"))
    header = F.concat(F.lit(BYTE_ORDER_MARK), F.array_join(F.col("_lists.year").cast("array<string>"), ","))
    longest = F.array_max(F.transform("_lists", lambda years: F.size(years["companies"])))

    def line(position):
        fields = F.transform("_lists", lambda years: _csv_field(F.get(years["companies"], position - 1)))
        return F.when(position == 0, header).otherwise(F.array_join(fields, ","))

    lines = F.transform(F.sequence(F.lit(0), longest), line)
    return pages.select("page_id", F.posexplode(lines).alias("line_no", "line"))


def rankings_survival(rankings: DataFrame) -> DataFrame:
    """How many of a year's ranked companies are ranked in each later year, per page.

    Only years with a ranked company are compared; a company counts once a year.
    """
    ranked = stored(rankings.select("page_id", "year", "company").distinct())
    later = ranked.withColumnRenamed("year", "later_year")
    kept = (ranked.join(later, ["page_id", "company"]).where("year < later_year")
            .groupBy("page_id", "year", "later_year").agg(F.count(F.lit(1)).alias("survivors")))
    years = ranked.groupBy("page_id", "year").agg(F.count(F.lit(1)).alias("companies"))
    pairs = years.join(years.select("page_id", F.col("year").alias("later_year")), "page_id").where("year < later_year")
    return pairs.join(kept, ["page_id", "year", "later_year"], "left").select(
        "page_id", "year", "later_year", "companies", F.coalesce("survivors", F.lit(0)).cast("long").alias("survivors"))
