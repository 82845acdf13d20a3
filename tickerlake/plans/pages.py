"""Page jobs: ticker lists and yearly rankings from fetched web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import pages as pg
from tickerlake.session import prepare, warehouse_root
from tickerlake.sources.landings import web_pages
from tickerlake.sources.warehouse import table_path

RANKINGS_CSV_TABLE = "rankings_csv"


def _pages(spark, landing_dir):
    prepare(spark)
    return web_pages(spark, landing_dir)


def html_table_cells(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every row of each OK page's first table as an array of cell texts."""
    return pg.html_table_cells(_pages(spark, landing_dir))


def extract_ticker_list(spark: SparkSession, landing_dir: str, n: int = 50) -> DataFrame:
    """Each constituent page's first ``n`` symbols in page order."""
    return pg.ticker_list(pg.html_table_cells(_pages(spark, landing_dir)), n)


def ticker_list_changes(spark: SparkSession, landing_dir: str, n: int = 50) -> DataFrame:
    """Symbols that entered or left each constituent page's list between fetches."""
    pages = _pages(spark, landing_dir)
    return pg.ticker_list_changes(pg.ticker_list(pg.html_table_cells(pages), n), pages)


def extract_yearly_rankings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Yearly company rankings in long form: page, year, position, company."""
    return pg.yearly_rankings(pg.section_rows(_pages(spark, landing_dir)))


def companies_by_year(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One ordered company list per page and year found."""
    return pg.companies_by_year(pg.section_rows(_pages(spark, landing_dir)))


def rankings_grid(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The wide rankings' cells in long form: years x positions, NULL padded."""
    return pg.rankings_grid(pg.companies_by_year(pg.section_rows(_pages(spark, landing_dir))))


def rankings_company_tenure(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per page and company: years ranked, first and last year, best position."""
    return pg.company_tenure(pg.yearly_rankings(pg.section_rows(_pages(spark, landing_dir))))


def rankings_survival(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per page and pair of years, how many companies of the first are still ranked in the second."""
    return pg.rankings_survival(pg.yearly_rankings(pg.section_rows(_pages(spark, landing_dir))))


def write_rankings_csv(lines: DataFrame, path: str) -> None:
    """One CSV file per page under ``path/page_id=<id>/``, lines in order.

    Each page's lines go to one task (a page is small and bounded), sorted by
    line number, and the text writer keeps that order within the file.
    """
    (lines.repartition("page_id").sortWithinPartitions("page_id", "line_no")
          .select("page_id", "line")
          .write.mode("overwrite").partitionBy("page_id").text(path))


def export_rankings_csv(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write each ranking page as a wide CSV (years as columns, UTF-8 with BOM).

    Returns ``page_id, csv``: each written file's full text as read back.
    """
    pages = _pages(spark, landing_dir)
    root = warehouse or warehouse_root(spark, landing_dir, "export_rankings_csv")
    by_year = pg.companies_by_year(pg.section_rows(pages))
    path = table_path(root, RANKINGS_CSV_TABLE)
    write_rankings_csv(pg.rankings_csv_lines(by_year), path)
    back = spark.read.text(path, wholetext=True)
    return back.selectExpr("CAST(page_id AS BIGINT) AS page_id", "value AS csv")
