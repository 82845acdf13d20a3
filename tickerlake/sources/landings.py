"""Readers for the landing area: one Parquet dataset per landed table.

A landing area is a folder holding ``quote_bars``, ``quote_info``,
``fetch_requests``, ``web_pages`` and ``watchlists`` (each ``<name>.parquet``,
a file or a folder of files). Every reader applies the declared schema, so a
scan reads only the columns a plan needs, and first checks that the stored
data carries every declared column: a missing column is an error, never a
silent column of NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.columns import format_run_date
from tickerlake.schemas import LANDINGS


class MissingColumnError(ValueError):
    """A landed table lacks a column the jobs require."""


def landing_path(landing_dir: str, name: str) -> str:
    return f"{landing_dir.rstrip('/')}/{name}.parquet"


def check_columns(stored: list[str], required: list[str], what: str) -> None:
    missing = [c for c in required if c not in stored]
    if missing:
        raise MissingColumnError(f"{what} lacks required column(s): {', '.join(missing)}")


def read_landing(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    schema = LANDINGS[name]
    path = landing_path(landing_dir, name)
    check_columns(spark.read.parquet(path).columns, schema.fieldNames(), path)
    return spark.read.schema(schema).parquet(path)


def quote_bars(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_landing(spark, landing_dir, "quote_bars")


def quote_info(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_landing(spark, landing_dir, "quote_info")


def fetch_requests(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_landing(spark, landing_dir, "fetch_requests")


def web_pages(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_landing(spark, landing_dir, "web_pages")


def watchlists(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_landing(spark, landing_dir, "watchlists")


def events(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Timed events; times without a zone are UTC, as sessions are."""
    path = landing_path(landing_dir, "events")
    rows = spark.read.parquet(path)
    check_columns(rows.columns, ["event_id", "ts", "event_type", "value"], path)
    return rows.select("event_id", F.col("ts").cast("timestamp").alias("ts"), "event_type", "value")


class Landings:
    """The three provider landings a market-data job reads, filtered lazily."""

    def __init__(self, bars: DataFrame, info: DataFrame, requests: DataFrame):
        self.bars = bars
        self.info = info
        self.requests = requests

    @classmethod
    def read(cls, spark: SparkSession, landing_dir: str) -> "Landings":
        return cls(quote_bars(spark, landing_dir), quote_info(spark, landing_dir),
                   fetch_requests(spark, landing_dir))

    def for_runs(self, run_dates) -> "Landings":
        """Restrict all three landings to some runs (pushed to the scans)."""
        if run_dates is None:
            return self
        if isinstance(run_dates, str):
            run_dates = [run_dates]
        runs = list(run_dates)
        return Landings(self.bars.where(self.bars.run_date.isin(runs)),
                        self.info.where(self.info.run_date.isin(runs)),
                        self.requests.where(self.requests.run_date.isin(runs)))

    def until(self, day) -> "Landings":
        """Restrict all three landings to the runs dated up to a day."""
        last = format_run_date(F.lit(day).cast("date"))
        return Landings(*[rows.where(F.col("run_date") <= last) for rows in (self.bars, self.info, self.requests)])
