"""Published tables: replaced together, in one step, and named for SQL.

Each published table has two folders. A release writes the one that readers do
not use, and then adds its rows to the table of releases as one new file. From
that moment on, readers find all its tables. A release that stops before leaves
everything as it was, and the next one writes the same folders again.

One job at a time may publish to a warehouse. A reader that is still busy when
the second release after its own is written can lose its files.

``publish_runs`` keeps a release of every run beside the current tables, in the
same way: each run has two folders in each table, and one new file switches all
runs that a job publishes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.schemas import PUBLISHED
from tickerlake.session import stored
from tickerlake.sources import warehouse as wh

RELEASES_TABLE = "releases"
RUN_RELEASES_TABLE = "run_releases"
FOLDERS = ("a", "b")


class NotPublishedError(FileNotFoundError):
    """The warehouse has no published table of that name."""


def published(spark: SparkSession, root: str) -> dict[str, tuple[int, str]]:
    """The last release number and the current folder of each published table."""
    try:
        log = spark.read.schema("release long, name string, folder string").parquet(wh.table_path(root, RELEASES_TABLE))
    except AnalysisException:
        return {}
    last = log.groupBy("name").agg(F.max(F.struct("release", "folder")).alias("last"))
    return {row.name: (row.last.release, row.last.folder) for row in last.select(F.col("name"), "last").collect()}  # a row for each table


class Release:
    """Tables being written; readers see none of them before it ends."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root, self.before = spark, root, published(spark, root)
        self.written: dict[str, str] = {}

    def folder(self, table: str) -> str:
        """Where to write ``table``, as a name under the warehouse."""
        _, current = self.before.get(table, (0, f"{table}/{FOLDERS[1]}"))
        self.written[table] = f"{table}/{FOLDERS[current.endswith(FOLDERS[0])]}"
        return self.written[table]

    def read(self, table: str) -> DataFrame:
        """A table that this release has written."""
        return wh.read_table(self.spark, self.root, self.written[table], PUBLISHED[table])

    def publish(self) -> None:
        number = 1 + max((release for release, _ in self.before.values()), default=0)
        rows = [(number, table, folder) for table, folder in self.written.items()]
        log = self.spark.createDataFrame(rows, "release long, name string, folder string")
        log.coalesce(1).write.mode("append").parquet(wh.table_path(self.root, RELEASES_TABLE))


@contextmanager
def release(spark: SparkSession, root: str) -> Iterator[Release]:
    """Publish the tables written inside the ``with`` block, unless it fails."""
    new = Release(spark, root)
    yield new
    new.publish()


def is_published(spark: SparkSession, root: str, table: str) -> bool:
    return table in published(spark, root)


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The current rows of a published table, in its declared schema."""
    found = published(spark, root)
    if table not in found:
        raise NotPublishedError(f"no table {table} was published to {root}")
    return wh.read_table(spark, root, found[table][1], PUBLISHED[table])


def name_tables(spark: SparkSession, root: str, database: str | None = None) -> list[str]:
    """Let SQL select from the published tables by name; returns the names.

    All names lead to one release. They are temporary views of the session, or
    with ``database`` lasting views of that database in the session's catalog.
    Call it again to see a later release.
    """
    found = published(spark, root)
    for table, (_, folder) in found.items():
        if database:
            columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in PUBLISHED[table].fields)
            spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{table}` AS SELECT {columns} FROM parquet.`{wh.table_path(root, folder)}`")
        else:
            wh.read_table(spark, root, folder, PUBLISHED[table]).createOrReplaceTempView(table)
    return sorted(found)


def run_releases(spark: SparkSession, root: str) -> DataFrame:
    """Each published run with its last release number and the folder that holds it."""
    schema = "release long, run_date string, folder string"
    try:
        log = spark.read.schema(schema).parquet(wh.table_path(root, RUN_RELEASES_TABLE))
    except AnalysisException:
        log = spark.createDataFrame([], schema)
    return log.groupBy("run_date").agg(F.max(F.struct("release", "folder")).alias("last")).select("run_date", "last.*")


def publish_runs(tables: dict[str, DataFrame], root: str) -> None:
    """Publish the runs in ``tables``, frames with a ``run_date``, as one release for each run.

    Only runs with rows are published, and those of other runs stay. Rows stay
    where the frames have them, and are sorted by day and ticker there. So with
    frames in ranges of tickers, reads of a few tickers skip most of a run's files,
    and reads of a few days most of each file.
    """
    spark = next(iter(tables.values())).sparkSession
    runs = reduce(DataFrame.unionByName, [rows.select("run_date") for rows in tables.values()]).distinct()
    other = F.when(F.col("folder") == FOLDERS[0], FOLDERS[1]).otherwise(FOLDERS[0])
    new = stored(runs.join(run_releases(spark, root), "run_date", "left")
                 .select((F.coalesce("release", F.lit(0)) + 1).alias("release"), "run_date", other.alias("folder")))
    for name, rows in tables.items():
        order = ["folder", "run_date", *[key for key in ("Date", "Ticker") if key in rows.columns]]
        (rows.join(F.broadcast(new.select("run_date", "folder")), "run_date").sortWithinPartitions(*order)  # a row for each run
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("folder", "run_date").parquet(wh.table_path(root, f"{name}_{RUN_RELEASES_TABLE}")))
    new.coalesce(1).write.mode("append").parquet(wh.table_path(root, RUN_RELEASES_TABLE))


def read_run_releases(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table's rows in the current releases of all runs, with their ``run_date``."""
    columns = wh.with_run_date(PUBLISHED[table])
    rows = spark.read.schema(columns.add("folder", "string")).parquet(wh.table_path(root, f"{table}_{RUN_RELEASES_TABLE}"))
    return rows.join(run_releases(spark, root), ["run_date", "folder"], "left_semi").select(*PUBLISHED[table].fieldNames(), "run_date")


def read_run_release(spark: SparkSession, root: str, table: str, run_date: str | None = None) -> DataFrame:
    """A table as one run published it: the run named, else the latest."""
    found = run_releases(spark, root)
    if run_date:
        found = found.where(F.col("run_date") == run_date)
    run = found.orderBy(F.desc("run_date")).first()
    if run is None:
        raise NotPublishedError(f"no release of {run_date or 'any run'} in {root}")
    return wh.read_table(spark, root, f"{table}_{RUN_RELEASES_TABLE}/folder={run.folder}/run_date={run.run_date}", PUBLISHED[table])
