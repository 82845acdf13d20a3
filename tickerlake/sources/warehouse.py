"""Reading and writing the lake's tables (Parquet folders under one root).

Layouts:

* bronze and rejects: one folder per run, ``<table>/run_date=yyyyMMdd``;
  writing a run replaces only that run's folder;
* silver: one unpartitioned table, replaced whole, clustered by ticker;
* price and indicator marts: partitioned by ``Date``, rows sorted by ticker
  inside each day so Parquet min/max statistics skip tickers;
* fundamentals mart: unpartitioned, sorted by ticker.

Writes use range partitioning before the sort, so output files cover
disjoint, ordered key ranges and a hot key never forces one task to write a
whole day or a whole table. Overwrites are idempotent: rerunning a job gives
the same files' content.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickerlake.sources.landings import check_columns


class MissingSnapshotError(FileNotFoundError):
    """The requested run's snapshot has not been written."""


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def run_path(root: str, table: str, run_date: str) -> str:
    return f"{table_path(root, table)}/run_date={run_date}"


def with_run_date(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("run_date", T.StringType(), True)])


# Writers ---------------------------------------------------------------------

def write_run(df: DataFrame, root: str, table: str, run_date: str, sort=("Ticker", "Date")) -> None:
    """Replace one run's folder with ``df`` (its ``run_date`` column dropped).

    An empty frame still replaces the folder, so stale rows never survive.
    """
    body = df.drop("run_date")
    if sort:
        body = body.orderBy(*sort)
    body.write.mode("overwrite").parquet(run_path(root, table, run_date))


def write_runs(df: DataFrame, root: str, table: str, sort=("Ticker", "Date"),
               partitioned: bool = False, parts: int | None = None) -> None:
    """Replace the run folders present in ``df``; other runs stay untouched.

    With ``partitioned`` the frame is already range-partitioned by run and
    ticker (as the silver windows leave it), so only a local sort remains.
    Otherwise ``parts`` tasks sort the rows, if given.
    """
    keys = ["run_date", *sort]
    if not partitioned:
        df = df.repartitionByRange(parts, *keys) if parts else df.repartitionByRange(*keys)
    (df.sortWithinPartitions(*keys)
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("run_date").parquet(table_path(root, table)))


def write_table(df: DataFrame, root: str, table: str, cluster=("Ticker", "Date"),
                partitioned: bool = False) -> None:
    """Replace a whole unpartitioned table, clustered (range-sorted) by ``cluster``.

    With ``partitioned`` the frame is already range-partitioned by the leading
    cluster key, so only a local sort remains before the write.
    """
    if cluster:
        if not partitioned:
            df = df.repartitionByRange(*cluster)
        df = df.sortWithinPartitions(*cluster)
    df.write.mode("overwrite").parquet(table_path(root, table))


def write_date_partitioned(df: DataFrame, root: str, table: str, cluster: str = "Ticker") -> None:
    """Replace a table partitioned by ``Date`` with rows sorted by ``cluster`` per day."""
    (df.repartitionByRange("Date", cluster).sortWithinPartitions("Date", cluster)
       .write.mode("overwrite").partitionBy("Date").parquet(table_path(root, table)))


def delete_table(spark: SparkSession, root: str, table: str) -> None:
    """Delete a table that the caller has just written for its own use."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, table))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


# Readers ---------------------------------------------------------------------

def read_run(spark: SparkSession, root: str, table: str, run_date: str,
             schema: T.StructType, required: bool = True) -> DataFrame:
    """Exactly one run's folder with the declared schema; missing is an error.

    With ``required=False`` a missing folder reads as an empty table.
    """
    path = run_path(root, table, run_date)
    try:
        stored = spark.read.parquet(path).columns
    except AnalysisException as exc:
        if not required:
            return spark.createDataFrame([], schema)
        raise MissingSnapshotError(f"no {table} snapshot for run {run_date} at {path}") from exc
    check_columns(stored, schema.fieldNames(), path)
    return spark.read.schema(schema).parquet(path)


def read_runs(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """Every run of a run-partitioned table, with ``run_date`` as the last column."""
    full = with_run_date(schema)
    return spark.read.schema(full).parquet(table_path(root, table)).select(*full.fieldNames())


def read_table(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """A whole table with the declared schema and column order.

    Partition columns come back in the declared position, not at the end.
    """
    path = table_path(root, table)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def table_exists(spark: SparkSession, root: str, table: str) -> bool:
    try:
        spark.read.parquet(table_path(root, table)).schema
        return True
    except AnalysisException:
        return False
