"""The landing tables as one stream, and the staging area micro-batches land in.

The three provider landings are read as file streams and unioned into one
envelope (a ``source`` column plus the union of their columns, with the
clashing ``fetched_at``/``error`` columns renamed), so one query sees rows of
a fetch batch in whatever order and trigger they arrive.

Each micro-batch is first written to a staging table partitioned by
``source``, ``run_date`` and the micro-batch id. A replayed micro-batch
(after a stop or a lost executor) overwrites its own partitions, so staging
holds every landed row exactly once; all derived tables are recomputed from
staging and are therefore exact whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.operators.acceptance import RESPONSE_KEY
from tickerlake.schemas import FETCH_REQUESTS, QUOTE_BARS, QUOTE_INFO
from tickerlake.sources.landings import Landings

ENVELOPE = T.StructType([
    T.StructField("source", T.StringType()),
    *[f for f in QUOTE_BARS.fields],
    T.StructField("info_fetched_at", T.TimestampType()),
    T.StructField("info", T.StringType()),
    T.StructField("info_error", T.StringType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("period", T.StringType()),
    T.StructField("request_error", T.StringType()),
])
STAGED = T.StructType(list(ENVELOPE.fields) + [T.StructField("epoch", T.LongType())])


def stream_path(landing_dir: str, name: str) -> str:
    """A glob matching ``<name>.parquet`` as a file or as a folder of files.

    File streams need a folder or a pattern; the bracket makes this a pattern
    that matches exactly the landed table.
    """
    return f"{landing_dir.rstrip('/')}/{name}.parque[t]"


def landing_stream(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    """The three provider landings as one envelope stream."""
    def read(name, schema):
        reader = spark.readStream.schema(schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", str(max_files))
        return reader.parquet(stream_path(landing_dir, name))

    bars = read("quote_bars", QUOTE_BARS).withColumn("source", F.lit("bars"))
    info = read("quote_info", QUOTE_INFO).select(
        F.lit("info").alias("source"), "batch_id", "Ticker", "run_date",
        F.col("fetched_at").alias("info_fetched_at"), "info", F.col("error").alias("info_error"))
    requests = read("fetch_requests", FETCH_REQUESTS).select(
        F.lit("requests").alias("source"), "request_id", "batch_id", "run_date", "Ticker",
        "requested_at", "period", F.col("error").alias("request_error"))
    union = bars.unionByName(info, allowMissingColumns=True).unionByName(requests, allowMissingColumns=True)
    return union.select(*ENVELOPE.fieldNames())


def stage(batch: DataFrame, staging: str, epoch: int) -> None:
    """Write one micro-batch to staging, replacing that micro-batch's partitions."""
    (batch.withColumn("epoch", F.lit(epoch).cast("long"))
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("source", "run_date", "epoch").parquet(staging))


def staged_runs(spark: SparkSession, staging: str, epoch: int) -> list[str]:
    """The run dates that a staged micro-batch touches; only its folders are looked at."""
    return batch_runs(spark.read.schema(STAGED).parquet(staging).where(F.col("epoch") == epoch))


def staged_landings(spark: SparkSession, staging: str, runs: list[str]) -> Landings:
    """The staged rows of some runs, back in the three landing schemas."""
    staged = spark.read.schema(STAGED).parquet(staging).where(F.col("run_date").isin(runs))
    bars = staged.where(F.col("source") == "bars").select(*QUOTE_BARS.fieldNames())
    info = staged.where(F.col("source") == "info").select(
        "batch_id", "Ticker", "run_date", F.col("info_fetched_at").alias("fetched_at"), "info",
        F.col("info_error").alias("error"))
    requests = staged.where(F.col("source") == "requests").select(
        "request_id", "batch_id", "run_date", "Ticker", "requested_at", "period",
        F.col("request_error").alias("error"))
    return Landings(bars, info, requests)


def touched_landings(spark: SparkSession, staging: str, runs: list[str], epoch: int) -> Landings:
    """As ``staged_landings``, with only the requests whose answer a staged micro-batch adds to.

    Whether a response is accepted depends on its own rows alone, so no other
    response can change with the micro-batch.
    """
    found = staged_landings(spark, staging, runs)
    added = spark.read.schema(STAGED).parquet(staging).where(F.col("run_date").isin(runs) & (F.col("epoch") == epoch))
    requests = found.requests.join(added.select(*RESPONSE_KEY).distinct(), RESPONSE_KEY, "left_semi")
    return Landings(found.bars, found.info, requests)


def batch_runs(batch: DataFrame) -> list[str]:
    """The run dates a micro-batch touches (a handful: runs are daily)."""
    return sorted(r[0] for r in batch.select("run_date").distinct().collect() if r[0] is not None)
