"""Session settings and storage roots shared by every job.

All jobs run with the session time zone pinned to UTC: landed instants are
rendered as UTC text in silver and UTC days in the marts, so a job must not
depend on the zone the cluster happens to default to.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

DEFAULT_RUN_DATE = "20261207"
DEFAULT_AS_OF = "2026-12-07"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on (UTC zone, adaptive execution)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Spark's own timestamp write path keeps microseconds; bronze truncates
    # explicitly to milliseconds, so the stored type stays the default.
    return spark


def warehouse_root(spark: SparkSession, landing_dir: str | None = None, job: str | None = None) -> str:
    """Default folder that holds the lake's tables for one landing area.

    Taken from ``spark.tickerlake.warehouse`` when set; otherwise a folder
    under Spark's ``spark.sql.warehouse.dir``, the shared location a cluster
    names for managed tables. Landing areas are kept apart by a short digest
    of their path so two datasets never merge into one history table. With
    ``job``, the default is private to that job: a report returns a frame over
    the tables it wrote, and no other report's default run replaces those
    files underneath it. Pass an explicit warehouse to share one lake.
    """
    root = spark.conf.get("spark.tickerlake.warehouse", None)
    if not root:
        base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = f"{base.rstrip('/')}/tickerlake"
    if landing_dir is None:
        return root
    name = os.path.basename(os.path.normpath(landing_dir)) or "landing"
    # A path with a scheme names one place already, whatever the working directory.
    place = landing_dir.rstrip("/") if "://" in landing_dir or landing_dir.startswith("file:") else os.path.abspath(landing_dir)
    digest = hashlib.sha1(place.encode()).hexdigest()[:10]
    area = f"{root}/{name}-{digest}"
    return f"{area}/{job}" if job else area


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the folder that ``spark.checkpoint.dir`` names.

    Use it for a frame that a plan reads more than once or overwrites while
    reading. Every call has files of its own, which all executors can read and
    which Spark removes once the frame is no longer used if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on. Only where the
    session names no folder is one made beside its warehouse.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        named = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(named or f"{df.sparkSession.conf.get('spark.sql.warehouse.dir')}/_checkpoints")
    return df.checkpoint()
