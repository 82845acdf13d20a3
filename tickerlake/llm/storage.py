"""Storing frames that a plan reads more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most rows of a few numbers each that are sent to every executor.
MOST_BROADCAST = 2_000_000


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data that all executors share.

    It is the one that the cluster names in ``spark.checkpoint.dir``. Only
    where a session has none is one made beside its warehouse.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(named or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared folder.

    Losing an executor costs no recomputation beyond its running tasks, and
    each partition keeps its rows and their order.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def narrow_side(rows: DataFrame) -> DataFrame:
    """A stored frame of a few numbers a row, to be joined to texts.

    While it is small it is marked to be sent to every executor, so that the
    texts stay where they are. Beyond ``MOST_BROADCAST`` rows both sides of the
    join are shuffled.
    """
    return F.broadcast(rows) if rows.count() <= MOST_BROADCAST else rows
