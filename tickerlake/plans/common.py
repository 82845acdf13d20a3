"""Shared plumbing for the jobs: session preparation and table roots."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tickerlake.session import prepare, warehouse_root
from tickerlake.sources.landings import Landings


def start(spark: SparkSession, landing_dir: str, warehouse: str | None = None, job: str | None = None):
    """Prepare the session; return the landings and the warehouse root.

    Without an explicit ``warehouse`` the root is the job's own default folder
    (see ``tickerlake.session.warehouse_root``).
    """
    prepare(spark)
    root = warehouse or warehouse_root(spark, landing_dir, job)
    return Landings.read(spark, landing_dir), root
