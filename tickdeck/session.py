"""Session conventions shared by every job.

All times are UTC. Jobs that write intermediate tables or streaming state put
them under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
never under a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Render and truncate timestamps in UTC, whatever the caller's default."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or from the SparkContext's checkpoint
    directory. Where neither is set, a folder in the warehouse is used, which
    all executors share as well; the library never picks a machine-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints").rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tickdeck/{job}/{uuid.uuid4().hex}"
