"""Building a Spark session for local runs and tests, and finding the checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tankbooks") -> SparkSession:
    """A local session: AQE on, UI off, UTC clock, partitions sized for a few cores.

    On a cluster, build the session the cluster's way instead; the library
    leaves a given session's settings alone (see :func:`checkpoint_dir`).
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that the session's ``spark.checkpoint.dir`` names.

    Executors on other machines must reach it, so only a local session that names
    none gets a temporary folder; a cluster session without one is an error.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="tankbooks-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new path below the shared checkpoint folder, for tables that one run writes and reads again."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
