"""Spark session helpers and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "rollcall", shuffle_partitions: int | None = None) -> SparkSession:
    """A single-machine session for development and tests.

    On a cluster, build the session through ``spark-submit`` instead and set
    ``spark.checkpoint.dir`` to a shared folder; this helper only fills it in
    with a local folder when nothing is configured.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only if unset."""
    current = checkpoint_dir(spark)
    if current:
        return current
    folder = tempfile.mkdtemp(prefix="rollcall-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return checkpoint_dir(spark)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder under the shared checkpoint folder.

    Jobs that need somewhere to write (a new shard, a staging area, a
    streaming checkpoint) and were not given an explicit path use this, so
    every executor sees the same storage. A session in local mode without a
    checkpoint folder gets a private temporary one; on a cluster the folder
    must be configured.
    """
    root = shared_dir(spark)
    return f"{root.rstrip('/')}/rollcall-{purpose}-{uuid.uuid4().hex[:12]}"


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder; in local mode a private one is made if none is set."""
    root = checkpoint_dir(spark)
    if not root and spark.sparkContext.master.startswith("local"):
        root = ensure_checkpoint_dir(spark)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a shared folder or pass an explicit output path")
    return root


def is_local_path(path: str) -> bool:
    return path.startswith("/") or path.startswith("file:")


def local_exists(path: str) -> bool:
    return os.path.exists(path.removeprefix("file:"))
