"""Spark session helpers shared by jobs, tests and command-line entry points."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC dates, adaptive execution (runtime
# coalescing, skew-join splitting and broadcast conversion from measured
# sizes) and Arrow for the few pandas-backed steps.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shopcast",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's base settings.

    On a cluster, leave ``master`` unset so spark-submit decides; locally,
    pass ``local[N]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder the cluster names for reliable checkpoints and job state.

    Streaming checkpoints, written intermediate tables and ``checkpoint()``
    output all live below it, so they survive the loss of any executor. A session on
    this machine alone that names none gets a fresh temporary folder.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
    if not directory and spark.sparkContext.master.startswith("local["):
        directory = tempfile.mkdtemp(prefix="run-", dir="/tmp")  # one machine: all tasks see it
        spark.sparkContext.setCheckpointDir(directory)
    if not directory:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a shared folder "
            "(or call sparkContext.setCheckpointDir) before running this job.")
    return directory.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    import uuid

    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the checkpoint root and read it back.

    What follows starts from the written table, also after an executor is lost, instead of
    computing ``df`` again each time it is used.
    """
    spark = df.sparkSession
    path = f"{job_folder(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
