"""Spark session helpers shared by jobs, tests and command-line runs."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "servicelens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster, pass the master and size ``shuffle_partitions`` so one
    partition of the largest shuffle fits an executor's memory (about
    128-256 MB of shuffle data per partition).
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``. A local session that names none gets a
    private folder under the system temp dir; on a cluster that is an error, as
    every machine would write its own part.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    local = os.path.join(os.environ.get("TMPDIR", "/tmp"), f"servicelens-{uuid.uuid4().hex[:8]}")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def output_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Default output folder of a job: under ``servicelens.output.dir`` or the shared
    folder, one subfolder per job and per input folder (so jobs run on different
    inputs never share tables)."""
    root = spark.conf.get("servicelens.output.dir", None) or f"{shared_dir(spark)}/servicelens-output"
    tag = hashlib.sha1(source.encode()).hexdigest()[:12] if source else "default"
    return f"{root.rstrip('/')}/{job}/{tag}"
