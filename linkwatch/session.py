"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings every job assumes. Repeated JSON keys keep the last value, as a
# JSON reader in Python does.
JOB_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def apply_job_conf(spark: SparkSession) -> None:
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Jobs write their intermediate tables and streaming checkpoints below it, so
    that a lost executor never takes data with it.
    """
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # Single-machine session without a setting: a fresh folder of its own.
        own = tempfile.mkdtemp(prefix="linkwatch-")
        spark.sparkContext.setCheckpointDir(own)
        return own
    raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder for their tables")


def work_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/linkwatch/{job}-{uuid.uuid4().hex[:12]}"
