"""Spark session settings and the shared work folder of a run."""

from __future__ import annotations

import os
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Settings the audit relies on: adaptive execution re-plans joins with the runtime sizes
# (broadcasting only sides that turn out small, splitting skewed partitions), and all
# timestamps are handled in UTC.
AUDIT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "plumbline",
                  extra: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """Session for local runs and tests: no web UI, audit settings applied."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in {**AUDIT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_audit_conf(spark)
    return spark


def apply_audit_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the audit needs on an existing session."""
    for key, value in AUDIT_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster it must be set (a folder every executor can reach). A local session without
    one gets a fresh folder of its own, which is also registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext._jsc.sc().getCheckpointDir()
        configured = configured.get() if configured.isDefined() else None
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="plumbline-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared checkpoint folder."""
    return "/".join([checkpoint_dir(spark), "plumbline", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below the shared checkpoint folder."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def share_package(spark: SparkSession) -> None:
    """Let Python workers import the package from the folder that the driver took it from.

    On a cluster whose machines lack that folder, ship the package with `--py-files`.
    """
    root = str(Path(__file__).resolve().parents[1])
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([root, *filter(None, paths)])
