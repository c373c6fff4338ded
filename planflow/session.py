"""Spark session settings the engine relies on, and where it keeps files.

Timestamps are compared and shifted in UTC.  Output tables go under the
folder named by the ``planflow.output.dir`` setting, else under the session's
warehouse folder; lineage cuts go to ``spark.checkpoint.dir``.  Both are
shared storage on a cluster; nothing is written to a machine-local temporary
folder unless the session itself names one (as tests do).
"""

from __future__ import annotations

import posixpath
import re
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_SETTING = "planflow.output.dir"


def build_session(master: str | None = None, app_name: str = "planflow", **extra) -> SparkSession:
    """Create or get a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    settings.update(extra)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def output_root(spark: SparkSession) -> str:
    """Folder that holds the engine's output tables."""
    root = _conf(spark, OUTPUT_DIR_SETTING)
    if root:
        return root
    settings = spark.sparkContext.getConf()
    if not settings.contains("spark.sql.warehouse.dir") and not re.match(r"local(\[|$)", settings.get("spark.master", "")):
        raise ValueError(f"on a cluster, set {OUTPUT_DIR_SETTING} or spark.sql.warehouse.dir to a shared folder")
    return posixpath.join(_conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse", "planflow")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints: ``spark.checkpoint.dir`` when set."""
    root = _conf(spark, "spark.checkpoint.dir")
    if root:
        return root
    return posixpath.join(output_root(spark), "_checkpoints")


def run_scoped_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the output root for one run's staging files."""
    return posixpath.join(output_root(spark), "_staging", f"{name}-{uuid.uuid4().hex}")
