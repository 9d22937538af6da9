"""Session settings the jobs rely on, and the shared folder where jobs stage their tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every entry point applies: wall-clock times are stored as UTC, so dates and hours
# must be taken in UTC; adaptive execution coalesces small shuffles and splits skewed ones.
SESSION_SETTINGS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs assume (UTC wall clock, adaptive execution)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "roadlake", **conf: str) -> SparkSession:
    """Create or reuse a session with the job settings; extra settings pass through."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    for key, value in {**SESSION_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for staged tables and checkpoints.

    Uses ``spark.checkpoint.dir`` when the cluster names one, then the context's checkpoint folder.
    With neither, a local session uses its warehouse folder; on a cluster that must be on shared
    storage too, so a path on the local disk is refused there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured.rstrip("/") + "/checkpoints")
        return configured.rstrip("/")
    if (known := spark.sparkContext.getCheckpointDir()) is not None:
        return known.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_roadlake"
    if not spark.sparkContext.master.startswith("local") and base.startswith(("file:", "/")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
