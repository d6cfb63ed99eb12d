"""Session settings and the shared work folder.

Jobs that write tables put them under the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by every executor, so a
written table is also the way to cut a long lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Reliable checkpoints (dense keys, courier groups) are removed once no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "parcelmart", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is configured."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a folder shared by all executors"
        )
    return folder.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under ``<spark.checkpoint.dir>/parcelmart`` for written tables."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return "/".join([base.rstrip("/"), "parcelmart", *parts])


def new_run_token() -> str:
    """A short random token for temporary names."""
    return uuid.uuid4().hex[:12]
