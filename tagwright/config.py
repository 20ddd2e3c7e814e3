"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# SQL settings the jobs rely on. Case mapping through the JVM's own tables is
# locale-free and gives the same answers as ICU for our cleaning rules while
# avoiding ICU's slow first call.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Plans hold the cleaning word lists; their printed form needn't.
    "spark.sql.maxPlanStringLength": "1000000",
    # Streaming state (seen answer ids) on local disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the settings in SESSION_SETTINGS to a live session."""
    for key, value in SESSION_SETTINGS.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # a setting unknown to this Spark version is skipped
            pass
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Jobs that must cut lineage or keep state between runs write below this
    folder, which a cluster places on shared storage. It is never invented
    here: a session without the setting is a configuration error.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tagwright/{purpose}/{uuid.uuid4().hex}"
