"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark's own bound, and the one that keeps Python workers small when rows hold whole texts.
SPARK_BATCH, SMALL_BATCH = 64 << 20, 4 << 20

# Settings the jobs rely on: adaptive execution (runtime join choice,
# partition coalescing and skew-join splitting) and ANSI arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "rmaledger",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (plus `extra`)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by `spark.checkpoint.dir`.

    When the session names none and runs in local mode, a fresh folder is
    made and registered, so later calls and `DataFrame.checkpoint` use it
    too.  On a cluster a machine-local folder would be lost with its
    executor, so the setting is required there.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        root = conf
    elif spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="rmaledger-")
        spark.conf.set("spark.checkpoint.dir", root)
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), *parts)


def bound_python_batches(spark: SparkSession) -> None:
    """Send Python workers at most 4 MB at a time, unless the session sets a bound of its own."""
    if spark.conf.get(BATCH_BYTES).rstrip("b") == str(SPARK_BATCH):
        spark.conf.set(BATCH_BYTES, str(SMALL_BATCH))


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]
