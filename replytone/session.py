"""Spark session defaults and the shared work folder.

Jobs that write (partitioned archives, compaction, saved models, streaming
sinks and checkpoints) put their output under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so a job
survives the loss of any one machine. Each run takes a fresh sub-folder and
never removes anything it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Text scoring and CSV decoding are CPU-bound per byte: keep small shuffle partitions apart.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "replytone",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when it is unset."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/replytone/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the shared folder with the SparkContext so ``DataFrame.checkpoint`` works."""
    root = checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir(f"{root}/replytone/rdd-checkpoints")
    return root


def keep_batches_small(spark: SparkSession) -> None:
    """Hand rows to Python workers 4 MB at a time, unless the session has a limit of its own.

    An executor holds a batch several times over, in its JVM and in the worker.
    """
    if not spark.conf.get(BATCH_BYTES_KEY, None):
        spark.conf.set(BATCH_BYTES_KEY, "4m")
