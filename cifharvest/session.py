"""Session settings and the shared working folder.

Outputs that must outlive a query (written tables, stream checkpoints) go under
the folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that
setting must point at shared storage; a local session without it gets a fresh
temporary folder, which is only ever acceptable for ``local`` masters.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "cifharvest", master: str = "local[*]",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """Session with the settings the jobs are written for.

    AQE stays on so joins are re-planned from runtime sizes and skewed
    partitions are split; the UI is off because the jobs are batch jobs.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Formula reduction is CPU-heavy per row: keep small shuffles spread
        # over the cores instead of coalescing them into one partition.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    master is local, a fresh temporary folder is made and recorded in the
    session; on a cluster an unset value is an error.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    value = tempfile.mkdtemp(prefix="cifharvest-")
    spark.conf.set(CHECKPOINT_CONF, value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one job's outputs."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
