"""Session settings for running the jobs at scale, and the shared work folder.

Nothing here changes a running session unless asked: jobs read their settings from the
session they are given.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins from runtime sizes,
# coalesces small shuffle partitions and splits skewed join partitions (a hot account or a
# hot ten-minute cell). Times are rendered in UTC.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


# Target bytes of input per task and per shuffle partition.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def partition_conf(input_bytes: int, expansion: float = 3.0) -> dict[str, str]:
    """Shuffle and scan settings for an input of ``input_bytes`` (on disk).

    The self-join shuffles each transaction about three times (once as the later member, twice
    as the earlier one), so the shuffle is sized for ``expansion`` times the input. Adaptive
    execution then coalesces partitions that come out small; starting from enough partitions
    is what keeps each one within an executor's memory. For a streaming job this count is
    fixed by its checkpoint at the first start, so size it for the largest expected volume.
    """
    shuffle = int(input_bytes * expansion // TARGET_PARTITION_BYTES) + 1
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
    }


def apply_scale_conf(
    spark: SparkSession, overrides: dict[str, str] | None = None, input_bytes: int | None = None
) -> None:
    """Applies :data:`SCALE_CONF`, partition sizing for ``input_bytes`` when given (see
    :func:`partition_conf`), and ``overrides`` to a session's runtime settings."""
    sizing = partition_conf(input_bytes) if input_bytes else {}
    for key, value in {**SCALE_CONF, **sizing, **(overrides or {})}.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, sinks, staged tables and ``checkpoint()`` data of the jobs go below
    it, so that they survive the loss of any executor. A local session (tests, a laptop)
    without the setting gets a fresh folder of its own; a cluster session without it is an
    error, because a machine-local folder would not survive an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder")
        root = tempfile.mkdtemp(prefix="atmguard-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def not_broadcast(df: DataFrame) -> DataFrame:
    """``df``, shuffled when it is joined, never sent whole to the driver and every executor.

    Spark decides by the size of compressed files or shuffles, which says little about rows that are copied before
    the join or repeat few values. For tables that grow with the input."""
    return df.hint("merge")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below :func:`checkpoint_root`."""
    return f"{checkpoint_root(spark)}/atmguard/{job}-{uuid.uuid4().hex[:12]}"
