"""Session settings and the shared folder for written intermediates."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. AQE coalesces small shuffles and splits
# skewed join partitions at run time; the session time zone is pinned so that
# dates never shift between hosts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Bytes of input files for each shuffle partition that is sorted or grouped whole. Compressed
# observations take some 20 times as much when sorted, which must fit a task's share of memory.
PARTITION_BYTES = 16 << 20


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` wins."""
    builder = SparkSession.builder.master(master).appName("nocturne")
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings.update({k.replace("__", "."): str(v) for k, v in conf.items()})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh folder of its own; a cluster
    session without the setting is an error, since a machine-local folder is
    not visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        # The core setting cannot change on a running session; the context's
        # checkpoint folder can, and later calls read it back from there.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="nocturne-"))
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run's output."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made in this run, whatever file system holds it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def shuffle_width(spark: SparkSession) -> int:
    """The configured shuffle width, used where a stage's cost is per row, not per byte.

    Adaptive execution merges small shuffle outputs by size; for stages that
    fit models or open one file per partition folder that would leave most
    cores idle, so those stages repartition to this width explicitly.
    """
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(int(value), 1)
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism


def data_width(df: DataFrame, partition_bytes: int | None = None) -> int:
    """``shuffle_width``, or more where the files behind ``df`` hold over ``partition_bytes`` for each partition.

    Without ``partition_bytes`` it is PARTITION_BYTES. With a fixed width the partitions of a growing table
    outgrow the memory of their tasks, and every sort and aggregation on them spills to disk.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.length())]
    # Rows that come from no file have no known size; Spark takes the largest number for it.
    known = sum(size for size in sizes if size < 1 << 60)
    return max(shuffle_width(df.sparkSession), -(-known // (partition_bytes or PARTITION_BYTES)))
