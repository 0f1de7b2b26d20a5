"""Session settings shared by every job.

All event times in the feeds are UTC instants, and naive timestamp text is read
as UTC, so every job pins the session time zone to UTC before it builds a plan.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "roomsense", master: str | None = None,
                  shuffle_partitions: int | None = None, initial_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    AQE is on so that shuffle widths coalesce at run time and skewed join
    partitions are split, even where that costs a further shuffle. It starts from
    ``initial_partitions``; give a large input so many that one fits a task.
    Streaming queries keep their state in RocksDB, outside the heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        "spark.ui.enabled": "false",
    }
    if initial_partitions:
        conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(initial_partitions)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (naive feed times are UTC)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def split_skewed_joins(spark: SparkSession) -> SparkSession:
    """Let adaptive execution split skewed join partitions even where a later join then shuffles again."""
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Read from ``spark.checkpoint.dir`` (the cluster names a shared folder there).
    A local session without one gets a fresh temporary folder, which serves until
    it ends; on a cluster no machine's own folder would do, so the setting is needed.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all machines share, or pass out_dir")
        root = tempfile.mkdtemp(prefix="roomsense-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/roomsense-runs/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any file system that Spark reads."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local path."""
    return path[5:] if path.startswith("file:") else path


__all__ = ["build_session", "use_utc", "split_skewed_joins", "shared_root", "run_folder", "path_exists",
           "local_path",
           "CHECKPOINT_DIR_KEY"]
