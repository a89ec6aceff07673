"""Session settings and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the operators are designed around: adaptive execution (runtime
# broadcast of small join sides, skew-join splitting, partition coalescing)
# and UTC as the session time zone for printed timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def cluster_conf(total_cores: int, target_partition_mb: int = 256) -> dict:
    """Settings for a large cluster reading many terabytes.

    - Shuffles start at three partitions per core, and adaptive execution
      merges them toward ``target_partition_mb`` and splits skewed ones.
    - File splits of the same size keep each scan task's input bounded.
    - Streaming state lives in RocksDB on local disk rather than on the JVM
      heap, since every title keeps its state forever.
    """
    size = f"{target_partition_mb}m"
    return {
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_mb) + "m",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(master: str | None = None, app_name: str = "heatlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    A session on this machine alone may have none: a fresh folder is then made
    and registered as the checkpoint directory, so later calls agree.  On a
    cluster that folder would be a different one for each worker, so a missing
    setting is an error.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    try:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    except Exception:
        jdir = None
    if jdir is not None and jdir.isDefined():
        return jdir.get().rstrip("/")
    if not spark.conf.get("spark.master", "local").split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="heatlens-ckpt-")
    try:
        spark.sparkContext.setCheckpointDir(local)
    except Exception:
        spark.conf.set("spark.checkpoint.dir", local)
    return local


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store ``path`` names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of all that a folder holds, in whatever store; none if there is no such folder."""
    if not path_exists(spark, path):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return [s.getPath().getName() for s in p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)]


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder within one store; folders above ``target`` are made."""
    old, new = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    fs = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"could not move {source} to {target}")


_CREATED: list[str] = []


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = f"{root}/{label}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    _CREATED.append(path)
    return path


def remove_work_dirs(spark: SparkSession) -> int:
    """Delete the work folders this process created with ``new_work_dir``.

    DataFrames read from those folders stop working, so call this only when
    their results are no longer needed.  Returns how many were removed.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _CREATED:
        p = jvm.org.apache.hadoop.fs.Path(_CREATED.pop())
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            fs.delete(p, True)
            removed += 1
    return removed


def materialize(spark: SparkSession, df, label: str):
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    Cuts the lineage before a result is used by several branches of a plan,
    so expensive upstream work (parsing every message) runs once, and a lost
    executor re-reads the table instead of recomputing from the source.
    """
    path = new_work_dir(spark, label) + "/data"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
