"""Session setup and the shared work folder.

Jobs that write (sinks, streaming checkpoints, catalog tables) keep their
files under the cluster's shared checkpoint folder, named by the session
setting ``spark.checkpoint.dir``, or else under the SQL warehouse folder.
Both must be visible to every executor, so no machine-local folder is
invented here; local callers (tests, the command line with ``--work``) set
the checkpoint folder when it is unset.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Session settings every job relies on: UTC for epoch <-> timestamp
# conversions, AQE for runtime re-planning (coalescing, skew joins).
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


# Settings for large inputs (tens of TB): many initial shuffle partitions
# that AQE coalesces to ~256 MB each, 256 MB scan splits, skew-join splitting
# above 1 GB, and ordered-scan ranges of 4M rows.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "kestrel.scan.rowsPerBucket": "4000000",
}


def build_session(master: str | None = None, app: str = "kestrel",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra: dict | None = None, preset: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect;
    ``preset="cluster"`` adds :data:`CLUSTER_CONF` for large inputs."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {**BASE_CONF, **(CLUSTER_CONF if preset == "cluster" else {})}
    for k, v in conf.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    for k in ("spark.sql.session.timeZone",):
        spark.conf.set(k, BASE_CONF[k])
    if checkpoint_dir and not shared_dir_or_none(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir_or_none(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder, or else a folder in the SQL warehouse (which a
    cluster configures as shared storage, like managed tables)."""
    d = shared_dir_or_none(spark)
    if d:
        return d
    wh = spark.conf.get("spark.sql.warehouse.dir")
    if not spark.sparkContext.master.startswith("local") and wh.startswith(("/", "file:")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return wh.rstrip("/") + "/_kestrel_work"


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path below the shared folder. ``fresh`` adds a unique run folder so a
    job never reuses files of an earlier run."""
    base = shared_dir(spark).rstrip("/")
    p = "/".join([base, "kestrel", *parts])
    if fresh:
        p = p + "/run-" + uuid.uuid4().hex[:12]
    return p


def local_path(path: str) -> str:
    """Strip a file: scheme, for clients that need an OS path. Other file systems
    have none, so their paths are refused."""
    if ":" in path.split("/", 1)[0] and not path.startswith("file:"):
        raise ValueError(f"not a path of the operating system: {path}")
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def stage(df, name: str):
    """Write an intermediate result once to the shared work folder and read
    it back: later branches reuse it instead of recomputing its lineage, and
    a lost executor does not force recomputation from the sources."""
    path = work_path(df.sparkSession, "stage", name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count (cores when it is not a number)."""
    v = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return int(v)
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism
