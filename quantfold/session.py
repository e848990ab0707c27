"""Spark session defaults and the shared work folder of a job."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC days, adaptive execution (runtime
# broadcast decisions, skew-join splitting, partition coalescing) and Arrow
# transfer for the few pandas stages.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "quantfold",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def is_machine_local(path: str) -> bool:
    """Whether a path without a file system of its own, or with ``file:``, names a local disk."""
    return path.startswith("file:") or "://" not in path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Streaming checkpoints, materialised intermediate tables and job outputs
    without an explicit path live below it, so they survive the loss of any
    executor.  It is read from the session (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``).  Only when the deployment set none is
    one chosen below the session's warehouse folder and registered as the
    session's checkpoint folder; on a cluster that folder must not be on the
    driver's own disk, which executors cannot see.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not sc.master.startswith("local") and is_machine_local(warehouse):
            raise ValueError(f"set spark.checkpoint.dir to a shared folder: {warehouse} is on one machine's disk")
        root = f"{warehouse.rstrip('/')}/_quantfold_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/quantfold/{label}-{uuid.uuid4().hex}"


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def frees_shuffles(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For a job that stores each of its steps: executors drop the shuffle files of a step once it is stored.

    Otherwise they stay on the executors' disks until the JVM happens to collect
    the plans that made them.  The job's first argument is a session or a DataFrame.
    """
    @wraps(job)
    def run(first: SparkSession | DataFrame, *args, **kwargs) -> DataFrame:
        spark = first if isinstance(first, SparkSession) else first.sparkSession
        before = spark.conf.get(FREE_SHUFFLES, "false")
        spark.conf.set(FREE_SHUFFLES, "true")
        try:
            result = job(first, *args, **kwargs)
        finally:
            spark.conf.set(FREE_SHUFFLES, before)
        # planned under the caller's setting, so that the result can be read repeatedly
        return result.select("*")

    return run


class StoredSteps:
    """Tables that one run of a job stores between its steps, in a new folder of its own."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark, self.path, self.names = spark, fresh_dir(spark, label), set()

    def store(self, frame: DataFrame, name: str) -> DataFrame:
        """Write ``frame`` and return the stored table."""
        frame.write.parquet(f"{self.path}/{name}")
        self.names.add(name)
        return self.spark.read.schema(frame.schema).parquet(f"{self.path}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that this run stored and no later step reads; other names are passed over."""
        for name in self.names.intersection(names):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self.names.discard(name)
