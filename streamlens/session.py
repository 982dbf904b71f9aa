"""Spark session settings and the shared work folder.

Every job here is a plain function over DataFrames; this module only holds
the session defaults the jobs assume (UTC clock, adaptive execution) and the
one place that decides where jobs may write scratch tables, stream
checkpoints and demo catalogs: the folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Session settings the operators rely on. Timestamps are compared as UTC
# instants; adaptive execution coalesces small shuffles and splits skewed
# join partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "streamlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    # Runtime-settable options also apply to a session that already existed.
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled"):
        spark.conf.set(key, conf[key])
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write lineage cuts, stream checkpoints and tables only below it, so
    they survive the loss of an executor. It must be set by whoever runs the
    session; there is deliberately no machine-local fallback.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or an object store) before running jobs")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared root for one run of a job."""
    return f"{checkpoint_root(spark)}/streamlens/{purpose}/{uuid.uuid4().hex}"


def finished_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders directly below ``root`` whose write has finished."""
    context = spark.sparkContext
    marks = context._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/*/_SUCCESS")
    found = marks.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(f.getPath().getParent().getName() for f in found or [])


class OwnFolders:
    """Writes Parquet folders and can remove those, and only those, that it has
    written itself."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.made: set[str] = set()

    def write(self, df, path: str) -> None:
        df.write.mode("overwrite").parquet(path)
        self.made.add(path)

    def remove(self, path: str) -> None:
        """Remove ``path`` if it was written here; leave it otherwise."""
        if path in self.made:
            place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
            self.made.remove(path)


class LineageCutter:
    """Cut a DataFrame's lineage by writing it as Parquet below one fresh
    folder of the shared work root and reading it back.

    Iterative jobs call this once per step: the next step's plan starts from
    stored files, so plans do not grow with the number of steps and a lost
    executor costs at most one step. Writing once and reading back also
    avoids computing the step a second time, as an RDD checkpoint of an
    unpersisted plan would.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = new_work_dir(spark, purpose)
        self.steps = 0
        self.folders = OwnFolders(spark)

    def _path(self, step: int) -> str:
        return f"{self.root}/step-{step:05d}"

    def __call__(self, df):
        self.steps += 1
        self.folders.write(df, self._path(self.steps))
        return self.spark.read.parquet(self._path(self.steps))

    def forget(self, *steps: int) -> None:
        """Remove what the numbered steps (from 1) have stored, once nothing
        reads it any more."""
        for step in steps:
            self.folders.remove(self._path(step))
