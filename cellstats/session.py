"""Session helpers: a local session for trials, and the shared work folder.

Jobs that must write (report stores, archives, quarantine tables) put their tables
under the folder the cluster names in ``spark.checkpoint.dir``, which is shared by
all executors.  Nothing falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Local folders list fast on the driver; a listing job per folder only adds latency.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cellstats",
                  extra: dict | None = None) -> SparkSession:
    """A local session with the settings the jobs expect."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs")
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write to the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark) + "/rdd")


def work_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_folder(spark)}/cellstats/{name}/{uuid.uuid4().hex}"


def materialize(df, name: str):
    """Write ``df`` as Parquet to a fresh folder under the shared folder and read it back.

    This cuts the lineage (the plan of the result is one scan), computes ``df`` once,
    and lets a job survive a lost executor without recomputing what came before.
    """
    spark = df.sparkSession
    path = work_location(spark, f"stage/{name}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Stages:
    """The intermediate tables of one run of a job, in one folder under the shared folder.

    ``save`` writes a table and reads it back, as ``materialize`` does.  ``drop`` removes a
    table once nothing reads it any more; leaving the ``with`` block removes all that are
    left except those saved with ``keep=True``, which back the DataFrame a job returns.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = work_location(spark, f"stage/{job}")
        self._open: set[str] = set()

    def path(self, name: str) -> str:
        """A folder of this run for files that a job writes itself."""
        self._open.add(name)
        return f"{self.folder}/{name}"

    def save(self, df, name: str, keep: bool = False):
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        if not keep:
            self._open.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm = self.spark.sparkContext._jvm
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._open.discard(name)

    def __enter__(self) -> "Stages":
        return self

    def __exit__(self, *error) -> None:
        self.drop(*sorted(self._open))
