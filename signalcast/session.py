"""Session-level helpers: the shared working folder and session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and splits skewed partitions
# at run time, and timestamps are compared without a zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Sets the runtime settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, bundles and written tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only a session running in
    local mode without that setting gets a fresh folder of its own; on a cluster the setting is
    required, because a machine-local folder is not visible to other executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="signalcast-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def new_path(spark: SparkSession, kind: str) -> str:
    """A path that no earlier run used, under the shared folder."""
    return f"{shared_dir(spark)}/{kind}/{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a folder is there."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(found) and files.getFileStatus(found).isDirectory()


def materialize(spark: SparkSession, df, kind: str):
    """Writes ``df`` as a Parquet table under the shared folder and returns it read back.

    Used where one intermediate result feeds several later steps: they then scan a compact
    columnar table instead of re-running the plan that produced it, and the lineage is cut, so a
    lost executor only costs re-reading files.
    """
    path = new_path(spark, f"stage/{kind}")
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


class Workspace:
    """The intermediate tables of one job, removed once the job's result is written.

    ``table`` writes a step's rows under the shared folder and returns them read back.
    ``result`` does the same for the job's outcome, in a folder of its own, and then deletes the
    intermediate tables, which nothing refers to any more.  Only folders that this object made
    are ever deleted.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self._made: list[str] = []

    def table(self, df: DataFrame, step: str) -> DataFrame:
        path = new_path(self.spark, f"stage/{self.name}/{step}")
        self._made.append(path)
        df.write.mode("error").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        path = new_path(self.spark, f"result/{self.name}")
        df.write.mode("error").parquet(path)
        self.clear()
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        jvm, conf = self.spark._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        while self._made:
            path = jvm.org.apache.hadoop.fs.Path(self._made.pop())
            path.getFileSystem(conf).delete(path, True)
