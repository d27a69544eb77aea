"""Where jobs write: a shared folder named by the Spark session.

Outputs and lineage cuts go under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local temporary folder. Each run
gets its own sub-folder, so concurrent runs never clobber each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def shared_root(spark: SparkSession) -> str:
    """The folder that the driver and all executors share.

    A cluster has to name one in ``spark.checkpoint.dir``. Only a session on
    one machine may do without; it uses its warehouse folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    master = spark.sparkContext.master
    if not root and (master == "local" or master.startswith("local[")):
        root = spark.conf.get("spark.sql.warehouse.dir")
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() usable, keeping a folder the cluster already set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = f"{shared_root(spark)}/snapshot_panel_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/snapshot_panel/{job}-{uuid.uuid4().hex}"


# Spark's setting that removes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to the cluster's shared folder and read back.

    Cuts the lineage, so a lost executor costs only the tasks that ran on it,
    and gives later joins a plain scan whose size Spark knows and whose hot
    keys it can split. The shuffle files behind the written table are removed at
    once; else those of all steps of a job fill the disks together until the
    driver happens to collect its garbage.
    """
    spark = table.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        table.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(table.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the cluster's file system (local, HDFS, object store)."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(jvm_path))


def read_parquet_if_exists(spark: SparkSession, path: str):
    """The Parquet dataset at ``path``, or None when nothing has been written there.

    A folder holding no data files (a write of zero rows) also counts as empty.
    """
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None
