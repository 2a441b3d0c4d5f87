"""Spark session settings and the shared work folder.

Every job runs with UTC as the session zone (all stored times are wall-clock
``timestamp_ntz`` values, so the zone only matters for conversions), ANSI mode
on and adaptive query execution on, so skewed joins are split and small
shuffle partitions coalesced at run time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Landing files are named with HH:MM:SS times; Hadoop's checksumming local file system
    # cannot open names with ':', the raw one can. Only the file: scheme is affected.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.fs.file.impl.disable.cache": "true",
}


# Settings for a large cluster (hundreds of executors, raw tables of many terabytes), passed as
# ``build_session(conf=CLUSTER_CONF)`` together with the cluster's own resources:
# input splits and shuffle partitions sized for ~256 MB each, with adaptive execution
# coalescing small ones and splitting skewed ones; exact streaming state in RocksDB.
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # object storage needs no local-file override
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.LocalFileSystem",
}


def build_session(master: str | None = None, app_name: str = "civicpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``. Every executor must be
    able to read it, so a machine-local folder is never used in its place.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return folder.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that several readers don't compute it again."""
    folder = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
