"""Session helpers: building a session, reading tables and naming work folders.

Jobs that write (sinks, model files, stream checkpoints) place their output
under the folder the cluster names in ``spark.checkpoint.dir``. A local
session without that setting gets a fresh folder of its own; a cluster
session without it is an error, since a machine-local folder would not be
shared by the executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "riskframe",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured the way the library expects: UTC, adaptive execution on."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Times stored this way have statistics, by which reports skip old files and row groups.
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``.

    If the setting is absent on a local session, a new folder is made and set
    as the checkpoint folder; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job output")
    root = tempfile.mkdtemp(prefix="riskframe-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder path for one run of ``job`` under :func:`work_root`."""
    root = work_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, path: str) -> DataFrame:
    """Write a table that several later steps read, and read it back, which cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
