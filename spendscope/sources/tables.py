"""Reading the input tables and locating the job's storage folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def storage_root(spark: SparkSession) -> str:
    """The shared folder that jobs write their tables and checkpoints under.

    This is the cluster's ``spark.checkpoint.dir``. On a local master with no
    such setting, a fresh folder under the system temporary directory is made
    and registered as the checkpoint folder; on a cluster the setting is
    required, because a machine-local folder would not survive a lost executor.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that store tables need a shared folder"
        )
    root = tempfile.mkdtemp(prefix="spendscope-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


# Version of the stored-table layout and semantics; a change that alters what
# a stored table holds moves to a new version, so old state is never mixed in.
STORAGE_VERSION = 1


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input folder.

    The same job over the same input reuses its folder, so reruns and restarts
    find their earlier progress; other inputs never share it.
    """
    place = source.rstrip("/") if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/{job}/v{STORAGE_VERSION}/{tag}"
