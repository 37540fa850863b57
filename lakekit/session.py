"""Session helpers shared by every job: time zone, scratch space and table reads.

All tracker and client times are treated as UTC, so jobs pin the session time
zone to UTC before they parse or format a time.  Jobs that need durable scratch
space (lineage cuts, staged text, stream state, table folders) take it from the
shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; zoneless tracker text is read as UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job state.

    Read from ``spark.checkpoint.dir``.  Only a local session without one gets a
    fresh folder of its own; a cluster session without the setting is an error,
    because a machine-local folder is invisible to the other executors.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="lakekit-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    path = f"{checkpoint_root(spark)}/lakekit/{purpose}/{uuid.uuid4().hex}"
    if path.startswith("file:") or ("://" not in path and spark.sparkContext.master.startswith("local")):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
