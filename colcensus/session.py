"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a deployment should start from. Adaptive execution re-plans joins at
# run time (broadcasting a side only once its measured size is under the
# threshold) and splits skewed shuffle partitions, which matters because one
# upload can hold a large share of all lines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime SQL settings that the session leaves unset."""
    for key, value in RECOMMENDED_CONF.items():
        if key == "spark.sql.streaming.stateStore.providerClass":
            # Only changeable before the first streaming query of a session.
            continue
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set and Spark runs in local mode, a fresh local folder is created
    and registered; on a cluster an unset folder is an error, because
    machine-local folders are not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if sc.master.startswith("local"):
        local_dir = tempfile.mkdtemp(prefix="colcensus-ckpt-")
        sc.setCheckpointDir(local_dir)
        return sc.getCheckpointDir() or local_dir
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/colcensus/{job}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, name: str) -> str:
    """A folder under the shared checkpoint folder that later runs and sessions find again."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/colcensus/{name}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so plain Python file calls can use the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def materialise(df, name: str):
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage like a checkpoint, computes ``df`` a single time, and
    gives Spark the real size of the result for later join planning.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/data"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
