"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  Adaptive execution re-plans joins from
# measured sizes (broadcasting small sides), coalesces small shuffle partitions
# and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Fails when none is configured: jobs that cut lineage or keep streaming
    state must write to storage every executor can reach.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df, name: str):
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    Cuts the lineage of a multi-branch plan so that its input is computed once,
    and keeps the result on shared storage, so a lost executor costs a re-read
    rather than a recomputation of every upstream stage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def ship_python_code(*packages) -> None:
    """Send this library's Python code to Python workers by value.

    Functions handed to ``mapInPandas`` or ``mapInArrow`` are
    pickled on the driver; by value, executors need no installed copy of the
    package.
    """
    import importlib

    from pyspark import cloudpickle

    for name in packages or ("pitchside",):
        cloudpickle.register_pickle_by_value(importlib.import_module(name))
