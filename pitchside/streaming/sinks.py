"""Idempotent micro-batch sinks.

Each micro-batch writes to its own ``batch=<id>`` folder, replacing it when the
batch is retried after a failure, so a restart neither loses nor repeats
output.  Readers see the union of all batches.

A log can be compacted: ``compact`` folds every batch so far into one table
under ``<log>_compacted/upto=<last batch>``; readers then take the newest
compaction plus only the batches after it.  Batch folders are left in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch"
UPTO_COLUMN = "upto"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Every change row of the log, each with its batch number; rows already
    folded into the newest compaction come from the compaction.

    With ``before``, only rows of earlier batches, or None if there are none."""
    batches = spark.read.parquet(path) if before is None else _try_read(spark, path)
    if before is not None:
        if batches is None:
            return None
        batches = batches.where(F.col(BATCH_COLUMN) < before)
    compacted = _try_read(spark, f"{path}_compacted")
    if compacted is None:
        return batches
    upto = compacted.agg(F.max(UPTO_COLUMN)).first()[0]
    newest = compacted.where(F.col(UPTO_COLUMN) == upto).drop(UPTO_COLUMN)
    return newest.unionByName(batches.where(F.col(BATCH_COLUMN) > upto), allowMissingColumns=True)


def compact(
    spark: SparkSession, path: str, fold: Callable[[DataFrame], DataFrame]
) -> int | None:
    """Fold the log into one table; ``fold`` maps the change rows (with their
    batch column) to the folded rows, which must keep a batch column.
    Returns the last batch folded in, or None for an empty log."""
    rows = read_batches(spark, path)
    last = rows.agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None:
        return None
    folded = fold(rows.where(F.col(BATCH_COLUMN) <= last))
    folded.write.mode("overwrite").parquet(f"{path}_compacted/{UPTO_COLUMN}={last}")
    return int(last)
