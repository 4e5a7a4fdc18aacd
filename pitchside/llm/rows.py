"""Documents as whole rows, told apart by doc_id and text."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def whole_rows(docs: DataFrame) -> DataFrame:
    """``row`` with all columns of each document, its ``id`` and ``text_hash``.  In a join
    the columns of a row can't clash with others then."""
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash"))


def judged(docs: DataFrame, verdicts: DataFrame, how: str) -> DataFrame:
    """``whole_rows`` joined with those of ``verdicts`` that have the same id, null included,
    and ``text_hash``.  The other columns of ``verdicts`` come along."""
    found = verdicts.withColumnsRenamed({"id": "of_id", "text_hash": "of_hash"})
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash"))
    return whole_rows(docs).join(found, same, how)


@contextmanager
def batches_of(spark: SparkSession, rows: int):
    """Hand at most so many rows at once to Python in all that runs meanwhile.  Rows with
    long arrays or texts otherwise fill much memory on both sides."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)
