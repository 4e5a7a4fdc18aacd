"""Keyed tables updated in place: the current-registrations table and the
evaluations table.

A table is Parquet partitioned by ``bucket``, named "hash(key) mod n of n" for n
buckets.  Asking for another number of buckets rewrites the whole table once.  An
upsert reads only the buckets its new rows touch, merges them with the new
rows (keeping, per key, the row that sorts last by the version order), stores
the merged buckets in the checkpoint folder and then replaces exactly those
buckets with dynamic partition overwrite.  Running the same or overlapping
input again selects the same rows, so the table does not change; a run that
stops before the final write leaves the table as it was.

Choose ``buckets`` so that one bucket is a comfortable rewrite unit (a few
GB): a run rewrites every bucket that one of its keys falls in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.versions import VERSION_ORDER
from pitchside.session import materialize

BUCKET = "bucket"


def _bucket(keys: Sequence[str], buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("string")


def _read_existing(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def upsert(
    spark: SparkSession,
    rows: DataFrame,
    table: str,
    keys: Sequence[str],
    order: Sequence[str],
    buckets: int = 64,
) -> DataFrame:
    """Merge ``rows`` into ``table`` by ``keys``; per key the row greatest in
    ``order`` wins.  Returns the table."""
    keys, columns = list(keys), rows.columns
    bucket = F.concat(_bucket(keys, buckets), F.lit(f" of {buckets}"))
    fresh, resized = rows.withColumn(BUCKET, bucket), False
    existing = _read_existing(spark, table)
    if existing is not None:
        resized = not existing.where(~F.col(BUCKET).endswith(f" of {buckets}")).isEmpty()
        touched = fresh.select(BUCKET).distinct()
        old = existing if resized else existing.join(touched, BUCKET, "left_semi")
        old = old.select(*columns).withColumn(BUCKET, bucket)
        fresh = fresh.unionByName(old)
    others = [c for c in columns if c not in keys]
    version = F.struct(*[F.col(c) for c in order]) if order else F.lit(0)
    merged = fresh.groupBy(*keys, BUCKET).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), version).alias("__row")
    ).select(*keys, *[F.col("__row." + c).alias(c) for c in others], BUCKET)
    staged = materialize(merged.select(*columns, BUCKET), "upsert")
    (
        staged.hint("rebalance", BUCKET)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if resized else "dynamic")
        .partitionBy(BUCKET)
        .parquet(table)
    )
    return spark.read.parquet(table).select(*columns)


def upsert_current_registrations(
    spark: SparkSession, exports: DataFrame, table: str, buckets: int = 64
) -> DataFrame:
    """Keep one current row per registration_id (latest updated_at, exported_at,
    src_order) in ``table``."""
    return upsert(spark, exports, table, ["registration_id"], list(VERSION_ORDER), buckets)


def upsert_evaluations(
    spark: SparkSession, rows: DataFrame, table: str, buckets: int = 64
) -> DataFrame:
    """Keep one row per (workbook, sheet, sheet_row) in ``table``; repeated
    copies of a row are the same row."""
    return upsert(spark, rows, table, ["workbook", "sheet", "sheet_row"], [], buckets)
