"""Loading sign-up exports into a registrations table as they land.

The landing folder receives export files (Parquet, the registrations schema).
A file stream with a declared schema feeds ``foreachBatch``, which drops rows
already loaded - repeated inside the batch, or loaded by an earlier batch
(a re-loaded export) - and appends the rest.  The table is partitioned by
export date, and the check against earlier batches reads only the partitions
of the dates in the batch.  The checkpoint records which files were processed,
and a retried batch finds its own rows already present, so a restart neither
loses nor repeats a row.  Nothing is dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.sources.tables import REGISTRATIONS

ROW_KEY = ["export_file", "src_order"]
PARTITION = "export_date"


def _existing(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def ingest_exports(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int = 8,
) -> None:
    """Process every export now in ``landing`` into ``table`` and stop."""
    stream = (
        spark.readStream.schema(REGISTRATIONS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(ROW_KEY).withColumn(PARTITION, F.to_date("exported_at"))
        existing = _existing(batch.sparkSession, table)
        if existing is not None:
            dates = fresh.select(PARTITION).distinct()
            seen = existing.join(dates, PARTITION, "left_semi").select(*ROW_KEY)
            fresh = fresh.join(seen, ROW_KEY, "left_anti")
        fresh.write.mode("append").partitionBy(PARTITION).parquet(table)

    query = (
        stream.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The registrations table, in the input schema's column order."""
    return spark.read.parquet(table).select(*REGISTRATIONS.fieldNames())
