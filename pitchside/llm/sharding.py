"""Assigning rows to shards through a permutation-filled lookup table."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of the table: a prime, about a hundred times the shards or more.
TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 1_000_003


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard, by its place in ``shards``, that holds each slot.

    Each shard prefers the slots in an order of its own, a permutation given by an
    offset and a step.  Shards take turns claiming their next free slot, so that
    they hold equally many slots, give or take one.  When a shard is added or
    removed, few slots change between the others.
    """
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need distinct names, one at least")
    if not len(shards) < size <= MAX_TABLE_SIZE or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError(f"the table size must be a prime above the number of shards and at most {MAX_TABLE_SIZE}")
    slot = [zlib.crc32(f"offset {name}".encode()) % size for name in shards]
    step = [zlib.crc32(f"step {name}".encode()) % (size - 1) + 1 for name in shards]
    table, free = [-1] * size, size
    while free:
        for shard in range(len(shards)):
            while table[slot[shard]] >= 0:
                slot[shard] = (slot[shard] + step[shard]) % size
            table[slot[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def lookup_table(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """The table as rows (slot, shard)."""
    filled = F.split(F.lit(",".join(map(str, fill_table(shards, size)))), ",")
    return spark.range(1).select(F.posexplode(filled).alias("slot", "shard")).select("slot", F.col("shard").cast("int").alias("shard"))


def assign_shards(rows: DataFrame, key: str, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``key``, its slot and its shard for every row.

    Rows with equal keys, null keys among them, share a shard.  Repeated rows stay
    repeated and other columns are ignored.  The table has at most
    ``MAX_TABLE_SIZE`` rows of two integers, whatever the data, so it is always
    broadcast and the rows are never shuffled.
    """
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(size)).cast("int")
    placed = rows.select(F.col(key), slot.alias("slot"))
    return placed.join(F.broadcast(lookup_table(rows.sparkSession, shards, size)), "slot").select(key, "slot", "shard")


def write_shards(rows: DataFrame, key: str, shards: list[str], folder: str, size: int = TABLE_SIZE) -> None:
    """Write whole rows to one folder per shard, ``shard=N``, under the new folder
    ``folder``.  A shard larger than a task should write gets several files."""
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(size)).cast("int")
    table = lookup_table(rows.sparkSession, shards, size).select(F.col("slot").alias("_slot"), F.col("shard").alias("_shard"))
    placed = rows.join(F.broadcast(table), slot == F.col("_slot")).drop("_slot", "shard").withColumnRenamed("_shard", "shard")
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
