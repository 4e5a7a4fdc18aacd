"""Row numbers within groups that may be arbitrarily large.

``Window.partitionBy(g).orderBy(...)`` puts every row of a group in one task.
A club holding a third of all sign-ups would then sort a third of the data in
a single task.  ``rank_within`` first measures the largest group (or takes a
bound the caller already knows).  When it holds at most ``single_task_limit``
rows, a plain window is exact and cheap.  Larger groups are numbered with a
global range-partitioned sort, which splits a hot group across many tasks:

1. ``orderBy(group, order)`` range-partitions and sorts the rows; a group's
   rows are contiguous and may span several partitions.
2. ``monotonically_increasing_id`` is the row's position inside its partition
   (partition index in the upper bits).
3. A small table of (partition, group) -> first position and row count gives
   each group's running total of rows in earlier partitions.
4. rank = rows of the group in earlier partitions + position in this partition
   - first position of the group here + 1.

To measure, the input is written once to the checkpoint folder and counted.
On the distributed path the sorted, position-tagged rows are written once
more before the small table is derived from them: positions depend on how
rows fall into partitions, so they must come from one computation; two lazy
evaluations of the same sort could be partitioned differently by adaptive
execution and no longer agree.

The small table has at most (partitions + groups) rows; Spark broadcasts it
when adaptive execution measures it small, and shuffles it otherwise.
Rows that tie on every order key should be identical in the output columns,
because their relative order is not fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.config import SINGLE_TASK_LIMIT
from pitchside.session import materialize

_ROW = "__rk_row"
_PART = "__rk_part"
_FIRST = "__rk_first"
_COUNT = "__rk_n"
_BEFORE = "__rk_before"


def largest_group(df: DataFrame, partition_cols: Sequence[str]) -> int:
    """Row count of the largest group (one small aggregate job)."""
    counts = df.groupBy(*partition_cols).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.max("n")).first()[0] or 0


def rank_within(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[Column],
    rank_col: str = "rank",
    rank_type: str = "int",
    single_task_limit: int = SINGLE_TASK_LIMIT,
    largest: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1..n within each group of ``partition_cols`` in ``order_cols`` order.

    ``order_cols`` should order rows totally (ties only between rows equal in
    every column), so the numbering is the same however often it is computed.
    ``largest`` is an upper bound on the group size when the caller already
    knows one (from counts it computed anyway); otherwise the input is stored
    and counted.
    """
    partition_cols = list(partition_cols)
    if largest is None:
        stored = materialize(df, "rank-input")
        largest = largest_group(stored, partition_cols)
    else:
        stored = df
    if largest <= single_task_limit:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return stored.withColumn(rank_col, F.row_number().over(window).cast(rank_type))
    return _rank_distributed(stored, partition_cols, order_cols, rank_col, rank_type)


def _rank_distributed(
    df: DataFrame,
    partition_cols: list[str],
    order_cols: Sequence[Column],
    rank_col: str,
    rank_type: str,
) -> DataFrame:
    sort_keys = [F.col(c).asc_nulls_last() for c in partition_cols] + list(order_cols)
    tagged = materialize(
        df.orderBy(*sort_keys)
        .withColumn(_ROW, F.monotonically_increasing_id())
        .withColumn(_PART, F.shiftright(F.col(_ROW), 33)),
        "ranking",
    )
    stats = tagged.groupBy(_PART, *partition_cols).agg(
        F.min(_ROW).alias(_FIRST), F.count(F.lit(1)).alias(_COUNT)
    )
    earlier = Window.partitionBy(*partition_cols).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = stats.select(
        _PART,
        *partition_cols,
        _FIRST,
        F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)).alias(_BEFORE),
    )
    offsets = offsets.select(
        F.col(_PART).alias(_PART + "_r"),
        *[F.col(c).alias(c + "__rk_r") for c in partition_cols],
        _FIRST,
        _BEFORE,
    )
    cond = tagged[_PART] == offsets[_PART + "_r"]
    for c in partition_cols:
        cond = cond & tagged[c].eqNullSafe(offsets[c + "__rk_r"])
    joined = tagged.join(offsets, cond, "inner")
    rank = (F.col(_BEFORE) + F.col(_ROW) - F.col(_FIRST) + 1).cast(rank_type)
    return joined.select(*df.columns, rank.alias(rank_col))
