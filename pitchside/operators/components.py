"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every
    node of ``links`` (a, b).  A loop a = b and a null count as no link.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its smallest one, then its smaller neighbours.  The number of
    rounds grows with the logarithm of the longest path.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    before = None
    while True:
        both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
        large = both.filter("near > node").join(least, "node").select(F.col("near").alias("high"), F.col("least").alias("low")).distinct()
        large = materialize(large, "components")
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high")
        small = small.select("high", F.col("least").alias("low")).union(small.filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low")))
        links = materialize(small.distinct(), "components")
        state = links.agg(F.count("*"), F.sum(F.hash("high", "low").cast("long"))).first()
        if state == before:
            break
        before = state
    tops = links.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("component"))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(tops)
