"""The distributed row numbering against a plain window, including one group
holding most rows and ties broken by later keys."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pitchside.operators.ranking import rank_within


def ordered(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is None, v) for v in t])


import pytest


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_rank_within_matches_window(spark, limit):
    rng = random.Random(7)
    rows = []
    for i in range(5000):
        group = "hot" if rng.random() < 0.6 else f"g{rng.randint(0, 40)}"
        rows.append((group, rng.randint(0, 20), rng.choice([None, 1.0, 2.5, 3.0]), i))
    df = spark.createDataFrame(rows, "g string, a int, b double, id int").repartition(13)
    order = [F.col("a").desc_nulls_last(), F.col("b").asc_nulls_last(), F.col("id").asc()]
    got = rank_within(df, ["g"], order, "rk", single_task_limit=limit)
    want = df.withColumn("rk", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert ordered(got) == ordered(want)


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_rank_within_null_groups_and_no_groups(spark, limit):
    df = spark.createDataFrame(
        [(None, 3), (None, 1), ("x", 2), ("x", 1), (None, 2)], "g string, v int"
    )
    got = {(r.g, r.v): r.rk for r in rank_within(df, ["g"], [F.col("v").asc()], "rk", single_task_limit=limit).collect()}
    assert got == {(None, 1): 1, (None, 2): 2, (None, 3): 3, ("x", 1): 1, ("x", 2): 2}
    whole = rank_within(df, [], [F.col("v").asc(), F.col("g").asc_nulls_last()], "rk", "long",
                        single_task_limit=limit)
    assert sorted(r.rk for r in whole.collect()) == [1, 2, 3, 4, 5]


def test_rank_within_is_independent_of_input_partitioning(spark):
    """Distributed path (limit 0) from two different input layouts."""
    df = spark.range(3000).select(
        (F.col("id") % 3).alias("g"), ((F.col("id") * 7919) % 1000).alias("v"), "id"
    )
    order = [F.col("v").asc(), F.col("id").asc()]
    a = rank_within(df.repartition(2), ["g"], order, "rk", single_task_limit=0)
    b = rank_within(df.repartition(17, "v"), ["g"], order, "rk", single_task_limit=0)
    assert ordered(a) == ordered(b)
