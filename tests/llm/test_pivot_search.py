"""The pivot search against a full scan.  All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchside.llm.pivot_search import choose_pivots, nearest_rows, search

ROWS = "vec_id long, embedding array<double>, query string, cell int, part int, distances int"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x", 1, 2, 3) for i, v in rows], ROWS)


def scan(rows, is_query, count=5):
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows}
    found = []
    for query in filter(is_query, whole):
        near = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        found += [(query, rank, i, -score) for rank, (score, i) in enumerate(near[:count], 1)]
    return sorted(found)


def clustered(n, dims, seed):
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(6, dims)) * 3
    return [(i, np.round(centres[i % 6 if i % 4 else 0] + pick.normal(size=dims) * 0.2, 2)) for i in range(n)]


@pytest.mark.parametrize("dims, sizes", [(8, {}), (3, {"pivots": 4, "block_rows": 40, "block_queries": 7})])
def test_like_a_full_scan(spark, dims, sizes):
    # Repeated vectors tie; a third of the rows lies in one place.
    rows = clustered(300, dims, dims) + [(1000 + i, [1.5] * dims) for i in range(100)] + [(-7, [0.0] * dims)]
    got = nearest_rows(table(spark, rows), F.col("vec_id") % 9 == 0, **sizes).collect()
    assert sorted(map(tuple, got)) == scan(rows, lambda i: i % 9 == 0)


def test_odd_rows(spark):
    inf, nan = float("inf"), float("nan")
    sound = [(0, [1.0, 2.0]), (1, [0.001, -0.001]), (2, [3.0]), (3, [-1.0, 5.0])]
    odd = [(4, None), (5, [1.0, None]), (6, [inf, 1.0]), (7, [nan, 1.0]), (None, [1.0, 1.0]), (0, [1.0, 2.0]), (3, [9.0, 9.0])]
    got = nearest_rows(table(spark, sound + odd), F.col("vec_id") % 2 == 0).collect()
    assert sorted(map(tuple, got)) == scan([(i, [*v, 0][:2]) for i, v in sound], lambda i: i % 2 == 0)


def test_few_or_no_rows(spark):
    assert nearest_rows(table(spark, []), F.lit(True)).count() == 0
    assert nearest_rows(table(spark, [(1, [1.0])]), F.lit(True)).count() == 0


def test_pivots_spare_most_rows():
    rows = np.array([v for _, v in clustered(6000, 8, 3)]) * 256
    points = choose_pivots(rows[:500], 8)
    far = np.stack([np.linalg.norm(rows - p, axis=1) for p in points], axis=1)

    class Counted(np.ndarray):
        seen = 0

        def __getitem__(self, key):
            Counted.seen += len(key)
            return np.asarray(self)[key]

    search(np.arange(6000), rows.view(Counted), np.linalg.norm(rows, axis=1), far, 1, rows[1], far[1], 5, -np.inf)
    assert 0 < Counted.seen < 2000
