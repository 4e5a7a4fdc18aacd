"""Hard negatives against a full scan.  All vectors and labels are made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitchside.llm.hard_negatives import Block, mine_hard_negatives, one_bit_codes, rotation

ROWS = "vec_id long, label int, embedding array<double>, anchor string, part int, codes int"


def table(spark, rows):
    return spark.createDataFrame([(i, k, None if v is None else [None if x is None else float(x) for x in v], "x", 1, 2) for i, k, v in rows], ROWS)


def scan(rows, is_anchor):
    whole = {i: (k, [int(np.floor(256 * x)) for x in v]) for i, k, v in rows}
    found = []
    for anchor in filter(is_anchor, whole):
        label, vector = whole[anchor]
        near = sorted((-sum(a * b for a, b in zip(vector, v)), i, k) for i, (k, v) in whole.items() if i != anchor)
        for p, positive, _ in [x for x in near if x[2] == label][:5]:
            within = [(-n, i) for n, i, k in near if k != label and -30 * p <= -100 * n <= -90 * p]
            found += [(anchor, positive, rank, i, -p, n) for rank, (n, i) in enumerate(within[:10], 1)]
    return sorted(found)


def close_rows(n, dims):
    pick = np.random.default_rng(dims)
    centres = pick.normal(size=(5, dims))
    return [(i, int(pick.integers(3)) if i % 3 else 0, np.round(centres[i % 5] + pick.normal(size=dims) * 0.5, 2)) for i in range(n)]


@pytest.mark.parametrize("dims, sizes", [(70, {}), (5, {"codes": 1, "block_rows": 50, "block_anchors": 9})])
def test_like_a_full_scan(spark, dims, sizes):
    # Rows 400 to 459 are one vector under two labels, so many scores tie.
    rows = close_rows(300, dims) + [(400 + i, i % 2, [0.5] * dims) for i in range(60)]
    got = mine_hard_negatives(table(spark, rows), F.col("vec_id") % 11 == 0, **sizes).collect()
    assert got and sorted(map(tuple, got)) == scan(rows, lambda i: i % 11 == 0)


def test_odd_rows(spark):
    sound = [(0, 1, [1.0, 2.0]), (1, 1, [1.0, 1.5]), (2, 2, [1.0, 1.0]), (3, 3, [0.5, 0.5]), (4, 2, [-1.0, -1.0])]
    odd = [(5, None, [1.0, 1.0]), (6, 2, None), (7, 2, [None, 1.0]), (8, 2, [float("inf"), 1.0]), (None, 2, [1.0, 1.0]), (2, 2, [1.0, 1.0])]
    got = mine_hard_negatives(table(spark, sound + odd), F.col("vec_id") % 2 == 0).collect()
    assert got and sorted(map(tuple, got)) == scan(sound, lambda i: i % 2 == 0)
    assert mine_hard_negatives(table(spark, []), F.lit(True)).count() == 0


def test_intervals_hold_and_rule_most_rows_out():
    vectors = np.floor(256 * np.random.default_rng(1).normal(size=(2000, 70)) / 8)
    turn = rotation(70)
    bits, alignments, rest = one_bit_codes(vectors, turn, 6)
    block = Block(pa.table({"vec_id": range(2000), "label": [0] * 2000, "vector": list(vectors), "codes": list(bits.view(np.int64).reshape(2000, -1)),
                            "alignments": list(alignments), "rest": rest}), turn)
    exact = vectors @ vectors[3]
    least, greatest = block.interval(vectors[3])
    assert (least <= exact).all() and (exact <= greatest).all()
    assert (greatest >= np.sort(least)[-10]).mean() < 0.1
