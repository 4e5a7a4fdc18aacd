"""Exact search for the rows with the highest inner products, by a pivot table.

The distances of every row to a few fixed pivots are computed once.  By the triangle
inequality a row is at least as far from a query as their distances to any pivot
differ, which bounds their inner product from above.  Rows are scored in order of that
bound until it falls below the best scores found, so the result is exact whatever the
pivots are; good pivots only save work.

The table also cuts the rows into blocks, by nearest pivot.  Each query first searches
the block it lies in, and then only those other blocks whose range of distances can
still hold a better row.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from pitchside.llm.vectors import best, integer_vectors, matrix, scores
from pitchside.session import materialize, ship_python_code

INDEX = "vec_id long, query boolean, vector array<double>, distances array<double>, cell int"
FOUND = "query_id long, vec_id long, score long"
FIRST_ROWS = 256


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Rows that lie far apart: each is the farthest from those before it."""
    chosen, near = [], np.full(len(sample), np.inf)
    for _ in range(min(count, len(sample))):
        chosen.append(int(near.argmax()))
        near = np.minimum(near, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def upper_bounds(norm: float, norms: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """Highest possible inner products of vectors at least ``apart`` from each other.

    Rounding of the distances is made good by a small margin.
    """
    return (norm**2 + norms**2 - apart**2) / 2 + 1 + 1e-9 * (norm + norms) ** 2


def search(ids, vectors, norms, distances, query_id, query, to_pivots, count, floor):
    """Ids and scores of the ``count`` best rows of a block, none below ``floor``."""
    apart = np.zeros(len(ids))
    for pivot, distance in enumerate(to_pivots):
        np.maximum(apart, np.abs(distances[:, pivot] - distance), out=apart)
    bounds = upper_bounds(np.linalg.norm(query), norms, apart)
    order = np.argsort(-bounds)
    order = order[ids[order] != query_id]
    top_ids, top, start, step = np.empty(0, np.int64), np.empty(0, np.int64), 0, FIRST_ROWS
    while start < len(order) and bounds[order[start]] >= floor:
        rows = order[start : start + step]
        top_ids, top = np.concatenate((top_ids, ids[rows])), np.concatenate((top, scores(vectors[rows], query)))
        kept = best(top, top_ids, count)
        top_ids, top = top_ids[kept], top[kept]
        if len(top) == count:
            floor = max(floor, top[-1])
        start, step = start + step, step * 2
    return top_ids[top >= floor], top[top >= floor]


def nearest_rows(
    rows: DataFrame, is_query: Column, count: int = 5, pivots: int = 32, sample_rows: int = 4096,
    block_rows: int = 8192, block_queries: int = 4096,
) -> DataFrame:
    """For every row where ``is_query`` holds, the ``count`` other rows with the highest
    inner products of integer vectors: query_id, rank, vec_id, score, ties to the smaller id.

    ``is_query`` may use vec_id.  Only the pivots come from a sample, the ``sample_rows``
    rows with the smallest hashes.  See ``integer_vectors`` for rows that take no part,
    repeated ones and extra columns.  Without other rows a query has no result.
    """
    ship_python_code()
    vectors = materialize(integer_vectors(rows).withColumn("query", F.coalesce(is_query, F.lit(False))), "vectors")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toArrow()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    points = choose_pivots(matrix(sample["vector"]), pivots)

    def measure(batches):
        for batch in batches:
            if len(batch):
                far = np.stack([np.linalg.norm(matrix(batch["vector"]) - point, axis=1) for point in points], axis=1)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch["vec_id"], "query": batch["query"], "vector": batch["vector"],
                    "distances": pa.array(list(far)), "cell": pa.array(far.argmin(axis=1), pa.int32())})

    index = materialize(vectors.select("vec_id", "query", "vector").mapInArrow(measure, INDEX), "pivot-table")
    # At most one row per pivot: how many rows are nearest to it, and how far they are from each pivot.
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    far = [F.col("distances")[i] for i in range(len(points))]
    cells = index.groupBy("cell").agg(
        F.count("*").alias("rows"), F.count_if("query").alias("queries"), F.max(norm).alias("norm"),
        F.array(*map(F.min, far)).alias("least"), F.array(*map(F.max, far)).alias("most")).orderBy("cell").collect()
    parts = {cell.cell: ceil(cell.rows / block_rows) for cell in cells}
    groups = ceil(sum(cell.queries for cell in cells) / block_queries) or 1
    least, most = np.array([c.least for c in cells]), np.array([c.most for c in cells])
    norms = np.array([c.norm for c in cells])

    split = F.array(*[F.lit(parts.get(i, 1)) for i in range(len(points))])[F.col("cell")]
    part = F.pmod(F.xxhash64("vec_id"), split).cast("int")
    group = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int")
    index = index.withColumn("part", part)
    queries = index.filter("query").select("vec_id", "vector", "distances", "cell", "part", group.alias("group"))

    def visit(block: pa.Table, visitors: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(visitors):
            ids, held, table = block["vec_id"].to_numpy(), matrix(block["vector"]), matrix(block["distances"])
            lengths = np.linalg.norm(held, axis=1)
            for query_id, query, to_pivots, floor in zip(visitors["vec_id"].to_pylist(), matrix(visitors["vector"]),
                                                         matrix(visitors["distances"]), visitors["floor"].to_pylist()):
                near, score = search(ids, held, lengths, table, query_id, query, to_pivots, count, -np.inf if floor is None else floor)
                found += zip([query_id] * len(near), near.tolist(), score.tolist())
        return pa.Table.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)] or [pa.array([], pa.int64())] * 3,
                                    names=["query_id", "vec_id", "score"])

    def searched(visits: DataFrame) -> DataFrame:
        blocks = index.select("vec_id", "vector", "distances", "cell", "part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
        key = ["cell", "part", "group"]
        return materialize(blocks.groupBy(*key).cogroup(visits.groupBy(*key)).applyInArrow(visit, FOUND), "pivot-search")

    def other_blocks(batches):
        for batch in batches:
            for i, (query, far) in enumerate(zip(matrix(batch["vector"]), matrix(batch["distances"])) if len(batch) else ()):
                apart = np.maximum(np.maximum(least - far, far - most), 0).max(axis=1)
                floor, home = batch["floor"][i].as_py(), (batch["cell"][i].as_py(), batch["part"][i].as_py())
                open_to = upper_bounds(np.linalg.norm(query), norms, apart) >= (-np.inf if floor is None else floor)
                goals = [(c.cell, p) for c, may in zip(cells, open_to) if may for p in range(parts[c.cell]) if (c.cell, p) != home]
                if goals:
                    same = batch.take(pa.array([i] * len(goals)))
                    yield pa.RecordBatch.from_arrays(
                        [same["vec_id"], same["vector"], same["distances"], *[pa.array(x, pa.int32()) for x in zip(*goals)], same["group"], same["floor"]],
                        names=["vec_id", "vector", "distances", "cell", "part", "group", "floor"])

    at_home = searched(queries.withColumn("floor", F.lit(None).cast("long")))
    floors = at_home.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") == count, F.min("score")).alias("floor"))
    elsewhere = searched(queries.join(floors, "vec_id", "left").select("vec_id", "vector", "distances", "cell", "part", "group", "floor")
                         .mapInArrow(other_blocks, "vec_id long, vector array<double>, distances array<double>, cell int, part int, group int, floor long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (at_home.union(elsewhere).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
