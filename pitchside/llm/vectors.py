"""Embeddings as integer vectors, and exact scores between blocks of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
#: Doubles hold every integer up to here.
EXACT = 2.0**53


def integer_vectors(rows: DataFrame, *others: str) -> DataFrame:
    """vec_id, ``vector`` and the columns ``others``, each component x as floor(256 * x).

    Rows with a null vec_id, a null vector or a null or non-finite component are left
    out.  Of several vectors under one vec_id the smallest counts, so repeated rows
    count once.  Shorter vectors are filled up with zeros.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    found = (rows.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound)
             .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
             .agg(F.min(F.struct(scaled.alias("vector"), *others)).alias("row")))
    width = found.agg(F.max(F.size("row.vector"))).first()[0] or 0
    vector = F.concat("row.vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("row.vector")))
    return found.select("vec_id", vector.alias("vector"), *[f"row.{c}" for c in others])


def matrix(column, dtype=np.float64) -> np.ndarray:
    """An Arrow column of equally long lists as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(dtype, copy=False)


def scores(rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Exact integer inner products, as far as they fit into 64 bits."""
    if not rows.size:
        return np.zeros(len(rows), np.int64)
    if np.abs(rows).max() * np.abs(vector).max() * len(vector) < EXACT:
        return (rows @ vector).astype(np.int64)
    return rows.astype(np.int64) @ vector.astype(np.int64)


def best(found: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties to the smaller id."""
    if len(found) > count:
        least = np.partition(found, len(found) - count)[len(found) - count]
        places = np.flatnonzero(found >= least)
    else:
        places = np.arange(len(found))
    return places[np.lexsort((ids[places], -found[places]))[:count]]
