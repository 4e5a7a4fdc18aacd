"""Column-level reshaping of raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchside.functions.text import clean_names


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to unique lower-case snake_case."""
    return df.toDF(*clean_names(df.columns))


def drop_column_range(df: DataFrame, first: str, last: str) -> DataFrame:
    """Drop the inclusive run of adjacent columns from ``first`` to ``last``."""
    cols = df.columns
    i, j = cols.index(first), cols.index(last)
    if j < i:
        raise ValueError(f"{last!r} comes before {first!r}")
    return df.drop(*cols[i : j + 1])
