"""Splitting a table into one folder per value of a column, ignoring case, as
a spreadsheet macro copies each value's rows to its own sheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.plans.registrations import TABLE_ORDER, key_groups
from pitchside.sources.csv import CSV_OPTIONS, write_csv
from pitchside.sources.published import publish, read_published

GROUP_COLUMN = "key_value"


def label_groups(df: DataFrame, column: str, order: Sequence[str] = TABLE_ORDER) -> DataFrame:
    """Rows with a non-empty value, each labelled with its group's first spelling.

    The group table has one row per distinct value; it is joined back on the
    lower-cased value, so a hot value is handled by adaptive skew-join splitting.
    """
    groups = key_groups(df, column, order).select("group_key", GROUP_COLUMN)
    text = F.col(column).cast("string")
    valued = df.where(text.isNotNull() & (text != "")).withColumn("group_key", F.lower(text))
    return valued.join(groups, "group_key", "inner").drop("group_key")


def write_split_by_key(
    df: DataFrame, column: str, path: str, order: Sequence[str] = TABLE_ORDER
) -> DataFrame:
    """Publish one CSV folder per group (all columns, the key column included) under
    ``path``, in place of all groups of earlier runs.  Returns the group counts."""
    labelled = label_groups(df, column, order)
    publish(df.sparkSession, path, lambda folder: write_csv(
        labelled, folder, partition_cols=(GROUP_COLUMN,), order_cols=tuple(order)))
    return key_groups(df, column, order).select(GROUP_COLUMN, "n_rows")


def write_team_rosters(roster: DataFrame, path: str, scopes: DataFrame | None = None) -> str:
    """Publish one CSV folder per club, season, league and team under ``path``, rows in
    roster order, and return the folder that holds them.

    They take the place of all earlier ones, or of those of ``scopes`` (club,
    season_year) only.
    """
    return publish(roster.sparkSession, path, lambda folder: write_csv(
        roster, folder, partition_cols=("club", "season_year", "league", "team"), order_cols=("position",)), scopes)


def read_split(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the folders that count now, as text."""
    return read_published(spark, path, lambda folder: spark.read.options(**CSV_OPTIONS).csv(folder))
