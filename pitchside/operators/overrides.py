"""Registrar corrections of birth years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.text import player_key


def latest_overrides(overrides: DataFrame) -> DataFrame:
    """One correction per (club, season_year, player_key): latest set_at, then
    larger override_id."""
    keyed = overrides.withColumn(
        "player_key", player_key(F.col("player_first_name"), F.col("player_last_name"))
    )
    return keyed.groupBy("club", "season_year", "player_key").agg(
        F.max_by(F.col("birth_year"), F.struct("set_at", "override_id"))
        .cast("int")
        .alias("override_birth_year")
    )


def apply_overrides(players: DataFrame, overrides: DataFrame) -> DataFrame:
    """Add override_birth_year (null when none applies) and birth_year.

    ``players`` carries club, season_year, player_key and date_birth_year.  The
    correction table is a small side relation; adaptive execution broadcasts it
    when its measured size allows and shuffles it otherwise.
    """
    joined = players.join(
        latest_overrides(overrides), ["club", "season_year", "player_key"], "left"
    )
    return joined.withColumn(
        "birth_year", F.coalesce(F.col("override_birth_year"), F.col("date_birth_year"))
    )
