"""Attaching evaluation ratings to registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.text import player_key


def keyed_evaluations(evals: DataFrame) -> DataFrame:
    return evals.select(
        "club",
        "season_year",
        player_key(F.col("player_first_name"), F.col("player_last_name")).alias("player_key"),
        "workbook",
        "sheet",
        "sheet_row",
        "rating",
    )


def attach_ratings(players: DataFrame, evals: DataFrame) -> DataFrame:
    """Left join on (club, season_year, player_key).

    Unrated players stay once with null rating; a player with several matching
    evaluations appears once per evaluation, and namesakes share ratings.  A
    hot key is split by adaptive skew-join handling rather than by dropping rows.
    """
    return players.join(keyed_evaluations(evals), ["club", "season_year", "player_key"], "left")
