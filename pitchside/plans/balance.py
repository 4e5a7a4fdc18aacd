"""The draft with its teams evened out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators.balancing import balance_teams
from pitchside.operators.teams import LEAGUE_KEY
from pitchside.plans.draft import Draft
from pitchside.session import materialize


def balanced_teams(d: Draft) -> DataFrame:
    """Every drafted row with the team it was dealt to and the one it has after players
    were exchanged within its league.  Volunteers' children and unrated players stay."""
    columns = [*LEAGUE_KEY, "rank", "registration_id", "rating", "head_coach"]
    drafted = materialize(d.teams.select(*columns, F.col("team").alias("drafted_team"), "teams"), "dealt-rows")
    movable = (F.col("head_coach") == 0).alias("may_move")
    several = drafted.where("teams > 1").select(*LEAGUE_KEY, "rank", F.col("drafted_team").alias("team"), "rating", movable)
    moved = balance_teams(several, d.most_teams, d.cfg.single_task_limit)
    return drafted.join(moved, [*LEAGUE_KEY, "rank"], "left").select(
        *columns, "drafted_team", F.coalesce("team", "drafted_team").alias("team"))
