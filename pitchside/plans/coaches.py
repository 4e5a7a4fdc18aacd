"""Head coaches for drafted teams, from the volunteering parents of their players."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.text import trim_ws
from pitchside.operators.matching import maximum_matching
from pitchside.plans.draft import Draft
from pitchside.plans.reports import TEAM_KEY
from pitchside.session import materialize


def adult() -> Column:
    """Who signed a player up: the account's email, or the sign-up itself without one."""
    email = F.lower(trim_ws(F.col("account_email")))
    return F.when(email != "", F.concat(F.lit("email "), email)).otherwise(
        F.concat(F.lit("sign-up "), F.col("registration_id").cast("string"))
    )


def _players(d: Draft) -> DataFrame:
    """Every drafted row with its adult, who is null unless they volunteered."""
    return d.teams.select(
        *TEAM_KEY, "registration_id", "coach_email",
        F.col("account_first_name").alias("coach_first"), F.col("account_last_name").alias("coach_last"),
        F.when(F.col("head_coach") == 1, adult()).alias("adult"),
    )


def head_coach_assignment(d: Draft) -> DataFrame:
    """One row per team with its head coach, so that as many teams as possible have one.

    A volunteer may coach any team that one of their children plays in, but only one
    per club and season.  ``volunteers`` counts the team's volunteering adults, and the
    coach is named by the lowest registration_id of their children there.
    """
    players = materialize(_players(d), "drafted-players")
    volunteers = players.where(F.col("adult").isNotNull())
    links = volunteers.select(F.struct("club", "season_year", "adult").alias("left"), F.struct(*TEAM_KEY).alias("right"))
    coaches = maximum_matching(links).select("right.*", "left.adult")
    child = F.min(F.struct("registration_id", "coach_first", "coach_last")).alias("child")
    named = volunteers.groupBy(*TEAM_KEY, "adult").agg(child).join(coaches, [*TEAM_KEY, "adult"])
    teams = players.groupBy(*TEAM_KEY).agg(F.countDistinct("adult").alias("volunteers"))
    return teams.join(named, list(TEAM_KEY), "left").select(*TEAM_KEY, "volunteers", "child.*")


def coach_child_team_check(d: Draft) -> DataFrame:
    """Players of teams whose volunteers are all one adult: the only possible head coach
    there, so they shouldn't be given another team."""
    volunteers = _players(d).where(F.col("adult").isNotNull())
    rows = volunteers.select(*TEAM_KEY, "registration_id", "coach_first", "coach_last", "coach_email").distinct()
    alone = volunteers.groupBy(*TEAM_KEY).agg(F.min("adult").alias("one"), F.max("adult").alias("other")).where("one = other")
    return rows.join(alone.select(*TEAM_KEY), list(TEAM_KEY), "left_semi")
