"""Placing players who sign up after the draft on the teams that exist already."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.config import APP_CONFIG, DraftConfig
from pitchside.functions.dates import season_as_of
from pitchside.functions.teams import teams_for_goal
from pitchside.operators.ranking import rank_within
from pitchside.operators.teams import LEAGUE_KEY, deal_teams, league_goals, preset_targets
from pitchside.plans.draft import DRAFT_TEAMS_COLUMNS, build_draft, count_draft, draft_order
from pitchside.session import materialize
from pitchside.sources.tables import DraftInputs


def exported_before(registrations: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """Rows exported before the cutoff: by default August 9 of the year before the season."""
    day = F.date_add(season_as_of(F.col("season_year")), 1) if cutoff is None else F.lit(cutoff)
    return registrations.where(F.col("exported_at") < day.cast("timestamp_ntz"))


def continue_draft(drafted: DataFrame, inputs: DraftInputs, cfg: DraftConfig = APP_CONFIG) -> DataFrame:
    """Teams for the sign-ups that ``drafted`` doesn't hold, dealt on where it stopped.

    ``drafted`` has the columns of the assignment table.  Its players keep their teams
    and give no row, even when they were edited since.  The others follow in
    draft order behind the last rank of their league, so team sizes stay within one
    of each other.  A league keeps its number of teams; a new league gets one by its size.
    """
    # Who has a team is left out before the others are rated and placed.
    others = inputs.registrations.join(drafted.select("registration_id"), "registration_id", "left_anti")
    others = DraftInputs(others, inputs.evaluations, inputs.league_targets, inputs.birth_year_overrides)
    late = materialize(count_draft(others, cfg, DRAFT_TEAMS_COLUMNS).prepared, "late-sign-ups")
    begun = drafted.groupBy(*LEAGUE_KEY).agg(F.max("rank").alias("last"), F.max("goal").alias("begun_goal"))
    sizes = late.groupBy(*LEAGUE_KEY).agg(F.count("*").alias("n"))
    goal = F.when(F.col("last").isNull(), F.col("goal")).otherwise(F.col("begun_goal"))
    goals = league_goals(sizes, preset_targets(inputs.league_targets, cfg.preset)).join(begun, list(LEAGUE_KEY), "left")
    goals = goals.withColumn("goal", goal).withColumn("teams", teams_for_goal(F.col("goal")).cast("int"))
    goals = materialize(goals.select(*LEAGUE_KEY, "n", "goal", "teams", F.coalesce("last", F.lit(0)).alias("last")), "late-goals")
    largest, most_teams = (int(v or 0) for v in goals.agg(F.max("n"), F.max("teams")).first())
    queued = rank_within(late, LEAGUE_KEY, draft_order(), "place", single_task_limit=cfg.single_task_limit, largest=largest)
    ranked = queued.join(goals.select(*LEAGUE_KEY, "last"), list(LEAGUE_KEY)).withColumn("rank", F.col("last") + F.col("place"))
    return deal_teams(ranked, goals, cfg.single_task_limit, most_teams).select(*DRAFT_TEAMS_COLUMNS)


def late_signup_placement(inputs: DraftInputs, cutoff: dt.date | None = None, cfg: DraftConfig = APP_CONFIG) -> DataFrame:
    """Draft the sign-ups known at the cutoff, then place all later ones on those teams."""
    early = DraftInputs(exported_before(inputs.registrations, cutoff), inputs.evaluations, inputs.league_targets, inputs.birth_year_overrides)
    drafted = build_draft(early, cfg, DRAFT_TEAMS_COLUMNS).teams.select(*DRAFT_TEAMS_COLUMNS)
    return continue_draft(materialize(drafted, "first-draft"), inputs, cfg)
