"""Team goals per league and the dealing of ranked players into numbered teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.config import SINGLE_TASK_LIMIT
from pitchside.functions.numbers import round_half_even_ratio
from pitchside.functions.teams import slot_key, slot_of, teams_for_goal
from pitchside.operators.ranking import rank_within

SCOPE = ("club", "season_year")
LEAGUE_KEY = ("club", "season_year", "league")

# Slots are generated in chunks so that a league with very many teams is
# spread over many tasks instead of being exploded inside one.
SLOT_CHUNK = 4096


def preset_targets(league_targets: DataFrame, preset: str) -> DataFrame:
    """(league, target) of one preset; repeated rows count once."""
    return (
        league_targets.where(F.col("preset") == F.lit(preset))
        .groupBy("league")
        .agg(F.min("target").cast("int").alias("target"))
    )


def league_goals(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """Teams each league should form: n / target rounded half to even.

    ``counts`` has (club, season_year, league, n); the result adds target, goal
    and teams = max(goal, 1), the number of teams the draft deals into.
    """
    joined = counts.join(targets, "league", "left")
    goal = round_half_even_ratio(F.col("n"), F.col("target")).cast("int")
    return joined.select(
        *LEAGUE_KEY, "n", "target", goal.alias("goal")
    ).withColumn("teams", teams_for_goal(F.col("goal")).cast("int"))


def team_slots(
    goals: DataFrame, single_task_limit: int = SINGLE_TASK_LIMIT, most_teams: int | None = None
) -> DataFrame:
    """Every slot 1..teams of every league with its slot key and team number.

    A league's slots are numbered within the league; the largest league's team
    count (read from the small goal table) decides whether one task may do it.
    """
    if most_teams is None:
        most_teams = goals.agg(F.max("teams")).first()[0] or 0
    chunks = goals.select(
        *LEAGUE_KEY,
        "teams",
        F.explode(
            F.sequence(F.lit(0).cast("long"), ((F.col("teams") - 1) / SLOT_CHUNK).cast("long"))
        ).alias("chunk"),
    ).repartition(*LEAGUE_KEY, "chunk")
    start = F.col("chunk") * SLOT_CHUNK
    slots = chunks.select(
        *LEAGUE_KEY,
        "teams",
        F.explode(
            F.sequence(start + 1, F.least(start + SLOT_CHUNK, F.col("teams").cast("long")))
        ).alias("slot"),
    ).withColumn("slot_key", slot_key(F.col("slot"), F.col("teams")))
    numbered = rank_within(
        slots,
        LEAGUE_KEY,
        [F.col("slot_key").asc(), F.col("slot").asc()],
        rank_col="team",
        largest=most_teams,
        single_task_limit=single_task_limit,
    )
    return numbered.withColumn("slot", F.col("slot").cast("int"))


def deal_teams(
    ranked: DataFrame,
    goals: DataFrame,
    single_task_limit: int = SINGLE_TASK_LIMIT,
    most_teams: int | None = None,
    largest: int | None = None,
) -> DataFrame:
    """Give every ranked row its goal and team number.

    Rank r goes to slot ((r - 1) mod teams) + 1; the slot's team number comes
    from ``team_slots``.  Both joins are on keys that spread evenly: the goal
    table has one row per league, and each slot holds about one team's players.

    ``largest`` is a bound on the rows of a league, given when ``ranked`` holds every
    rank from 1 on of each league.  No slot is empty then, so a league that fits into
    one task numbers its slots where its rows were ranked, without moving them again.
    """
    with_goal = ranked.join(
        goals.select(*LEAGUE_KEY, "goal", "teams"), list(LEAGUE_KEY), "left"
    ).withColumn("slot", slot_of(F.col("rank"), F.col("teams")).cast("int"))
    if largest is not None and largest <= single_task_limit:
        order = Window.partitionBy(*LEAGUE_KEY).orderBy(slot_key(F.col("slot"), F.col("teams")), "slot")
        return with_goal.withColumn("team", F.when(F.col("slot").isNotNull(), F.dense_rank().over(order)))
    numbers = team_slots(goals, single_task_limit, most_teams).select(
        *LEAGUE_KEY, "slot", "team"
    )
    return with_goal.join(numbers, [*LEAGUE_KEY, "slot"], "left")
