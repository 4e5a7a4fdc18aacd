"""The season after the draft: practice days and games of the drafted teams."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators.ranking import rank_within
from pitchside.operators.teams import LEAGUE_KEY, SCOPE
from pitchside.plans.draft import Draft
from pitchside.plans.reports import TEAM_KEY
from pitchside.session import materialize, ship_python_code

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _names_day(day: str) -> F.Column:
    """Whether the note holds the day's name as a word; weekends are Saturday and Sunday."""
    word = f"(?:{day}|weekend)" if day in WEEKDAYS[5:] else day
    return F.coalesce(F.col("practice_conflict").rlike(rf"(?iu)(?<![\p{{L}}\p{{N}}]){word}s?(?![\p{{L}}\p{{N}}])"), F.lit(False))


def absences(d: Draft) -> DataFrame:
    """Per team, how many of its players name each weekday in their notes, Monday first."""
    notes = d.current.select("registration_id", F.array(*[_names_day(day).cast("long") for day in WEEKDAYS]).alias("days"))
    players = d.teams.select(*TEAM_KEY, "registration_id").distinct().join(notes, "registration_id")
    return players.groupBy(*TEAM_KEY).agg(F.array(*[F.sum(F.col("days")[i]) for i in range(7)]).alias("away"))


def team_practice_days(d: Draft) -> DataFrame:
    """Seven rows per team: how many players each weekday's practice would miss, and the
    order in which to choose the days."""
    days = F.array(*[F.struct(F.col("away")[i].alias("away"), F.lit(i).alias("i"), F.lit(day).alias("weekday")) for i, day in enumerate(WEEKDAYS)])
    chosen = absences(d).select(*TEAM_KEY, F.posexplode(F.array_sort(days)).alias("choice", "day"))
    return chosen.select(*TEAM_KEY, "day.weekday", "day.away", (F.col("choice") + 1).alias("choice"))


def spread_over_days(costs: np.ndarray, counts: np.ndarray, places: int) -> np.ndarray:
    """How many teams of each kind get each day, at the least total cost.

    ``costs`` has a row per kind of team and a column per day.  Everybody starts on
    their best day.  While a day has too many teams, some of them move along the cheapest
    chain of days that ends at a free place.  Every step keeps the total the least
    possible for its loads.
    """
    days = costs.shape[1]
    held = np.zeros(costs.shape, np.int64)
    held[np.arange(len(costs)), costs.argmin(axis=1)] = counts
    while (loads := held.sum(axis=0)).max() > places:
        # Cheapest move between two days, and the kind of team that makes it.
        moves = np.where(held[:, :, None] > 0, costs[:, None, :] - costs[:, :, None], np.inf)
        kind, step = moves.argmin(axis=0), moves.min(axis=0)
        start = int(loads.argmax())
        cost, before = np.where(np.arange(days) == start, 0.0, np.inf), np.full(days, -1)
        for _ in range(days - 1):
            for i in range(days):
                for j in np.flatnonzero(cost[i] + step[i] < cost):
                    if i != j:
                        cost[j], before[j] = cost[i] + step[i, j], i
        end = int(np.where(loads < places, cost, np.inf).argmin())
        chain = [end]
        while chain[-1] != start:
            chain.append(int(before[chain[-1]]))
        steps = list(zip(chain[1:], chain))
        moved = min(loads[start] - places, places - loads[end], *(held[kind[i, j], i] for i, j in steps))
        # A kind may make two steps of a chain from one day; then they move one by one.
        moved = moved if len({(kind[i, j], i) for i, j in steps}) == len(steps) else 1
        for i, j in steps:
            held[kind[i, j], i] -= moved
            held[kind[i, j], j] += moved
    return held


def practice_schedule(d: Draft, weekdays: Sequence[str] = WEEKDAYS[:5], places: int | None = None) -> DataFrame:
    """One practice day per team, so that as few players as possible miss it.

    A club takes at most ``places`` teams a day in a season, by default its teams divided
    by the days.  Teams that would miss equally many players on every day are alike, so a
    club is planned over its kinds of teams and how many there are of each.
    """
    ship_python_code()
    numbers = [WEEKDAYS.index(day) for day in weekdays]
    kinds = F.array(*[F.col("away")[i] for i in numbers])
    teams = materialize(absences(d).select(*TEAM_KEY, kinds.alias("away")), "absences")
    counts = teams.groupBy(*SCOPE, "away").agg(F.count("*").alias("teams"))

    def plan(table: pa.Table) -> pa.Table:
        table = table.take(pa.array(sorted(range(len(table)), key=table["away"].to_pylist().__getitem__)))
        number = table["teams"].to_numpy()
        most = places if places is not None else -(-int(number.sum()) // len(weekdays))
        if most * len(weekdays) < number.sum():
            raise ValueError(f"{table['club'][0]} has more teams than places")
        held = spread_over_days(np.array(table["away"].to_pylist()), number, most)
        return table.drop_columns("teams").append_column("until", pa.array(np.cumsum(held, axis=1).tolist(), pa.list_(pa.int64())))

    planned = counts.groupBy(*SCOPE).applyInArrow(plan, "club string, season_year int, away array<long>, until array<long>")
    queued = rank_within(teams, [*SCOPE, "away"], [F.col("league"), F.col("team")], "place", "long")
    day = F.size(F.filter("until", lambda x: x < F.col("place")))
    return queued.join(planned, [*SCOPE, "away"]).select(
        *TEAM_KEY, F.array(*map(F.lit, weekdays))[day].alias("weekday"), F.col("away")[day].alias("away"))


def match_schedule(d: Draft, rounds: int = 10) -> DataFrame:
    """Games of every league, one row each, by the circle method.

    Of m places on a circle (an odd number), i meets j in the round i + j (mod m), and
    is at home if i - j (mod m) is odd.  That number falls by one with each round, so
    home and away games take turns.  A place that would meet itself is idle, or meets
    the last team if their number is even, which is at home in even rounds.
    """
    teams = d.goals.where("teams > 1").select(*LEAGUE_KEY, "teams", (F.col("teams") - 1 + F.col("teams") % 2).alias("m"))
    # A row per team and round; a league may have very many teams.
    each = d.slots().select(*LEAGUE_KEY, F.col("slot").alias("i")).join(teams, list(LEAGUE_KEY)).where("i <= m")
    games = each.select("*", F.explode(F.sequence(F.lit(1), F.lit(rounds))).alias("round"))
    apart = F.pmod(2 * F.col("i") - F.col("round"), F.col("m"))
    other = F.pmod(F.col("round") - F.col("i") - 1, F.col("m")) + 1
    last = (apart == 0) & (F.col("teams") > F.col("m"))
    games = games.select(*LEAGUE_KEY, "round", "i", "teams", apart.alias("apart"), other.alias("j"), last.alias("last"))
    at_home = F.when(F.col("last"), F.col("round") % 2 == 1).otherwise(F.col("apart") % 2 == 1)
    home = F.when(at_home, F.col("i")).otherwise(F.col("teams"))
    away = F.when(~F.col("last"), F.col("j")).when(at_home, F.col("teams")).otherwise(F.col("i"))
    return games.where(F.col("last") | at_home).select(
        *LEAGUE_KEY, F.col("round").cast("int").alias("round"), home.cast("int").alias("home_team"), away.cast("int").alias("away_team"))
