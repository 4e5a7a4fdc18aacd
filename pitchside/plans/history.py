"""Children followed across seasons and clubs, and what last season says about this one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.config import APP_CONFIG, DraftConfig
from pitchside.functions.numbers import micro_units, round_half_even_ratio
from pitchside.functions.text import player_key, trim_ws
from pitchside.operators.components import connected_components
from pitchside.operators.teams import preset_targets
from pitchside.operators.versions import VERSION_ORDER, current_registrations
from pitchside.plans.draft import placed_players, with_birth_dates
from pitchside.plans.evaluations import rated_registrations
from pitchside.session import materialize
from pitchside.sources.tables import DraftInputs

PLAYER_COLUMNS = ("registration_id", "club", "season_year", "player_first_name", "player_last_name", "birth_date", "gender")


def player_history(inputs: DraftInputs, cfg: DraftConfig = APP_CONFIG) -> DataFrame:
    """Every current sign-up with the ``child`` it belongs to, that child's season and rating.

    Sign-ups are one child's if they share the club system's player number, or name and
    birth date, directly or through others.  A child is named by its lowest
    registration_id.  Each sign-up is tied to the lowest one with the same number or name,
    so a number that very many share costs one link each.
    """
    current = current_registrations(inputs.registrations.select(*PLAYER_COLUMNS, "player_id", *VERSION_ORDER))
    dated = with_birth_dates(current, cfg)
    number, name = trim_ws(F.col("player_id")), player_key(F.col("player_first_name"), F.col("player_last_name"))
    marks = F.array_compact(F.array(
        F.when(number != "", F.concat(F.lit("number "), number)),
        F.when((name != "") & F.col("birth_date_parsed").isNotNull(), F.concat_ws(" ", F.lit("name"), F.col("birth_date_parsed").cast("string"), name))))
    players = materialize(dated.select("registration_id", "club", "season_year", marks.alias("marks")), "players")
    marked = players.select("registration_id", F.explode("marks").alias("mark"))
    lowest = marked.groupBy("mark").agg(F.min("registration_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    links = materialize(marked.join(lowest, "mark").select(F.col("registration_id").alias("a"), "b"), "player-links")
    children = connected_components(links).select(F.col("node").alias("registration_id"), "component")
    followed = players.join(children, "registration_id", "left").withColumn("child", F.coalesce("component", "registration_id"))
    # One row per child and season, so that no window grows with the sign-ups.
    seasons = followed.select("child", "season_year").distinct()
    seasons = seasons.withColumn("season_no", F.row_number().over(Window.partitionBy("child").orderBy("season_year")))
    ratings = rated_registrations(inputs).groupBy("registration_id").agg(
        (F.sum(micro_units(F.col("rating"))) / (F.count("rating") * F.lit(1_000_000.0))).alias("rating"))
    return followed.join(seasons, ["child", "season_year"]).join(ratings, "registration_id", "left").select(
        "registration_id", "club", "season_year", "child", "season_no", "rating")


def forecast_day(season: Column, cutoff: tuple[int, int] = (6, 1)) -> Column:
    """Midnight of the forecast's month and day in the year before the season."""
    return F.make_date(season - 1, F.lit(cutoff[0]), F.lit(cutoff[1])).cast("timestamp_ntz")


def signup_forecast(inputs: DraftInputs, cutoff: tuple[int, int] = (6, 1), cfg: DraftConfig = APP_CONFIG) -> DataFrame:
    """Players and teams to expect per league, from the sign-ups known by ``cutoff``.

    What a league has so far grows by as much as the club's sign-ups did last season
    from the same day on.  Only exports before the day count, those of last season's
    sign-ups included, so that later ones never change a forecast.
    """
    rows = inputs.registrations.select(*PLAYER_COLUMNS, *VERSION_ORDER)
    # A sign-up matters to the forecasts of each season that it names and of the next.
    of_season = rows.select("registration_id", F.explode(F.array("season_year", F.col("season_year") + 1)).alias("forecast")).distinct()
    seen = rows.join(of_season, "registration_id").where(F.col("exported_at") < forecast_day(F.col("forecast"), cutoff))
    key = ("registration_id", "forecast")
    first = seen.groupBy(*key).agg(F.min("exported_at").alias("first_exported_at"))
    known = placed_players(with_birth_dates(current_registrations(seen, key), cfg), inputs.birth_year_overrides)
    known = materialize(known.select(*key, "club", "season_year", "league").join(first, list(key)), "known-sign-ups")
    so_far = known.where("season_year = forecast").groupBy("club", "season_year", "league").agg(F.count("*").alias("so_far"))
    early = F.col("first_exported_at") < forecast_day(F.col("season_year"), cutoff)
    last = known.where("season_year = forecast - 1").groupBy("club", F.col("forecast").alias("season_year")).agg(
        F.count("*").alias("last_total"), F.count_if(early).alias("last_early"))
    joined = so_far.join(last, ["club", "season_year"], "left").join(preset_targets(inputs.league_targets, cfg.preset), "league", "left")
    joined = joined.fillna(0, ["last_total", "last_early"])
    grown = F.col("so_far") * F.col("last_total")
    teams = F.greatest(round_half_even_ratio(grown, F.col("last_early") * F.col("target")), F.lit(1))
    known_growth = F.col("last_early") > 0
    return joined.select(
        "club", "season_year", "league", "so_far", "last_total", "last_early",
        F.when(known_growth, grown / F.col("last_early")).alias("expected"), F.when(known_growth, teams).cast("int").alias("teams"))
