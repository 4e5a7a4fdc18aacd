"""Rating estimates for players no evaluator rated.

Unrated players are dealt after every rated one, so a league with many of
them gets unbalanced teams.  The estimate starts from the league's mean
rating, shrunk toward the season's median, and adds only what the rated rows
support:

* **club** - the club's mean in the league, shrunk toward the league's level by
  empirical Bayes, as leagues are toward the median: the weight n / (n + s2 / t2)
  uses the pooled
  within-club variance s2 and the between-club variance t2 of that season and
  league, so clubs that do not really differ get no club effect;
* **age** - the league's least-squares age slope, used only when its t
  statistic reaches ``min_t``;
* **past ratings** - the player's own ratings from the latest earlier season
  of the same club, used only when, over rated players who also have past
  ratings, they predict this season better than the estimate above.

Every statistic is a sum, count or quantile sketch aggregated map-side per
(club, season, league), (season, league) or season; nothing is gathered per
player.  Estimates are clipped to the rating scale 1..5.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators.ratings import keyed_evaluations
from pitchside.operators.versions import distinct_evaluations
from pitchside.sources.tables import DraftInputs

RATING_MIN, RATING_MAX = 1.0, 5.0
LEAGUE = ["season_year", "league"]
CLUB_LEAGUE = ["club", "season_year", "league"]


def _in_range(c: F.Column) -> F.Column:
    return c.isNotNull() & (c >= RATING_MIN) & (c <= RATING_MAX)


def _clip(c: F.Column) -> F.Column:
    return F.least(F.greatest(c, F.lit(RATING_MIN)), F.lit(RATING_MAX))


def _shrunk(rated: DataFrame, group: list[str], within: list[str]) -> DataFrame:
    """Mean rating of each ``group``, its rows ``n`` and the ``weight`` it deserves
    against the centre of ``within``: 0 where groups differ no more than by chance."""
    each = rated.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"),
        F.coalesce(F.var_samp("rating"), F.lit(0.0)).alias("variance"))
    pooled = each.groupBy(*within).agg(
        (F.sum((F.col("n") - 1) * F.col("variance")) / F.greatest(F.sum(F.col("n") - 1), F.lit(1))).alias("s2"),
        F.coalesce(F.var_samp("mean"), F.lit(0.0)).alias("var_means"), F.avg(1.0 / F.col("n")).alias("inv_n"))
    t2 = F.greatest(F.col("var_means") - F.col("s2") * F.col("inv_n"), F.lit(0.0))
    weight = F.coalesce(F.try_divide(F.col("n") * t2, F.col("n") * t2 + F.col("s2")), F.lit(0.0))
    return each.join(pooled, within).select(*group, "n", "mean", weight.alias("weight"))


def rating_model(rated: DataFrame, min_t: float = 3.0):
    """Fit the centre, shrunk club effects and age slopes from rated rows.

    Returns (medians per season, levels per league, club effects per club-league, slopes per league).
    """
    ok = rated.where(_in_range(F.col("rating")))
    season = ok.groupBy("season_year").agg(
        F.percentile_approx("rating", 0.5, 10000).alias("median")
    )
    levels = _shrunk(ok, LEAGUE, ["season_year"]).join(season, "season_year")
    centres = levels.select(*LEAGUE, (F.col("median") + F.col("weight") * (F.col("mean") - F.col("median"))).alias("centre"))
    effects = _shrunk(ok, CLUB_LEAGUE, LEAGUE).join(centres, LEAGUE).select(
        *CLUB_LEAGUE, F.col("n").alias("cn"), (F.col("weight") * (F.col("mean") - F.col("centre"))).alias("club_effect"))
    fit = ok.groupBy(*LEAGUE).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("age").alias("age_mean"),
        F.covar_samp("age", "rating").alias("cxy"),
        F.var_samp("age").alias("vx"),
        F.var_samp("rating").alias("vy"),
    ).withColumn("r", F.try_divide("cxy", F.sqrt(F.col("vx") * F.col("vy"))))
    t_stat = F.abs(F.col("r")) * F.sqrt((F.col("n") - 2) / F.greatest(1 - F.col("r") ** 2, F.lit(1e-12)))
    slopes = fit.select(
        *LEAGUE,
        "age_mean",
        F.when((F.col("n") > 2) & (F.col("vx") > 0) & (t_stat >= min_t), F.col("cxy") / F.col("vx"))
        .otherwise(F.lit(0.0))
        .alias("age_slope"),
    )
    return season, centres, effects, slopes


def _model_estimate(rows: DataFrame, season, centres, effects, slopes) -> DataFrame:
    joined = (
        rows.join(season, "season_year", "left").join(centres, LEAGUE, "left")
        .join(effects, CLUB_LEAGUE, "left")
        .join(slopes, LEAGUE, "left")
    )
    age_part = F.coalesce(F.col("age_slope") * (F.col("age") - F.col("age_mean")), F.lit(0.0))
    return joined.withColumn(
        "model_rating",
        _clip(F.coalesce("centre", "median") + F.coalesce(F.col("club_effect"), F.lit(0.0)) + age_part),
    )


def past_ratings(evaluations: DataFrame) -> DataFrame:
    """Mean in-range first-sheet rating per (club, season, key)."""
    ev = keyed_evaluations(distinct_evaluations(evaluations)).where(_in_range(F.col("rating")))
    return ev.groupBy("club", "season_year", "player_key").agg(
        F.avg("rating").alias("past_rating"), F.count(F.lit(1)).alias("past_n")
    )


def latest_past(rows: DataFrame, past: DataFrame) -> DataFrame:
    """For each (club, season, key) of ``rows``, the ratings of the latest earlier season."""
    keys = rows.select("club", "season_year", "player_key").distinct().alias("u")
    return (
        keys.join(
            past.alias("p"),
            (F.col("u.club") == F.col("p.club"))
            & (F.col("u.player_key") == F.col("p.player_key"))
            & (F.col("p.season_year") < F.col("u.season_year")),
        )
        .groupBy("u.club", "u.season_year", "u.player_key")
        .agg(F.max_by(F.struct("p.past_rating", "p.past_n"), F.col("p.season_year")).alias("b"))
        .select(
            "club", "season_year", "player_key",
            F.col("b.past_rating").alias("past_rating"), F.col("b.past_n").alias("past_n"),
        )
    )


def estimate_unrated(prepared: DataFrame, inputs: DraftInputs, min_t: float = 3.0) -> DataFrame:
    """The prepared rows with a null rating, each with an estimate and its basis."""
    season, centres, effects, slopes = rating_model(prepared, min_t)
    past = past_ratings(inputs.evaluations)
    rated = prepared.where(_in_range(F.col("rating")))
    check = _model_estimate(rated, season, centres, effects, slopes).join(
        latest_past(rated, past), ["club", "season_year", "player_key"]
    )
    trust = check.agg(
        (F.avg(F.abs(F.col("past_rating") - F.col("rating")))
         < F.avg(F.abs(F.col("model_rating") - F.col("rating")))).alias("past_helps")
    ).first()[0]
    unrated = prepared.where(F.col("rating").isNull())
    modelled = _model_estimate(unrated, season, centres, effects, slopes)
    if trust:
        modelled = modelled.join(
            latest_past(unrated, past), ["club", "season_year", "player_key"], "left"
        )
        use_past = F.col("past_rating").isNotNull()
        estimate = F.when(use_past, _clip(F.col("past_rating"))).otherwise(F.col("model_rating"))
        basis = F.when(use_past, F.lit("past_rating")).otherwise(F.lit("club_league_age"))
        n_basis = F.when(use_past, F.col("past_n")).otherwise(F.col("cn"))
    else:
        estimate = F.col("model_rating")
        basis = F.lit("club_league_age")
        n_basis = F.col("cn")
    return modelled.select(
        *CLUB_LEAGUE, "rank", "registration_id", "player_key", "age",
        F.round(estimate, 2).alias("estimated_rating"),
        basis.alias("basis"),
        n_basis.cast("long").alias("n_basis"),
    )
