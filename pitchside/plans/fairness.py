"""Ratings corrected for how strict or lenient each evaluator is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.text import player_key, trim_ws
from pitchside.session import materialize

#: Weight that keeps evaluators with few shared players close to zero.
CAUTION = 5.0
#: No leniency is further than this from the exact one.
TOLERANCE = 1e-4
EVALUATOR = ["club", "judge"]
PLAYER = ["club", "season_year", "player_key"]


def leniency(ratings: DataFrame) -> DataFrame:
    """``leniency`` of every evaluator (club, judge) who shares a player with another.

    Level of the players and leniency are chosen so that rating - level - leniency is
    smallest in squares, with CAUTION times the squared leniency added.  With every
    level put in, a linear system over the evaluators remains, with a weight for every two
    of them who share players.  It is solved by conjugate gradients: each step is one pass
    over these weights, not over the players, and steps end when the rest proves the error
    to be below TOLERANCE.
    """
    each = ratings.groupBy(*PLAYER, "judge").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    shared = each.groupBy(*PLAYER).agg(F.count("*").alias("judges"), F.sum("n").alias("all"), (F.sum("total") / F.sum("n")).alias("mean")).where("judges > 1")
    each = materialize(each.join(shared, PLAYER), "shared-players")
    state = each.groupBy(*EVALUATOR).agg(F.sum(F.col("total") - F.col("n") * F.col("mean")).alias("rest")).select(
        *EVALUATOR, F.lit(0.0).alias("leniency"), "rest", F.col("rest").alias("way"))
    others = each.select(*PLAYER, F.col("judge").alias("other"), F.col("n").alias("n_other"))
    weight = F.sum(F.col("n") * F.col("n_other") / F.col("all")).alias("weight")
    weights = materialize(each.join(others, PLAYER).groupBy(*EVALUATOR, "other").agg(weight), "shared-weights")
    while True:
        ways = state.select("club", F.col("judge").alias("other"), F.col("way").alias("other_way"))
        pull = weights.join(ways, ["club", "other"]).groupBy(*EVALUATOR).agg(
            F.sum("weight").alias("own"), F.sum(F.col("weight") * F.col("other_way")).alias("drawn"))
        pulled = (F.col("own") + CAUTION) * F.col("way") - F.col("drawn")
        state = materialize(state.join(pull, EVALUATOR).withColumn("pull", pulled).drop("own", "drawn"), "leniency")
        product = lambda a, b: F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0))
        rest, along, across, pulls = state.agg(product("rest", "rest"), product("way", "pull"), product("rest", "pull"), product("pull", "pull")).first()
        if rest <= (TOLERANCE * CAUTION) ** 2:
            return state.select(*EVALUATOR, "leniency")
        step = rest / along
        turn = max(rest - 2 * step * across + step**2 * pulls, 0.0) / rest
        left = F.col("rest") - step * F.col("pull")
        state = state.select(*EVALUATOR, (F.col("leniency") + step * F.col("way")).alias("leniency"), left.alias("rest"), (left + turn * F.col("way")).alias("way"))


def fair_ratings(evaluations: DataFrame) -> DataFrame:
    """Every evaluation row with its rating less its evaluator's leniency.

    Ratings outside 1 to 5 take no part and get none.  An evaluator is a name within a
    club, whatever its case and surrounding space.
    """
    rows = evaluations.drop("comments").distinct().select(
        "workbook", "sheet", "sheet_row", "club", "season_year", "evaluator",
        player_key(F.col("player_first_name"), F.col("player_last_name")).alias("player_key"), "rating",
        F.lower(trim_ws(F.coalesce("evaluator", F.lit("")))).alias("judge"))
    rows = materialize(rows, "evaluations")
    counts = F.col("rating").between(1, 5)
    fair = F.when(counts, F.col("rating") - F.coalesce("leniency", F.lit(0.0)))
    return rows.join(leniency(rows.where(counts)), EVALUATOR, "left").select(
        "workbook", "sheet", "sheet_row", "club", "season_year", "evaluator", "player_key", "rating", fair.alias("fair_rating"))
