"""near_name_links against a brute-force pair scan; rating estimates by
held-out accuracy.  The rating rows built here are made up for the test."""

import random

from pyspark.sql import functions as F

from pitchside.plans.draft import prepare_players
from pitchside.plans.estimates import estimate_unrated
from pitchside.plans.evaluations import player_keys_current, unmatched_evaluations
from pitchside.plans.linking import near_name_links
from pitchside.sources.tables import BIRTH_YEAR_OVERRIDES, EVALUATIONS, REGISTRATIONS, DraftInputs, load_folder
from tests.builders import evaluation, registration, targets


def _variants(key):
    return {key} | {key[:i] + key[i + 1:] for i in range(len(key))}


def test_near_name_links_matches_brute_force(spark, data_dir):
    inputs = load_folder(spark, f"{data_dir}/sf0.001")
    regs = [r for r in player_keys_current(inputs).collect() if r.player_key]
    evals = [r for r in unmatched_evaluations(inputs).collect() if r.player_key]
    want = set()
    for e in evals:
        ev = _variants(e.player_key)
        for r in regs:
            if (r.club, r.season_year) == (e.club, e.season_year) and ev & _variants(r.player_key):
                want.add((e.workbook, e.sheet, e.sheet_row, r.registration_id))
    got = {(r.workbook, r.sheet, r.sheet_row, r.registration_id)
           for r in near_name_links(inputs).collect()}
    assert got == want and want


def _held_out_mae(spark, prepared, inputs):
    ok = prepared.where((F.col("rating") >= 1) & (F.col("rating") <= 5))
    held = F.abs(F.xxhash64("registration_id")) % 10 < 3
    truth = ok.where(held).select("registration_id", "rank", "club", "season_year", "league",
                                  F.col("rating").alias("truth"))
    masked = prepared.withColumn("rating", F.when(held, F.lit(None).cast("double"))
                                 .otherwise(F.col("rating")))
    est = estimate_unrated(masked, inputs).join(
        truth, ["registration_id", "rank", "club", "season_year", "league"])
    base = ok.where(~held).agg(F.avg("rating")).first()[0]
    r = est.agg(F.avg(F.abs(F.col("estimated_rating") - F.col("truth"))).alias("mae"),
                F.avg(F.abs(F.lit(base) - F.col("truth"))).alias("base")).first()
    return r.mae, r.base


def test_estimates_beat_the_mean_when_clubs_differ(spark, data_dir):
    inputs = load_folder(spark, f"{data_dir}/sf0.001")
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        club = f"K{i % 6}"
        level = 1.5 + (i % 6) * 0.6
        rating = min(5.0, max(1.0, round(level + rng.gauss(0, 0.4), 1)))
        rows.append((club, 2022, "Boys_10U", i % 500 + 1, 10_000 + i, f"p{i}", 9.0 + (i % 20) / 10,
                     rating))
    prepared = spark.createDataFrame(
        rows, "club string, season_year int, league string, rank int, registration_id long, "
              "player_key string, age double, rating double")
    mae, base = _held_out_mae(spark, prepared, inputs)
    assert mae < 0.6 * base


def test_estimates_no_worse_than_the_mean_without_signal(spark, data_dir):
    inputs = load_folder(spark, f"{data_dir}/sf0.01")
    prepared = prepare_players(inputs)[-1]
    mae, base = _held_out_mae(spark, prepared, inputs)
    assert mae <= base + 0.02


def test_short_names_link_too(spark):
    regs = spark.createDataFrame([registration(1, "An", "Lee", "F", "5/1/2012")], REGISTRATIONS)
    evals = spark.createDataFrame([evaluation(1, "Ann", "Lee", 3.0)], EVALUATIONS)
    found = near_name_links(DraftInputs(regs, evals, targets(spark), spark.createDataFrame([], BIRTH_YEAR_OVERRIDES)))
    assert [r.registration_id for r in found.collect()] == [1001]


def _prepared(spark, rows):
    return spark.createDataFrame(
        rows, "club string, season_year int, league string, rank int, registration_id long, "
              "player_key string, age double, rating double")


def test_estimates_keep_the_level_of_each_league(spark, data_dir):
    """Made-up leagues with one club, one age and (the first) one rating each."""
    rows = [("K", 2022, league, i, 1000 * n + i, f"p{n}-{i}", 9.0, None if i % 4 == 0 else level + spread * (i % 3 - 1))
            for n, (league, level, spread) in enumerate([("Boys_10U", 2.0, 0.0), ("Girls_10U", 4.0, 0.5)]) for i in range(200)]
    got = estimate_unrated(_prepared(spark, rows), load_folder(spark, f"{data_dir}/sf0.001"))
    means = {r.league: r.m for r in got.groupBy("league").agg(F.avg("estimated_rating").alias("m")).collect()}
    assert abs(means["Boys_10U"] - 2) < 0.2 and abs(means["Girls_10U"] - 4) < 0.2
