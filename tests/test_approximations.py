"""Approximate answers against exact brute-force ones, within the stated bounds."""

import math

from pyspark.sql import functions as F

from pitchside.functions.text import trim_ws
from pitchside.plans.draft import prepare_players
from pitchside.plans.registrations import approx_distinct_accounts, registration_latest
from pitchside.plans.reports import approx_age_quantiles
from pitchside.sources.tables import load_folder


def test_distinct_accounts_within_five_percent(spark, data_dir):
    inputs = load_folder(spark, f"{data_dir}/sf0.01")
    email = F.lower(trim_ws(F.col("account_email")))
    exact = {
        (r.club, r.season_year): (r.registrations, r.families)
        for r in registration_latest(inputs).groupBy("club", "season_year").agg(
            F.count(F.lit(1)).alias("registrations"),
            F.countDistinct(F.when(email != "", email)).alias("families"),
        ).collect()
    }
    got = approx_distinct_accounts(inputs).collect()
    assert len(got) == len(exact)
    for r in got:
        regs, families = exact[(r.club, r.season_year)]
        assert r.registrations == regs
        assert abs(r.families - families) <= 0.05 * families


def test_age_quantiles_within_rank_bounds(spark, data_dir):
    inputs = load_folder(spark, f"{data_dir}/sf0.01")
    prepared = prepare_players(inputs)[-1]
    ages = {}
    for r in prepared.select("club", "season_year", "league", "age").collect():
        ages.setdefault((r.club, r.season_year, r.league), []).append(r.age)
    got = approx_age_quantiles(prepared).collect()
    assert len(got) == len(ages)
    for r in got:
        values = sorted(ages[(r.club, r.season_year, r.league)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.median_age), (0.9, r.p90_age)):
            rank, err = math.ceil(q * n), max(1, 0.01 * n)
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert v in values and below <= rank + err and at_most >= rank - err
