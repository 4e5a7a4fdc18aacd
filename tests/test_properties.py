"""Laws of the draft over the dirty sample tables."""

from pyspark.sql import functions as F

from pitchside.plans.draft import build_draft
from pitchside.sources.tables import load_folder


def _draft(spark, data_dir, folder="sf0.001"):
    return build_draft(load_folder(spark, f"{data_dir}/{folder}"))


def test_teams_sizes_and_volunteers_are_even(spark, data_dir):
    d = _draft(spark, data_dir, "odd")
    per_team = d.teams.groupBy("club", "season_year", "league", "team").agg(
        F.count(F.lit(1)).alias("n"), F.sum("head_coach").alias("v"),
        F.max("teams").alias("g"),
    )
    per_league = per_team.groupBy("club", "season_year", "league").agg(
        F.count(F.lit(1)).alias("teams"), F.max("g").alias("g"),
        F.min("team").alias("lo"), F.max("team").alias("hi"),
        (F.max("n") - F.min("n")).alias("size_spread"),
        (F.max("v") - F.min("v")).alias("volunteer_spread"),
    ).collect()
    assert per_league
    for r in per_league:
        assert r.teams == r.g and r.lo == 1 and r.hi == r.g
        assert r.size_spread <= 1 and r.volunteer_spread <= 1


def test_every_prepared_row_gets_one_team(spark, data_dir):
    d = _draft(spark, data_dir)
    assert d.teams.count() == d.prepared.count()
    assert d.teams.where(F.col("team").isNull()).count() == 0


def test_rejects_and_drafted_cover_current(spark, data_dir):
    d = _draft(spark, data_dir, "odd")
    drafted = d.prepared.select("registration_id").distinct()
    rejected = d.rejects.select("registration_id")
    assert drafted.join(rejected, "registration_id").count() == 0
    assert drafted.count() + rejected.count() == d.current.count()


def test_result_does_not_depend_on_input_order(spark, data_dir):
    inputs = load_folder(spark, f"{data_dir}/odd")
    shuffled = type(inputs)(
        inputs.registrations.repartition(7, "city").sortWithinPartitions(F.rand(3)),
        inputs.evaluations.repartition(5),
        inputs.league_targets,
        inputs.birth_year_overrides,
    )
    cols = ["club", "season_year", "league", "rank", "registration_id", "rating", "team"]
    def ordered(rows):
        return sorted((tuple(r) for r in rows), key=lambda t: [(v is None, v) for v in t])

    a = build_draft(inputs).teams.select(*cols).collect()
    b = build_draft(shuffled).teams.select(*cols).collect()
    assert ordered(a) == ordered(b)


def test_missing_column_fails_fast(spark, data_dir):
    import pytest

    from pitchside.sources.tables import DraftInputs, MissingColumnsError

    inputs = load_folder(spark, f"{data_dir}/sf0.001")
    broken = DraftInputs(
        inputs.registrations.drop("birth_date"), inputs.evaluations, inputs.league_targets,
        inputs.birth_year_overrides,
    )
    with pytest.raises(MissingColumnsError):
        build_draft(broken)


def test_distributed_ranking_gives_the_same_draft(spark, data_dir):
    """Forcing every ranking onto the range-sort path (as for a club holding a
    large share of all rows) changes no assignment, roster position or team number."""
    from dataclasses import replace

    from pitchside.config import APP_CONFIG
    from pitchside.plans.reports import roster_export

    inputs = load_folder(spark, f"{data_dir}/odd")
    small = build_draft(inputs)
    split = build_draft(inputs, replace(APP_CONFIG, single_task_limit=0))

    def ordered(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is None, v) for v in t])

    cols = ["club", "season_year", "league", "rank", "registration_id", "rating", "goal", "team"]
    assert ordered(small.teams.select(*cols)) == ordered(split.teams.select(*cols))
    assert ordered(roster_export(small)) == ordered(roster_export(split))


def test_as_of_and_league_parameters(spark, data_dir):
    import datetime as dt

    import pitchside.runners as run

    folder = f"{data_dir}/sf0.001"
    early = run.parsed_birth_dates(spark, folder, as_of=dt.date(1900, 1, 1))
    assert early.where(F.col("valid")).count() == 0
    ages = run.player_ages(spark, folder, as_of=dt.date(2030, 8, 8))
    assert {r.as_of for r in ages.select("as_of").distinct().collect()} == {dt.date(2030, 8, 8)}
    picked = run.draft_teams(spark, folder, leagues=["Boys_10U", "Coed_19U"])
    assert {r.league for r in picked.select("league").distinct().collect()} <= {"Boys_10U", "Coed_19U"}
    assert run.draft_teams(spark, folder, leagues=[]).count() == 0
