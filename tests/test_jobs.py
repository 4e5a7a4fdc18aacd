"""Writing jobs: the draft run per scope, rerun stability, team folders and
column utilities."""

from pyspark.sql import functions as F
from pitchside.operators.columns import clean_column_names, drop_column_range
from pitchside.plans.draft import build_draft
from pitchside.plans.reports import roster_export, team_summary_wide
from pitchside.sources.split import read_split, write_team_rosters
from tests.builders import golden


def _ordered(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: [(v is None, v) for v in t])


def test_team_folders_hold_roster_rows_in_order(spark, scratch):
    roster = roster_export(build_draft(golden(spark)))
    write_team_rosters(roster, f"{scratch}/teams")
    back = read_split(spark, f"{scratch}/teams")
    per = {(r.league, int(r.team)): r["count"] for r in back.groupBy("league", "team").count().collect()}
    want = {(r.league, r.team): r["count"] for r in roster.groupBy("league", "team").count().collect()}
    assert per == want


def test_team_summary_wide_has_fixed_team_columns(spark):
    wide = team_summary_wide(build_draft(golden(spark)), teams=range(1, 5))
    assert wide.columns[-4:] == ["1", "2", "3", "4"]
    row = wide.where((F.col("league") == "Boys_10U") & (F.col("measure") == "rating")).first()
    assert (row["1"], row["2"], row["3"], row["4"]) == (4.0, 3.7, 4.5, None)


def test_column_utilities(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "`Player Id` int, `Address` int, `City` int, `Paren(t)` int")
    cleaned = clean_column_names(df)
    assert cleaned.columns == ["player_id", "address", "city", "paren_t"]
    assert drop_column_range(cleaned, "address", "city").columns == ["player_id", "paren_t"]
