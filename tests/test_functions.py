import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchside.functions.dates import age_years, parse_mdy, parse_ymd
from pitchside.functions.leagues import bracket, league
from pitchside.functions.numbers import round_half_even_ratio
from pitchside.functions.teams import slot_key, slot_of
from pitchside.functions.text import clean_names, player_key, scrub_notes


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_team_numbers_by_goal(spark):
    expected = {
        1: [1], 2: [1, 2], 3: [2, 3, 1], 4: [2, 1, 3, 4], 5: [1, 2, 3, 4, 5],
        6: [3, 4, 1, 5, 6, 2], 7: [2, 3, 4, 5, 6, 7, 1], 8: [4, 2, 5, 1, 6, 3, 7, 8],
        11: [1, 3, 4, 5, 6, 7, 8, 9, 10, 11, 2],
        12: [4, 6, 2, 7, 8, 1, 9, 10, 3, 11, 12, 5],
        20: [5, 1, 11, 2, 12, 3, 13, 4, 14, 6, 15, 7, 16, 8, 17, 9, 18, 10, 19, 20],
    }
    from pitchside.operators.teams import team_slots

    goals = spark.createDataFrame(
        [("C", 2022, f"L{g}", g) for g in expected], "club string, season_year int, league string, teams int"
    )
    got = {}
    for r in team_slots(goals).collect():
        got.setdefault(r["teams"], {})[r["slot"]] = r["team"]
    for g, teams in expected.items():
        assert [got[g][s] for s in range(1, g + 1)] == teams, g


def test_slot_cycle_and_keys(spark):
    df = spark.createDataFrame([(r, 4) for r in range(1, 9)], "rank int, g int")
    rows = df.select(slot_of(F.col("rank"), F.col("g")).alias("s")).collect()
    assert [r.s for r in rows] == [1, 2, 3, 4, 1, 2, 3, 4]
    keys = spark.createDataFrame([(1, 4), (2, 4), (4, 4), (1, 20)], "s int, g int").select(
        slot_key(F.col("s"), F.col("g")).alias("k")
    )
    assert [r.k for r in keys.collect()] == [25, 5, 99999, 5]


def test_notes(spark):
    cases = {
        "N/A": "", "none as of now": "", "No conflicts.": "", "None!": "",
        "no conflicts": "s", "Nap on Tuesday": "p on Tuesday", "NONE": "NONE",
        "Monday piano": "Monday piano", None: None,
    }
    df = one_col(spark, list(cases)).select("v", scrub_notes(F.col("v")).alias("n"))
    for r in df.collect():
        assert r.n == cases[r.v], r.v


def test_month_day_year_dates(spark):
    good = ["3/7/2012", "03/07/2012", "3/7/2012 0:00", " 3/7/2012 "]
    bad = ["2/30/2012", "3/7/12", "2012-03-07", "", None]
    df = one_col(spark, good + bad).select("v", parse_mdy(F.col("v")).alias("d"))
    for r in df.collect():
        assert r.d == (dt.date(2012, 3, 7) if r.v in good else None), r.v


def test_year_first_dates(spark):
    cases = {"2012-03-07": dt.date(2012, 3, 7), "2012/3/7": dt.date(2012, 3, 7),
             " 2012-3-7 ": dt.date(2012, 3, 7), "3/7/2012": None, "2012-02-30": None,
             "2012-03/07": None, None: None}
    df = one_col(spark, list(cases)).select("v", parse_ymd(F.col("v")).alias("d"))
    for r in df.collect():
        assert r.d == cases[r.v], r.v


def test_ages(spark):
    df = spark.createDataFrame(
        [(dt.date(2012, 5, 8), 9.2), (dt.date(2011, 11, 8), 9.8), (dt.date(2010, 8, 8), 11.0),
         (dt.date(2012, 2, 29), 9.4)],
        "b date, want double",
    ).select("want", age_years(F.col("b"), F.lit(dt.date(2021, 8, 8))).alias("age"))
    for r in df.collect():
        assert r.age == r.want


def test_brackets_and_leagues(spark):
    years = {2018: "5U", 2013: "10U", 2011: "12U", 2009: "14U", 2007: "19U", 2003: "19U",
             2002: "Adult"}
    df = one_col(spark, list(years), "int").select(
        "v", bracket(F.col("v"), F.lit(2022)).alias("b")
    )
    for r in df.collect():
        assert r.b == years[r.v]
    genders = {"M": "Boys_10U", "F": "Girls_10U", "m": "Girls_10U", "Male": "Girls_10U",
               "": "Girls_10U", " M": "Girls_10U", None: "Girls_10U"}
    df = one_col(spark, list(genders)).select("v", league(F.lit("10U"), F.col("v")).alias("l"))
    for r in df.collect():
        assert r.l == genders[r.v]
    coed = one_col(spark, ["M", "F"]).select(league(F.lit("19U"), F.col("v")).alias("l"))
    assert {r.l for r in coed.collect()} == {"Coed_19U"}


def test_player_key(spark):
    df = spark.createDataFrame(
        [("D.J.", "O'Elm", "djoelm"), ("Ed", "Fir-Gum", "edfirgum"), ("ed", "Fir Gum", "edfirgum"),
         ("Zoë", "O’Neil", "zoëo’neil"), (None, "Ash", "ash"), (None, None, "")],
        "f string, l string, want string",
    )
    for r in df.select("want", player_key(F.col("f"), F.col("l")).alias("k")).collect():
        assert r.k == r.want


@pytest.mark.parametrize(
    "num,den,want", [(20, 8, 2), (28, 8, 4), (4, 8, 0), (12, 8, 2), (3, 2, 2), (5, 2, 2),
                     (-5, 2, -2), (11, 3, 4), (925, 100, 9), (935, 100, 9)]
)
def test_half_even(spark, num, den, want):
    got = spark.range(1).select(round_half_even_ratio(F.lit(num), F.lit(den)).alias("x")).first().x
    assert got == want


def test_clean_names():
    raw = ["Player First Name", "Player First Name", "2nd Contact",
           "Parent(s) Approval & Medical Release", "E-mail  Address ", "Ágé"]
    assert clean_names(raw) == ["player_first_name", "player_first_name_2", "x2nd_contact",
                                "parent_s_approval_medical_release", "e_mail_address", "age"]
    assert clean_names(clean_names(raw)) == clean_names(raw)


def test_player_key_ignores_the_case_of_a_final_sigma(spark):
    row = spark.range(1).select(
        player_key(F.lit("ΝΙΚΟΣ"), F.lit("ΠΑΠΠΑΣ")).alias("upper"), player_key(F.lit("νικοσ"), F.lit("παππασ")).alias("lower")).first()
    assert row.upper == row.lower
