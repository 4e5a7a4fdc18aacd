from pitchside.plans.draft import build_draft
from pitchside.plans.reports import team_means

from tests.builders import golden

EXPECTED = [
    ("Boys_10U", 1, "bobirch", 2.0, 9.0, 3, 2),
    ("Boys_10U", 2, "alash", 5.0, 9.5, 3, 3),
    ("Boys_10U", 3, "cycedar", None, 8.0, 3, 1),
    ("Boys_10U", 4, "djoelm", 5.0, 8.5, 3, 2),
    ("Boys_10U", 5, "edfirgum", 4.0, 9.5, 3, 3),
    ("Boys_10U", 6, "flohazel", 4.0, 8.0, 3, 1),
    ("Boys_10U", 7, "gusivy", 4.0, 8.0, 3, 2),
    ("Boys_10U", 8, "haljuniper", None, 9.0, 3, 3),
    ("Coed_19U", 1, "jolarch", 3.0, 16.0, 2, 1),
    ("Coed_19U", 2, "kitmaple", 2.0, 18.5, 2, 2),
    ("Coed_19U", 3, "jolarch", 1.0, 16.0, 2, 1),
    ("Girls_14U", 1, "luoak", None, 11.0, 0, 1),
    ("Girls_5U", 1, "idakauri", None, 4.0, 0, 1),
]

MEANS = [
    ("Boys_10U", 1, 2, 4.0, 8.0),
    ("Boys_10U", 2, 3, 3.7, 8.5),
    ("Boys_10U", 3, 3, 4.5, 9.3),
    ("Coed_19U", 1, 2, 2.0, 16.0),
    ("Coed_19U", 2, 1, 2.0, 18.5),
    ("Girls_14U", 1, 1, None, 11.0),
    ("Girls_5U", 1, 1, None, 4.0),
]


def test_golden_assignment(spark):
    d = build_draft(golden(spark))
    got = sorted(
        tuple(r)
        for r in d.teams.select("league", "rank", "player_key", "rating", "age", "goal", "team")
        .collect()
    )
    assert got == sorted(EXPECTED)


def test_golden_team_means(spark):
    d = build_draft(golden(spark))
    got = sorted(
        tuple(r) for r in team_means(d).select("league", "team", "players", "rating", "age").collect()
    )
    assert got == sorted(MEANS)


def test_golden_rejects_nothing(spark):
    d = build_draft(golden(spark))
    assert d.rejects.count() == 0


def test_columns_that_nobody_reads_are_left_out(spark):
    whole, lean = build_draft(golden(spark)), build_draft(golden(spark), columns=())
    assert not {"notes", "account_email", "first_name"} & set(lean.teams.columns)
    key = ["league", "rank", "registration_id", "head_coach2", "team"]
    assert sorted(map(str, lean.teams.select(*key).collect())) == sorted(map(str, whole.teams.select(*key).collect()))
