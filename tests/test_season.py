"""Practice days, games, children across seasons, fair ratings and forecasts against
brute-force versions.  All notes and ratings are made up for the tests."""

import datetime as dt
import itertools
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pytest

import pitchside.runners as run
from pitchside.operators.teams import team_slots
from pitchside.plans.draft import build_draft
from pitchside.plans.fairness import fair_ratings
from pitchside.plans.history import player_history, signup_forecast
from pitchside.plans.season import WEEKDAYS, match_schedule, practice_schedule, spread_over_days, team_practice_days
from pitchside.sources.tables import EVALUATIONS, load_folder
from tests.builders import inputs, registration


def test_days_cost_as_little_as_possible():
    pick = np.random.default_rng(1)
    for _ in range(300):
        teams, days = int(pick.integers(1, 7)), int(pick.integers(1, 4))
        costs = pick.integers(0, 5, (teams, days))
        places = -(-teams // days) + int(pick.integers(0, 2))
        kinds, counts = np.unique(costs, axis=0, return_counts=True)
        held = spread_over_days(kinds, counts, places)
        assert (held >= 0).all() and (held.sum(axis=1) == counts).all() and held.sum(axis=0).max() <= places
        best = min(sum(costs[i, day] for i, day in enumerate(plan)) for plan in itertools.product(range(days), repeat=teams)
                   if max(Counter(plan).values()) <= places)
        assert (held * kinds).sum() == best


def test_notes_name_days(spark):
    notes = ["Mondays and TUESDAY.", "no weekends", "mon, xmonday, monday2, Mondayé", None, "saturday\nFriday", "wednesday's"]
    regs = [registration(i, f"P{i}", "X", "M", "8/8/2012", practice_conflict=n) for i, n in enumerate(notes)]
    draft = build_draft(inputs(spark, regs, []))
    rows = sorted(team_practice_days(draft).collect(), key=lambda r: r.choice)
    assert {r.weekday: r.away for r in rows} == dict(zip(WEEKDAYS, (1, 1, 1, 0, 1, 2, 1)))
    assert [r.weekday for r in rows] == ["Thursday", "Monday", "Tuesday", "Wednesday", "Friday", "Sunday", "Saturday"]
    assert [(r.weekday, r.away) for r in practice_schedule(draft).collect()] == [("Thursday", 0)]


def test_practice_schedule_of_whole_clubs(spark, data_dir):
    draft = build_draft(load_folder(spark, f"{data_dir}/odd"))
    away = {(r.club, r.season_year, r.league, r.team, r.weekday): r.away for r in team_practice_days(draft).collect()}
    rows, clubs = practice_schedule(draft).collect(), defaultdict(Counter)
    assert len({r[:4] for r in rows}) == len(rows) == len(away) // 7
    for r in rows:
        assert r.away == away[tuple(r[:5])]
        clubs[r.club, r.season_year][r.weekday] += 1
    assert all(max(days.values()) <= -(-sum(days.values()) // 5) for days in clubs.values())


@pytest.mark.parametrize("rounds", [1, 10, 23])
def test_games(spark, rounds):
    goals = spark.createDataFrame([("C", 2022, f"L{n}", n) for n in range(1, 13)], "club string, season_year int, league string, teams int")
    games = match_schedule(SimpleNamespace(goals=goals, slots=lambda: team_slots(goals)), rounds).collect()
    for n in range(1, 13):
        own = [r for r in games if r.league == f"L{n}"]
        home, away = Counter(r.home_team for r in own), Counter(r.away_team for r in own)
        met = Counter(frozenset((r.home_team, r.away_team)) for r in own)
        assert len(own) == rounds * (n // 2) and all(len(pair) == 2 for pair in met)
        for number in range(1, rounds + 1):
            playing = [t for r in own if r["round"] == number for t in (r.home_team, r.away_team)]
            assert len(set(playing)) == len(playing)
        pairs = [met[frozenset(p)] for p in itertools.combinations(range(1, n + 1), 2)]
        played = [home[t] + away[t] for t in range(1, n + 1)]
        assert n == 1 or (max(pairs) - min(pairs) <= 1 and max(played) - min(played) <= 1)
        assert all(abs(home[t] - away[t]) <= 1 for t in range(1, n + 1))


def test_children_like_a_plain_union_find(spark, data_dir):
    made = load_folder(spark, f"{data_dir}/odd")
    numbers = {r.registration_id: r.player_id for r in run.registration_latest(spark, f"{data_dir}/odd").collect()}
    keys = {r.registration_id: r.player_key for r in run.player_keys(spark, f"{data_dir}/odd").collect()}
    born = {r.registration_id: r.birth_date for r in run.parsed_birth_dates(spark, f"{data_dir}/odd").collect()}
    parent = {i: i for i in numbers}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    first = {}
    for i in numbers:
        marks = [("id", (numbers[i] or "").strip())] if (numbers[i] or "").strip() else []
        marks += [("name", keys[i], born[i])] if keys[i] and born[i] else []
        for mark in marks:
            a, b = top(i), top(first.setdefault(mark, i))
            parent[max(a, b)] = min(a, b)
    rows = player_history(made).collect()
    assert {r.registration_id: r.child for r in rows} == {i: top(i) for i in numbers} and len(rows) == len(numbers)
    assert any(r.child != r.registration_id for r in rows)
    seasons = defaultdict(set)
    for r in rows:
        seasons[r.child].add(r.season_year)
    assert all(r.season_no == sorted(seasons[r.child]).index(r.season_year) + 1 for r in rows)


def test_strict_evaluators_are_found(spark):
    pick = np.random.default_rng(3)
    strict, rows = {f"E{i}": pick.normal() * 0.6 for i in range(8)}, []
    for player in range(300):
        level = pick.uniform(2, 4)
        for judge in pick.choice(8, int(pick.integers(1, 4))):
            rating = float(np.clip(level + strict[f"E{judge}"] + pick.normal() * 0.1, 1, 5))
            rows.append(("w", "s", 1, len(rows), "C", 2022, f" e{judge} " if player % 2 else f"E{judge}", f"P{player}", "X", rating, "c"))
    odd = [("w", "s", 1, 9000 + i, "C", 2022, who, f"P{i}", "X", rating, None) for i, (who, rating) in enumerate([(None, 3.0), ("E1", None), ("E2", 7.0)])]
    alone = [("v", "s", 1, i, "D", 2022, "E1", f"P{i}", "X", 2.0, None) for i in range(3)]
    got = {(r.workbook, r.sheet_row): r.fair_rating for r in fair_ratings(spark.createDataFrame(rows + odd + alone + rows[:20], EVALUATIONS)).collect()}
    # The same least squares, solved whole.
    counting = [(r[3], r[7], (r[6] or "").strip().lower(), r[9]) for r in rows + odd[:1]]
    players, judges = sorted({c[1] for c in counting}), sorted({c[2] for c in counting})
    system = np.zeros((len(counting) + len(judges), len(players) + len(judges)))
    for i, (_, player, judge, _) in enumerate(counting):
        system[i, players.index(player)] = system[i, len(players) + judges.index(judge)] = 1
    for i in range(len(judges)):
        system[len(counting) + i, len(players) + i] = 5**0.5
    solved = np.linalg.lstsq(system, np.array([c[3] for c in counting] + [0.0] * len(judges)), rcond=None)[0]
    for row, _, judge, rating in counting:
        assert abs(got["w", row] - rating + solved[len(players) + judges.index(judge)]) < 0.001
    assert got["w", 9001] is None and got["w", 9002] is None and [got["v", i] for i in range(3)] == [2.0] * 3
    found = [np.mean([r[9] - got["w", r[3]] for r in rows if r[6].strip().upper() == e]) for e in strict]
    assert np.corrcoef(found, list(strict.values()))[0, 1] > 0.98


def test_forecast(spark):
    day = lambda year, month: dt.datetime(year, month, 1)
    boy = lambda i, season, exported, **kw: registration(i, f"P{i}", "X", "M", f"8/8/{season - 10}", season=season, exported_at=exported, **kw)
    last = [boy(i, 2021, day(2020, 5 if i < 4 else 7)) for i in range(10)]
    now = [boy(20 + i, 2022, day(2021, 5)) for i in range(9)]
    # Exported on the day itself: too late.
    regs = last + now + [boy(40, 2022, day(2021, 6)), boy(41, 2021, day(2021, 6)), boy(42, 2022, day(2021, 5), club="C2")]
    rows = lambda r: sorted(tuple(x) for x in signup_forecast(inputs(spark, r, [], target_overrides={"Boys_10U": 5})).collect())
    expected = [("C1", 2021, "Boys_10U", 4, 0, 0, None, None), ("C1", 2022, "Boys_10U", 9, 10, 4, 22.5, 4), ("C2", 2022, "Boys_10U", 1, 0, 0, None, None)]
    assert rows(regs) == expected
    later = [boy(i, 2022, day(2021, 9), updated_at=day(2021, 9)) for i in range(4)]
    assert rows(regs + later) == expected


def test_spread_by_preset_and_its_laws(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = run.team_rating_spread_by_preset(spark, folder).collect()
    balance = {tuple(r[:3]): (r.teams, r.rating_spread) for r in run.team_balance_report(spark, folder).collect()}
    assert {tuple(r[:3]): (r.teams_app, r.spread_app) for r in rows} == balance
    assert all(r.spread_difference in (0.0, None) for r in rows if r.teams_app == r.teams_script)
    assert any(r.teams_app != r.teams_script for r in rows)
