"""Every law of evened-out teams, trying each swap.  All ratings are made up for the tests."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pitchside.plans.balance import balanced_teams
from pitchside.plans.draft import build_draft
from pitchside.sources.tables import load_folder


def check_laws(rows):
    """rows: (league, drafted team, team, rating, may move)."""
    before, after = defaultdict(list), defaultdict(list)
    for league, old, new, rating, moves in rows:
        before[league, old].append((rating, moves))
        after[league, new].append((rating, moves))
        assert old == new or (moves and rating is not None)
    mean = lambda team: (lambda x: sum(x) / len(x) if x else None)([Fraction(r) for r, _ in team if r is not None])
    stays = lambda team: Counter(x for x in team if not x[1] or x[0] is None)
    assert before.keys() == after.keys()
    leagues = defaultdict(list)
    for key in before:
        assert len(before[key]) == len(after[key]) and stays(before[key]) == stays(after[key])
        if mean(after[key]) is not None:
            leagues[key[0]].append(key)
    for keys in leagues.values():
        old, new = [mean(before[k]) for k in keys], [mean(after[k]) for k in keys]
        assert max(new) - min(new) <= max(old) - min(old)
        for a in keys:
            for b in keys:
                high, low = mean(after[a]), mean(after[b])
                if high - low > Fraction(1, 10):
                    count = lambda k: sum(r is not None for r, _ in after[k])
                    for x in {r for r, m in after[a] if m and r is not None}:
                        for y in {r for r, m in after[b] if m and r is not None}:
                            change = Fraction(x) - Fraction(y)
                            assert not (low < high - change / count(a) < high and low < low + change / count(b) < high)


def league(name, teams, size, rate, seed):
    pick = random.Random(seed)
    return [(name, i + 1, i % teams + 1, None if pick.random() < 0.1 else rate(pick), pick.random() < 0.8) for i in range(teams * size)]


def test_whole_draft(spark, data_dir):
    rows = balanced_teams(build_draft(load_folder(spark, f"{data_dir}/odd"))).collect()
    assert any(r.team != r.drafted_team for r in rows)
    check_laws([((r.club, r.season_year, r.league), r.drafted_team, r.team, r.rating, r.head_coach == 0) for r in rows])
    assert len({(r.club, r.season_year, r.league, r["rank"]) for r in rows}) == len(rows)
