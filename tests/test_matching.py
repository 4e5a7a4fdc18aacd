"""The maximum matching against plain augmenting paths.  All links are made up for the tests."""

import random

from pitchside.operators.matching import maximum_matching
from pitchside.plans.coaches import coach_child_team_check, head_coach_assignment
from pitchside.plans.draft import build_draft
from tests.builders import evaluation, inputs, registration


def largest(links):
    """Size of a largest matching of one small graph."""
    taken = {}

    def place(left, tried):
        for a, b in links:
            if a == left and b not in tried:
                tried.add(b)
                if b not in taken or place(taken[b], tried):
                    taken[b] = left
                    return True
        return False

    return sum(place(left, set()) for left in sorted({a for a, _ in links}))


def graphs():
    pick = random.Random(5)
    for _ in range(150):
        lefts, rights, links = pick.randint(1, 8), pick.randint(1, 8), pick.randint(1, 18)
        yield {(pick.randrange(lefts), pick.randrange(rights)) for _ in range(links)}
    # One long chain without a node to start from, and everybody wanting the same.
    yield {(i, i + d) for i in range(9) for d in (0, 1)} | {(9, 9), (9, 0)}
    yield {(i, j) for i in range(12) for j in (0, 1)}


def test_like_plain_augmenting_paths(spark):
    many = list(graphs())
    rows = [(n * 100 + a, f"{n}-{b}") for n, links in enumerate(many) for a, b in links]
    links = spark.createDataFrame(rows + rows[:9] + [(None, "x"), (7, None)], "left long, right string")
    found = [tuple(r) for r in maximum_matching(links).collect()]
    assert set(found) <= set(rows)
    assert len({a for a, _ in found}) == len({b for _, b in found}) == len(found)
    sizes = [0] * len(many)
    for left, _ in found:
        sizes[left // 100] += 1
    assert sizes == [largest(links) for links in many]


def test_no_links(spark):
    assert maximum_matching(spark.createDataFrame([], "left long, right long")).count() == 0


def test_one_head_coach_per_adult(spark):
    """Two volunteers for three teams: the one with children in two teams leaves the other's team alone."""
    born = ["8/8/2012"] * 12
    regs = [registration(i, f"P{i}", "X", "M", b, "yes" if i in (1, 2, 3) else "") for i, b in enumerate(born)]
    regs[1], regs[2] = (registration(i, f"P{i}", "X", "M", born[i], "yes", account_email=e) for i, e in ((1, " One@x.org"), (2, "one@X.org ")))
    evals = [evaluation(i, f"P{i}", "X", float(i % 5 + 1)) for i in range(12)]
    draft = build_draft(inputs(spark, regs, evals, target_overrides={"Boys_10U": 4}))
    teams = head_coach_assignment(draft).collect()
    assert len(teams) == 3 and sorted(t.volunteers for t in teams) == [1, 1, 1]
    coached = [t.registration_id for t in teams if t.registration_id]
    assert len(coached) == 2 and 1003 in coached
    assert {r.registration_id for r in coach_child_team_check(draft).collect()} == {1001, 1002, 1003}


def test_as_many_coached_teams_as_possible(spark, data_dir):
    from collections import defaultdict

    from pyspark.sql import functions as F

    from pitchside.plans.coaches import _players
    from pitchside.sources.tables import load_folder

    draft = build_draft(load_folder(spark, f"{data_dir}/odd"))
    rows = head_coach_assignment(draft).collect()
    volunteers = _players(draft).where(F.col("adult").isNotNull()).collect()
    links, adult_of = defaultdict(set), {}
    for r in volunteers:
        team = (r.league, r.team)
        links[r.club, r.season_year].add((r.adult, team))
        adult_of[r.club, r.season_year, team, r.registration_id] = r.adult
    coached = defaultdict(list)
    for r in rows:
        if r.registration_id is not None:
            coached[r.club, r.season_year].append(adult_of[r.club, r.season_year, (r.league, r.team), r.registration_id])
    assert coached and all(len(set(found)) == len(found) == largest(links[scope]) for scope, found in coached.items())
    assert set(coached) == set(links)
