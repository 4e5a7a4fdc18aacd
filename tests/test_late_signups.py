"""Sign-ups after the draft: placed on its teams, once, while everybody else stays."""

import datetime as dt

from pyspark.sql import functions as F
from pitchside.plans.late_signups import late_signup_placement
from tests.builders import evaluation, inputs, registration

LATER = dt.datetime(2021, 8, 9)


def boys(n, late=()):
    rows = [registration(i, f"P{i}", "X", "M", "8/8/2012", exported_at=LATER if i in late else dt.datetime(2021, 8, 8, 23)) for i in range(n)]
    return rows, [evaluation(i, f"P{i}", "X", float(i % 5 + 1)) for i in range(n)]


def test_late_players_follow_the_last_rank(spark):
    regs, evals = boys(10, late=(3, 8, 9))
    # The first player of a new league, and a player edited after the draft.
    regs += [registration(50, "New", "Girl", "F", "8/8/2012", exported_at=LATER), registration(0, "P0", "Y", "M", "8/8/2012", exported_at=LATER, updated_at=LATER)]
    rows = late_signup_placement(inputs(spark, regs, evals, target_overrides={"Boys_10U": 3})).collect()
    found = {r.registration_id: (r.league, r["rank"], r.goal, r.team) for r in rows}
    # Ratings 5, 4 and 4; seven were drafted into two teams, dealt in the order 2, 1 ... as ranks go on.
    assert {k: v[:3] for k, v in found.items()} == {
        1009: ("Boys_10U", 8, 2), 1003: ("Boys_10U", 9, 2), 1008: ("Boys_10U", 10, 2), 1050: ("Girls_10U", 1, 0)}
    assert found[1009][3] != found[1003][3] == (found[1009][3] % 2) + 1 and found[1050][3] == 1
