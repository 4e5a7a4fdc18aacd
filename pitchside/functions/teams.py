"""Dealing ranks into team slots and numbering the slots.

Players are dealt in a plain cycle: rank r goes to slot ((r - 1) mod g) + 1 of
the league's g teams.  Slots are then numbered by a key read from the share
s / g: the digits after the decimal point of s / g rounded half up to six
places, trailing zeros dropped, read as an integer (1/4 -> 25, 2/4 -> 5); the
last slot (s = g, no decimals) gets LAST_SLOT_KEY.  Team numbers order the slots
by that key, equal keys by the lower slot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchside.config import LAST_SLOT_KEY


def teams_for_goal(goal: Column) -> Column:
    """Teams a league forms: the goal, but at least one."""
    return F.greatest(F.coalesce(goal, F.lit(0)), F.lit(1))


def slot_of(rank: Column, g: Column) -> Column:
    return F.pmod(rank.cast("long") - 1, g.cast("long")) + 1


def slot_key(slot: Column, g: Column) -> Column:
    """Integer key of slot s in a cycle of g (see module docstring)."""
    s = slot.cast("long")
    g = g.cast("long")
    # s / g rounded half up to six decimals, as millionths
    millionths = F.floor((s * 2_000_000 + g) / (g * 2)).cast("long")
    digits = F.regexp_replace(millionths.cast("string"), "0+$", "")
    key = F.when(digits == "", F.lit(0)).otherwise(digits.cast("long"))
    return F.when(s == g, F.lit(LAST_SLOT_KEY).cast("long")).otherwise(key)
