"""League placement: age bracket from birth year, then a gender league."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchside.config import BRACKETS, COED_BRACKETS


def bracket(birth_year: Column, season_year: Column) -> Column:
    """First bracket NU with birth_year >= season_year - N; otherwise Adult."""
    expr = None
    for label, years in BRACKETS:
        if years is None:
            expr = expr.otherwise(F.lit(label)) if expr is not None else F.lit(label)
            continue
        cond = birth_year >= season_year - years
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(birth_year.isNotNull(), expr)


def league(bracket_col: Column, gender: Column) -> Column:
    """'Boys_' when gender is exactly 'M', otherwise 'Girls_' (null and blank
    included); coed brackets give 'Coed_' for everyone."""
    prefix = F.when(gender.isNotNull() & (gender == "M"), F.lit("Boys")).otherwise(F.lit("Girls"))
    prefix = F.when(bracket_col.isin(*COED_BRACKETS), F.lit("Coed")).otherwise(prefix)
    return F.when(bracket_col.isNotNull(), F.concat_ws("_", prefix, bracket_col))


def bracket_order(bracket_col: Column) -> Column:
    """1..9 for 5U .. Adult."""
    labels = F.array(*[F.lit(b) for b, _ in BRACKETS])
    pos = F.array_position(labels, bracket_col).cast("int")
    return F.when(pos > 0, pos)


def league_prefix(league_col: Column) -> Column:
    return F.nullif(F.split_part(league_col, F.lit("_"), F.lit(1)), F.lit(""))


def league_bracket(league_col: Column) -> Column:
    return F.nullif(F.split_part(league_col, F.lit("_"), F.lit(2)), F.lit(""))
