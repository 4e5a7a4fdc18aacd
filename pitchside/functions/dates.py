"""Birth dates and ages."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchside.config import MDY, YMD
from pitchside.functions.numbers import round_half_even_ratio
from pitchside.functions.text import trim_ws

_MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_YMD_DASH = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_YMD_SLASH = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"


def parse_mdy(text: Column) -> Column:
    """Month/day/year birth date: trimmed, any time part after a space ignored,
    1-2 digit month and day, 4-digit year, a real calendar date; else null."""
    head = F.regexp_extract(trim_ws(text), r"^(\S*)", 1)
    return F.when(head.rlike(_MDY_SHAPE), F.try_to_date(head, "M/d/yyyy"))


def parse_ymd(text: Column) -> Column:
    """Year-first birth date with '-' or '/' separators, after trimming; else null."""
    t = trim_ws(text)
    return (
        F.when(t.rlike(_YMD_DASH), F.try_to_date(t, "yyyy-M-d"))
        .when(t.rlike(_YMD_SLASH), F.try_to_date(t, "yyyy/M/d"))
    )


def parse_birth_date(text: Column, rule: str = MDY) -> Column:
    if rule == MDY:
        return parse_mdy(text)
    if rule == YMD:
        return parse_ymd(text)
    raise ValueError(f"unknown date rule {rule!r}")


def season_as_of(season_year: Column, as_of: _dt.date | None = None) -> Column:
    """As-of date for ages: the given date, or August 8 of season_year - 1."""
    if as_of is not None:
        return F.lit(as_of).cast("date")
    return F.make_date(season_year - 1, F.lit(8), F.lit(8))


def age_tenths(birth: Column, as_of: Column) -> Column:
    """Age in tenths of a year, from calendar months between birth and as_of.

    months = 12 (Y1 - Y0) + (M1 - M0) + f, where f = (d1 - d0) / L when d1 >= d0
    and d1 / L - d0 / P otherwise; L is the length of as_of's month and P of
    the month before.  The age months / 12 is rounded half to even to tenths,
    exactly, on integers.
    """
    y0, m0, d0 = F.year(birth), F.month(birth), F.dayofmonth(birth)
    y1, m1, d1 = F.year(as_of), F.month(as_of), F.dayofmonth(as_of)
    month_len = F.dayofmonth(F.last_day(as_of)).cast("long")
    prev_len = F.dayofmonth(F.last_day(F.add_months(as_of, -1))).cast("long")
    whole = (F.lit(12) * (y1 - y0) + (m1 - m0)).cast("long")
    part = F.when(d1 >= d0, (d1 - d0) * prev_len).otherwise(d1 * prev_len - d0 * month_len)
    num = whole * month_len * prev_len + part
    den = month_len * prev_len
    return round_half_even_ratio(num * 10, den * 12)


def age_years(birth: Column, as_of: Column) -> Column:
    """Age in years to one decimal (half to even)."""
    return age_tenths(birth, as_of) / F.lit(10.0)
