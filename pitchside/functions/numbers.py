"""Exact rounding of integer ratios.

Team counts and team means must round the true quotient half to even; a
floating-point quotient can land on the wrong side of a tie, so the rounding is
done on integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_ratio(num: Column, den: Column) -> Column:
    """Round num / den to the nearest integer, ties to even, for long num and den > 0.

    Null when either side is null or den is not positive.
    """
    # Without branches, Spark computes each part only once per row.
    num = num.cast("long")
    den = F.nullif(F.greatest(den.cast("long"), F.lit(0).cast("long")), F.lit(0).cast("long"))
    rem = F.pmod(num, den)
    quo = ((num - rem) / den).cast("long")
    odd = F.pmod(quo, F.lit(2))
    return quo + (rem * 2 + odd > den).cast("long")


def micro_units(value: Column) -> Column:
    """A double as a whole number of millionths (exact for up to six decimals)."""
    return F.round(value * F.lit(1_000_000)).cast("long")
