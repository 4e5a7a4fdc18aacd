"""Linking evaluations to registrations whose names differ by small misspellings.

The exact name key misses typos ('Jonh' for 'John').  Two keys are linked
when deleting at most ``max_deletions`` characters from each makes them equal:
with one deletion this covers a wrong, missing or extra letter and two
swapped neighbours.  Comparing every evaluation with every registration of a
club would be quadratic; instead both sides are expanded to their deletion
variants and joined on (club, season_year, variant), an equi-join that finds
exactly the linked pairs.  Keys of any length link; an empty key holds no name.  No candidate list is capped.  The Levenshtein
distance of each pair is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.text import player_key
from pitchside.plans.evaluations import LINK_KEY, _current_keys
from pitchside.operators.teams import SCOPE
from pitchside.operators.versions import distinct_evaluations
from pitchside.session import materialize
from pitchside.sources.tables import DraftInputs


def _variants_sql(column: str, max_deletions: int) -> str:
    one = (f"transform(sequence(1, length({column})), "
           f"i -> concat(substr({column}, 1, i - 1), substr({column}, i + 1)))")
    if max_deletions == 1:
        return f"array_distinct(concat(array({column}), {one}))"
    two = (f"flatten(transform(sequence(1, length({column})), i -> "
           f"transform(filter(sequence(1, length({column})), j -> j > i), "
           f"j -> concat(substr({column}, 1, i - 1), substr({column}, i + 1, j - i - 1), "
           f"substr({column}, j + 1)))))")
    return f"array_distinct(concat(array({column}), {one}, {two}))"


def _code(text) -> Column:
    """A number for a text in its club and season."""
    return F.xxhash64(*SCOPE, text)


def near_name_links(inputs: DraftInputs, max_deletions: int = 1) -> DataFrame:
    """First-sheet evaluations without an exact key match, paired with every
    registration of the same club and season whose key is linked (see module
    docstring); ``closest`` marks the nearest registrations by edit distance."""
    regs = materialize(_current_keys(inputs).where(F.col("player_key") != "").select("registration_id", *LINK_KEY), "registration-keys")
    evals = distinct_evaluations(inputs.evaluations).withColumn(
        "player_key", player_key(F.col("player_first_name"), F.col("player_last_name"))
    )
    unmatched = evals.join(regs.select(*LINK_KEY), list(LINK_KEY), "left_anti").where(
        F.col("player_key") != ""
    )
    unmatched = materialize(unmatched.select(
        "workbook", "sheet", "sheet_row", *SCOPE, F.col("player_key").alias("evaluation_key"), _code("player_key").alias("evaluation")
    ), "unmatched-evaluations")
    regs = regs.select(
        "registration_id", *SCOPE, F.col("player_key").alias("registration_key"), _code("player_key").alias("registration"))

    def coded(rows: DataFrame, key: str, code: str) -> DataFrame:
        variants = F.transform(F.expr(_variants_sql(key, max_deletions)), _code)
        return rows.select(code, F.explode(variants).alias("variant"))

    # Variants are many, so only their codes are moved; the texts then confirm each link.
    found = coded(unmatched, "evaluation_key", "evaluation").distinct().join(
        coded(regs, "registration_key", "registration"), "variant").select("evaluation", "registration").distinct()
    linked = F.arrays_overlap(*(F.expr(_variants_sql(c, max_deletions)) for c in ("evaluation_key", "registration_key")))
    pairs = unmatched.join(found, "evaluation").join(regs, ["registration", *SCOPE]).where(linked).drop("evaluation", "registration").distinct()
    scored = pairs.withColumn("distance", F.levenshtein("evaluation_key", "registration_key"))
    best = scored.groupBy("workbook", "sheet", "sheet_row").agg(F.min("distance").alias("best"))
    return scored.join(best, ["workbook", "sheet", "sheet_row"]).select(
        "workbook", "sheet", "sheet_row", "club", "season_year", "evaluation_key",
        "registration_id", "registration_key", "distance",
        (F.col("distance") == F.col("best")).alias("closest"),
    )
