"""Evaluation-side views: the ingested evaluations table, the rating join and
audits of how evaluations link to registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.text import player_key
from pitchside.operators.ratings import keyed_evaluations
from pitchside.operators.versions import (
    VERSION_ORDER,
    all_distinct_evaluations,
    current_registrations,
    distinct_evaluations,
)
from pitchside.sources.tables import DraftInputs

LINK_KEY = ("club", "season_year", "player_key")


def _current_keys(inputs: DraftInputs) -> DataFrame:
    cur = current_registrations(
        inputs.registrations.select(
            "registration_id", "club", "season_year", "player_first_name",
            "player_last_name", *VERSION_ORDER,
        )
    )
    return cur.select(
        "registration_id",
        "club",
        "season_year",
        player_key(F.col("player_first_name"), F.col("player_last_name")).alias("player_key"),
    )


def player_keys_current(inputs: DraftInputs) -> DataFrame:
    """(registration_id, club, season_year, player_key) of current registrations."""
    return _current_keys(inputs)


def _in_range(rating) -> F.Column:
    return F.when(rating.isNotNull(), (rating >= 1) & (rating <= 5))


def evaluation_ingest(inputs: DraftInputs) -> DataFrame:
    """One row per (workbook, sheet, sheet_row) with its name key and a range flag;
    out-of-range ratings are flagged, never dropped."""
    evals = all_distinct_evaluations(inputs.evaluations)
    return evals.select(
        "workbook",
        "sheet",
        "sheet_row",
        "club",
        "season_year",
        "evaluator",
        player_key(F.col("player_first_name"), F.col("player_last_name")).alias("player_key"),
        "rating",
        _in_range(F.col("rating")).alias("rating_in_range"),
        (F.col("sheet_index") == 1).alias("first_sheet"),
    )


def rated_registrations(inputs: DraftInputs, sheet: str | None = None) -> DataFrame:
    """Every current registration with each matching evaluation (or once, unrated)."""
    keys = _current_keys(inputs)
    evals = keyed_evaluations(distinct_evaluations(inputs.evaluations, sheet))
    return keys.join(evals, list(LINK_KEY), "left").select(
        "registration_id", "club", "season_year", "player_key", "workbook", "sheet",
        "sheet_row", "rating",
    )


def unmatched_evaluations(inputs: DraftInputs) -> DataFrame:
    evals = distinct_evaluations(inputs.evaluations).withColumn(
        "player_key", player_key(F.col("player_first_name"), F.col("player_last_name"))
    )
    keys = _current_keys(inputs).select(*LINK_KEY)
    return evals.join(keys, list(LINK_KEY), "left_anti").select(
        "workbook", "sheet", "sheet_row", "club", "season_year", "player_first_name",
        "player_last_name", "player_key", "rating",
    )


def evaluation_match_rates(inputs: DraftInputs) -> DataFrame:
    """Per workbook sheet: rows, repeats, rows linking to a registration, empty
    and out-of-range ratings."""
    raw = inputs.evaluations.groupBy("workbook", "sheet").agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    evals = all_distinct_evaluations(inputs.evaluations).withColumn(
        "player_key", player_key(F.col("player_first_name"), F.col("player_last_name"))
    )
    keys = _current_keys(inputs).select(*LINK_KEY).distinct().withColumn("linked", F.lit(True))
    linked = evals.join(keys, list(LINK_KEY), "left")
    per_sheet = linked.groupBy("workbook", "sheet").agg(
        F.max(F.col("sheet_index") == 1).alias("first_sheet"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.col("linked")).alias("matched"),
        F.count(F.when(F.col("rating").isNull(), F.lit(1))).alias("null_ratings"),
        F.count(F.when(~_in_range(F.col("rating")), F.lit(1))).alias("out_of_range"),
    )
    return per_sheet.join(raw, ["workbook", "sheet"], "inner").select(
        "workbook", "sheet", "first_sheet", "n_rows",
        (F.col("raw_rows") - F.col("n_rows")).alias("duplicate_rows"),
        "matched", "null_ratings", "out_of_range",
    )


def duplicate_player_keys(inputs: DraftInputs) -> DataFrame:
    """Name keys shared by several registrations or first-sheet evaluations."""
    regs = _current_keys(inputs).groupBy(*LINK_KEY).agg(
        F.count(F.lit(1)).alias("n_registrations")
    )
    evals = (
        keyed_evaluations(distinct_evaluations(inputs.evaluations))
        .groupBy(*LINK_KEY)
        .agg(F.count(F.lit(1)).alias("n_evaluations"))
    )
    joined = regs.join(evals, list(LINK_KEY), "left").withColumn(
        "n_evaluations", F.coalesce(F.col("n_evaluations"), F.lit(0)).cast("long")
    )
    dup = joined.where((F.col("n_registrations") >= 2) | (F.col("n_evaluations") >= 2))
    return dup.select(
        *LINK_KEY,
        "n_registrations",
        "n_evaluations",
        (F.col("n_registrations") * F.greatest(F.col("n_evaluations"), F.lit(1))).alias(
            "joined_rows"
        ),
    )
