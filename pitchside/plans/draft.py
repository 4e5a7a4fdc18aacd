"""The draft: from raw sign-ups and evaluations to a numbered team per row.

Steps, built lazily as DataFrames; the rated rows (step 5) are written once
to the checkpoint folder, and everything after reads that table:

1. current registrations (latest version per registration_id);
2. birth dates parsed under the configured rule; unusable ones are set aside
   as rejects with a reason;
3. name key, birth-year corrections, age, bracket and league;
4. ratings attached by (club, season_year, player_key);
5. coach flag and priority, scrubbed notes;
6. rank within (club, season_year, league) in draft order;
7. team goal per league and the dealing into numbered teams.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.config import APP_CONFIG, DraftConfig
from pitchside.functions.dates import age_tenths, parse_birth_date, season_as_of
from pitchside.functions.leagues import bracket, league
from pitchside.functions.text import player_key, scrub_notes, trim_ws
from pitchside.operators.overrides import apply_overrides
from pitchside.operators.ranking import rank_within
from pitchside.operators.ratings import attach_ratings
from pitchside.operators.teams import (
    LEAGUE_KEY,
    deal_teams,
    league_goals,
    preset_targets,
    team_slots,
)
from pitchside.operators.versions import current_registrations, distinct_evaluations
from pitchside.session import materialize
from pitchside.sources.tables import DraftInputs, require_columns

# Registration columns the draft reads.
DRAFT_COLUMNS = (
    "registration_id", "export_file", "src_order", "exported_at", "updated_at",
    "registered_at", "club", "season_year", "player_id", "player_first_name",
    "player_last_name", "account_first_name", "account_last_name", "account_email",
    "account_phone", "birth_date", "gender", "volunteer_head_coach", "practice_conflict",
)
EVALUATION_COLUMNS = (
    "workbook", "sheet", "sheet_index", "sheet_row", "club", "season_year",
    "player_first_name", "player_last_name", "rating",
)
OVERRIDE_COLUMNS = (
    "override_id", "club", "season_year", "player_first_name", "player_last_name",
    "birth_year", "set_at",
)

# Columns of a prepared row that later steps read; the rest of the raw
# registration stays behind when the ranking stores its input.
STORED_COLUMNS = (
    "club", "season_year", "league", "registration_id", "player_key", "first_name",
    "last_name", "parent_name", "birth_year", "age", "age_tenths", "rating", "head_coach",
    "head_coach2", "coach_email", "notes", "gender", "account_first_name", "account_last_name",
    "account_email", "account_phone", "registered_at", "workbook", "sheet", "sheet_row",
)

# Of these, the ones that place and order a row; no draft can do without them.
ORDER_COLUMNS = (
    "club", "season_year", "league", "head_coach", "head_coach2", "rating", "age",
    "registered_at", "registration_id", "workbook", "sheet", "sheet_row",
)

PREPARED_COLUMNS = (
    "club", "season_year", "league", "rank", "registration_id", "player_key",
    "first_name", "last_name", "parent_name", "birth_year", "age", "rating",
    "head_coach", "head_coach2", "coach_email", "notes",
)

DRAFT_TEAMS_COLUMNS = (
    "club", "season_year", "league", "rank", "registration_id", "player_key",
    "first_name", "last_name", "rating", "age", "head_coach", "goal", "team",
)


def draft_order():
    """Draft order inside a league: volunteers' children first (weakest rated
    first, so the weakest volunteer's child leads), then everyone else
    strongest first; unrated last in each block, older first on ties, then
    sign-up time and id.  The evaluation columns only separate rows that are
    identical in every output column."""
    return (
        F.col("head_coach").desc_nulls_last(),
        F.col("head_coach2").desc_nulls_last(),
        F.col("rating").desc_nulls_last(),
        F.col("age").desc_nulls_last(),
        F.col("registered_at").asc_nulls_last(),
        F.col("registration_id").asc_nulls_last(),
        F.col("workbook").asc_nulls_last(),
        F.col("sheet").asc_nulls_last(),
        F.col("sheet_row").asc_nulls_last(),
    )


def validate_inputs(inputs: DraftInputs) -> None:
    require_columns(inputs.registrations, DRAFT_COLUMNS, "registrations")
    require_columns(inputs.evaluations, EVALUATION_COLUMNS, "evaluations")
    require_columns(inputs.birth_year_overrides, OVERRIDE_COLUMNS, "birth_year_overrides")
    require_columns(inputs.league_targets, ("league", "preset", "target"), "league_targets")


def current_for_draft(regs: DataFrame, cfg: DraftConfig = APP_CONFIG) -> DataFrame:
    """Current registrations with only the columns the draft reads."""
    cur = current_registrations(regs.select(*DRAFT_COLUMNS))
    if cfg.drop_missing_player_id:
        cur = cur.where(F.col("player_id").isNotNull())
    return cur


def with_birth_dates(cur: DataFrame, cfg: DraftConfig = APP_CONFIG) -> DataFrame:
    """Add as_of, the parsed birth_date and ``valid`` (parsed and not after as_of)."""
    as_of = season_as_of(F.col("season_year"), cfg.as_of)
    parsed = parse_birth_date(F.col("birth_date"), cfg.date_rule)
    return cur.withColumns(
        {
            "as_of": as_of,
            "birth_date_parsed": parsed,
            "valid": F.coalesce(parsed <= as_of, F.lit(False)),
        }
    )


def rejects_of(dated: DataFrame) -> DataFrame:
    """Rows the draft cannot place, with reason missing / future / unparseable."""
    text = trim_ws(F.col("birth_date"))
    reason = (
        F.when(F.col("birth_date").isNull() | (text == ""), F.lit("missing"))
        .when(F.col("birth_date_parsed").isNotNull(), F.lit("future"))
        .otherwise(F.lit("unparseable"))
    )
    return dated.where(~F.col("valid")).select(
        "registration_id", "club", "season_year", "birth_date", reason.alias("reason")
    )


def placed_players(dated: DataFrame, overrides: DataFrame) -> DataFrame:
    """Valid rows with player_key, birth years, age and league."""
    valid = dated.where(F.col("valid")).withColumns(
        {
            "player_key": player_key(F.col("player_first_name"), F.col("player_last_name")),
            "date_birth_year": F.year("birth_date_parsed").cast("int"),
        }
    )
    corrected = apply_overrides(valid, overrides)
    tenths = age_tenths(F.col("birth_date_parsed"), F.col("as_of"))
    br = bracket(F.col("birth_year"), F.col("season_year"))
    return corrected.withColumns(
        {"age_tenths": tenths, "age": tenths / F.lit(10.0), "bracket": br}
    ).withColumn("league", league(F.col("bracket"), F.col("gender")))


def _flags(rated: DataFrame) -> DataFrame:
    vol = F.col("volunteer_head_coach")
    head_coach = F.when(vol.isNull() | (vol == ""), F.lit(0)).otherwise(F.lit(1))
    parent = F.concat_ws(
        " ",
        F.coalesce(F.col("account_first_name"), F.lit("")),
        F.coalesce(F.col("account_last_name"), F.lit("")),
    )
    return rated.withColumns(
        {
            "head_coach": head_coach,
            "head_coach2": F.when(head_coach == 1, F.lit(6.0) - F.col("rating")).otherwise(
                F.lit(0.0)
            ),
            "notes": scrub_notes(F.col("practice_conflict")),
            "parent_name": parent,
            "first_name": F.col("player_first_name"),
            "last_name": F.col("player_last_name"),
            "coach_email": vol,
        }
    )


@dataclass
class Draft:
    """Every stage of one draft run, as lazy DataFrames."""

    current: DataFrame
    dated: DataFrame
    rejects: DataFrame
    placed: DataFrame
    prepared: DataFrame
    goals: DataFrame
    teams: DataFrame | None
    cfg: DraftConfig = APP_CONFIG
    most_teams: int = 0
    scope_rows: int = 0
    league_rows: int = 0

    def slots(self) -> DataFrame:
        return team_slots(self.goals, self.cfg.single_task_limit, self.most_teams)

    def largest_scope(self) -> int:
        """Drafted rows of the largest club and season."""
        return self.scope_rows


def _rated(inputs: DraftInputs, cfg: DraftConfig, columns: Sequence[str] = STORED_COLUMNS):
    validate_inputs(inputs)
    cur = current_for_draft(inputs.registrations, cfg)
    dated = with_birth_dates(cur, cfg)
    rejects = rejects_of(dated)
    placed = placed_players(dated, inputs.birth_year_overrides)
    evals = distinct_evaluations(inputs.evaluations, cfg.evaluation_sheet)
    kept = [c for c in STORED_COLUMNS if c in columns or c in ORDER_COLUMNS]
    rated = _flags(attach_ratings(placed, evals)).select(*kept)
    return cur, dated, rejects, placed, rated


def prepare_players(inputs: DraftInputs, cfg: DraftConfig = APP_CONFIG):
    """Current, dated, rejects, placed and ranked rows (the draft's input)."""
    cur, dated, rejects, placed, rated = _rated(inputs, cfg)
    ranked = rank_within(
        rated, LEAGUE_KEY, draft_order(), rank_col="rank", single_task_limit=cfg.single_task_limit
    )
    return cur, dated, rejects, placed, ranked


def count_draft(
    inputs: DraftInputs, cfg: DraftConfig = APP_CONFIG, columns: Sequence[str] = STORED_COLUMNS
) -> Draft:
    """The draft's rows and league goals without ranking or dealing.

    For reports that only count prepared rows per league, club or season:
    one lazy pass, nothing stored.  ``prepared`` holds the rows without
    ``rank``, and ``teams`` is not built.  ``columns`` is as for ``build_draft``.
    """
    cur, dated, rejects, placed, rated = _rated(inputs, cfg, columns)
    counts = rated.groupBy(*LEAGUE_KEY).agg(F.count(F.lit(1)).alias("n"))
    goals = league_goals(counts, preset_targets(inputs.league_targets, cfg.preset))
    return Draft(cur, dated, rejects, placed, rated, goals, None, cfg)


def build_draft(
    inputs: DraftInputs, cfg: DraftConfig = APP_CONFIG, columns: Sequence[str] = STORED_COLUMNS
) -> Draft:
    """The whole draft.

    The rated rows are written once to the checkpoint folder; league counts,
    goals, ranks, team numbers and reports all read that table.  One small
    aggregate over the goal table gives the size bounds the numbering steps
    need: rows of the largest league, teams of the largest league and rows of
    the largest club and season.

    ``columns`` names those of STORED_COLUMNS that the caller reads.  Others than
    ORDER_COLUMNS are left out otherwise, so that they are neither computed nor moved.
    """
    cur, dated, rejects, placed, rated = _rated(inputs, cfg, columns)
    stored = materialize(rated, "draft-input")
    counts = stored.groupBy(*LEAGUE_KEY).agg(F.count(F.lit(1)).alias("n"))
    goals = materialize(league_goals(counts, preset_targets(inputs.league_targets, cfg.preset)), "league-goals")
    per_scope = Window.partitionBy("club", "season_year")
    sizes = goals.select(
        "n", "teams", F.sum("n").over(per_scope).alias("scope_n")
    ).agg(F.max("n"), F.max("teams"), F.max("scope_n")).first()
    largest_league, most_teams, largest_scope = (int(v or 0) for v in sizes)
    ranked = rank_within(
        stored, LEAGUE_KEY, draft_order(), rank_col="rank",
        single_task_limit=cfg.single_task_limit, largest=largest_league,
    )
    teams = deal_teams(ranked, goals, cfg.single_task_limit, most_teams, largest_league)
    return Draft(cur, dated, rejects, placed, ranked, goals, teams, cfg, most_teams, largest_scope, largest_league)
