"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
input tables (``registrations``, ``evaluations``, ``league_targets`` and
``birth_year_overrides`` as Parquet) and returns the result DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pitchside.config import APP_CONFIG, LEAGUES, SCRIPT_CONFIG, DraftConfig
from pitchside.operators.teams import preset_targets
from pitchside.plans import balance, coaches, fairness, history, late_signups, season, siblings
from pitchside.plans import evaluations as E
from pitchside.plans import registrations as R
from pitchside.plans import reports as P
from pitchside.plans.draft import PREPARED_COLUMNS, STORED_COLUMNS, build_draft, count_draft
from pitchside.plans.draft import prepare_players as _prepare
from pitchside.sources.tables import load_folder


def _at(cfg: DraftConfig, as_of) -> DraftConfig:
    """The configuration with an explicit as-of date (None keeps the per-season default)."""
    return cfg if as_of is None else replace(cfg, as_of=as_of)


def _draft(spark: SparkSession, folder: str, cfg: DraftConfig = APP_CONFIG, columns: Sequence[str] = STORED_COLUMNS):
    return build_draft(load_folder(spark, folder), cfg, columns)


def _counted(spark: SparkSession, folder: str, cfg: DraftConfig = APP_CONFIG):
    return count_draft(load_folder(spark, folder), cfg)


# --- sign-ups ---------------------------------------------------------------

def registration_latest(spark: SparkSession, folder: str) -> DataFrame:
    return R.registration_latest(load_folder(spark, folder))


def parsed_birth_dates(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Each current sign-up's birth-date text, its month/day/year date and
    whether the draft can use it."""
    return R.parsed_birth_dates(load_folder(spark, folder), _at(APP_CONFIG, as_of))


def player_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The name key of each current sign-up."""
    return R.player_keys(load_folder(spark, folder))


def scrubbed_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Practice-conflict notes with the stock 'no conflict' phrases removed."""
    return R.scrubbed_notes(load_folder(spark, folder))


def player_ages(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Age in years (one decimal, half to even) at the season's as-of date."""
    return R.player_ages(load_folder(spark, folder), _at(APP_CONFIG, as_of))


def apply_birth_year_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Birth year from the date and from the latest registrar correction."""
    return R.apply_birth_year_overrides(load_folder(spark, folder))


def player_league(spark: SparkSession, folder: str) -> DataFrame:
    """Bracket and league of each placeable sign-up."""
    return R.player_league(load_folder(spark, folder))


def override_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-ups a correction applies to, with the league by date and by correction."""
    return R.override_effects(load_folder(spark, folder))


def rejected_registrations(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Current sign-ups the draft cannot place, with the reason."""
    return R.rejected_registrations(load_folder(spark, folder), _at(APP_CONFIG, as_of))


def volunteer_flag_review(spark: SparkSession, folder: str) -> DataFrame:
    """Volunteer flags set by a value that holds no email address."""
    return R.volunteer_flag_review(load_folder(spark, folder))


def registration_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Edited sign-ups: number of versions and the fields that changed."""
    return R.registration_changes(load_folder(spark, folder))


def duplicate_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Players signed up under several ids (same name key and birth date)."""
    return R.duplicate_registrations(load_folder(spark, folder))


def rows_matching_value(
    spark: SparkSession, folder: str, column: str = "gender", value: str = "m"
) -> DataFrame:
    """Rows whose column equals a value as text, ignoring case."""
    return R.rows_matching_value(load_folder(spark, folder), column, value)


def split_table_by_key(spark: SparkSession, folder: str, column: str = "city") -> DataFrame:
    """Case-insensitive groups of a column's values, named by first spelling, with row counts."""
    return R.split_table_counts(load_folder(spark, folder), column)


def distinct_values_first_seen(
    spark: SparkSession, folder: str, column: str = "city"
) -> DataFrame:
    """Distinct values of a column ignoring case, numbered by first appearance."""
    return R.distinct_values_first_seen(load_folder(spark, folder), column)


def approx_distinct_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-ups and approximate distinct families per club and season."""
    return R.approx_distinct_accounts(load_folder(spark, folder))


# --- evaluations ------------------------------------------------------------

def evaluation_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct evaluation rows with name key and rating range flag."""
    return E.evaluation_ingest(load_folder(spark, folder))


def rated_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Every current sign-up paired with each matching first-sheet evaluation."""
    return E.rated_registrations(load_folder(spark, folder))


def unmatched_evaluations(spark: SparkSession, folder: str) -> DataFrame:
    """First-sheet evaluations that match no current sign-up."""
    return E.unmatched_evaluations(load_folder(spark, folder))


def evaluation_match_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook sheet: rows, repeats, matches, empty and out-of-range ratings."""
    return E.evaluation_match_rates(load_folder(spark, folder))


def duplicate_player_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Name keys shared by several sign-ups or evaluations, with the rows they produce."""
    return E.duplicate_player_keys(load_folder(spark, folder))


# --- the draft --------------------------------------------------------------

def prepare_players(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The draft's input: rated, placed and ranked rows per club, season and league."""
    ranked = _prepare(load_folder(spark, folder), _at(APP_CONFIG, as_of))[-1]
    return ranked.select(*PREPARED_COLUMNS)


def coach_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Volunteer flag and draft priority of every prepared row."""
    return P.coach_flags(_draft(spark, folder, columns=()))


def league_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Draft rows and distinct players per league."""
    return P.league_counts(_counted(spark, folder))


def unrated_players(spark: SparkSession, folder: str) -> DataFrame:
    """Unrated draft rows per league and their share."""
    return P.unrated_players(_counted(spark, folder))


def global_draft_position(spark: SparkSession, folder: str) -> DataFrame:
    """Position of every draft row across its club and season, leagues in text order."""
    return P.global_draft_position(_draft(spark, folder))


def league_team_goals(spark: SparkSession, folder: str, preset: str = "app") -> DataFrame:
    """All 16 leagues per club and season: rows, target, goal and teams formed."""
    inputs = load_folder(spark, folder)
    d = count_draft(inputs, APP_CONFIG)
    return P.league_team_goals(d, preset_targets(inputs.league_targets, preset))


def team_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Slot key and team number of every slot of every league."""
    return P.team_numbers(_draft(spark, folder))


def draft_teams(
    spark: SparkSession, folder: str, as_of=None, leagues: Sequence[str] = LEAGUES
) -> DataFrame:
    """The app's draft: goal and team number of every draft row (of the chosen leagues)."""
    d = _draft(spark, folder, _at(APP_CONFIG, as_of))
    return P.select_leagues(P.draft_teams(d), leagues)


def draft_teams_script(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The script's draft: source ids required, Master sheet, year-first dates, script sizes."""
    return P.draft_teams(_draft(spark, folder, _at(SCRIPT_CONFIG, as_of)))


def league_roster_filter(
    spark: SparkSession,
    folder: str,
    include: Sequence[str] = LEAGUES,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Draft rows of the chosen leagues, minus excluded ones."""
    return P.league_roster_filter(_draft(spark, folder), include, exclude)


def target_preset_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Goals per league under the app's and the script's team sizes."""
    inputs = load_folder(spark, folder)
    return P.target_preset_comparison(count_draft(inputs), inputs.league_targets)


def registration_summary_by_club(spark: SparkSession, folder: str) -> DataFrame:
    """Per club and season: sign-ups, rejects, draft rows, unrated rows,
    volunteers, leagues and teams."""
    return P.registration_summary_by_club(_counted(spark, folder))


def league_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The leagues of the targets table with prefix, bracket, order, age limit and target."""
    return P.league_dimension(load_folder(spark, folder).league_targets)


# --- rosters and reports ----------------------------------------------------

def roster_view(spark: SparkSession, folder: str, leagues: Sequence[str] = LEAGUES) -> DataFrame:
    """On-screen roster of the chosen leagues, strongest and oldest first per team."""
    return P.roster_view(_draft(spark, folder), leagues)


def roster_export(spark: SparkSession, folder: str, leagues: Sequence[str] = LEAGUES) -> DataFrame:
    """Downloadable roster with parent contacts and notes, in roster order."""
    return P.roster_export(_draft(spark, folder, columns=P.ROSTER_EXPORT_SOURCES), leagues)


def split_roster_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Per team: roster rows and first roster position (the per-team folders' contents)."""
    return P.split_roster_counts(P.roster_export(_draft(spark, folder)))


def team_practice_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per team: players whose notes still state a practice conflict."""
    return P.team_practice_conflicts(P.roster_export(_draft(spark, folder)))


def roster_by_coach_flag(spark: SparkSession, folder: str) -> DataFrame:
    """The script's roster: non-volunteers' children first, then by last name."""
    return P.roster_by_coach_flag(_draft(spark, folder, SCRIPT_CONFIG))


def roster_with_coach(spark: SparkSession, folder: str) -> DataFrame:
    """The script's roster with each team's coach names."""
    return P.roster_with_coach(_draft(spark, folder, SCRIPT_CONFIG))


def team_coach_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's volunteer coach names, or '---'."""
    return P.team_coach_names(_draft(spark, folder))


def volunteer_coaches(spark: SparkSession, folder: str) -> DataFrame:
    """Volunteering parents with their child's team."""
    return P.volunteer_coaches(_draft(spark, folder, columns=("account_first_name", "account_last_name", "coach_email")))


def team_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating and age per team, one decimal, half to even."""
    return P.team_means(_draft(spark, folder))


def team_measures_long(spark: SparkSession, folder: str) -> DataFrame:
    """Team means in long form, one row per team and measure."""
    return P.team_measures_long(_draft(spark, folder))


def team_summary(spark: SparkSession, folder: str, leagues: Sequence[str] = LEAGUES) -> DataFrame:
    """Balance table per league and measure: team means in team order, goal and volunteer labels."""
    return P.team_summary(_draft(spark, folder), leagues)


def team_summary_all(spark: SparkSession, folder: str) -> DataFrame:
    """The script's balance table over all leagues with the volunteer count."""
    return P.team_summary_all(_draft(spark, folder, SCRIPT_CONFIG))


def team_gender_means(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded means per team and registered gender outside the coed leagues."""
    return P.team_gender_means(_draft(spark, folder, SCRIPT_CONFIG))


def team_size_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Players per bracket, relabelled gender and team."""
    return P.team_size_counts(_draft(spark, folder))


def coach_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Team number by league grid of volunteer surnames."""
    return P.coach_grid(_draft(spark, folder, SCRIPT_CONFIG))


def league_coach_count(spark: SparkSession, folder: str) -> DataFrame:
    """Volunteer flags per league in the script's draft."""
    return P.league_coach_count(_draft(spark, folder, SCRIPT_CONFIG))


def coach_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Volunteers against planned teams per league, with labels."""
    return P.coach_coverage(_draft(spark, folder))


def volunteers_per_team(spark: SparkSession, folder: str) -> DataFrame:
    """Players and volunteers' children per team."""
    return P.volunteers_per_team(_draft(spark, folder))


def volunteer_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Leagues with fewer volunteers than teams, and the shortfall."""
    return P.volunteer_coverage_gaps(_draft(spark, folder))


def team_balance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per league: team count and the range of sizes, mean ratings and mean ages."""
    return P.team_balance_report(_draft(spark, folder))


def team_contact_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per team: players and distinct normalised parent emails."""
    return P.team_contact_lists(_draft(spark, folder))


def approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile age per league."""
    return P.approx_age_quantiles(_counted(spark, folder).prepared)


def near_name_links(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched evaluations linked to sign-ups whose names differ by one small misspelling."""
    from pitchside.plans.linking import near_name_links as links

    return links(load_folder(spark, folder))


def rating_estimate_for_unrated(spark: SparkSession, folder: str) -> DataFrame:
    """An estimated rating, with its basis, for every unrated draft row."""
    from pitchside.plans.estimates import estimate_unrated

    inputs = load_folder(spark, folder)
    ranked = _prepare(inputs, APP_CONFIG)[-1]
    return estimate_unrated(ranked, inputs)


def sibling_team_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Families whose children in one league were dealt to different teams."""
    return P.sibling_team_splits(_draft(spark, folder))


def late_signup_placement(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Players who signed up after the season's cutoff, placed on the teams drafted before it."""
    return late_signups.late_signup_placement(load_folder(spark, folder), cutoff)


def balanced_teams(spark: SparkSession, folder: str) -> DataFrame:
    """The draft after exchanges of players that even out the teams' mean ratings."""
    return balance.balanced_teams(_draft(spark, folder, columns=()))


def head_coach_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """A head coach of its own for as many teams as possible."""
    return coaches.head_coach_assignment(_draft(spark, folder))


def sibling_draft(spark: SparkSession, folder: str) -> DataFrame:
    """The draft with every family's children of one league on one team."""
    return siblings.sibling_draft(_draft(spark, folder, columns=("account_email",)))


def coach_child_team_check(spark: SparkSession, folder: str) -> DataFrame:
    """Children of volunteers who are the only possible head coach of their team."""
    return coaches.coach_child_team_check(_draft(spark, folder))


def player_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every sign-up with the child it belongs to across seasons and clubs, and its rating."""
    return history.player_history(load_folder(spark, folder))


def signup_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Players and teams to expect per league, from the sign-ups known in early summer."""
    return history.signup_forecast(load_folder(spark, folder))


def team_practice_days(spark: SparkSession, folder: str) -> DataFrame:
    """How many players each weekday's practice would miss, per team."""
    return season.team_practice_days(_draft(spark, folder))


def practice_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """A practice day for every team within the club's places."""
    return season.practice_schedule(_draft(spark, folder))


def match_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """The season's games between the teams of each league."""
    return season.match_schedule(_draft(spark, folder))


def fair_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings corrected for how strict or lenient their evaluator is."""
    return fairness.fair_ratings(load_folder(spark, folder).evaluations)


def team_rating_spread_by_preset(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of team mean ratings per league under the app's and the script's team sizes."""
    inputs = load_folder(spark, folder)
    return P.team_rating_spread_by_preset(build_draft(inputs), inputs.league_targets)


__all__ = [
    "registration_latest",
    "parsed_birth_dates",
    "player_keys",
    "scrubbed_notes",
    "player_ages",
    "apply_birth_year_overrides",
    "player_league",
    "override_effects",
    "rejected_registrations",
    "volunteer_flag_review",
    "registration_changes",
    "duplicate_registrations",
    "rows_matching_value",
    "split_table_by_key",
    "distinct_values_first_seen",
    "approx_distinct_accounts",
    "evaluation_ingest",
    "rated_registrations",
    "unmatched_evaluations",
    "evaluation_match_rates",
    "duplicate_player_keys",
    "prepare_players",
    "coach_flags",
    "league_counts",
    "unrated_players",
    "global_draft_position",
    "league_team_goals",
    "team_numbers",
    "draft_teams",
    "draft_teams_script",
    "league_roster_filter",
    "target_preset_comparison",
    "registration_summary_by_club",
    "league_dimension",
    "roster_view",
    "roster_export",
    "split_roster_by_team",
    "team_practice_conflicts",
    "roster_by_coach_flag",
    "roster_with_coach",
    "team_coach_names",
    "volunteer_coaches",
    "team_means",
    "team_measures_long",
    "team_summary",
    "team_summary_all",
    "team_gender_means",
    "team_size_counts",
    "coach_grid",
    "league_coach_count",
    "coach_coverage",
    "volunteers_per_team",
    "volunteer_coverage_gaps",
    "team_balance_report",
    "team_contact_lists",
    "approx_age_quantiles",
    "near_name_links",
    "rating_estimate_for_unrated",
    "sibling_team_splits",
    "sibling_draft",
    "late_signup_placement",
    "balanced_teams",
    "head_coach_assignment",
    "coach_child_team_check",
    "player_history",
    "signup_forecast",
    "team_practice_days",
    "practice_schedule",
    "match_schedule",
    "fair_ratings",
    "team_rating_spread_by_preset",
]
