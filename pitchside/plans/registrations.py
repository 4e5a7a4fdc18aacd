"""Sign-up level views: current versions, parsed dates, keys, notes, ages,
leagues, corrections, quarantine and audits of the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.config import APP_CONFIG, DraftConfig
from pitchside.functions.leagues import bracket, league
from pitchside.functions.text import player_key, scrub_notes, trim_ws
from pitchside.operators.ranking import rank_within
from pitchside.operators.versions import VERSION_ORDER, current_registrations
from pitchside.plans.draft import placed_players, rejects_of, with_birth_dates
from pitchside.sources.tables import DraftInputs

# Table order of the raw exports.
TABLE_ORDER = ("exported_at", "export_file", "src_order")

# Sign-up fields compared between a registration's first and latest version.
AUDITED_FIELDS = (
    "player_id", "player_first_name", "player_last_name", "account_first_name",
    "account_last_name", "account_email", "account_phone", "birth_date", "gender",
    "volunteer_head_coach", "practice_conflict", "address", "city", "medical_release",
)


def registration_latest(inputs: DraftInputs) -> DataFrame:
    return current_registrations(inputs.registrations)


def parsed_birth_dates(inputs: DraftInputs, cfg: DraftConfig = APP_CONFIG) -> DataFrame:
    cur = current_registrations(
        inputs.registrations.select(
            "registration_id", "club", "season_year", "birth_date", *VERSION_ORDER
        )
    )
    return with_birth_dates(cur, cfg).select(
        "registration_id",
        "club",
        "season_year",
        F.col("birth_date").alias("birth_date_text"),
        F.col("birth_date_parsed").alias("birth_date"),
        "valid",
    )


def player_keys(inputs: DraftInputs) -> DataFrame:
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


def scrubbed_notes(inputs: DraftInputs) -> DataFrame:
    cur = current_registrations(
        inputs.registrations.select("registration_id", "practice_conflict", *VERSION_ORDER)
    )
    return cur.select("registration_id", scrub_notes(F.col("practice_conflict")).alias("notes"))


def _placed(inputs: DraftInputs, cfg: DraftConfig = APP_CONFIG) -> DataFrame:
    cur = current_registrations(
        inputs.registrations.select(
            "registration_id", "club", "season_year", "player_first_name",
            "player_last_name", "birth_date", "gender", *VERSION_ORDER,
        )
    )
    return placed_players(with_birth_dates(cur, cfg), inputs.birth_year_overrides)


def player_ages(inputs: DraftInputs, cfg: DraftConfig = APP_CONFIG) -> DataFrame:
    return _placed(inputs, cfg).select(
        "registration_id", F.col("birth_date_parsed").alias("birth_date"), "as_of", "age"
    )


def apply_birth_year_overrides(inputs: DraftInputs) -> DataFrame:
    return _placed(inputs).select(
        "registration_id", "date_birth_year", "override_birth_year", "birth_year"
    )


def player_league(inputs: DraftInputs) -> DataFrame:
    return _placed(inputs).select("registration_id", "birth_year", "bracket", "league")


def override_effects(inputs: DraftInputs) -> DataFrame:
    """Registrations a correction applies to, with the league by date and by correction."""
    placed = _placed(inputs).where(F.col("override_birth_year").isNotNull())
    by_date = league(bracket(F.col("date_birth_year"), F.col("season_year")), F.col("gender"))
    return placed.select(
        "registration_id",
        "club",
        "season_year",
        "date_birth_year",
        "birth_year",
        by_date.alias("league_by_date"),
        "league",
    ).withColumn("moved", ~F.col("league_by_date").eqNullSafe(F.col("league")))


def rejected_registrations(inputs: DraftInputs, cfg: DraftConfig = APP_CONFIG) -> DataFrame:
    cur = current_registrations(
        inputs.registrations.select(
            "registration_id", "club", "season_year", "birth_date", *VERSION_ORDER
        )
    )
    return rejects_of(with_birth_dates(cur, cfg))


def volunteer_flag_review(inputs: DraftInputs) -> DataFrame:
    """Volunteer flags set by a value that holds no email address."""
    cur = current_registrations(
        inputs.registrations.select(
            "registration_id", "club", "season_year", "volunteer_head_coach", *VERSION_ORDER
        )
    )
    v = F.col("volunteer_head_coach")
    flagged = cur.where(v.isNotNull() & (v != "") & ~v.contains("@"))
    return flagged.select(
        "registration_id",
        "club",
        "season_year",
        v.alias("value"),
        (trim_ws(v) == "").alias("blank_like"),
    )


def registration_changes(inputs: DraftInputs) -> DataFrame:
    """Registrations with several versions and the fields that changed between
    the first and the latest one."""
    regs = inputs.registrations.dropDuplicates(["export_file", "src_order"])
    version = F.struct(*[F.col(c) for c in VERSION_ORDER])
    fields = F.struct(*[F.col(c) for c in AUDITED_FIELDS])
    per_id = regs.groupBy("registration_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min_by(fields, version).alias("first"),
        F.max_by(fields, version).alias("last"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
    )
    changed = F.array_compact(
        F.array(
            *[
                F.when(~F.col("first." + c).eqNullSafe(F.col("last." + c)), F.lit(c))
                for c in sorted(AUDITED_FIELDS)
            ]
        )
    )
    return per_id.where(F.col("n_versions") >= 2).select(
        "registration_id",
        "n_versions",
        "first_updated_at",
        "last_updated_at",
        changed.alias("changed_columns"),
    )


def duplicate_registrations(inputs: DraftInputs, cfg: DraftConfig = APP_CONFIG) -> DataFrame:
    """Players signed up under several registration ids (same key and birth date)."""
    cur = current_registrations(
        inputs.registrations.select(
            "registration_id", "club", "season_year", "player_first_name",
            "player_last_name", "birth_date", *VERSION_ORDER,
        )
    )
    dated = with_birth_dates(cur, cfg).where(F.col("birth_date_parsed").isNotNull())
    keyed = dated.select(
        "registration_id",
        "club",
        "season_year",
        player_key(F.col("player_first_name"), F.col("player_last_name")).alias("player_key"),
        F.col("birth_date_parsed").alias("birth_date"),
    )
    grouped = keyed.groupBy("club", "season_year", "player_key", "birth_date").agg(
        F.array_sort(F.collect_set("registration_id")).alias("registration_ids")
    )
    return grouped.withColumn("n", F.size("registration_ids").cast("long")).where(F.col("n") >= 2)


def _text_value(column: str):
    return F.col(column).cast("string")


def rows_matching_value(inputs: DraftInputs, column: str = "gender", value: str = "m") -> DataFrame:
    """Rows whose column equals ``value`` as text, ignoring case (white space counts)."""
    text = _text_value(column)
    return inputs.registrations.where(F.lower(text) == F.lower(F.lit(value))).select(
        "export_file", "src_order", "registration_id", text.alias("matched_value")
    )


def key_groups(df: DataFrame, column: str, order=TABLE_ORDER) -> DataFrame:
    """Case-insensitive groups of a column's non-empty values, each named by the
    spelling of its first row in table order, with its row count."""
    text = _text_value(column)
    valued = df.where(text.isNotNull() & (text != "")).select(
        text.alias("value"), F.struct(*[F.col(c) for c in order]).alias("order_key")
    )
    return valued.groupBy(F.lower("value").alias("group_key")).agg(
        F.min_by("value", "order_key").alias("key_value"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def split_table_counts(inputs: DraftInputs, column: str = "city") -> DataFrame:
    return key_groups(inputs.registrations, column).select("key_value", "n_rows")


def distinct_values_first_seen(inputs: DraftInputs, column: str = "city") -> DataFrame:
    """Distinct values ignoring case, ordered and numbered by first appearance."""
    regs = inputs.registrations.select(*TABLE_ORDER, _text_value(column).alias("value"))
    positioned = rank_within(
        regs, [], [F.col(c).asc_nulls_last() for c in TABLE_ORDER], "position", "long"
    )
    valued = positioned.where(F.col("value").isNotNull() & (F.col("value") != ""))
    groups = valued.groupBy(F.lower("value").alias("group_key")).agg(
        F.min_by("value", "position").alias("value"),
        F.min("position").alias("first_position"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    numbered = rank_within(groups, [], [F.col("first_position").asc()], "seen_order", "int")
    return numbered.select("seen_order", "value", "first_position", "n_rows")


def approx_distinct_accounts(inputs: DraftInputs, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct account emails per club and season (HyperLogLog++)."""
    cur = current_registrations(
        inputs.registrations.select(
            "registration_id", "club", "season_year", "account_email", *VERSION_ORDER
        )
    )
    account = F.lower(trim_ws(F.col("account_email")))
    account = F.when(account != "", account)
    return cur.groupBy("club", "season_year").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.approx_count_distinct(account, relative_error).cast("double").alias("families"),
    )
