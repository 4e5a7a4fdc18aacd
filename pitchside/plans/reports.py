"""Rosters, team balance and coach reports built on a finished draft."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.config import BRACKETS, COED_LEAGUES, LEAGUES, NO_COACH, SCRIPT
from pitchside.functions.leagues import bracket_order, league_bracket, league_prefix
from pitchside.functions.numbers import micro_units, round_half_even_ratio
from pitchside.functions.text import trim_ws
from pitchside.operators.ranking import rank_within
from pitchside.operators.teams import LEAGUE_KEY, SCOPE, deal_teams, league_goals, preset_targets
from pitchside.plans.draft import DRAFT_TEAMS_COLUMNS, Draft

TEAM_KEY = (*LEAGUE_KEY, "team")


def draft_teams(d: Draft) -> DataFrame:
    return d.teams.select(*DRAFT_TEAMS_COLUMNS)


def select_leagues(
    df: DataFrame, include: Sequence[str] = LEAGUES, exclude: Sequence[str] = ()
) -> DataFrame:
    """Rows whose league is in ``include`` and not in ``exclude`` (exact match).
    An empty ``include`` gives no rows."""
    include = list(include)
    if not include:
        return df.where(F.lit(False))
    cond = F.col("league").isin(include)
    if exclude:
        cond = cond & ~F.col("league").isin(list(exclude))
    return df.where(cond)


def league_roster_filter(
    d: Draft, include: Sequence[str] = LEAGUES, exclude: Sequence[str] = ()
) -> DataFrame:
    return select_leagues(d.teams, include, exclude).select(
        "club", "season_year", "league", "rank", "registration_id", "rating", "age",
        "head_coach", "goal", "team",
    )


def _positioned(df: DataFrame, order, d: Draft) -> DataFrame:
    """Number rows 1.. within each club and season in the given order."""
    return rank_within(
        df, list(SCOPE), order, "position", "int", largest=d.largest_scope(),
        single_task_limit=d.cfg.single_task_limit,
    )


def _positioned_by_league(df: DataFrame, order, d: Draft, leagues: Sequence[str] = LEAGUES) -> DataFrame:
    """Number rows 1.. within each club and season, one league after the other and each in
    the given order.  ``df`` holds the whole ``leagues``, so their sizes tell where each one
    starts, and no row leaves its league's task."""
    earlier = Window.partitionBy(*SCOPE).orderBy("league").rowsBetween(Window.unboundedPreceding, -1)
    starts = select_leagues(d.goals, leagues).select(
        *[F.col(c).alias(f"{c}_of") for c in LEAGUE_KEY], F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    placed = rank_within(df, list(LEAGUE_KEY), order, "place", "int", largest=d.league_rows, single_task_limit=d.cfg.single_task_limit)
    same = [F.col(c).eqNullSafe(F.col(f"{c}_of")) for c in LEAGUE_KEY]
    return placed.join(starts, same).withColumn("position", (F.col("start") + F.col("place")).cast("int"))


def roster_view(d: Draft, leagues: Sequence[str] = LEAGUES) -> DataFrame:
    rows = select_leagues(d.teams, leagues)
    order = [
        F.col("league").asc(), F.col("team").asc(), F.col("rating").desc_nulls_last(),
        F.col("age").desc_nulls_last(), F.col("rank").asc(),
    ]
    return _positioned(rows, order, d).select(
        "club", "season_year", "position", "league", "team", "first_name", "last_name",
        "rating", "age", "head_coach",
    )


ROSTER_EXPORT_COLUMNS = (
    "club", "season_year", "position", "league", "team", "first_name", "last_name",
    "rating", "age", "parent_name", "parent_phone", "parent_email", "notes",
    "head_coach", "coach_email",
)
#: What the draft must keep for them.
ROSTER_EXPORT_SOURCES = (
    "first_name", "last_name", "parent_name", "account_phone", "account_email", "notes", "coach_email",
)


def roster_export(d: Draft, leagues: Sequence[str] = LEAGUES) -> DataFrame:
    """The downloadable roster with parent contacts, in roster order."""
    rows = select_leagues(d.teams, leagues).withColumn(
        "parent_phone", F.col("account_phone")
    ).withColumn("parent_email", F.col("account_email"))
    order = [
        F.col("team").asc(), F.col("head_coach").desc_nulls_last(),
        F.col("rating").desc_nulls_last(), F.col("age").desc_nulls_last(),
        F.col("last_name").asc_nulls_last(), F.col("rank").asc(),
    ]
    return _positioned_by_league(rows, order, d, leagues).select(*ROSTER_EXPORT_COLUMNS)


def split_roster_counts(roster: DataFrame) -> DataFrame:
    return roster.groupBy(*TEAM_KEY).agg(
        F.count(F.lit(1)).alias("n_players"), F.min("position").alias("first_position")
    )


def roster_by_coach_flag(d: Draft) -> DataFrame:
    rows = d.teams.withColumn("parent_coach", F.col("head_coach"))
    order = [
        F.col("league").asc(), F.col("team").asc(), F.col("parent_coach").asc(),
        F.col("last_name").asc_nulls_last(), F.col("rank").asc(),
    ]
    return _positioned(rows, order, d).select(
        "club", "season_year", "position", "league", "team", "last_name", "first_name",
        "age", "rating", "parent_coach",
    )


def team_coach_names(d: Draft) -> DataFrame:
    """Each team's volunteer coaches (account holders of volunteers' children),
    one entry per registration in rank order joined by '; ', or '---'."""
    volunteers = (
        d.teams.where(F.col("head_coach") == 1)
        .groupBy(*TEAM_KEY, "registration_id")
        .agg(
            F.min("rank").alias("first_rank"),
            F.min_by(F.coalesce(F.col("account_last_name"), F.lit("")), "rank").alias("last"),
            F.min_by(F.coalesce(F.col("account_first_name"), F.lit("")), "rank").alias("first"),
        )
    )
    per_team = volunteers.groupBy(*TEAM_KEY).agg(
        F.array_sort(F.collect_list(F.struct("first_rank", "registration_id", "last", "first"))).alias(
            "coaches"
        ),
        F.count(F.lit(1)).alias("n_coaches"),
    )
    teams = d.teams.select(*TEAM_KEY).distinct()
    joined = teams.join(per_team, list(TEAM_KEY), "left")
    return joined.select(
        *TEAM_KEY,
        F.coalesce(F.array_join(F.col("coaches.last"), "; "), F.lit(NO_COACH)).alias("coach_last"),
        F.coalesce(F.array_join(F.col("coaches.first"), "; "), F.lit(NO_COACH)).alias("coach_first"),
        F.coalesce(F.col("n_coaches"), F.lit(0)).cast("long").alias("n_coaches"),
    )


def roster_with_coach(d: Draft) -> DataFrame:
    coaches = team_coach_names(d).select(*TEAM_KEY, "coach_last", "coach_first")
    rows = d.teams.join(coaches, list(TEAM_KEY), "left")
    order = [
        F.col("league").asc(), F.col("team").asc(), F.col("last_name").asc_nulls_last(),
        F.col("rank").asc(),
    ]
    return _positioned(rows, order, d).select(
        "club", "season_year", "position", "league", "team", "last_name", "first_name",
        "age", "rating", "coach_last", "coach_first",
    )


def volunteer_coaches(d: Draft) -> DataFrame:
    return d.teams.where(F.col("head_coach") == 1).select(
        "club", "season_year", "league", "rank", "team", "registration_id",
        F.col("account_first_name").alias("coach_first"),
        F.col("account_last_name").alias("coach_last"),
        "coach_email", "rating", "head_coach2",
    )


def team_stats(d: Draft) -> DataFrame:
    """One pass over the dealt rows: per team its size, exact sums for the
    means, volunteers and the league's goal.  League-level reports sum these
    small rows instead of reading the players again."""
    return d.teams.groupBy(*TEAM_KEY).agg(
        F.count(F.lit(1)).alias("players"),
        F.sum(micro_units(F.col("rating"))).alias("rating_micro"),
        F.count("rating").alias("rated"),
        F.sum("age_tenths").alias("age_tenths"),
        F.count("age_tenths").alias("aged"),
        F.coalesce(F.sum("head_coach"), F.lit(0)).cast("long").alias("volunteers"),
        F.max("goal").alias("goal"),
        F.max("teams").alias("teams"),
    )


def _means_of(stats: DataFrame) -> DataFrame:
    rating = round_half_even_ratio(F.col("rating_micro"), F.col("rated") * 100_000) / F.lit(10.0)
    age = round_half_even_ratio(F.col("age_tenths"), F.col("aged")) / F.lit(10.0)
    return stats.select(*TEAM_KEY, "players", rating.alias("rating"), age.alias("age"))


def team_means(d: Draft) -> DataFrame:
    """Mean rating and age per team, rounded half to even to one decimal on the
    exact quotient (sums of whole millionths and tenths, not of doubles)."""
    return _means_of(team_stats(d))


def _long(means: DataFrame) -> DataFrame:
    return means.unpivot(list(TEAM_KEY), ["rating", "age"], "measure", "average")


def team_measures_long(d: Draft) -> DataFrame:
    return _long(team_means(d))


def _league_volunteers(d: Draft) -> DataFrame:
    return d.teams.groupBy(*LEAGUE_KEY).agg(
        F.coalesce(F.sum("head_coach"), F.lit(0)).cast("long").alias("volunteers"),
        F.max("goal").alias("goal"),
        F.max("teams").alias("teams"),
    )


def coach_coverage(d: Draft) -> DataFrame:
    per = _league_volunteers(d)
    return per.select(
        *LEAGUE_KEY,
        "volunteers",
        F.col("goal").cast("int").alias("goal"),
        F.concat(F.col("volunteers").cast("string"), F.lit(" volunteer")).alias("coaches_label"),
        F.concat(F.col("goal").cast("string"), F.lit(" coach goal")).alias("goal_label"),
    )


def league_coach_count(d: Draft) -> DataFrame:
    return _league_volunteers(d).select(*LEAGUE_KEY, F.col("volunteers").alias("coach_count"))


def _team_arrays(stats: DataFrame) -> DataFrame:
    """Team means in long form, gathered per league and measure into an array
    ordered by team number."""
    means = _long(_means_of(stats))
    return means.groupBy(*LEAGUE_KEY, "measure").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("team", "average"))), lambda s: s["average"]
        ).alias("averages")
    )


def _summary_position(df: DataFrame) -> DataFrame:
    """Split the league name and number rows by bracket text, prefix, measure."""
    split = df.withColumn("gender", league_prefix(F.col("league"))).withColumn(
        "age", league_bracket(F.col("league"))
    )
    order = [F.col("age").asc(), F.col("gender").asc(), F.col("measure").asc()]
    # at most two measures for each of the 16 leagues per club and season
    return rank_within(split, list(SCOPE), order, "position", "int", largest=2 * len(LEAGUES))


def _league_totals(stats: DataFrame) -> DataFrame:
    return stats.groupBy(*LEAGUE_KEY).agg(
        F.sum("volunteers").cast("long").alias("volunteers"), F.max("goal").alias("goal")
    )


def team_summary(d: Draft, leagues: Sequence[str] = LEAGUES) -> DataFrame:
    stats = select_leagues(team_stats(d), leagues)
    arrays = _team_arrays(stats)
    labels = _league_totals(stats).select(
        *LEAGUE_KEY,
        F.concat(F.col("goal").cast("string"), F.lit(" coach goal")).alias("goal_label"),
        F.concat(F.col("volunteers").cast("string"), F.lit(" volunteer")).alias("coaches_label"),
    )
    joined = arrays.join(labels, list(LEAGUE_KEY), "left")
    return _summary_position(joined).select(
        "club", "season_year", "position", "gender", "age", "measure", "averages",
        F.col("goal_label").alias("goal"), F.col("coaches_label").alias("coaches"),
    )


def team_summary_wide(d: Draft, teams: Sequence[int],
                      leagues: Sequence[str] = LEAGUES) -> DataFrame:
    """The balance table with one column per team number of an explicit range
    (null where a league has fewer teams), as a spreadsheet shows it.  The
    long form (``team_measures_long``) holds every team; the range keeps the
    column count fixed however many teams a league forms."""
    long = select_leagues(team_measures_long(d), leagues)
    teams = list(teams)
    wide = (
        long.where(F.col("team").isin(teams))
        .groupBy(*LEAGUE_KEY, "measure")
        .pivot("team", teams)
        .agg(F.first("average"))
    )
    return wide.select(*LEAGUE_KEY, "measure", *[F.col(str(t)) for t in teams])


def team_summary_all(d: Draft) -> DataFrame:
    stats = team_stats(d)
    arrays = _team_arrays(stats)
    counts = _league_totals(stats).select(*LEAGUE_KEY, F.col("volunteers").alias("coach_count"))
    joined = arrays.join(counts, list(LEAGUE_KEY), "left")
    return _summary_position(joined).select(
        "club", "season_year", "position", "gender", "age", "measure", "averages",
        F.coalesce(F.col("coach_count"), F.lit(0)).cast("long").alias("coach_count"),
    )


def team_gender_means(d: Draft) -> DataFrame:
    """Unrounded means per team and registered gender outside the coed leagues.

    Sums are taken over whole millionths of a rating and tenths of a year, so
    each mean is one division of exact integers, independent of row order.
    """
    rows = d.teams.where(~F.col("league").isin(list(COED_LEAGUES)))
    agg = rows.groupBy(*TEAM_KEY, "gender").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum(micro_units(F.col("rating"))).alias("rating_micro"),
        F.count("rating").alias("rated"),
        F.sum("age_tenths").alias("age_tenths"),
        F.count("age_tenths").alias("aged"),
    )
    return agg.select(
        *TEAM_KEY,
        "gender",
        "players",
        (F.col("rating_micro") / (F.col("rated") * F.lit(1_000_000.0))).alias("rating"),
        (F.col("age_tenths") / (F.col("aged") * F.lit(10.0))).alias("age"),
    )


# Gender relabelling pairs: the app's export codes and the script's words.
APP_GENDER_LABELS = (("F", "Girls"), ("M", "Boys"))
SCRIPT_GENDER_LABELS = (("Female", "Girls"), ("Male", "Boys"))


def gender_label(gender, pairs=APP_GENDER_LABELS) -> F.Column:
    """Replace each pair's text in turn, substring-wise and case-sensitive
    ('F' -> 'Girls', then 'M' -> 'Boys' for the app's codes)."""
    out = gender
    for old, new in pairs:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def team_size_counts(d: Draft, pairs=APP_GENDER_LABELS) -> DataFrame:
    rows = d.teams.select(
        "club",
        "season_year",
        league_bracket(F.col("league")).alias("bracket"),
        gender_label(F.col("gender"), pairs).alias("gender_label"),
        "team",
    ).withColumn("bracket_order", bracket_order(F.col("bracket")))
    return rows.groupBy(
        "club", "season_year", "bracket", "bracket_order", "gender_label", "team"
    ).agg(F.count(F.lit(1)).alias("players"))


def coach_grid(d: Draft) -> DataFrame:
    """Team number x league grid of volunteer surnames (sorted, distinct), '---'
    for a team without volunteers, null where the league has no such team."""
    per_team = d.teams.groupBy(*TEAM_KEY).agg(
        F.array_sort(
            F.collect_set(F.when(F.col("head_coach") == 1, F.col("account_last_name")))
        ).alias("names")
    )
    cells = per_team.withColumn(
        "names",
        F.when(F.size("names") > 0, F.col("names")).otherwise(F.array(F.lit(NO_COACH))),
    )
    grid = cells.groupBy("club", "season_year", "team").pivot("league", list(LEAGUES)).agg(
        F.first("names")
    )
    return grid.select("club", "season_year", "team", *LEAGUES)


def volunteers_per_team(d: Draft) -> DataFrame:
    return d.teams.groupBy(*TEAM_KEY).agg(
        F.count(F.lit(1)).alias("players"),
        F.coalesce(F.sum("head_coach"), F.lit(0)).cast("long").alias("volunteers"),
    )


def volunteer_coverage_gaps(d: Draft) -> DataFrame:
    per = _league_volunteers(d)
    return per.where(F.col("volunteers") < F.col("teams")).select(
        *LEAGUE_KEY,
        F.col("teams").cast("int").alias("teams"),
        "volunteers",
        (F.col("teams") - F.col("volunteers")).cast("long").alias("shortfall"),
    )


def team_balance_report(d: Draft) -> DataFrame:
    means = _means_of(team_stats(d))
    return means.groupBy(*LEAGUE_KEY).agg(
        F.count(F.lit(1)).alias("teams"),
        F.min("players").alias("min_size"),
        F.max("players").alias("max_size"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    ).select(
        *LEAGUE_KEY, "teams", "min_size", "max_size", "min_rating", "max_rating",
        F.round(F.col("max_rating") - F.col("min_rating"), 1).alias("rating_spread"),
        "min_age", "max_age",
    )


def team_rating_spread_by_preset(d: Draft, league_targets: DataFrame, other: str = SCRIPT) -> DataFrame:
    """How far apart the best and worst team mean ratings of each league are, in this
    draft and in one that deals the same players by the ``other`` preset's team sizes."""
    goals = league_goals(d.goals.select(*LEAGUE_KEY, "n"), preset_targets(league_targets, other))
    dealt = deal_teams(d.prepared, goals, d.cfg.single_task_limit)

    def spread(draft: Draft, name: str) -> DataFrame:
        return _means_of(team_stats(draft)).groupBy(*LEAGUE_KEY).agg(
            F.count("*").alias(f"teams_{name}"), F.round(F.max("rating") - F.min("rating"), 1).alias(f"spread_{name}"))

    both = spread(d, d.cfg.preset).join(spread(replace(d, teams=dealt, goals=goals), other), list(LEAGUE_KEY))
    change = F.round(F.col(f"spread_{other}") - F.col(f"spread_{d.cfg.preset}"), 1).alias("spread_difference")
    return both.select(*LEAGUE_KEY, f"teams_{d.cfg.preset}", f"teams_{other}", f"spread_{d.cfg.preset}", f"spread_{other}", change)


def team_contact_lists(d: Draft) -> DataFrame:
    email = F.lower(trim_ws(F.col("account_email")))
    return d.teams.groupBy(*TEAM_KEY).agg(
        F.countDistinct("registration_id").alias("players"),
        F.array_sort(F.collect_set(F.when(email != "", email))).alias("parent_emails"),
    )


def team_practice_conflicts(roster: DataFrame) -> DataFrame:
    """Per team, the roster rows whose scrubbed notes still state a conflict."""
    kept = roster.where(F.col("notes").isNotNull() & (trim_ws(F.col("notes")) != ""))
    name = F.concat_ws(
        " ", F.coalesce(F.col("first_name"), F.lit("")), F.coalesce(F.col("last_name"), F.lit(""))
    )
    per_team = kept.groupBy(*TEAM_KEY).agg(
        F.array_sort(F.collect_list(F.struct("position", name.alias("player"), "notes"))).alias(
            "rows"
        ),
        F.count(F.lit(1)).alias("n_conflicts"),
    )
    return per_team.select(
        *TEAM_KEY,
        "n_conflicts",
        F.col("rows.player").alias("players"),
        F.col("rows.notes").alias("notes"),
    )


def unrated_players(d: Draft) -> DataFrame:
    agg = d.prepared.groupBy(*LEAGUE_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("rating").isNull(), F.lit(1))).alias("n_unrated"),
    )
    return agg.withColumn("unrated_share", F.col("n_unrated") / F.col("n_rows"))


def league_counts(d: Draft) -> DataFrame:
    return d.prepared.groupBy(*LEAGUE_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("registration_id").alias("n_players"),
    )


def global_draft_position(d: Draft) -> DataFrame:
    positioned = rank_within(
        d.prepared, list(SCOPE), [F.col("league").asc(), F.col("rank").asc()], "position", "long",
        largest=d.largest_scope(), single_task_limit=d.cfg.single_task_limit,
    )
    return positioned.select("club", "season_year", "league", "rank", "position")


def league_team_goals(d: Draft, targets: DataFrame) -> DataFrame:
    """All 16 leagues of every club and season with drafted rows: n (0 when
    empty), target, goal and the number of teams actually formed."""
    scopes = d.prepared.select(*SCOPE).distinct()
    grid = scopes.select(*SCOPE, F.explode(F.array(*[F.lit(x) for x in LEAGUES])).alias("league"))
    counts = d.goals.select(*LEAGUE_KEY, "n")
    joined = grid.join(counts, list(LEAGUE_KEY), "left").join(targets, "league", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    goal = round_half_even_ratio(n, F.col("target")).cast("int")
    return joined.select(
        *LEAGUE_KEY, n.alias("n"), "target", goal.alias("goal")
    ).withColumn(
        "teams",
        F.when(F.col("n") > 0, F.greatest(F.col("goal"), F.lit(1))).otherwise(F.lit(0)).cast("int"),
    )


def team_numbers(d: Draft) -> DataFrame:
    return d.slots().select(*LEAGUE_KEY, "slot", "slot_key", "team")


def coach_flags(d: Draft) -> DataFrame:
    return d.prepared.select(
        *LEAGUE_KEY, "rank", "registration_id", "rating", "head_coach", "head_coach2"
    )


def target_preset_comparison(d: Draft, league_targets: DataFrame) -> DataFrame:
    app = league_targets.where(F.col("preset") == "app").groupBy("league").agg(
        F.min("target").alias("target_app")
    )
    script = league_targets.where(F.col("preset") == "script").groupBy("league").agg(
        F.min("target").alias("target_script")
    )
    counts = d.goals.select(*LEAGUE_KEY, "n")
    joined = counts.join(app, "league", "left").join(script, "league", "left")
    return joined.select(
        *LEAGUE_KEY,
        "n",
        F.col("target_app").cast("int").alias("target_app"),
        round_half_even_ratio(F.col("n"), F.col("target_app")).cast("int").alias("goal_app"),
        F.col("target_script").cast("int").alias("target_script"),
        round_half_even_ratio(F.col("n"), F.col("target_script")).cast("int").alias("goal_script"),
    )


def registration_summary_by_club(d: Draft) -> DataFrame:
    regs = d.current.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("registrations"))
    rejected = d.rejects.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("rejected"))
    drafted = d.prepared.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("drafted_rows"),
        F.count(F.when(F.col("rating").isNull(), F.lit(1))).alias("unrated_rows"),
        F.countDistinct(F.when(F.col("head_coach") == 1, F.col("registration_id"))).alias(
            "volunteers"
        ),
    )
    leagues = d.goals.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("leagues"), F.sum("teams").cast("long").alias("teams")
    )
    joined = (
        regs.join(rejected, list(SCOPE), "left")
        .join(drafted, list(SCOPE), "left")
        .join(leagues, list(SCOPE), "left")
    )
    zero = F.lit(0).cast("long")
    return joined.select(
        *SCOPE,
        "registrations",
        *[
            F.coalesce(F.col(c), zero).cast("long").alias(c)
            for c in ("rejected", "drafted_rows", "unrated_rows", "volunteers", "leagues", "teams")
        ],
    )


def league_dimension(league_targets: DataFrame) -> DataFrame:
    """The leagues of league_targets with prefix, bracket, order and age limit."""
    ages = F.create_map(
        *[x for label, years in BRACKETS for x in (F.lit(label), F.lit(years).cast("int"))]
    )
    rows = league_targets.dropDuplicates(["league", "preset"])
    br = league_bracket(F.col("league"))
    return rows.select(
        "preset",
        "league",
        league_prefix(F.col("league")).alias("prefix"),
        br.alias("bracket"),
        bracket_order(br).alias("bracket_order"),
        F.try_element_at(ages, br).alias("max_age"),
        "target",
    )


def approx_age_quantiles(prepared: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile age per league.

    ``percentile_approx`` merges per-task sketches, so a very large league is
    summarised without gathering its ages in one place; rank error is at most
    n / accuracy.
    """
    return prepared.groupBy(*LEAGUE_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("age", [0.5, 0.9], accuracy).alias("q"),
    ).select(*LEAGUE_KEY, "n", F.col("q")[0].alias("median_age"), F.col("q")[1].alias("p90_age"))


def sibling_team_splits(d: Draft) -> DataFrame:
    """Families (one account email) with several children in one league who
    were dealt to different teams, for families asking to keep them together.

    One row per child: its family, registration id and team.  A placeholder
    address that many sign-ups share gives many rows, never one huge one.
    """
    family = F.lower(trim_ws(F.col("account_email")))
    kids = d.teams.where(family.isNotNull() & (family != "")).select(
        *LEAGUE_KEY, family.alias("family"), "registration_id", "team"
    ).distinct()
    split = kids.groupBy(*LEAGUE_KEY, "family").agg(
        F.min("team").alias("low_team"), F.max("team").alias("high_team"),
        F.min("registration_id").alias("low_id"), F.max("registration_id").alias("high_id"),
    ).where("low_team < high_team and low_id < high_id").select(*LEAGUE_KEY, "family")
    return kids.join(split, [*LEAGUE_KEY, "family"], "left_semi")
