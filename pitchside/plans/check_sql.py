"""DuckDB SQL stating what the draft queries return, written independently of
the Spark code.  Each statement runs over views named after the input tables
(registrations, evaluations, league_targets, birth_year_overrides); tests run
both and compare.

The statements share a chain of common table expressions:
current versions -> parsed dates -> placement -> ratings -> rank -> goals ->
slot numbering -> teams.
"""

from __future__ import annotations

# Half-to-even rounding of an integer ratio, as SQL over two integer expressions.
_HALF_EVEN = """(CASE WHEN 2 * (((({n}) % ({d})) + ({d})) % ({d})) > ({d})
      THEN (({n}) - (((({n}) % ({d})) + ({d})) % ({d}))) // ({d}) + 1
    WHEN 2 * (((({n}) % ({d})) + ({d})) % ({d})) < ({d})
      THEN (({n}) - (((({n}) % ({d})) + ({d})) % ({d}))) // ({d})
    ELSE (({n}) - (((({n}) % ({d})) + ({d})) % ({d}))) // ({d})
      + (((((({n}) - (((({n}) % ({d})) + ({d})) % ({d}))) // ({d})) % 2) + 2) % 2) END)"""


def half_even(n: str, d: str) -> str:
    return _HALF_EVEN.format(n=n, d=d)


def _key(first: str, last: str) -> str:
    return f"regexp_replace(lower(coalesce({first}, '') || coalesce({last}, '')), '[ .''-]', '', 'g')"


# The stock phrases, longest first so that the leftmost-first alternation of
# the regex engine deletes the longest phrase at each position.
NOTES_PATTERN = (
    "(?s)No known conflict at this time|none as of now|No known conflicts.|No conflicts."
    "|Not sure yet|No conflicts|No Conflicts|no conflict|No conflict| none|None.|none"
    "|None|N/A|N/a|n/a|Na"
)

_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


CURRENT = """cur AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY registration_id
      ORDER BY updated_at DESC, exported_at DESC, src_order DESC, export_file DESC) AS rn_
    FROM registrations) WHERE rn_ = 1)"""

_MDY = f"""CASE WHEN regexp_full_match(regexp_extract({_trim('birth_date')}, '^(\\S*)', 1),
      '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
    THEN try_strptime(regexp_extract({_trim('birth_date')}, '^(\\S*)', 1), '%m/%d/%Y')::DATE END"""

_YMD = f"""CASE WHEN regexp_full_match({_trim('birth_date')}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
      THEN try_strptime({_trim('birth_date')}, '%Y-%m-%d')::DATE
    WHEN regexp_full_match({_trim('birth_date')}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}')
      THEN try_strptime({_trim('birth_date')}, '%Y/%m/%d')::DATE END"""


def _dated(rule: str, drop_missing_id: bool) -> str:
    parse = _MDY if rule == "mdy" else _YMD
    where = "WHERE player_id IS NOT NULL" if drop_missing_id else ""
    return f"""dated AS (
  SELECT *, make_date(season_year - 1, 8, 8) AS as_of, {parse} AS bd FROM cur {where}),
valid AS (
  SELECT *, {_key('player_first_name', 'player_last_name')} AS player_key,
    CAST(year(bd) AS INTEGER) AS date_birth_year
  FROM dated WHERE bd IS NOT NULL AND bd <= as_of)"""


_AGE_NUM = """((12 * (year(as_of) - year(bd)) + (month(as_of) - month(bd)))
      * day(last_day(as_of)) * day(last_day(as_of - INTERVAL 1 MONTH))
    + CASE WHEN day(as_of) >= day(bd)
        THEN (day(as_of) - day(bd)) * day(last_day(as_of - INTERVAL 1 MONTH))
        ELSE day(as_of) * day(last_day(as_of - INTERVAL 1 MONTH)) - day(bd) * day(last_day(as_of))
      END) * 10"""
_AGE_DEN = "12 * day(last_day(as_of)) * day(last_day(as_of - INTERVAL 1 MONTH))"

_BRACKET = """CASE WHEN birth_year >= season_year - 5 THEN '5U'
    WHEN birth_year >= season_year - 6 THEN '6U'
    WHEN birth_year >= season_year - 7 THEN '7U'
    WHEN birth_year >= season_year - 8 THEN '8U'
    WHEN birth_year >= season_year - 10 THEN '10U'
    WHEN birth_year >= season_year - 12 THEN '12U'
    WHEN birth_year >= season_year - 14 THEN '14U'
    WHEN birth_year >= season_year - 19 THEN '19U'
    ELSE 'Adult' END"""

PLACED = f"""ovr AS (
  SELECT club, season_year, player_key, birth_year AS override_birth_year FROM (
    SELECT *, {_key('player_first_name', 'player_last_name')} AS player_key,
      row_number() OVER (PARTITION BY club, season_year,
        {_key('player_first_name', 'player_last_name')}
        ORDER BY set_at DESC, override_id DESC) AS rn_
    FROM birth_year_overrides) WHERE rn_ = 1),
placed0 AS (
  SELECT v.*, o.override_birth_year,
    coalesce(o.override_birth_year, v.date_birth_year) AS birth_year,
    {half_even(_AGE_NUM, _AGE_DEN)} AS age_tenths
  FROM valid v LEFT JOIN ovr o USING (club, season_year, player_key)),
placed AS (
  SELECT *, age_tenths / 10.0 AS age, bracket,
    CASE WHEN bracket IN ('19U', 'Adult') THEN 'Coed_' || bracket
      WHEN gender = 'M' THEN 'Boys_' || bracket ELSE 'Girls_' || bracket END AS league
  FROM (SELECT *, {_BRACKET} AS bracket FROM placed0))"""


def _evals(sheet_filter: str) -> str:
    return f"""ev AS (
  SELECT DISTINCT workbook, sheet, sheet_row, club, season_year,
    {_key('player_first_name', 'player_last_name')} AS player_key, rating
  FROM evaluations WHERE {sheet_filter})"""


PREPARED = f"""rated AS (
  SELECT p.*, e.workbook, e.sheet, e.sheet_row, e.rating,
    CASE WHEN p.volunteer_head_coach IS NULL OR p.volunteer_head_coach = '' THEN 0 ELSE 1 END
      AS head_coach
  FROM placed p LEFT JOIN ev e USING (club, season_year, player_key)),
prepared AS (
  SELECT *, row_number() OVER (PARTITION BY club, season_year, league
      ORDER BY head_coach DESC NULLS LAST, head_coach2 DESC NULLS LAST,
        rating DESC NULLS LAST, age DESC NULLS LAST, registered_at, registration_id,
        workbook, sheet, sheet_row) AS rank
  FROM (SELECT *, CASE WHEN head_coach = 1 THEN 6.0 - rating ELSE 0.0 END AS head_coach2,
      regexp_replace(practice_conflict, '{NOTES_PATTERN}', '', 'g') AS notes,
      coalesce(account_first_name, '') || ' ' || coalesce(account_last_name, '') AS parent_name
    FROM rated))"""


def _teams(preset: str) -> str:
    return f"""tgt AS (
  SELECT league, min(target) AS target FROM league_targets WHERE preset = '{preset}'
  GROUP BY league),
goals AS (
  SELECT c.*, t.target, CAST({half_even('c.n', 't.target')} AS INTEGER) AS goal,
    CAST(greatest({half_even('c.n', 't.target')}, 1) AS INTEGER) AS teams
  FROM (SELECT club, season_year, league, count(*) AS n FROM prepared
        GROUP BY ALL) c LEFT JOIN tgt t USING (league)),
slots AS (
  SELECT club, season_year, league, slot, slot_key,
    CAST(row_number() OVER (PARTITION BY club, season_year, league ORDER BY slot_key, slot)
      AS INTEGER) AS team
  FROM (SELECT club, season_year, league, CAST(s.slot AS INTEGER) AS slot,
      CASE WHEN s.slot = teams THEN 99999
        ELSE CAST(rtrim(CAST((s.slot * 2000000 + teams) // (2 * teams) AS VARCHAR), '0')
          AS BIGINT) END AS slot_key
    FROM goals, unnest(generate_series(1, teams)) AS s(slot))),
teams AS (
  SELECT p.*, g.goal, g.teams, CAST(((p.rank - 1) % g.teams) + 1 AS INTEGER) AS slot, s.team
  FROM prepared p JOIN goals g USING (club, season_year, league)
  JOIN slots s ON s.club = p.club AND s.season_year = p.season_year AND s.league = p.league
    AND s.slot = ((p.rank - 1) % g.teams) + 1)"""


def chain(app: bool = True) -> str:
    """All common table expressions of one draft (app or script variant)."""
    if app:
        parts = [CURRENT, _dated("mdy", False), PLACED, _evals("sheet_index = 1"), PREPARED,
                 _teams("app")]
    else:
        parts = [CURRENT, _dated("ymd", True), PLACED, _evals("sheet = 'Master'"), PREPARED,
                 _teams("script")]
    return "WITH " + ",\n".join(parts) + "\n"


APP = chain(True)
SCRIPT = chain(False)

REGISTRATION_LATEST_SQL = "WITH " + CURRENT + "\nSELECT * FROM cur"

PARSED_BIRTH_DATES_SQL = (
    "WITH " + CURRENT + ",\n" + _dated("mdy", False) + """
SELECT registration_id, club, season_year, birth_date AS birth_date_text, bd AS birth_date,
  coalesce(bd <= as_of, false) AS valid FROM dated"""
)

PLAYER_KEYS_SQL = (
    "WITH " + CURRENT + f"""
SELECT registration_id, club, season_year,
  {_key('player_first_name', 'player_last_name')} AS player_key FROM cur"""
)

SCRUBBED_NOTES_SQL = (
    "WITH " + CURRENT + f"""
SELECT registration_id, regexp_replace(practice_conflict, '{NOTES_PATTERN}', '', 'g') AS notes
FROM cur"""
)

PLAYER_AGES_SQL = APP + "SELECT registration_id, bd AS birth_date, as_of, age FROM placed"

APPLY_BIRTH_YEAR_OVERRIDES_SQL = APP + """SELECT registration_id, date_birth_year,
  override_birth_year, birth_year FROM placed"""

PLAYER_LEAGUE_SQL = APP + "SELECT registration_id, birth_year, bracket, league FROM placed"

REJECTED_REGISTRATIONS_SQL = (
    "WITH " + CURRENT + ",\n" + _dated("mdy", False) + f"""
SELECT registration_id, club, season_year, birth_date,
  CASE WHEN birth_date IS NULL OR {_trim('birth_date')} = '' THEN 'missing'
    WHEN bd IS NOT NULL THEN 'future' ELSE 'unparseable' END AS reason
FROM dated WHERE NOT coalesce(bd <= as_of, false)"""
)

PREPARE_PLAYERS_SQL = APP + """SELECT club, season_year, league, CAST(rank AS INTEGER) AS rank,
  registration_id, player_key, player_first_name AS first_name, player_last_name AS last_name,
  parent_name, birth_year, age, rating, head_coach, head_coach2,
  volunteer_head_coach AS coach_email, notes FROM prepared"""

_DRAFT_SELECT = """SELECT club, season_year, league, CAST(rank AS INTEGER) AS rank,
  registration_id, player_key, player_first_name AS first_name, player_last_name AS last_name,
  rating, age, head_coach, goal, team FROM teams"""

DRAFT_TEAMS_SQL = APP + _DRAFT_SELECT
DRAFT_TEAMS_SCRIPT_SQL = SCRIPT + _DRAFT_SELECT

COACH_FLAGS_SQL = APP + """SELECT club, season_year, league, CAST(rank AS INTEGER) AS rank,
  registration_id, rating, head_coach, head_coach2 FROM prepared"""

LEAGUE_COUNTS_SQL = APP + """SELECT club, season_year, league, count(*) AS n_rows,
  count(DISTINCT registration_id) AS n_players FROM prepared GROUP BY ALL"""

LEAGUE_TEAM_GOALS_SQL = APP + f"""SELECT s.club, s.season_year, l.league,
  coalesce(g.n, 0) AS n, t.target,
  CAST({half_even('coalesce(g.n, 0)', 't.target')} AS INTEGER) AS goal,
  CAST(CASE WHEN coalesce(g.n, 0) > 0
    THEN greatest({half_even('coalesce(g.n, 0)', 't.target')}, 1) ELSE 0 END AS INTEGER) AS teams
FROM (SELECT DISTINCT club, season_year FROM prepared) s
CROSS JOIN (SELECT DISTINCT league FROM league_targets) l
LEFT JOIN goals g ON g.club = s.club AND g.season_year = s.season_year AND g.league = l.league
LEFT JOIN tgt t ON t.league = l.league"""

TEAM_NUMBERS_SQL = APP + "SELECT club, season_year, league, slot, slot_key, team FROM slots"

_TEAM_MEANS = f"""SELECT club, season_year, league, team, count(*) AS players,
  {half_even('sum(CAST(round(rating * 1000000) AS BIGINT))', 'count(rating) * 100000')} / 10.0
    AS rating,
  {half_even('sum(age_tenths)', 'count(age_tenths)')} / 10.0 AS age
FROM teams GROUP BY ALL"""

TEAM_MEANS_SQL = APP + _TEAM_MEANS

TEAM_MEASURES_LONG_SQL = APP + f"""SELECT club, season_year, league, team, measure, average
FROM ({_TEAM_MEANS}) UNPIVOT INCLUDE NULLS (average FOR measure IN (rating, age))"""

VOLUNTEERS_PER_TEAM_SQL = APP + """SELECT club, season_year, league, team, count(*) AS players,
  CAST(sum(head_coach) AS BIGINT) AS volunteers FROM teams GROUP BY ALL"""

COACH_COVERAGE_SQL = APP + """SELECT club, season_year, league,
  CAST(sum(head_coach) AS BIGINT) AS volunteers, max(goal) AS goal,
  CAST(sum(head_coach) AS VARCHAR) || ' volunteer' AS coaches_label,
  CAST(max(goal) AS VARCHAR) || ' coach goal' AS goal_label
FROM teams GROUP BY club, season_year, league"""

LEAGUE_COACH_COUNT_SQL = SCRIPT + """SELECT club, season_year, league,
  CAST(coalesce(sum(head_coach), 0) AS BIGINT) AS coach_count FROM teams GROUP BY ALL"""

VOLUNTEER_COVERAGE_GAPS_SQL = APP + """SELECT club, season_year, league, teams, volunteers,
  teams - volunteers AS shortfall FROM (
  SELECT club, season_year, league, max(teams) AS teams,
    CAST(sum(head_coach) AS BIGINT) AS volunteers FROM teams GROUP BY ALL)
WHERE volunteers < teams"""

UNRATED_PLAYERS_SQL = APP + """SELECT club, season_year, league, count(*) AS n_rows,
  count(*) FILTER (WHERE rating IS NULL) AS n_unrated,
  count(*) FILTER (WHERE rating IS NULL) / count(*) AS unrated_share
FROM prepared GROUP BY ALL"""

VOLUNTEER_COACHES_SQL = APP + """SELECT club, season_year, league, CAST(rank AS INTEGER) AS rank,
  team, registration_id, account_first_name AS coach_first, account_last_name AS coach_last,
  volunteer_head_coach AS coach_email, rating, head_coach2 FROM teams WHERE head_coach = 1"""

TEAM_SIZE_COUNTS_SQL = APP + """SELECT club, season_year, split_part(league, '_', 2) AS bracket,
  CAST(list_position(['5U', '6U', '7U', '8U', '10U', '12U', '14U', '19U', 'Adult'],
    split_part(league, '_', 2)) AS INTEGER) AS bracket_order,
  replace(replace(gender, 'F', 'Girls'), 'M', 'Boys') AS gender_label, team,
  count(*) AS players FROM teams GROUP BY ALL"""

TEAM_CONTACT_LISTS_SQL = APP + f"""SELECT club, season_year, league, team,
  count(DISTINCT registration_id) AS players,
  coalesce(list_sort(list_distinct(list(lower({_trim('account_email')}))
    FILTER (WHERE lower({_trim('account_email')}) <> ''))), []) AS parent_emails
FROM teams GROUP BY ALL"""

TEAM_GENDER_MEANS_SQL = SCRIPT + """SELECT club, season_year, league, team, gender,
  count(*) AS players,
  sum(CAST(round(rating * 1000000) AS BIGINT)) / (count(rating) * 1000000.0) AS rating,
  sum(age_tenths) / (count(age_tenths) * 10.0) AS age
FROM teams WHERE league NOT IN ('Coed_19U', 'Coed_Adult') GROUP BY ALL"""

TARGET_PRESET_COMPARISON_SQL = APP + f"""SELECT g.club, g.season_year, g.league, g.n,
  a.target AS target_app, CAST({half_even('g.n', 'a.target')} AS INTEGER) AS goal_app,
  s.target AS target_script, CAST({half_even('g.n', 's.target')} AS INTEGER) AS goal_script
FROM goals g
LEFT JOIN (SELECT league, min(target) AS target FROM league_targets WHERE preset = 'app'
  GROUP BY league) a USING (league)
LEFT JOIN (SELECT league, min(target) AS target FROM league_targets WHERE preset = 'script'
  GROUP BY league) s USING (league)"""

GLOBAL_DRAFT_POSITION_SQL = APP + """SELECT club, season_year, league, CAST(rank AS INTEGER) AS rank,
  row_number() OVER (PARTITION BY club, season_year ORDER BY league, rank) AS position
FROM prepared"""

ROSTER_VIEW_SQL = APP + """SELECT club, season_year,
  CAST(row_number() OVER (PARTITION BY club, season_year ORDER BY league, team,
    rating DESC NULLS LAST, age DESC NULLS LAST, rank) AS INTEGER) AS position,
  league, team, player_first_name AS first_name, player_last_name AS last_name, rating, age,
  head_coach FROM teams"""

ROSTER_EXPORT_SQL = APP + """SELECT club, season_year,
  CAST(row_number() OVER (PARTITION BY club, season_year ORDER BY league, team,
    head_coach DESC, rating DESC NULLS LAST, age DESC NULLS LAST,
    player_last_name NULLS LAST, rank) AS INTEGER) AS position,
  league, team, player_first_name AS first_name, player_last_name AS last_name, rating, age,
  parent_name, account_phone AS parent_phone, account_email AS parent_email, notes,
  head_coach, volunteer_head_coach AS coach_email FROM teams"""

ROSTER_BY_COACH_FLAG_SQL = SCRIPT + """SELECT club, season_year,
  CAST(row_number() OVER (PARTITION BY club, season_year ORDER BY league, team, head_coach,
    player_last_name NULLS LAST, rank) AS INTEGER) AS position,
  league, team, player_last_name AS last_name, player_first_name AS first_name, age, rating,
  head_coach AS parent_coach FROM teams"""

_COACH_NAMES = """coach_rows AS (
  SELECT club, season_year, league, team, registration_id, min(rank) AS first_rank,
    arg_min(coalesce(account_last_name, ''), rank) AS last_,
    arg_min(coalesce(account_first_name, ''), rank) AS first_
  FROM teams WHERE head_coach = 1 GROUP BY ALL),
coach_names AS (
  SELECT t.club, t.season_year, t.league, t.team,
    coalesce(string_agg(c.last_, '; ' ORDER BY c.first_rank, c.registration_id), '---')
      AS coach_last,
    coalesce(string_agg(c.first_, '; ' ORDER BY c.first_rank, c.registration_id), '---')
      AS coach_first,
    count(c.registration_id) AS n_coaches
  FROM (SELECT DISTINCT club, season_year, league, team FROM teams) t
  LEFT JOIN coach_rows c USING (club, season_year, league, team)
  GROUP BY ALL)"""

TEAM_COACH_NAMES_SQL = APP.rstrip() + ",\n" + _COACH_NAMES + "\nSELECT * FROM coach_names"

ROSTER_WITH_COACH_SQL = SCRIPT.rstrip() + ",\n" + _COACH_NAMES + """
SELECT t.club, t.season_year,
  CAST(row_number() OVER (PARTITION BY t.club, t.season_year ORDER BY t.league, t.team,
    t.player_last_name NULLS LAST, t.rank) AS INTEGER) AS position,
  t.league, t.team, t.player_last_name AS last_name, t.player_first_name AS first_name,
  t.age, t.rating, c.coach_last, c.coach_first
FROM teams t JOIN coach_names c USING (club, season_year, league, team)"""

TEAM_BALANCE_REPORT_SQL = APP + f"""SELECT club, season_year, league, count(*) AS teams,
  min(players) AS min_size, max(players) AS max_size, min(rating) AS min_rating,
  max(rating) AS max_rating, round(max(rating) - min(rating), 1) AS rating_spread,
  min(age) AS min_age, max(age) AS max_age
FROM ({_TEAM_MEANS}) GROUP BY ALL"""

REGISTRATION_SUMMARY_BY_CLUB_SQL = APP + """SELECT r.club, r.season_year, r.registrations,
  coalesce(x.rejected, 0) AS rejected, coalesce(d.drafted_rows, 0) AS drafted_rows,
  coalesce(d.unrated_rows, 0) AS unrated_rows, coalesce(d.volunteers, 0) AS volunteers,
  coalesce(l.leagues, 0) AS leagues, coalesce(l.teams, 0) AS teams
FROM (SELECT club, season_year, count(*) AS registrations FROM cur GROUP BY ALL) r
LEFT JOIN (SELECT club, season_year, count(*) AS rejected FROM dated
  WHERE NOT coalesce(bd <= as_of, false) GROUP BY ALL) x USING (club, season_year)
LEFT JOIN (SELECT club, season_year, count(*) AS drafted_rows,
  count(*) FILTER (WHERE rating IS NULL) AS unrated_rows,
  count(DISTINCT registration_id) FILTER (WHERE head_coach = 1) AS volunteers
  FROM prepared GROUP BY ALL) d USING (club, season_year)
LEFT JOIN (SELECT club, season_year, count(*) AS leagues, CAST(sum(teams) AS BIGINT) AS teams
  FROM goals GROUP BY ALL) l USING (club, season_year)"""

OVERRIDE_EFFECTS_SQL = APP + """SELECT registration_id, club, season_year, date_birth_year,
  birth_year, league_by_date, league, league_by_date IS DISTINCT FROM league AS moved FROM (
  SELECT *, CASE WHEN b2 IN ('19U', 'Adult') THEN 'Coed_' || b2
    WHEN gender = 'M' THEN 'Boys_' || b2 ELSE 'Girls_' || b2 END AS league_by_date
  FROM (SELECT *, CASE WHEN date_birth_year >= season_year - 5 THEN '5U'
    WHEN date_birth_year >= season_year - 6 THEN '6U'
    WHEN date_birth_year >= season_year - 7 THEN '7U'
    WHEN date_birth_year >= season_year - 8 THEN '8U'
    WHEN date_birth_year >= season_year - 10 THEN '10U'
    WHEN date_birth_year >= season_year - 12 THEN '12U'
    WHEN date_birth_year >= season_year - 14 THEN '14U'
    WHEN date_birth_year >= season_year - 19 THEN '19U'
    ELSE 'Adult' END AS b2 FROM placed WHERE override_birth_year IS NOT NULL))"""

RATED_REGISTRATIONS_SQL = (
    "WITH " + CURRENT + ",\n" + _evals("sheet_index = 1") + f"""
SELECT c.registration_id, c.club, c.season_year, c.player_key, e.workbook, e.sheet, e.sheet_row,
  e.rating
FROM (SELECT *, {_key('player_first_name', 'player_last_name')} AS player_key FROM cur) c
LEFT JOIN ev e USING (club, season_year, player_key)"""
)

UNMATCHED_EVALUATIONS_SQL = (
    "WITH " + CURRENT + f"""
SELECT DISTINCT workbook, sheet, sheet_row, club, season_year, player_first_name,
  player_last_name, {_key('player_first_name', 'player_last_name')} AS player_key, rating
FROM evaluations e WHERE sheet_index = 1 AND NOT EXISTS (
  SELECT 1 FROM cur c WHERE c.club = e.club AND c.season_year = e.season_year
    AND {_key('c.player_first_name', 'c.player_last_name')}
      = {_key('e.player_first_name', 'e.player_last_name')})"""
)

EVALUATION_INGEST_SQL = f"""SELECT DISTINCT workbook, sheet, sheet_row, club, season_year, evaluator,
  {_key('player_first_name', 'player_last_name')} AS player_key, rating,
  CASE WHEN rating IS NULL THEN NULL ELSE rating BETWEEN 1 AND 5 END AS rating_in_range,
  sheet_index = 1 AS first_sheet
FROM evaluations"""

DUPLICATE_PLAYER_KEYS_SQL = (
    "WITH " + CURRENT + ",\n" + _evals("sheet_index = 1") + f"""
SELECT r.club, r.season_year, r.player_key, r.n_registrations,
  coalesce(e.n_evaluations, 0) AS n_evaluations,
  r.n_registrations * greatest(coalesce(e.n_evaluations, 0), 1) AS joined_rows
FROM (SELECT club, season_year, {_key('player_first_name', 'player_last_name')} AS player_key,
  count(DISTINCT registration_id) AS n_registrations FROM cur GROUP BY ALL) r
LEFT JOIN (SELECT club, season_year, player_key, count(*) AS n_evaluations FROM ev GROUP BY ALL) e
  USING (club, season_year, player_key)
WHERE r.n_registrations >= 2 OR coalesce(e.n_evaluations, 0) >= 2"""
)

VOLUNTEER_FLAG_REVIEW_SQL = (
    "WITH " + CURRENT + f"""
SELECT registration_id, club, season_year, volunteer_head_coach AS value,
  {_trim('volunteer_head_coach')} = '' AS blank_like
FROM cur WHERE volunteer_head_coach IS NOT NULL AND volunteer_head_coach <> ''
  AND NOT contains(volunteer_head_coach, '@')"""
)

LEAGUE_DIMENSION_SQL = """SELECT DISTINCT preset, league, split_part(league, '_', 1) AS prefix,
  split_part(league, '_', 2) AS bracket,
  CAST(list_position(['5U', '6U', '7U', '8U', '10U', '12U', '14U', '19U', 'Adult'],
    split_part(league, '_', 2)) AS INTEGER) AS bracket_order,
  CAST(CASE WHEN split_part(league, '_', 2) = 'Adult' THEN NULL
    ELSE replace(split_part(league, '_', 2), 'U', '') END AS INTEGER) AS max_age,
  target
FROM league_targets"""

SPLIT_TABLE_BY_KEY_SQL = """SELECT arg_min(city, (exported_at, export_file, src_order)) AS key_value,
  count(*) AS n_rows
FROM registrations WHERE city IS NOT NULL AND city <> '' GROUP BY lower(city)"""

ROWS_MATCHING_VALUE_SQL = """SELECT export_file, src_order, registration_id, gender AS matched_value
FROM registrations WHERE lower(gender) = 'm'"""

_ROSTER_EXPORT_CTE = """roster AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY club, season_year ORDER BY league, team,
    head_coach DESC, rating DESC NULLS LAST, age DESC NULLS LAST,
    player_last_name NULLS LAST, rank) AS INTEGER) AS position FROM teams)"""

SPLIT_ROSTER_BY_TEAM_SQL = APP.rstrip() + ",\n" + _ROSTER_EXPORT_CTE + """
SELECT club, season_year, league, team, count(*) AS n_players, min(position) AS first_position
FROM roster GROUP BY ALL"""

TEAM_PRACTICE_CONFLICTS_SQL = APP.rstrip() + ",\n" + _ROSTER_EXPORT_CTE + f"""
SELECT club, season_year, league, team, count(*) AS n_conflicts,
  list(coalesce(player_first_name, '') || ' ' || coalesce(player_last_name, '') ORDER BY position)
    AS players,
  list(notes ORDER BY position) AS notes
FROM roster WHERE notes IS NOT NULL AND {_trim('notes')} <> '' GROUP BY ALL"""

LEAGUE_ROSTER_FILTER_SQL = APP + """SELECT club, season_year, league, CAST(rank AS INTEGER) AS rank,
  registration_id, rating, age, head_coach, goal, team FROM teams"""

DISTINCT_VALUES_FIRST_SEEN_SQL = """SELECT CAST(row_number() OVER (ORDER BY first_position) AS INTEGER)
    AS seen_order, value, first_position, n_rows FROM (
  SELECT arg_min(city, pos) AS value, min(pos) AS first_position, count(*) AS n_rows FROM (
    SELECT city, row_number() OVER (ORDER BY exported_at, export_file, src_order) AS pos
    FROM registrations)
  WHERE city IS NOT NULL AND city <> '' GROUP BY lower(city))"""

DUPLICATE_REGISTRATIONS_SQL = (
    "WITH " + CURRENT + ",\n" + _dated("mdy", False) + f"""
SELECT club, season_year, {_key('player_first_name', 'player_last_name')} AS player_key,
  bd AS birth_date, list_sort(list(DISTINCT registration_id)) AS registration_ids,
  count(DISTINCT registration_id) AS n
FROM dated WHERE bd IS NOT NULL GROUP BY ALL HAVING count(DISTINCT registration_id) >= 2"""
)

_AUDITED = ("player_id", "player_first_name", "player_last_name", "account_first_name",
            "account_last_name", "account_email", "account_phone", "birth_date", "gender",
            "volunteer_head_coach", "practice_conflict", "address", "city", "medical_release")

REGISTRATION_CHANGES_SQL = """SELECT registration_id, n_versions, first_updated_at, last_updated_at,
  list_filter([""" + ", ".join(
    f"CASE WHEN f.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in sorted(_AUDITED)
) + """], lambda x: x IS NOT NULL) AS changed_columns
FROM (
  SELECT registration_id, count(*) AS n_versions, min(updated_at) AS first_updated_at,
    max(updated_at) AS last_updated_at,
    arg_min({""" + ", ".join(f"'{c}': {c}" for c in _AUDITED) + """},
      (updated_at, exported_at, src_order)) AS f,
    arg_max({""" + ", ".join(f"'{c}': {c}" for c in _AUDITED) + """},
      (updated_at, exported_at, src_order)) AS l
  FROM (SELECT DISTINCT * FROM registrations) GROUP BY registration_id)
WHERE n_versions >= 2"""

EVALUATION_MATCH_RATES_SQL = (
    "WITH " + CURRENT + f""",
keys AS (SELECT DISTINCT club, season_year,
  {_key('player_first_name', 'player_last_name')} AS player_key FROM cur),
ev_all AS (SELECT DISTINCT * FROM evaluations)
SELECT e.workbook, e.sheet, bool_or(e.sheet_index = 1) AS first_sheet, count(*) AS n_rows,
  max(r.raw_rows) - count(*) AS duplicate_rows,
  count(k.player_key) AS matched,
  count(*) FILTER (WHERE e.rating IS NULL) AS null_ratings,
  count(*) FILTER (WHERE e.rating < 1 OR e.rating > 5) AS out_of_range
FROM ev_all e
JOIN (SELECT workbook, sheet, count(*) AS raw_rows FROM evaluations GROUP BY ALL) r
  USING (workbook, sheet)
LEFT JOIN keys k ON k.club = e.club AND k.season_year = e.season_year
  AND k.player_key = {_key('e.player_first_name', 'e.player_last_name')}
GROUP BY e.workbook, e.sheet"""
)


def _summary(app: bool) -> str:
    chain_sql = APP if app else SCRIPT
    means = chain_sql.rstrip() + ",\n" + """means AS (""" + _TEAM_MEANS + """),
long AS (SELECT club, season_year, league, team, measure, average
  FROM means UNPIVOT INCLUDE NULLS (average FOR measure IN (rating, age))),
arrays AS (SELECT club, season_year, league, measure, list(average ORDER BY team) AS averages
  FROM long GROUP BY ALL),
per_league AS (SELECT club, season_year, league, CAST(coalesce(sum(head_coach), 0) AS BIGINT) AS vol,
  max(goal) AS goal FROM teams GROUP BY ALL)
"""
    if app:
        cols = """CAST(p.goal AS VARCHAR) || ' coach goal' AS goal,
  CAST(p.vol AS VARCHAR) || ' volunteer' AS coaches"""
    else:
        cols = "p.vol AS coach_count"
    return means + f"""SELECT a.club, a.season_year,
  CAST(row_number() OVER (PARTITION BY a.club, a.season_year ORDER BY split_part(a.league, '_', 2),
    split_part(a.league, '_', 1), a.measure) AS INTEGER) AS position,
  split_part(a.league, '_', 1) AS gender, split_part(a.league, '_', 2) AS age, a.measure,
  a.averages, {cols}
FROM arrays a JOIN per_league p USING (club, season_year, league)"""


TEAM_SUMMARY_SQL = _summary(True)
TEAM_SUMMARY_ALL_SQL = _summary(False)

_LEAGUE_NAMES = ("Boys_5U", "Girls_5U", "Boys_6U", "Girls_6U", "Boys_7U", "Girls_7U", "Boys_8U",
                 "Girls_8U", "Boys_10U", "Girls_10U", "Boys_12U", "Girls_12U", "Boys_14U",
                 "Girls_14U", "Coed_19U", "Coed_Adult")

COACH_GRID_SQL = SCRIPT.rstrip() + """,
cells AS (
  SELECT club, season_year, league, team,
    coalesce(list_sort(list_distinct(list(account_last_name)
      FILTER (WHERE head_coach = 1 AND account_last_name IS NOT NULL))), []) AS names
  FROM teams GROUP BY ALL)
SELECT club, season_year, team, """ + ", ".join(
    f"any_value(CASE WHEN len(names) > 0 THEN names ELSE ['---'] END) "
    f"FILTER (WHERE league = '{x}') AS {x}" for x in _LEAGUE_NAMES
) + """
FROM cells GROUP BY club, season_year, team"""

SIBLING_TEAM_SPLITS_SQL = APP + f""", kids AS (
  SELECT DISTINCT club, season_year, league, lower({_trim('account_email')}) AS family, registration_id, team
  FROM teams WHERE lower({_trim('account_email')}) <> '')
SELECT k.* FROM kids k JOIN (
  SELECT club, season_year, league, family FROM kids GROUP BY ALL
  HAVING count(DISTINCT registration_id) >= 2 AND count(DISTINCT team) >= 2) s
  USING (club, season_year, league, family)"""

BY_QUERY = {
    "registration_latest": REGISTRATION_LATEST_SQL,
    "parsed_birth_dates": PARSED_BIRTH_DATES_SQL,
    "player_keys": PLAYER_KEYS_SQL,
    "scrubbed_notes": SCRUBBED_NOTES_SQL,
    "player_ages": PLAYER_AGES_SQL,
    "apply_birth_year_overrides": APPLY_BIRTH_YEAR_OVERRIDES_SQL,
    "player_league": PLAYER_LEAGUE_SQL,
    "rejected_registrations": REJECTED_REGISTRATIONS_SQL,
    "prepare_players": PREPARE_PLAYERS_SQL,
    "draft_teams": DRAFT_TEAMS_SQL,
    "draft_teams_script": DRAFT_TEAMS_SCRIPT_SQL,
    "coach_flags": COACH_FLAGS_SQL,
    "league_counts": LEAGUE_COUNTS_SQL,
    "league_team_goals": LEAGUE_TEAM_GOALS_SQL,
    "team_numbers": TEAM_NUMBERS_SQL,
    "team_means": TEAM_MEANS_SQL,
    "team_measures_long": TEAM_MEASURES_LONG_SQL,
    "volunteers_per_team": VOLUNTEERS_PER_TEAM_SQL,
    "coach_coverage": COACH_COVERAGE_SQL,
    "league_coach_count": LEAGUE_COACH_COUNT_SQL,
    "volunteer_coverage_gaps": VOLUNTEER_COVERAGE_GAPS_SQL,
    "unrated_players": UNRATED_PLAYERS_SQL,
    "volunteer_coaches": VOLUNTEER_COACHES_SQL,
    "team_size_counts": TEAM_SIZE_COUNTS_SQL,
    "team_contact_lists": TEAM_CONTACT_LISTS_SQL,
    "team_gender_means": TEAM_GENDER_MEANS_SQL,
    "target_preset_comparison": TARGET_PRESET_COMPARISON_SQL,
    "global_draft_position": GLOBAL_DRAFT_POSITION_SQL,
    "roster_view": ROSTER_VIEW_SQL,
    "roster_export": ROSTER_EXPORT_SQL,
    "roster_by_coach_flag": ROSTER_BY_COACH_FLAG_SQL,
    "team_coach_names": TEAM_COACH_NAMES_SQL,
    "roster_with_coach": ROSTER_WITH_COACH_SQL,
    "team_balance_report": TEAM_BALANCE_REPORT_SQL,
    "registration_summary_by_club": REGISTRATION_SUMMARY_BY_CLUB_SQL,
    "override_effects": OVERRIDE_EFFECTS_SQL,
    "rated_registrations": RATED_REGISTRATIONS_SQL,
    "unmatched_evaluations": UNMATCHED_EVALUATIONS_SQL,
    "evaluation_ingest": EVALUATION_INGEST_SQL,
    "duplicate_player_keys": DUPLICATE_PLAYER_KEYS_SQL,
    "volunteer_flag_review": VOLUNTEER_FLAG_REVIEW_SQL,
    "league_dimension": LEAGUE_DIMENSION_SQL,
    "split_table_by_key": SPLIT_TABLE_BY_KEY_SQL,
    "rows_matching_value": ROWS_MATCHING_VALUE_SQL,
    "split_roster_by_team": SPLIT_ROSTER_BY_TEAM_SQL,
    "team_practice_conflicts": TEAM_PRACTICE_CONFLICTS_SQL,
    "league_roster_filter": LEAGUE_ROSTER_FILTER_SQL,
    "distinct_values_first_seen": DISTINCT_VALUES_FIRST_SEEN_SQL,
    "duplicate_registrations": DUPLICATE_REGISTRATIONS_SQL,
    "registration_changes": REGISTRATION_CHANGES_SQL,
    "evaluation_match_rates": EVALUATION_MATCH_RATES_SQL,
    "team_summary": TEAM_SUMMARY_SQL,
    "team_summary_all": TEAM_SUMMARY_ALL_SQL,
    "coach_grid": COACH_GRID_SQL,
    "sibling_team_splits": SIBLING_TEAM_SPLITS_SQL,
}
