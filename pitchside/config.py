"""Fixed league rules and the parameters of a draft run."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Age brackets in display order, with N of "NU" (born in season_year - N or later).
# Adult has no upper age.
BRACKETS: tuple[tuple[str, int | None], ...] = (
    ("5U", 5),
    ("6U", 6),
    ("7U", 7),
    ("8U", 8),
    ("10U", 10),
    ("12U", 12),
    ("14U", 14),
    ("19U", 19),
    ("Adult", None),
)

# Brackets where boys and girls play together.
COED_BRACKETS: tuple[str, ...] = ("19U", "Adult")

# The 16 leagues, in the order the draft app lists them.
LEAGUES: tuple[str, ...] = (
    "Boys_5U", "Girls_5U", "Boys_6U", "Girls_6U", "Boys_7U", "Girls_7U",
    "Boys_8U", "Girls_8U", "Boys_10U", "Girls_10U", "Boys_12U", "Girls_12U",
    "Boys_14U", "Girls_14U", "Coed_19U", "Coed_Adult",
)

COED_LEAGUES: tuple[str, ...] = ("Coed_19U", "Coed_Adult")

# Desired players per team, by bracket in BRACKETS order, for the two presets.
APP_TARGETS: tuple[int, ...] = (6, 8, 8, 8, 11, 13, 15, 13, 13)
SCRIPT_TARGETS: tuple[int, ...] = (8, 8, 8, 8, 11, 12, 12, 10, 10)

# Stock "no conflict" phrases deleted from practice-conflict notes.  In a
# phrase '.' matches any one character; everything else is literal.
NO_CONFLICT_PHRASES: tuple[str, ...] = (
    "N/A", "none", "N/a", "Na", "no conflict", "No conflicts", "No conflicts.",
    "none as of now", " none", "None.", "None", "No conflict", "No Conflicts",
    "n/a", "No known conflicts.", "Not sure yet", "No known conflict at this time",
)

# Team key given to the last slot of a cycle (the slot whose share has no decimals).
LAST_SLOT_KEY = 99999

# Text shown when a team has no volunteer coach.
NO_COACH = "---"

# Largest group (rows) that one task may number with a plain window; larger
# groups are ranked with the distributed range-sort operator.
SINGLE_TASK_LIMIT = 2_000_000

APP = "app"
SCRIPT = "script"

# Birth-date rules: month/day/year (app) or year-first (script).
MDY = "mdy"
YMD = "ymd"


@dataclass(frozen=True)
class DraftConfig:
    """Parameters of one draft run.

    preset             which league_targets preset sizes the teams
    date_rule          MDY (month/day/year) or YMD (year-first) birth dates
    evaluation_sheet   None reads each workbook's first sheet, a name reads that sheet
    drop_missing_player_id
                       drop current registrations whose source player id is null
    as_of              date ages and future-date checks use; None means
                       August 8 of season_year - 1, per season
    leagues            league selection for the roster and summary outputs
    """

    preset: str = APP
    date_rule: str = MDY
    evaluation_sheet: str | None = None
    drop_missing_player_id: bool = False
    as_of: _dt.date | None = None
    leagues: tuple[str, ...] = field(default=LEAGUES)
    single_task_limit: int = SINGLE_TASK_LIMIT

    def __post_init__(self):
        if self.date_rule not in (MDY, YMD):
            raise ValueError(f"unknown date rule {self.date_rule!r}")


APP_CONFIG = DraftConfig()
SCRIPT_CONFIG = DraftConfig(
    preset=SCRIPT, date_rule=YMD, evaluation_sheet="Master", drop_missing_player_id=True
)
