"""Small input tables built inside tests.  All names, emails and notes are
made up for the tests."""

from __future__ import annotations

import datetime as dt

from pitchside.config import APP_TARGETS, BRACKETS, SCRIPT_TARGETS
from pitchside.sources.tables import (
    BIRTH_YEAR_OVERRIDES,
    EVALUATIONS,
    LEAGUE_TARGETS,
    REGISTRATIONS,
    DraftInputs,
)

EXPORTED = dt.datetime(2021, 8, 2, 6, 0)


def registration(i, first, last, gender, birth, volunteer="", club="C1", season=2022, **kw):
    row = {f.name: None for f in REGISTRATIONS.fields}
    row.update(
        registration_id=1000 + i,
        export_file=f"{club}/signups_2021-08-02_a.csv",
        src_order=i,
        exported_at=EXPORTED,
        club=club,
        season_year=season,
        registered_at=dt.datetime(2021, 7, 1) + dt.timedelta(minutes=i),
        updated_at=dt.datetime(2021, 7, 1) + dt.timedelta(minutes=i),
        player_id=str(5000 + i),
        player_first_name=first,
        player_last_name=last,
        account_first_name="Pat",
        account_last_name=last,
        account_email=f"p{i}@example.org",
        account_phone="555-0100",
        birth_date=birth,
        gender=gender,
        volunteer_head_coach=volunteer,
        practice_conflict="",
    )
    row.update(kw)
    return tuple(row[f.name] for f in REGISTRATIONS.fields)


def evaluation(i, first, last, rating, club="C1", season=2022, sheet="Master", index=1):
    return (f"{club}/evaluations_{season}.xlsx", sheet, index, i + 1, club, season, "Coach X",
            first, last, rating, None)


def targets(spark, overrides: dict | None = None):
    rows = []
    for preset, values in (("app", APP_TARGETS), ("script", SCRIPT_TARGETS)):
        for (label, _), target in zip(BRACKETS, values):
            prefixes = ("Coed",) if label in ("19U", "Adult") else ("Boys", "Girls")
            for p in prefixes:
                league = f"{p}_{label}"
                t = (overrides or {}).get(league, target) if preset == "app" else target
                rows.append((league, preset, t))
    return spark.createDataFrame(rows, LEAGUE_TARGETS)


def inputs(spark, regs, evals, overrides=(), target_overrides=None) -> DraftInputs:
    return DraftInputs(
        spark.createDataFrame(list(regs), REGISTRATIONS),
        spark.createDataFrame(list(evals), EVALUATIONS),
        targets(spark, target_overrides),
        spark.createDataFrame(list(overrides), BIRTH_YEAR_OVERRIDES),
    )


def golden(spark) -> DraftInputs:
    """A small draft whose assignment can be worked out by hand."""
    regs = [
        registration(1, "Al", "Ash", "M", "2/8/2012", "ash@example.org"),
        registration(2, "Bo", "Birch", "M", "8/8/2012", "birch@example.org"),
        registration(3, "Cy", "Cedar", "M", "8/8/2013", "cedar@example.org"),
        registration(4, "D.J.", "O'Elm", "M", "2/8/2013"),
        registration(5, "Ed", "Fir-Gum", "M", "2/8/2012"),
        registration(6, "Flo", "Hazel", "M", "8/8/2013"),
        registration(7, "Gus", "Ivy", "M", "8/8/2013"),
        registration(8, "Hal", "Juniper", "M", "8/8/2012"),
        registration(9, "Ida", "Kauri", "F", "8/8/2017"),
        registration(10, "Jo", "Larch", "F", "8/8/2005"),
        registration(11, "Kit", "Maple", "M", "2/8/2003"),
        registration(12, "Lu", "Oak", "", "8/8/2010"),
    ]
    evals = [
        evaluation(1, "Al", "Ash", 5.0),
        evaluation(2, "BO", "BIRCH", 2.0),
        evaluation(3, "DJ", "OElm", 5.0),
        evaluation(4, "ed", "Fir Gum", 4.0),
        evaluation(5, "Flo", "Hazel", 4.0),
        evaluation(6, "Gus", "Ivy", 4.0),
        evaluation(7, "Jo", "Larch", 3.0),
        evaluation(8, "Jo", "Larch", 1.0),
        evaluation(9, "Kit", "Maple", 2.0),
        evaluation(10, "Mo", "Pine", 5.0),
    ]
    overrides = [(1, "C1", 2022, "LU", "oak", 2009, dt.datetime(2021, 8, 1), None)]
    return inputs(spark, regs, evals, overrides, {"Boys_10U": 3, "Coed_19U": 2})
