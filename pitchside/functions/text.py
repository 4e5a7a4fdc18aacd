"""Text expressions: name keys, white-space trimming and note scrubbing."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchside.config import NO_CONFLICT_PHRASES

# Characters removed from a lower-cased name to build the player key.
_KEY_STRIP = "[ .'-]"


def player_key(first: Column, last: Column) -> Column:
    """Name key linking registrations, evaluations and overrides.

    First name followed by last name (null as empty), lower-cased, with every
    space, '.', '-' and straight apostrophe removed.  Accents and curly
    apostrophes stay.
    """
    joined = F.concat(F.coalesce(first, F.lit("")), F.coalesce(last, F.lit("")))
    # Lower-casing a whole text turns a sigma at a word's end into another letter.
    return F.regexp_replace(F.lower(F.replace(joined, F.lit("Σ"), F.lit("σ"))), _KEY_STRIP, "")


def trim_ws(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def blank_to_null(c: Column) -> Column:
    """Trimmed text, with empty text as null."""
    t = trim_ws(c)
    return F.when(t != "", t)


def no_conflict_pattern(phrases=NO_CONFLICT_PHRASES) -> str:
    """One regular expression deleting the stock phrases.

    A regex alternation takes the first alternative that matches, while the
    phrases are meant to delete the longest match at each position.  Every
    phrase matches a fixed number of characters, so listing the longest first
    gives the longest match.  '.' in a phrase matches any character, newlines
    included; all other characters are literal.  A look at the next character
    passes over most positions without trying every phrase there.
    """
    ordered = sorted(phrases, key=len, reverse=True)
    parts = [".".join(re.escape(piece) for piece in p.split(".")) for p in ordered]
    first = "|".join(sorted({"." if p[0] == "." else re.escape(p[0]) for p in ordered if p}))
    return f"(?s)(?={first})(?:{'|'.join(parts)})"


def scrub_notes(notes: Column) -> Column:
    """Delete the stock 'no conflict' phrases; nothing is trimmed, null stays null."""
    return F.regexp_replace(notes, no_conflict_pattern(), "")


def clean_name(raw: str) -> str:
    """One header as lower-case ASCII snake_case (without de-duplication)."""
    text = unicodedata.normalize("NFKD", raw)
    text = "".join(ch for ch in text if not unicodedata.combining(ch))
    text = text.encode("ascii", "ignore").decode("ascii").lower()
    text = re.sub(r"[^a-z0-9]+", "_", text).strip("_")
    if text and text[0].isdigit():
        text = "x" + text
    return text


def clean_names(raw_headers: list[str]) -> list[str]:
    """Unique snake_case names for a header row; repeats get _2, _3, ... by position."""
    seen: dict[str, int] = {}
    used: set[str] = set()
    out = []
    for raw in raw_headers:
        base = clean_name(raw)
        name = base
        if name in used:
            n = seen.get(base, 1)
            while True:
                n += 1
                name = f"{base}_{n}"
                if name not in used:
                    break
            seen[base] = n
        used.add(name)
        out.append(name)
    return out
