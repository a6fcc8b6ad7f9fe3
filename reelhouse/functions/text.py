"""String helpers: title keys, domain names and path globs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (any kind, not only blanks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def title_key(col: Column) -> Column:
    """Trimmed, inner white space collapsed to one blank, lower-cased."""
    return F.lower(F.regexp_replace(strip_ws(col), r"\s+", " "))


def domain_name(col: Column) -> Column:
    """Lower-cased name with one trailing dot removed."""
    return F.regexp_replace(F.lower(col), r"\.$", "")


def glob_to_regex(glob: str) -> str:
    """Translate a path glob into an anchored Java regex.

    ``*`` matches any characters including ``/``, ``?`` one character, and
    everything else literally.
    """
    parts = []
    for ch in glob:
        if ch == "*":
            parts.append(".*")
        elif ch == "?":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return "^" + "".join(parts) + "$"


def matches_any_glob(col: Column, globs: list[str]) -> Column:
    if not globs:
        return F.lit(False)
    return col.rlike("|".join(f"(?:{glob_to_regex(g)})" for g in globs))


def starts_with_any(col: Column, prefixes: list[str]) -> Column:
    if not prefixes:
        return F.lit(False)
    cond = col.startswith(prefixes[0])
    for p in prefixes[1:]:
        cond = cond | col.startswith(p)
    return cond
