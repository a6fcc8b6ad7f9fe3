"""Policy values of the keep-or-stream decision, as plain literals.

Literals fold into the generated code; per-user or per-title exceptions are
override tables (see ``operators.decisions.apply_overrides``).
"""

from __future__ import annotations

from dataclasses import dataclass

# Words in a title that mark a special edition (matched case-insensitively,
# as substrings, with a curly apostrophe read as a straight one).
RARE_KEYWORDS = (
    "criterion", "director's cut", "restored", "remastered", "limited edition",
    "uncut", "extended", "collector's edition", "special edition",
)

# Genres that make a title rare, and genres that make it family content.
RARE_GENRES = ("Foreign", "World Cinema", "Silent")
FAMILY_GENRES = ("Animation", "Family")

# Decision reasons: code and the text written to the log.
REASON_TEXT = {
    "classic": "IMDb ≥8.5 (classic)",
    "rare": "Rare/special content",
    "family": "Family/kids content",
    "stream_only": "One-time watch",
}
REWATCH_FORMAT = "Rewatched %d times"

# Client address prefixes (a reporting label only).
LOCAL_PREFIX = "192.168."
VPN_PREFIX = "100.64."

# Library folders on local disk; anything else is a cloud symlink.
LOCAL_MOVIES_ROOT = "/storage/media/movies/"


@dataclass(frozen=True)
class Policy:
    tracked_users: tuple[str, ...] = ("admin",)
    min_pct: int = 90
    inclusive: bool = False
    window_days: int | None = 90
    watch_threshold: int = 2
    classic_rating: float = 8.5
    good_rating: float = 7.0
    hidden_gem_rating: float = 8.0
    hidden_gem_max_votes: int = 50000
    old_year: int = 1990
    min_seeders: int = 10
    use_seeders: bool = False
    # Remedies for too many downloads: switch the rare rule off, or never download some genres.
    detect_rare: bool = True
    excluded_genres: tuple[str, ...] = ()


DEFAULT_POLICY = Policy()

#: Files a stream takes per batch unless told otherwise: all that wait.
MANY_FILES = 2**31 - 1
