"""Small numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct(part: Column, whole: Column, places: int | None = 2) -> Column:
    """100 * part / whole, rounded half up; null when whole is 0 or null."""
    value = F.try_divide(part.cast("double") * 100.0, whole.cast("double"))
    return F.round(value, places) if places is not None else value


def wilson_lower_bound(successes: Column, n: Column, z: float = 1.96) -> Column:
    """Lower end of the Wilson score interval for a binomial proportion."""
    n = n.cast("double")
    p = successes.cast("double") / n
    z2 = z * z
    centre = p + z2 / (2 * n)
    spread = z * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n))
    return F.when(n > 0, (centre - spread) / (1 + z2 / n))
