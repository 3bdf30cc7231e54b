"""Labels derived from values: popularity bands, category flags, user types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Popularity bands of a business's displayed review count: label and exclusive upper bound.
POPULARITY_BANDS = [
    ("impopulaire", 10),
    ("peu populaire", 100),
    ("populaire", 500),
    ("tres populaire", 1000),
]
POPULARITY_TOP = "extremement populaire"

# Lower bounds of the accented popularity map used to label reviewers (NFC text).
POPULARITY_LOWER_BOUNDS = {
    "impopulaire": 0,
    "peu populaire": 10,
    "populaire": 100,
    "très populaire": 500,
    "extrêmement populaire": 1000,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band_popularity(value: Column | str) -> Column:
    """Band a review count by fixed upper bounds; NULL stays NULL."""
    c = _col(value)
    expr = None
    for label, upper in POPULARITY_BANDS:
        expr = F.when(c < upper, label) if expr is None else expr.when(c < upper, label)
    return expr.when(c.isNotNull(), POPULARITY_TOP)


def band_by_thresholds(value: Column | str, lower_bounds: Mapping[str, int] = POPULARITY_LOWER_BOUNDS) -> Column:
    """Label of the highest lower bound not above the value.

    Values below the smallest bound get the label of the smallest bound, and NULL
    gives NULL.  The chain is folded from the bounds in descending order, so the
    highest matching bound always wins whatever order the map is given in.
    """
    c = _col(value)
    ordered = sorted(lower_bounds.items(), key=lambda kv: kv[1], reverse=True)
    expr = None
    for label, lower in ordered[:-1]:
        expr = F.when(c >= lower, label) if expr is None else expr.when(c >= lower, label)
    lowest = ordered[-1][0]
    if expr is None:
        return F.when(c.isNotNull(), lowest)
    return expr.when(c.isNotNull(), lowest)


def contains_flag(text: Column | str, needle: str) -> Column:
    """1 when the text contains ``needle`` (case-sensitive substring), else 0; NULL gives 0."""
    return F.when(_col(text).contains(needle), 1).otherwise(0)


def label_user_type(flag: Column | str) -> Column:
    """'elite' for a flag of 1, 'non-elite' for anything else, NULL included."""
    return F.when(_col(flag) == 1, "elite").otherwise("non-elite")
