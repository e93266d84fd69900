"""Exhibition-fit tiers of business subcategories.

A business subcategory is matched exactly (case-sensitive) against three lists
of map vocabulary words; the tier it falls in says how well such a business
suits hosting an exhibition. Anything else has no tier.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from venuegrid.functions.text import col_

# Tier label -> subcategory words, best tier first. Rank = position + 1.
FIT_TIERS: dict[str, tuple[str, ...]] = {
    "tier_1_high_fit": ("cafe", "gallery", "books", "florist", "garden"),
    "tier_2_strong_potential": ("bakery", "bar", "hotel", "gift", "community_centre"),
    "tier_3_worth_exploring": ("library", "museum", "coworking", "artwork"),
}

# Rank given to a tier label outside FIT_TIERS (and to NULL).
UNKNOWN_RANK = 99


def tier_words(tiers: dict[str, tuple[str, ...]] = FIT_TIERS) -> list[str]:
    return [w for words in tiers.values() for w in words]


def fit_category(subcategory: Column | str, tiers: dict[str, tuple[str, ...]] = FIT_TIERS) -> Column:
    """Tier label of a subcategory, NULL when it is in no tier."""
    sub = col_(subcategory)
    out = None
    for label, words in tiers.items():
        out = (F.when if out is None else out.when)(sub.isin(*words), F.lit(label))
    return out


def tier_rank(fit: Column | str, tiers: dict[str, tuple[str, ...]] = FIT_TIERS) -> Column:
    """1, 2, 3 for the tier labels in order; 99 for anything else or NULL."""
    c = col_(fit)
    out = None
    for rank, label in enumerate(tiers, start=1):
        out = (F.when if out is None else out.when)(c == F.lit(label), F.lit(rank))
    return out.otherwise(F.lit(UNKNOWN_RANK))


def tier_label(rank: Column | str, tiers: dict[str, tuple[str, ...]] = FIT_TIERS) -> Column:
    """Tier label of a rank; NULL for 99 or any other unknown rank."""
    r = col_(rank)
    out = None
    for n, label in enumerate(tiers, start=1):
        out = (F.when if out is None else out.when)(r == F.lit(n), F.lit(label))
    return out
