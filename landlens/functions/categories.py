"""Free-text land use and project type mapped to a small set of groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Residential keywords, matched as lower-case substrings.
RESIDENTIAL_KEYWORDS = (
    "residential", "condo", "hdb", "apartment", "apt", "executive condo", "ec", "flat",
    "landed", "terrace", "bungalow", "condo-w-house", "detach-house", "apt-w-house",
    "landed-housing-group", "semid-house", "cluster-house", "terrace-house",
)
# Commercial keywords, matched as lower-case substrings.
COMMERCIAL_KEYWORDS = ("commercial", "recreation")
# Two-letter project codes (case-sensitive) and the group each stands for.
PROJECT_CODES = {
    "CO": "condo", "AP": "apt", "LP": "landed", "FT": "flat", "BH": "bungalow",
    "TH": "terrace", "EC": "exec condo",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _any_contains(text: Column, keywords) -> Column:
    out = F.lit(False)
    for k in keywords:
        out = out | text.contains(k)
    return out


def land_use_regroup(c, residential=RESIDENTIAL_KEYWORDS, commercial=COMMERCIAL_KEYWORDS) -> Column:
    """``mixed``, ``residential``, ``commercial`` or ``others``; NULL for NULL or ''.

    Mixed when both keyword kinds occur, or ``mix`` or ``white`` does.
    """
    c = _col(c)
    low = F.lower(c)
    has_r, has_c = _any_contains(low, residential), _any_contains(low, commercial)
    return (F.when(c.isNull() | (c == ""), F.lit(None).cast("string"))
             .when((has_r & has_c) | low.contains("mix") | low.contains("white"), "mixed")
             .when(has_r, "residential")
             .when(has_c, "commercial")
             .otherwise("others"))


def project_type_regroup(c, residential=RESIDENTIAL_KEYWORDS, commercial=COMMERCIAL_KEYWORDS,
                         codes=PROJECT_CODES) -> Column:
    """Project group from free text; NULL for NULL or ''.

    Only letters are kept. A leading two-letter code wins; otherwise keywords decide:
    mixed, condo (residential), commercial, hotel, or others.
    """
    c = _col(c)
    letters = F.regexp_replace(c, r"[^\p{L}]", "")
    code_map = F.create_map(*[F.lit(x) for kv in codes.items() for x in kv])
    by_code = F.try_element_at(code_map, F.substring(letters, 1, 2))
    low = F.lower(letters)
    has_r, has_c = _any_contains(low, residential), _any_contains(low, commercial)
    by_word = (F.when((has_r & has_c) | low.contains("mix") | low.contains("white"), "mixed")
                .when(has_r, "condo")
                .when(has_c, "commercial")
                .when(low.contains("hotel"), "hotel")
                .otherwise("others"))
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string")).otherwise(F.coalesce(by_code, by_word))
