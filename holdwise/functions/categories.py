"""Investor categories and holder origin as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Investor category of each two-letter entity sub-type: 1 broker, 2 private
# banking, 3 hedge fund, 4 investment advisor, 5 long-term, 6 government,
# 7 other stakeholders (the empty sub-type).
CATEGORY_SUB_TYPES: dict[int, tuple[str, ...]] = {
    1: ("MM", "BM", "IB", "ST", "BR"),
    2: ("CP", "CU", "VC", "PB", "FY"),
    3: ("FH", "FF", "FU", "AR", "HF", "FS"),
    4: ("IA", "IC", "RE", "PP", "SB", "MF", "ML"),
    5: ("FO", "SV", "IN", "PF"),
    6: ("GV",),
    7: ("",),
}

CATEGORY_NAMES = {
    1: "Broker",
    2: "Private Banking",
    3: "Hedge Fund",
    4: "Investment Advisor",
    5: "Long-term",
    6: "Government",
    7: "Other stakeholders",
}

# Sub-type counted as passive although its category is active.
INACTIVE_IN_ACTIVE_CATEGORY = ("CP",)

# Holder origins kept by name; every other region is "Others".
ORIGIN_REGIONS = ("North America", "Europe")
# The region that the legacy form of the test looks for (misspelled, so holders
# from North America fall into "Others").
LEGACY_NORTH_AMERICA = "North American"


def investor_category(sub_type: str | Column) -> Column:
    """Category 1-7 of an entity sub-type; NULL for NULL or unknown codes."""
    c = F.col(sub_type) if isinstance(sub_type, str) else sub_type
    expr = None
    for cat, codes in CATEGORY_SUB_TYPES.items():
        cond = c.isin(*codes)
        expr = F.when(cond, F.lit(cat)) if expr is None else expr.when(cond, F.lit(cat))
    return expr.cast("int")


def is_active(category: str | Column, sub_type: str | Column) -> Column:
    cat = F.col(category) if isinstance(category, str) else category
    sub = F.col(sub_type) if isinstance(sub_type, str) else sub_type
    return (
        F.when(cat.isNull(), F.lit(None))
        .when(cat.between(1, 4) & ~sub.isin(*INACTIVE_IN_ACTIVE_CATEGORY), F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def holder_origin(region: str | Column, as_written: bool = False) -> Column:
    r = F.col(region) if isinstance(region, str) else region
    if as_written:
        return F.when(r == LEGACY_NORTH_AMERICA, "North America").when(r.contains("Europe"), "Europe").otherwise("Others")
    return F.when(r.isin(*ORIGIN_REGIONS), r).otherwise(F.lit("Others"))
