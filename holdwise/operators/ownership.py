"""Security- and firm-level institutional ownership panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdwise.config import Settings
from holdwise.functions.periods import day_after_quarter, idiv, quarter_end_date
from holdwise.operators.prices import by_period, join_periods
from holdwise.session import bounded_broadcast


def _quarter_date(settings: Settings | None, next_day: bool = False):
    """Quarter end (or the day after); as written, the quarter was lost in parsing
    and every date falls on 31 March (1 April) of the year."""
    if settings is not None and settings.as_written:
        return F.make_date(idiv("quarter", 100), F.lit(4 if next_day else 3), F.lit(1 if next_day else 31))
    return day_after_quarter("quarter") if next_day else quarter_end_date("quarter")

FIRM_COLUMNS = [
    "company_id", "quarter", "sec_country", "nbr_firms", "io", "io_dom", "io_for", "io_us", "io_for_us",
    "io_na", "io_for_na", "io_eu", "io_for_eu", "io_others", "io_for_others",
    "io_br", "io_pb", "io_hf", "io_ia", "io_lt",
]
# Holder origins and investor categories with their own firm-ownership columns.
ORIGIN_COLUMNS = {"na": "North America", "eu": "Europe", "others": "Others"}
CATEGORY_COLUMNS = {"br": 1, "pb": 2, "hf": 3, "ia": 4, "lt": 5}
HOME_MARKET = "US"


def _part(cond, value: str = "io"):
    """Sum of ``value`` over rows meeting ``cond`` (0 when none do)."""
    return F.sum(F.when(cond, F.col(value)).otherwise(F.lit(0.0)))


def security_ownership(
    adjusted: DataFrame, scope: DataFrame, sec_cap: DataFrame, settings: Settings | None = None
) -> DataFrame:
    """Capped ownership per security-quarter by holder domicile and scope.

    The scopes of an institution are sent to its stakes as one row, so stakes
    that lie together by security and quarter are summed where they are.
    """
    flags = scope.select("institution_id", "quarter", "isglobal", "iscountry", "top_country")
    scopes = bounded_broadcast(by_period(flags, "institution_id", "quarter"))
    dom = F.col("inst_country") == F.col("sec_country")
    is_ctry = (F.col("iscountry") == 1) & (F.col("top_country") == F.col("sec_country")) & dom
    return (
        join_periods(adjusted, scopes, "institution_id", "quarter")
        .groupBy("security_id", "quarter", "company_id", "sec_country")
        .agg(
            F.count(F.lit(1)).alias("nbr_firms"),
            F.sum("io").alias("io"),
            _part(dom).alias("io_dom"),
            _part(~dom.eqNullSafe(True)).alias("io_for"),
            _part(F.col("isglobal") == 1).alias("io_global"),
            _part(is_ctry).alias("io_ctry"),
        )
        .join(sec_cap.select("security_id", "quarter", "own_mktcap"), ["security_id", "quarter"], "left")
        .select(
            "security_id", "quarter", "company_id", "sec_country", "own_mktcap",
            _quarter_date(settings).alias("quarterdate"),
            F.col("nbr_firms").cast("long").alias("nbr_firms"),
            "io", "io_dom", "io_for", "io_global", "io_ctry",
        )
    )


def security_ownership_sample(ownership: DataFrame, entities: DataFrame, countries: DataFrame, settings: Settings) -> DataFrame:
    """Issuers in covered countries that are not REITs; a NULL SIC code is dropped."""
    covered = (
        entities.filter(F.col("primary_sic_code").isNotNull() & (F.col("primary_sic_code") != settings.reit_sic))
        .join(countries.select(F.col("iso").alias("iso_country")), "iso_country", "left_semi")
        .select(F.col("entity_id").alias("company_id"))
    )
    return ownership.join(covered, "company_id", "left_semi").select(*ownership.columns)


def firm_ownership(adjusted_firm: DataFrame) -> DataFrame:
    """Capped ownership of firm value per company-quarter by domicile, origin and category."""
    dom = F.col("inst_country") == F.col("sec_country")
    foreign = ~dom.eqNullSafe(True)
    us = F.col("inst_country") == HOME_MARKET
    aggs = [
        F.count(F.lit(1)).cast("long").alias("nbr_firms"),
        F.sum("io").alias("io"),
        _part(dom).alias("io_dom"),
        _part(foreign).alias("io_for"),
        _part(us).alias("io_us"),
        _part(us & foreign).alias("io_for_us"),
    ]
    for suffix, origin in ORIGIN_COLUMNS.items():
        is_origin = F.col("inst_origin") == origin
        aggs += [_part(is_origin).alias(f"io_{suffix}"), _part(is_origin & foreign).alias(f"io_for_{suffix}")]
    aggs += [_part(F.col("cat_institution") == cat).alias(f"io_{suffix}") for suffix, cat in CATEGORY_COLUMNS.items()]
    return adjusted_firm.groupBy("company_id", "quarter", "sec_country").agg(*aggs).select(*FIRM_COLUMNS)


def firm_ownership_with_cap(ownership: DataFrame, firm_cap: DataFrame, entities: DataFrame) -> DataFrame:
    """Add the company's name and quarter-end firm market cap."""
    cap = firm_cap.filter(F.col("eoq") == 1).select("company_id", "quarter", F.col("mktcap_usd").alias("mktcap"))
    names = entities.select(F.col("entity_id").alias("company_id"), "entity_proper_name")
    return (
        ownership.join(cap, ["company_id", "quarter"])
        .join(names, "company_id", "left")
        .select(*FIRM_COLUMNS, "entity_proper_name", "mktcap")
    )


def firm_ownership_ex_reit(ownership: DataFrame, entities: DataFrame, settings: Settings) -> DataFrame:
    """Remove REITs (a NULL SIC code is kept) and add the first day after the quarter."""
    reits = entities.filter(F.col("primary_sic_code") == settings.reit_sic).select(F.col("entity_id").alias("company_id"))
    return ownership.join(reits, "company_id", "left_anti").withColumn("rquarter", _quarter_date(settings, True))


def firm_ownership_sample(ownership: DataFrame, countries: DataFrame) -> DataFrame:
    """Companies whose country is in the country lookup."""
    return ownership.join(countries.select(F.col("iso").alias("sec_country")), "sec_country", "left_semi").select(
        *ownership.columns
    )


def annual_firm_ownership(sample: DataFrame, countries: DataFrame) -> DataFrame:
    """Each company's last available quarter of every year, with its market type.

    The window is over (company, year): at most four rows each.
    """
    w = Window.partitionBy("company_id", "year").orderBy(F.col("quarter").desc())
    tiers = countries.select(F.col("iso").alias("sec_country"), F.col("isem").alias("_tier"))
    return (
        sample.withColumn("year", idiv("quarter", 100))
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .withColumn("maxqtr", F.col("quarter"))
        .join(tiers, "sec_country", "left")
        .withColumn("market", F.when(F.col("sec_country") == HOME_MARKET, F.lit(HOME_MARKET)).otherwise(F.col("_tier")))
        .select(*sample.columns, "year", "maxqtr", "market")
    )
