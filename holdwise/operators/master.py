"""Security master, equity universe and entity directories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.functions.categories import investor_category, is_active
from holdwise.functions.periods import quarter_key

# Issue types kept in the equity universe, and the preferred type admitted
# only with the preferred-equity security type.
EQUITY_ISSUE_TYPES = ("EQ", "AD")
PREFERRED_ISSUE_TYPE = "PF"
PREFERRED_EQUITY_TYPE = "PREFEQ"
DEPOSITARY_ISSUE_TYPE = "AD"


def security_termination(prices: DataFrame) -> DataFrame:
    """Last price date of each security (a delisting proxy) and its quarter."""
    return (
        prices.groupBy("security_id")
        .agg(F.max("price_date").alias("termination_date"))
        .withColumn("maxofqtr", quarter_key("termination_date"))
    )


def equity_universe(securities: DataFrame, prices: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Priced common, depositary and preferred-equity securities on a known exchange."""
    eligible = securities.filter(
        F.col("issue_type").isin(*EQUITY_ISSUE_TYPES)
        | ((F.col("issue_type") == PREFERRED_ISSUE_TYPE) & (F.col("security_type") == PREFERRED_EQUITY_TYPE))
    )
    priced = eligible.join(prices.select("security_id"), "security_id", "left_semi")
    ex = exchanges.select("mic_exchange_code", F.col("iso").alias("ex_country"))
    return priced.join(ex, "mic_exchange_code").select(
        "security_id", "issue_type", "security_type", "iso_country", "mic_exchange_code", "ex_country", "company_id"
    )


def remap_dual_listed(df: DataFrame, dual: DataFrame, col: str = "company_id") -> DataFrame:
    """Replace a dual-listed issuer id by its canonical company (one hop)."""
    m = dual.select(F.col("alias_id").alias("_alias"), F.col("company_id").alias("_canonical"))
    return (
        df.join(m, F.col(col) == F.col("_alias"), "left")
        .withColumn(col, F.coalesce(F.col("_canonical"), F.col(col)))
        .drop("_alias", "_canonical")
    )


def security_master(universe: DataFrame, termination: DataFrame, dual: DataFrame, entities: DataFrame) -> DataFrame:
    """Equity universe with canonical issuer, termination, local and DR flags and issuer name."""
    base = remap_dual_listed(universe.filter(F.col("company_id").isNotNull()), dual)
    names = entities.select(F.col("entity_id").alias("company_id"), F.col("entity_proper_name").alias("company_name"))
    return (
        base.join(termination, "security_id")
        .join(names, "company_id", "left")
        .select(
            "security_id",
            "company_id",
            "iso_country",
            "ex_country",
            "issue_type",
            "security_type",
            F.when(F.col("iso_country") == F.col("ex_country"), 1).otherwise(0).cast("int").alias("islocal"),
            F.when(F.col("issue_type") == DEPOSITARY_ISSUE_TYPE, 1).otherwise(0).cast("int").alias("isdr"),
            "termination_date",
            "maxofqtr",
            "company_name",
        )
    )


def entity_directory(entities: DataFrame) -> DataFrame:
    """Id, name, country, type and sub-type of every entity, as stored."""
    return entities.select("entity_id", "entity_proper_name", "iso_country", "entity_type", "entity_sub_type")


def fund_directory(funds: DataFrame, entities: DataFrame) -> DataFrame:
    """Every fund with its name, its manager's name and country, and its ultimate parent.

    The manager columns are filled only when the manager's entity row names
    an ultimate parent.
    """
    fund_names = entities.select(F.col("entity_id").alias("fund_id"), F.col("entity_proper_name").alias("fund_name"))
    managers = entities.filter(F.col("ultimate_parent_id").isNotNull()).select(
        F.col("entity_id").alias("institution_id"),
        F.col("entity_proper_name").alias("manager_name"),
        F.col("iso_country").alias("manager_country"),
        "ultimate_parent_id",
    )
    parents = entities.select(
        F.col("entity_id").alias("ultimate_parent_id"), F.col("entity_proper_name").alias("parent_name")
    )
    return (
        funds.join(fund_names, "fund_id", "left")
        .join(managers, "institution_id", "left")
        .join(parents, "ultimate_parent_id", "left")
        .select(
            "fund_id", "institution_id", "fund_type", "style", "fund_family", "etf_type", "active_flag",
            "fund_name", "manager_name", "manager_country", "ultimate_parent_id", "parent_name",
        )
    )


def classify_entities(entities: DataFrame, countries: DataFrame) -> DataFrame:
    """Investor category, activity flag, ISO-3 code, region, tier and lookup membership."""
    tiers = countries.select(F.col("iso").alias("iso_country"), "iso3", "region", "isem", F.lit(1).alias("_found"))
    return (
        entities.select("entity_id", "entity_sub_type", "iso_country")
        .withColumn("cat_institution", investor_category("entity_sub_type"))
        .withColumn("is_active", is_active("cat_institution", "entity_sub_type"))
        .join(tiers, "iso_country", "left")
        .select(
            "entity_id", "entity_sub_type", "cat_institution", "is_active", "iso_country", "iso3", "region", "isem",
            F.coalesce(F.col("_found"), F.lit(0)).cast("int").alias("in_lookup"),
        )
    )
