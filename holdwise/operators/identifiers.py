"""Identifier tables for securities and the companies held in the firm panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Code types of the long-form code table: the main and alternate ISIN and the
# CUSIP are keyed by security id; SEDOL and regional ticker by listing id.
SECURITY_CODE_TYPES = ("isin", "xc_isin", "cusip")
LISTING_CODE_TYPES = ("sedol", "ticker_region")
# Security types used when a company has no principal security.
FALLBACK_SECURITY_TYPES = ("SHARE", "PREFEQ")


def wide_codes(codes: DataFrame) -> DataFrame:
    """One row per symbol with the smallest code of each type (one aggregate)."""
    return codes.groupBy("symbol_id").agg(
        *[
            F.min(F.when(F.col("code_type") == t, F.col("code_value"))).alias(t)
            for t in SECURITY_CODE_TYPES + LISTING_CODE_TYPES
        ]
    )


def attach_codes(df: DataFrame, codes_wide: DataFrame) -> DataFrame:
    """ISIN (falling back to the alternate ISIN) and CUSIP by security id;
    SEDOL and ticker by the primary listing id."""
    by_security = codes_wide.select(
        F.col("symbol_id").alias("security_id"),
        F.coalesce(F.col("isin"), F.col("xc_isin")).alias("isin"),
        "cusip",
    )
    by_listing = codes_wide.select(F.col("symbol_id").alias("primary_listing_id"), "sedol", "ticker_region")
    return df.join(by_security, "security_id", "left").join(by_listing, "primary_listing_id", "left")


def security_identifiers(master: DataFrame, securities: DataFrame, codes: DataFrame, entities: DataFrame) -> DataFrame:
    """ISIN, CUSIP, SEDOL, ticker and issuer name for every security of the master.

    The issuer is the raw one of the security table (no dual-listing remap).
    """
    raw = securities.filter(F.col("company_id").isNotNull()).select("security_id", "company_id", "primary_listing_id")
    names = entities.select(F.col("entity_id").alias("company_id"), "entity_proper_name")
    base = master.select("security_id").join(raw, "security_id").join(names, "company_id", "left")
    return attach_codes(base, wide_codes(codes)).select(
        "security_id", "company_id", "entity_proper_name", "isin", "cusip", "sedol", "ticker_region"
    )


def held_companies(firm_holdings_adjusted: DataFrame) -> DataFrame:
    return firm_holdings_adjusted.select("company_id").distinct()


def principal_securities(securities: DataFrame, held: DataFrame) -> DataFrame:
    """Securities that are their own company's primary equity, for held companies."""
    return (
        securities.filter(F.col("company_id").isNotNull() & (F.col("primary_equity_id") == F.col("security_id")))
        .join(held, "company_id", "left_semi")
        .select("company_id", "security_id")
    )


def fallback_securities(securities: DataFrame, held: DataFrame, principal: DataFrame) -> DataFrame:
    """All ordinary and preferred-equity lines of held companies lacking a principal security."""
    lacking = held.join(principal.select("company_id"), "company_id", "left_anti")
    return (
        securities.filter(F.col("security_type").isin(*FALLBACK_SECURITY_TYPES))
        .join(lacking, "company_id", "left_semi")
        .select("company_id", "security_id", "active_flag", "security_type")
    )


def company_security_map(principal: DataFrame, fallback: DataFrame, securities: DataFrame) -> DataFrame:
    """Bag union of principal and fallback securities with their primary listing."""
    rows = principal.select("company_id", "security_id", F.lit("principal").alias("origin")).unionByName(
        fallback.select("company_id", "security_id", F.lit("fallback").alias("origin"))
    )
    listing = securities.select("security_id", "primary_listing_id")
    return rows.join(listing, "security_id", "left").select("company_id", "security_id", "primary_listing_id", "origin")


def company_identifiers(company_map: DataFrame, codes: DataFrame) -> DataFrame:
    """ISIN, CUSIP, SEDOL and ticker for every row of the company map."""
    return attach_codes(company_map, wide_codes(codes)).select(
        "company_id", "security_id", "primary_listing_id", "isin", "cusip", "sedol", "ticker_region"
    )
