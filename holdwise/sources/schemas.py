"""Declared schemas of the input tables.  Reads never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
I = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "fund_holdings": _schema(
        ("fund_id", S), ("security_id", S), ("report_date", T.DateType()),
        ("adj_holding", D), ("load_ts", T.TimestampType()),
    ),
    "filer_holdings": _schema(
        ("filer_id", S), ("security_id", S), ("report_date", T.DateType()),
        ("adj_holding", D), ("load_ts", T.TimestampType()),
    ),
    "security_prices": _schema(
        ("security_id", S), ("price_date", T.DateType()), ("adj_price", D),
        ("adj_shares_outstanding", D),
    ),
    "sec_coverage": _schema(
        ("security_id", S), ("security_name", S), ("issue_type", S), ("iso_country", S),
        ("mic_exchange_code", S), ("company_id", S), ("currency", S), ("security_type", S),
        ("primary_equity_id", S), ("primary_listing_id", S), ("active_flag", I),
        ("universe_type", S),
    ),
    "sec_codes": _schema(("symbol_id", S), ("code_type", S), ("code_value", S)),
    "entity_master": _schema(
        ("entity_id", S), ("entity_proper_name", S), ("iso_country", S), ("entity_type", S),
        ("entity_sub_type", S), ("primary_sic_code", S), ("ultimate_parent_id", S),
    ),
    "fund_registry": _schema(
        ("fund_id", S), ("institution_id", S), ("fund_type", S), ("style", S),
        ("fund_family", S), ("etf_type", S), ("active_flag", I),
    ),
    "filer_registry": _schema(("filer_id", S), ("institution_id", S)),
    "exchange_country": _schema(("mic_exchange_code", S), ("iso", S)),
    "world_weights": _schema(
        ("year", I), ("iso3", S), ("mv", D), ("close", D), ("weight", D), ("weight_float", D),
    ),
    "country_tiers": _schema(("ctry", S), ("iso", S), ("iso3", S), ("region", S), ("isem", S)),
    "dual_listings": _schema(("alias_id", S), ("company_id", S), ("dlc_name", S)),
}

# Lookups of fixed size: they are broadcast after a row-count check.
FIXED_LOOKUPS = ("exchange_country", "world_weights", "country_tiers", "dual_listings")
