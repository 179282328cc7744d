"""The legacy switch reproduces four legacy behaviours.  Rows are made up."""

import datetime as dt
from dataclasses import replace

from holdwise.config import Settings
from holdwise.functions.categories import holder_origin
from holdwise.operators import ownership, panel, portfolio, prices

AS_WRITTEN = Settings(as_written=True)


def test_firm_holders_from_north_america_count_as_others(spark):
    p = spark.createDataFrame([("I", "S", 202004, 0.1, 5.0)], "institution_id string, security_id string, quarter int, io_firm double, dollarholding double")
    m = spark.createDataFrame([("S", "C")], "security_id string, company_id string")
    e = spark.createDataFrame([("I", "US", "HF"), ("C", "DE", "CP")], "entity_id string, iso_country string, entity_sub_type string")
    c = spark.createDataFrame([("US", "North America"), ("DE", "Europe")], "iso string, region string")
    assert panel.firm_holdings(p, m, e, c, Settings()).first().inst_origin == "North America"
    assert panel.firm_holdings(p, m, e, c, AS_WRITTEN).first().inst_origin == "Others"


def test_quarter_dates_fall_in_march(spark):
    own = spark.createDataFrame([("C", 202303, "US")], "company_id string, quarter int, sec_country string")
    ents = spark.createDataFrame([("C", "1000")], "entity_id string, primary_sic_code string")
    assert ownership.firm_ownership_ex_reit(own, ents, Settings()).first().rquarter == dt.date(2023, 10, 1)
    assert ownership.firm_ownership_ex_reit(own, ents, AS_WRITTEN).first().rquarter == dt.date(2023, 4, 1)


def test_tied_top_countries_each_give_a_row(spark):
    w = spark.createDataFrame(
        [("I", 202004, "US", 0.5), ("I", 202004, "JP", 0.5)], "institution_id string, quarter int, sec_country string, ctry_weight double"
    )
    assert portfolio.dominant_country(w, Settings()).count() == 1
    assert sorted(r.top_country for r in portfolio.dominant_country(w, AS_WRITTEN).collect()) == ["JP", "US"]


def test_firm_caps_are_summed_per_price_date(spark):
    px = spark.createDataFrame(
        [("A", dt.date(2023, 3, 30), 1.0, 100e6), ("B", dt.date(2023, 3, 31), 1.0, 20e6)],
        "security_id string, price_date date, adj_price double, adj_shares_outstanding double",
    )
    m = spark.createDataFrame([("A", "C", "EQ", "SHARE"), ("B", "C", "PF", "PREFEQ")],
                              "security_id string, company_id string, issue_type string, security_type string")
    assert sorted(r.mktcap_usd for r in prices.firm_market_cap_by_date(px, m).collect()) == [20.0, 100.0]
    monthly = prices.month_end_prices(px)
    assert [r.mktcap_usd for r in prices.firm_market_cap(monthly, m).collect()] == [120.0]


def test_two_price_dates_in_a_month_double_a_position(spark):
    latest = spark.createDataFrame([("fund", "F", "A", 202301, 202303, 10e6)], "source string, holder_id string, security_id string, quarter int, month int, adj_holding double")
    monthly = spark.createDataFrame([("A", 202303, 1.0, 100e6, 100.0)], "security_id string, month int, adj_price double, adj_shares_outstanding double, own_mktcap double")
    m = spark.createDataFrame([("A", "C")], "security_id string, company_id string")
    caps = spark.createDataFrame([("C", 202303, 100.0), ("C", 202303, 20.0)], "company_id string, month int, mktcap_usd double")
    found = panel.value_positions(latest, prices.valuation_table(monthly, m, caps)).collect()
    assert sorted((r.io_sec, r.io_firm) for r in found) == [(0.1, 0.1), (0.1, 0.5)]


def test_legacy_regions(spark):
    regions = spark.createDataFrame([(r,) for r in ("North America", "North American", "Eastern Europe", "Europe", "Asia Pacific")], "region string")
    origins = [r[0] for r in regions.select(holder_origin("region", as_written=True)).collect()]
    assert origins == ["Others", "North America", "Europe", "Europe", "Others"]
